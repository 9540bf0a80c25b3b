"""Every job that has a plain-SQL statement returns the same rows as DuckDB running it
over the same tables, on the smallest data set and on the one with nulls and repeats."""

import pytest

from tessera import jobs
from tessera.plans import sql_statements
from tests.compare import assert_same_rows, duckdb_rows


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_statements.available())
def test_job_matches_sql(spark, root, name, data):
    folder = f"{root}/{data}"
    names, rows = duckdb_rows(folder, sql_statements.statement(name))
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, names, rows)
