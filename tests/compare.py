"""Comparing a Spark result with rows from another engine, ignoring row order."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

TABLES = ["acquisitions", "acq_channels", "acquisition_dates", "posts", "cell_samples", "score_requests"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (int, str)):
        return v
    return str(v)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in rows), key=repr)


def same(a, b) -> bool:
    """Equal, or doubles that differ only in the last of nine digits, as rounding may leave them."""
    return a == b or (isinstance(a, float) and isinstance(b, float) and math.isclose(a, b, rel_tol=1e-8))


def assert_same_rows(spark_df, names: list[str], rows: list[tuple]) -> None:
    assert spark_df.columns == names, (spark_df.columns, names)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(rows)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if not all(map(same, g, w))]
    assert not diff, diff[:5]
