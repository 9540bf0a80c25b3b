"""Table constraints as data-quality checks.

Each check reports its violations as rows of (key, rule, column_name, n_rows, enforced)
instead of stopping at the first bad row, and ``assert_no_violations`` turns the
enforced ones into a failed load. All per-key counts come from a single aggregation,
which combines map-side, so a hot key never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
MAX_LENGTH = "max_length"
FOREIGN_KEY = "foreign_key"
MIN_ROWS = "min_rows"


class ConstraintViolation(Exception):
    """Raised when a load breaks enforced constraints; ``rules`` names them in order."""

    def __init__(self, message: str, rules: Sequence[str] = ()):
        super().__init__(message)
        self.rules = sorted(rules)


def flag_unmatched(df: DataFrame, column: str, dim: DataFrame, dim_column: str,
                   flag: str) -> DataFrame:
    """Add boolean ``flag``: the value is not null and equals no ``dim_column`` value."""
    names = bounded_broadcast(dim.select(F.col(dim_column).alias("_ref")).distinct())
    joined = df.join(names, df[column] == names["_ref"], "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col("_ref").isNull()).drop("_ref")


def violations(df: DataFrame, key: str, not_null: Sequence[str] = (),
               max_length: Mapping[str, int] | None = None,
               foreign_keys: Mapping[str, tuple[DataFrame, str]] | None = None,
               primary_key: bool = True, min_rows: int | None = 2,
               enforce_foreign_keys: bool = False,
               with_enforced: bool = True) -> DataFrame:
    """All constraint violations of ``df`` as one row per (key, rule, column_name).

    * ``not_null``: the column is null;
    * ``max_length``: the text is longer than the limit in code points (null passes);
    * ``foreign_keys``: a non-null value matches no value of the referenced column;
    * ``primary_key``: the key is null or occurs in more than one row (n_rows is its row count);
    * ``min_rows``: the table has fewer rows (one row with a null key).

    ``n_rows`` counts the rows of that key breaking the rule.
    """
    max_length = dict(max_length or {})
    foreign_keys = dict(foreign_keys or {})
    flagged = df
    for i, (col, (dim, dim_col)) in enumerate(foreign_keys.items()):
        flagged = flag_unmatched(flagged, col, dim, dim_col, f"_fk{i}")
    aggs = [F.count(F.lit(1)).alias("_n")]
    checks = []
    for i, col in enumerate(not_null):
        aggs.append(F.count_if(F.col(col).isNull()).alias(f"_nn{i}"))
        checks.append((NOT_NULL, col, F.col(f"_nn{i}"), True))
    for i, (col, limit) in enumerate(max_length.items()):
        aggs.append(F.count_if(F.char_length(F.col(col)) > limit).alias(f"_ml{i}"))
        checks.append((MAX_LENGTH, col, F.col(f"_ml{i}"), True))
    for i, col in enumerate(foreign_keys):
        aggs.append(F.count_if(F.col(f"_fk{i}")).alias(f"_fkn{i}"))
        checks.append((FOREIGN_KEY, col, F.col(f"_fkn{i}"), enforce_foreign_keys))
    if primary_key:
        checks.append((PRIMARY_KEY, key, F.when((F.col("_n") > 1) | F.col(key).isNull(), F.col("_n")).otherwise(0), True))
    per_key = flagged.groupBy(key).agg(*aggs)

    def entry(rule, col, n, enforced):
        fields = [F.lit(rule).alias("rule"), F.lit(col).alias("column_name"),
                  n.cast("long").alias("n_rows")]
        if with_enforced:
            fields.append(F.lit(enforced).alias("enforced"))
        return F.struct(*fields)

    long = per_key.select(F.col(key), F.inline(F.array(*[entry(*c) for c in checks])))
    result = long.filter(F.col("n_rows") > 0)
    if min_rows:
        total = df.select(F.lit(1).alias("_row")).limit(min_rows).agg(F.count("_row").alias("n_rows"))
        short = total.filter(F.col("n_rows") < min_rows).select(
            F.lit(None).cast(df.schema[key].dataType).alias(key), F.lit(MIN_ROWS).alias("rule"),
            F.lit(None).cast("string").alias("column_name"), "n_rows",
            *([F.lit(True).alias("enforced")] if with_enforced else []))
        result = result.unionByName(short)
    return result


def assert_no_violations(found: DataFrame, what: str = "table") -> None:
    """Fail when ``found`` holds an enforced violation (or any row, without that column)."""
    enforced = found.filter(F.col("enforced")) if "enforced" in found.columns else found
    rules = [row.rule for row in enforced.select("rule").distinct().collect()]
    if rules:
        raise ConstraintViolation(f"{what} load refused: it breaks {', '.join(sorted(rules))}", rules)


def at_least_two_rows(loaded: DataFrame) -> None:
    """Fail when a load has fewer than two rows."""
    n_rows = loaded.limit(2).count()
    if n_rows < 2:
        raise ConstraintViolation(f"load refused: only {n_rows} rows load", [MIN_ROWS])
