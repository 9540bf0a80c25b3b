"""Column profiles: missing-value counts in a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def null_profile(df: DataFrame, columns: Sequence[str] | None = None,
                 count_nan: bool = False) -> DataFrame:
    """One row per column: ``n_null`` (and ``n_nan`` for floating columns when asked) and
    ``n_rows``. All counts come from one aggregation over the table."""
    columns = list(columns or df.columns)
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null{i}"))
        if count_nan:
            is_float = isinstance(types[c], (DoubleType, FloatType))
            nan = F.count_if(F.isnan(F.col(c))) if is_float else F.lit(0)
            aggs.append(nan.alias(f"_nan{i}"))
    totals = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        fields = [F.lit(c).alias("column_name"), F.col(f"_null{i}").cast("long").alias("n_null")]
        if count_nan:
            fields.append(F.col(f"_nan{i}").cast("long").alias("n_nan"))
        fields.append(F.col("n_rows").cast("long").alias("n_rows"))
        entries.append(F.struct(*fields))
    return totals.select(F.inline(F.array(*entries)))
