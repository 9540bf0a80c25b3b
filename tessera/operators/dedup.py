"""Repeated keys: exact repeats versus conflicting rows, and the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct row (nulls equal to nulls) with its multiplicity ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def duplicate_keys(df: DataFrame, key: str, extra: Sequence[Column] = ()) -> DataFrame:
    """Keys occurring in two or more rows: ``n_rows`` and ``n_distinct`` (different rows
    among them, all columns compared exactly, nulls equal to nulls).

    Rows are first collapsed to distinct rows by shuffling on every column, so the copies
    of one key spread over many tasks; the per-key step then combines map-side.
    ``extra`` aggregates run over the distinct rows of each key.
    """
    distinct = distinct_row_counts(df)
    per_key = distinct.groupBy(key).agg(
        F.sum("_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_distinct"), *extra)
    return per_key.filter(F.col("n_rows") >= 2)


def latest_by(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` value for each ``key``, all columns unchanged.

    A max over (order, row) structs combines map-side, so no key gathers all its rows in
    one task, and ties between identical rows are harmless.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = df.groupBy(key).agg(F.max(F.struct(order, *others)).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                         for c in df.columns])
