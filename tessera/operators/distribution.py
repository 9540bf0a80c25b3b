"""Box-plot statistics: tile-maximum quartiles, Tukey fences and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import (
    GROUP_SIZE, PARTITION, breaks_of_ranks, null_safe_join, running_counts, tile_end)

# Multiplier of the inter-quartile range in Tukey's fences.
TUKEY_K = 1.5
# Stand-in for null values inside approximate sketches: it sorts before every real value.
_NULL_SENTINEL = -(2 ** 63)


def value_counts(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """One row per (keys, value) with its row count ``_cnt``; nulls are kept as a value."""
    return df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_cnt"))


def fences(q1: Column, q3: Column, k: float = TUKEY_K) -> tuple[Column, Column]:
    """Tukey's lower and upper fences as doubles, null when a quartile is null."""
    q1d, q3d = q1.cast("double"), q3.cast("double")
    iqr = q3d - q1d
    return q1d - F.lit(k) * iqr, q3d + F.lit(k) * iqr


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly below the lower or above the upper fence; null values or fences never are."""
    return F.coalesce((value < lower) | (value > upper), F.lit(False))


def box_stats(counts: DataFrame, keys: Sequence[str], value: str,
              value_type: str = "bigint", count_outliers: bool = False) -> DataFrame:
    """Quartiles and fences per ``keys`` group from a table of value counts (``_cnt``).

    q1, median and q3 are the largest values of tiles 1-3 of four equal-count tiles
    (nulls first and counting toward n), not interpolated percentiles.
    Returns keys, n_rows, q1, median, q3, lower_fence, upper_fence and, if asked for,
    ``n_outliers``: the rows strictly outside the group's own fences.
    """
    keys = list(keys)
    ranked = running_counts(counts, keys, [value], weight="_cnt", keep_partition=True)
    breaks = breaks_of_ranks(ranked, keys, value)
    stats = breaks.groupBy(*keys).agg(
        F.max(GROUP_SIZE).cast("long").alias("n_rows"),
        *[F.max(F.when(F.col("tile") == j, F.col("tile_break"))).cast(value_type).alias(name)
          for j, name in ((1, "q1"), (2, "median"), (3, "q3"))])
    lower, upper = fences(F.col("q1"), F.col("q3"))
    stats = stats.withColumn("lower_fence", lower).withColumn("upper_fence", upper)
    if not count_outliers:
        return stats
    # Values meet their fences by group and range partition, so a large group's values stay
    # spread over as many tasks as ranked them.
    parts = ranked.select(PARTITION, *keys).distinct()
    of_part = null_safe_join(parts, stats, keys, "inner").select(PARTITION, *keys, "lower_fence", "upper_fence")
    flagged = null_safe_join(ranked, of_part, [PARTITION, *keys], "inner")
    found = flagged.groupBy(*keys).agg(F.sum(
        F.when(outside(F.col(value), F.col("lower_fence"), F.col("upper_fence")), F.col("_cnt"))
        .otherwise(0)).cast("long").alias("n_outliers"))
    return null_safe_join(stats, found, keys, "left")


def approx_box_stats(df: DataFrame, keys: Sequence[str], value: str,
                     accuracy: int = 10000, rollup: bool = False) -> DataFrame:
    """Approximate quartiles and fences per ``keys`` group in one mergeable aggregation.

    The quartiles come from ``percentile_approx`` sketches, which combine map-side, so no
    group is ever gathered in one place. Nulls are placed in the sketch as a value below
    every real one; null counts and the smallest real value are exact, so a break is null
    exactly when the exact break is. The reported position is within one row plus
    ``n / accuracy`` rows of the exact tile end.

    With ``rollup`` the statistics are computed for every prefix of ``keys`` except the
    empty one, in the same aggregation; ``_level`` tells how many trailing keys were
    rolled up (0 for the full key).
    """
    keys = list(keys)
    v = F.col(value)
    grouped = df.rollup(*keys) if rollup else df.groupBy(*keys)
    extra = [F.grouping_id().alias("_gid")] if rollup else []
    agg = grouped.agg(
        *extra,
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(v.isNull()).alias("_nulls"),
        F.min(v).alias("_min"),
        F.percentile_approx(F.coalesce(v, F.lit(_NULL_SENTINEL)),
                            [0.25, 0.5, 0.75], accuracy).alias("_pct"))
    n, nulls = F.col("n_rows"), F.col("_nulls")
    cols = []
    for j, name in ((1, "q1"), (2, "median"), (3, "q3")):
        end = tile_end(j, n)
        approx = F.col("_pct")[j - 1]
        exact_null = (end <= nulls) | (end == tile_end(j - 1, n))
        cols.append(F.when(exact_null, F.lit(None))
                    .when(approx == F.lit(_NULL_SENTINEL), F.col("_min"))
                    .otherwise(approx).cast("bigint").alias(name))
    if rollup:
        full = (1 << len(keys)) - 1
        agg = agg.filter(F.col("_gid") != full).withColumn(
            "_level", F.bit_count(F.col("_gid")).cast("int"))
    stats = agg.select(*keys, *(["_level"] if rollup else []), F.col("n_rows").cast("long"),
                       *cols)
    lower, upper = fences(F.col("q1"), F.col("q3"))
    return stats.withColumn("lower_fence", lower).withColumn("upper_fence", upper)
