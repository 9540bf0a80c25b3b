"""Distributed ranks and equal-count tiles.

A global ``row_number``/``ntile`` window runs in a single task, and partitioning the
window by a few groups is barely better when one group holds a third of the rows.
``running_counts`` computes the same ranks without ever placing a whole group in one
task:

1. range-partition the rows by (group keys, sort columns) so every partition holds a
   contiguous, bounded slice of the global order (a hot group spans many partitions), and
   sort each partition;
2. number its rows and materialise that layout once with a reliable checkpoint, so both uses
   below see the same partitions even if executors are lost;
3. take each row's place in its (partition, group) chunk from the row numbers; only weighted
   rows, which are value counts and few, need a window for it;
4. add the chunk's offset, taken from a small table of chunk sizes whose length is
   bounded by the number of chunks, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpointed

# monotonically_increasing_id keeps the row's number in its partition in this many low bits.
_ROW_BITS = 33
# Most chunks whose offsets are sent to every task.
MAX_CHUNKS = 200_000

BEFORE = "_before"
PARTITION = "_pid"
GROUP_SIZE = "_n"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on equal keys, null being equal to null; the keys appear once."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def running_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   weight: str | None = None, num_partitions: int | None = None,
                   keep_partition: bool = False) -> DataFrame:
    """Add ``_before`` and ``_n`` to every row.

    ``_before`` is the total weight of the rows of the same ``keys`` group that come
    earlier when sorting by ``order`` ascending with nulls first; ``_n`` is the group's
    total weight. Rows that tie on ``order`` get distinct consecutive ranks in an
    arbitrary order. ``weight`` names a count column for pre-aggregated input; without it
    every row weighs 1. Null keys form their own group. ``keep_partition`` keeps
    ``PARTITION``: the range partition that ranked the row.
    """
    keys, order = list(keys), list(order)
    sort_cols = [F.col(c).asc_nulls_first() for c in keys + order]
    # Without an explicit count, adaptive execution may merge neighbouring ranges to fit
    # the data; the rows are numbered after that and checkpointed with their numbers.
    ranged = df.repartitionByRange(num_partitions, *sort_cols) if num_partitions \
        else df.repartitionByRange(*sort_cols)
    ranged = checkpointed(ranged.sortWithinPartitions(*sort_cols)
                          .withColumn("_row", F.monotonically_increasing_id())) \
        .withColumn(PARTITION, F.shiftright("_row", _ROW_BITS).cast("int"))

    if weight:
        ordered_chunk = Window.partitionBy(PARTITION, *keys).orderBy("_row") \
            .rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("_before_here", F.coalesce(F.sum(weight).over(ordered_chunk), F.lit(0)))
        chunk_size = F.sum(weight)
    else:
        ranged = ranged.withColumn("_before_here", F.col("_row"))
        chunk_size = F.count(F.lit(1))

    chunks = ranged.groupBy(PARTITION, *keys).agg(
        chunk_size.alias("_size"), F.min("_before_here").alias("_first"))
    per_key = Window.partitionBy(*keys)
    earlier = per_key.orderBy(PARTITION).rowsBetween(Window.unboundedPreceding, -1)
    offsets = chunks.select(
        PARTITION, *keys,
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_size").over(per_key).cast("long").alias(GROUP_SIZE))

    # Computed once; only where there are very many groups do the rows join by another shuffle.
    few = offsets.limit(MAX_CHUNKS + 1).toArrow()
    if len(few) <= MAX_CHUNKS:
        offsets = F.broadcast(df.sparkSession.createDataFrame(few, offsets.schema))
    joined = null_safe_join(ranged, offsets, [PARTITION, *keys], "inner")
    return (joined.withColumn(BEFORE, (F.col("_offset") + F.col("_before_here")).cast("long"))
            .drop("_offset", "_before_here", "_row", *([] if keep_partition else [PARTITION])))


def tile_end(j: int | Column, n: Column, tiles: int = 4) -> Column:
    """1-based rank of the last row of tile ``j`` when ``n`` rows are cut into ``tiles``
    equal-count tiles, earlier tiles taking one extra row each while ``n mod tiles`` lasts."""
    j = F.lit(j) if isinstance(j, int) else j
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    return j * q + F.least(j, m)


def tile_of(rank0: Column, n: Column, tiles: int = 4) -> Column:
    """Tile (1..tiles) of the row at 0-based rank ``rank0`` among ``n``, as ``ntile`` assigns it."""
    q = F.floor(n / tiles).cast("long")
    m = (n % tiles).cast("long")
    big = m * (q + 1)
    return F.when(rank0 < big, F.floor(rank0 / (q + 1)) + 1) \
        .otherwise(m + F.floor((rank0 - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def assign_tiles(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 tiles: int = 4, tile_col: str = "tile") -> DataFrame:
    """Equal-count tiles within each ``keys`` group, ordered by ``order`` ascending, nulls first."""
    ranked = running_counts(df, keys, order)
    return ranked.withColumn(tile_col, tile_of(F.col(BEFORE), F.col(GROUP_SIZE), tiles)) \
        .drop(BEFORE, GROUP_SIZE)


def positions(df: DataFrame, order: Sequence[str], keys: Sequence[str] = (),
              position_col: str = "position", cast: str = "long") -> DataFrame:
    """1-based position of each row within its ``keys`` group, ordered by ``order``
    ascending with nulls first; distributed, so it is safe on any number of rows."""
    ranked = running_counts(df, keys, order)
    return ranked.withColumn(position_col, (F.col(BEFORE) + 1).cast(cast)) \
        .drop(BEFORE, GROUP_SIZE)


def tile_breaks(df: DataFrame, keys: Sequence[str], value: str, tiles: int = 4,
                tile_col: str = "tile", break_col: str = "tile_break",
                weight: str | None = None) -> DataFrame:
    """Largest value of each equal-count tile, per ``keys`` group.

    Rows sort by ``value`` ascending with nulls first and nulls count toward n. A break
    is the largest non-null value of its tile and null when the tile is empty or all
    null; since the order is ascending, that is the value at the tile's end rank. The
    rows are first collapsed to one row per distinct (group, value), so the ranking
    works on value counts rather than on rows. ``weight`` names a count column when the
    input is already such a table of value counts.

    Returns one row per group and tile 1..tiles, plus the group size in ``_n``.
    """
    keys = list(keys)
    cnt = F.sum(weight) if weight else F.count(F.lit(1))
    counts = df.groupBy(*keys, value).agg(cnt.cast("long").alias("_cnt"))
    return breaks_of_ranks(running_counts(counts, keys, [value], weight="_cnt"), keys, value, tiles, tile_col, break_col)


def breaks_of_ranks(ranked: DataFrame, keys: Sequence[str], value: str, tiles: int = 4,
                    tile_col: str = "tile", break_col: str = "tile_break") -> DataFrame:
    """As ``tile_breaks``, from value counts ``_cnt`` that ``running_counts`` has ranked."""
    keys, n = list(keys), F.col(GROUP_SIZE)
    ends = F.filter(
        F.sequence(F.lit(1), F.lit(tiles)),
        lambda j: (tile_end(j, n, tiles) > F.col(BEFORE))
        & (tile_end(j, n, tiles) <= F.col(BEFORE) + F.col("_cnt"))
        & (tile_end(j, n, tiles) > tile_end(j - 1, n, tiles)))
    found = ranked.select(*keys, F.explode(ends).alias(tile_col), F.col(value).alias(break_col))
    groups = ranked.select(*keys, GROUP_SIZE).dropDuplicates(keys)
    grid = groups.withColumn(tile_col, F.explode(F.sequence(F.lit(1), F.lit(tiles))))
    return null_safe_join(grid, found, [*keys, tile_col], "left")


def nearest_rank_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                             percents: Sequence[int]) -> DataFrame:
    """Exact nearest-rank percentiles of non-null ``value`` per ``keys`` group.

    The p-th percentile of n values is the value at rank ceil(p * n / 100) in ascending
    order, computed in integer arithmetic. Values are collapsed to counts first and ranked
    with ``running_counts``, so a large group never sits in one task. Returns keys,
    ``n_values`` and one column ``p<percent>`` per requested percent.
    """
    keys = list(keys)
    counts = df.filter(F.col(value).isNotNull()).groupBy(*keys, value) \
        .agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = running_counts(counts, keys, [value], weight="_cnt")
    n, before = F.col(GROUP_SIZE), F.col(BEFORE)
    picks = []
    for p in percents:
        rank = F.floor((n * p + 99) / 100).cast("long")
        hit = (rank > before) & (rank <= before + F.col("_cnt"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(f"p{p}"))
    return ranked.groupBy(*keys).agg(F.max(GROUP_SIZE).alias("n_values"), *picks)
