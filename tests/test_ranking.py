import random
from collections import Counter

import duckdb
import pandas as pd
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tessera.operators.ranking import BEFORE, GROUP_SIZE, assign_tiles, running_counts, tile_breaks


def breaks_of(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v long")
    rows = tile_breaks(df, ["g"], "v").orderBy("tile").collect()
    return [r["tile_break"] for r in rows]


def test_tile_breaks_are_tile_maxima_not_percentiles(spark):
    assert breaks_of(spark, [1, 2, 3, 4, 5, 6]) == [2, 4, 5, 6]
    assert breaks_of(spark, [None, 10, 20, 30, 40, 50]) == [10, 30, 40, 50]
    assert breaks_of(spark, [1, 2]) == [1, 2, None, None]
    assert breaks_of(spark, [None, None, None, 5]) == [None, None, None, 5]
    assert breaks_of(spark, [7, 7, 7, 7, 7]) == [7, 7, 7, 7]


def test_hot_key_is_ranked_across_partitions(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(7)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k string, v long")
    ranked = running_counts(df, ["k"], ["v"], num_partitions=8, keep_partition=True).collect()
    hot_parts = Counter(r["_pid"] for r in ranked if r["k"] == "hot")
    assert len(hot_parts) >= 4 and max(hot_parts.values()) <= 3000 // 2
    got = {(r["k"], r["v"]): (r[BEFORE], r[GROUP_SIZE]) for r in ranked}
    for (k, v), (before, n) in got.items():
        assert before == v
        assert n == (3000 if k == "hot" else 7)


def ntile_expected(pdf, keys, order):
    con = duckdb.connect()
    con.register("t", pdf)
    part = f"PARTITION BY {', '.join(keys)}" if keys else ""
    ords = ", ".join(f"{c} NULLS FIRST" for c in order)
    return con.execute(f"SELECT id, ntile(4) OVER ({part} ORDER BY {ords}) AS tile FROM t").df()


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=60),
       st.integers(1, 6))
def test_tiles_equal_window_ntile(spark, rows, parts):
    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g string, v long")
    tiled = assign_tiles(df, ["g"], ["v", "id"]).select("id", "tile").collect()
    got = {r["id"]: r["tile"] for r in tiled}
    pdf = pd.DataFrame(data, columns=["id", "g", "v"]).astype({"v": "Int64"})
    want = ntile_expected(pdf, ["g"], ["v", "id"])
    assert got == dict(zip(want["id"], want["tile"]))


def test_tile_breaks_with_weights_equal_unweighted(spark):
    values = [None, 3, 3, 1, 9, 4, 4, 4, 2]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v long")
    counts = df.groupBy("g", "v").agg(F.count(F.lit(1)).alias("c"))
    a = [r["tile_break"] for r in tile_breaks(df, ["g"], "v").orderBy("tile").collect()]
    b = [r["tile_break"] for r in tile_breaks(counts, ["g"], "v", weight="c").orderBy("tile").collect()]
    assert a == b == [2, 3, 4, 9]


def test_nearest_rank_percentiles(spark):
    from tessera.operators.ranking import nearest_rank_percentiles
    rows = [("a", float(v)) for v in range(1, 21)] + [("b", 5.0), ("b", None), ("b", 5.0), ("b", 9.0)]
    rows += [("hot", float(v % 100)) for v in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["n_values"], r["p50"], r["p95"])
           for r in nearest_rank_percentiles(df, ["g"], "v", [50, 95]).collect()}
    assert got["a"] == (20, 10.0, 19.0)
    assert got["b"] == (3, 5.0, 9.0)
    assert got["hot"] == (5000, 49.0, 94.0)


def test_many_groups_join_their_offsets_by_shuffle(spark, monkeypatch):
    monkeypatch.setattr("tessera.operators.ranking.MAX_CHUNKS", 3)
    rows = [(k, v) for k in [*range(20), None] for v in range(5)]
    ranked = running_counts(spark.createDataFrame(rows, "k long, v long"), ["k"], ["v"]).collect()
    assert len(ranked) == len(rows) and all((r[BEFORE], r[GROUP_SIZE]) == (r["v"], 5) for r in ranked)
