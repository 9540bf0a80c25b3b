from pyspark.sql import functions as F

from tessera.operators.distribution import box_stats, value_counts
from tessera.plans import posts as P
from tessera.sources.tables import read_table


def stats_of(spark, values):
    df = spark.createDataFrame([("g", v) for v in values], "g string, v long")
    counts = value_counts(df, ["g"], "v")
    r = box_stats(counts, ["g"], "v", count_outliers=True).collect()[0]
    return (r["q1"], r["median"], r["q3"], r["lower_fence"], r["upper_fence"], r["n_outliers"])


def test_box_golden_cases(spark):
    assert stats_of(spark, [1, 2, 3, 4, 5, 100]) == (2, 4, 5, -2.5, 9.5, 1)
    assert stats_of(spark, [None, 10, 20, 30, 40, 50]) == (10, 30, 40, -35.0, 85.0, 0)
    assert stats_of(spark, [1, 2, 3, 4, 5, 6, 12, 13])[4:] == (12.0, 1)
    assert stats_of(spark, [1, 2]) == (1, 2, None, None, None, 0)


def test_approx_box_stats_within_rank_error(spark, root):
    posts = read_table(spark, f"{root}/sf0.01", "posts")
    keys = ["metric", "is_total", "post_type"]
    exact = {tuple(r[k] for k in keys): r for r in P.box_stats(posts).collect()}
    approx = {tuple(r[k] for k in keys): r for r in P.approx_box_stats(posts).collect()}
    assert exact.keys() == approx.keys()
    long = P.metrics_long(posts).collect()
    for key, e in exact.items():
        a = approx[key]
        metric, is_total, post_type = key
        values = sorted((r["value"] for r in long if r["metric"] == metric
                         and (is_total or r["post_type"] == post_type)),
                        key=lambda v: (v is not None, v if v is not None else 0))
        n = len(values)
        assert a["n_rows"] == e["n_rows"] == n
        tol = max(1, 0.01 * n)
        for j, q in ((1, "q1"), (2, "median"), (3, "q3")):
            if e[q] is None:
                assert a[q] is None
                continue
            assert a[q] is not None
            end = j * (n // 4) + min(j, n % 4)
            spots = [i + 1 for i, v in enumerate(values) if v == a[q]]
            assert min(abs(s - end) for s in spots) <= tol, (key, q)


def test_outlier_counts_of_an_empty_table(spark, root):
    posts = spark.read.parquet(f"{root}/odd/posts.parquet").limit(0)
    assert {tuple(r)[1:] for r in P.outlier_counts(posts).collect()} == {(0, 0, None)}
    assert P.outlier_counts(posts).count() == 5


def test_breaks_and_box_stats_of_an_empty_table(spark, root):
    posts = spark.read.parquet(f"{root}/odd/posts.parquet").limit(0)
    assert sorted(map(tuple, P.quartile_breaks(posts).collect())) == \
        sorted((m, tile, None) for m in P.METRICS for tile in (1, 2, 3, 4))
    assert sorted(map(tuple, P.box_stats(posts).collect())) == \
        sorted((m, True, None, 0, None, None, None, None, None) for m in P.METRICS)
    assert P.box_stats_by_account(posts).count() == 0


def test_outliers_of_a_group_that_spans_partitions(spark):
    rows = [("hot", v) for v in range(2000)] + [("hot", v) for v in (9_000, 9_001, -9_000)] + [(None, 1), (None, None)]
    counts = value_counts(spark.createDataFrame(rows, "g string, v long"), ["g"], "v")
    found = {r["g"]: (r["n_rows"], r["n_outliers"]) for r in box_stats(counts, ["g"], "v", count_outliers=True).collect()}
    assert found == {"hot": (2003, 3), None: (2, 0)}
