from pyspark.sql import functions as F

from tessera.plans import posts as P
from tessera.plans.tables_io import current_table
from tessera.sources.tables import read_table


def panel(report, name):
    rows = report.filter(F.col("panel") == name).collect()
    return {(r["series"], r["label"], r["stat"]): r["value"] for r in rows}


def test_report_panels_equal_the_separate_jobs(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    report = P.post_report(posts, output_dir=f"{scratch}/report").checkpoint()
    loaded = current_table(spark, f"{scratch}/report/post")
    raw = loaded.withColumn("publish_time", F.col("publish_time").cast("string"))
    assert loaded.count() == P.post_load(posts).count()

    assert panel(report, "posts_by_type") == {
        ("n_posts", r["post_type"], "n_posts"): float(r["n_posts"])
        for r in P.post_count_by_type(raw).collect()}

    boxes = P.box_stats(raw).collect()
    want_all = {(r["metric"], "all", s): (None if r[s] is None else float(r[s]))
                for r in boxes if r["is_total"]
                for s in ["q1", "median", "q3", "lower_fence", "upper_fence"]}
    assert panel(report, "box_stats_all") == want_all
    assert len(panel(report, "box_stats_by_type")) == 5 * sum(1 for r in boxes if not r["is_total"])

    assert panel(report, "outlier_counts") == {
        (r["metric"], r["metric"], "n_outliers"): float(r["n_outliers"])
        for r in P.outlier_counts(raw).collect()}

    daily = loaded.groupBy(F.to_date("publish_time").alias("d")).agg(
        F.sum("impressions").alias("i"), F.sum("likes").alias("l")).collect()
    assert panel(report, "daily_impressions") == {
        ("total_impressions", None if r["d"] is None else r["d"].isoformat(), "total"):
        (None if r["i"] is None else float(r["i"])) for r in daily}
    assert panel(report, "daily_likes") == {
        ("total_likes", None if r["d"] is None else r["d"].isoformat(), "total"):
        (None if r["l"] is None else float(r["l"])) for r in daily}

    nulls = panel(report, "null_counts")
    for column in ["follows", "plays", "data_comment"]:
        assert nulls[(column, column, "n_null")] == float(loaded.filter(F.col(column).isNull()).count())
