"""Social post exploration: load post snapshots under constraints, then profile engagement.

The five post metrics are impressions and likes, shares, follows and reach per thousand
impressions (64-bit integer division). Quartiles are the largest values of four
equal-count tiles with nulls sorted first and counted, as a window ``ntile(4)`` followed
by ``max`` per tile gives them, but computed with distributed ranks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import calendar_date, iso_weekday, parse_timestamp, per_mille
from tessera.operators import constraints as C
from tessera.operators.dedup import duplicate_keys, latest_by
from tessera.operators.distribution import (
    approx_box_stats as approx_stats,
    box_stats as exact_box_stats,
    outside,
    value_counts,
)
from tessera.operators.profile import null_profile
from tessera.operators.ranking import assign_tiles, positions, tile_breaks
from tessera.plans.tables_io import merge_table, replace_table, replace_with_rejects, table_at
from tessera.session import checkpointed

POST_COLUMNS = ["post_id", "account_id", "description", "duration", "publish_time", "permalink",
                "post_type", "data_comment", "date", "impressions", "reach", "likes", "shares",
                "follows", "comments", "saves", "plays", "collected_at"]
METRICS = ["impressions", "likes_per_mille", "shares_per_mille", "follows_per_mille",
           "reach_per_mille"]
# Columns the post table declares NOT NULL, and its text length limits in characters.
REQUIRED = ["description", "duration", "publish_time", "permalink", "post_type", "date",
            "impressions", "reach", "likes", "shares", "comments", "saves"]
MAX_LENGTH = {"permalink": 50, "post_type": 30, "data_comment": 100}


def engagement_ratios(posts: DataFrame, *keep: str) -> DataFrame:
    """Each post row with its five metrics; ``keep`` names extra columns to carry."""
    return posts.select(
        "post_id", "collected_at", "post_type", *keep,
        F.col("impressions").cast("long").alias("impressions"),
        per_mille("likes", "impressions").alias("likes_per_mille"),
        per_mille("shares", "impressions").alias("shares_per_mille"),
        per_mille("follows", "impressions").alias("follows_per_mille"),
        per_mille("reach", "impressions").alias("reach_per_mille"))


def post_engagement_ratios(posts: DataFrame) -> DataFrame:
    """Each post row with impressions and the four per-mille ratios."""
    return engagement_ratios(posts)


def metrics_long(posts: DataFrame, *keep: str) -> DataFrame:
    """Five rows per post row: (metric, value); null values are kept."""
    wide = engagement_ratios(posts, *keep)
    ids = ["post_id", "collected_at", "post_type", *keep]
    return wide.unpivot(ids, METRICS, "metric", "value")


def post_metrics_long(posts: DataFrame) -> DataFrame:
    """The five metrics of every post row as (post_id, collected_at, post_type, metric, value)."""
    return metrics_long(posts).select("post_id", "collected_at", "post_type", "metric", "value")


def quartile_breaks(posts: DataFrame) -> DataFrame:
    """Tile 1-4 breaks of each metric over the whole table; null without posts."""
    counts = value_counts(metrics_long(posts), ["metric"], "value")
    breaks = tile_breaks(counts.unionByName(_no_values(posts, METRICS)), ["metric"], "value", weight="_cnt")
    return breaks.select("metric", F.col("tile").cast("int"), F.col("tile_break").cast("long"))


def quartile_breaks_by_type(posts: DataFrame) -> DataFrame:
    """Tile 1-3 breaks of each metric within each exact post_type (null is a group)."""
    breaks = tile_breaks(metrics_long(posts), ["metric", "post_type"], "value")
    return breaks.filter(F.col("tile") <= 3).select(
        "metric", "post_type", F.col("tile").cast("int"), F.col("tile_break").cast("long"))


def _no_values(posts: DataFrame, metrics: list[str]) -> DataFrame:
    """A value count of zero for each metric, so that each one appears even without posts."""
    return posts.sparkSession.range(1).select(
        F.explode(F.array(*map(F.lit, metrics))).alias("metric"), F.lit(None).cast("long").alias("value"),
        F.lit(0).cast("long").alias("_cnt"))


def _type_and_total_counts(long: DataFrame, metrics: list[str]) -> DataFrame:
    """Value counts of each metric over all posts and per post type."""
    value = "value"
    by_type = value_counts(long, ["metric", "post_type"], value)
    summed = by_type.groupBy("metric", value).agg(F.sum("_cnt").alias("_cnt"))
    total = summed.unionByName(_no_values(long, metrics)).select(
        "metric", F.lit(True).alias("is_total"), F.lit(None).cast("string").alias("post_type"),
        value, "_cnt")
    typed = by_type.select("metric", F.lit(False).alias("is_total"), "post_type", value, "_cnt")
    return total.unionByName(typed)


BOX_COLUMNS = ["metric", "is_total", "post_type", "n_rows", "q1", "median", "q3",
               "lower_fence", "upper_fence"]


def box_stats(posts: DataFrame) -> DataFrame:
    """Quartiles and fences of each metric for all posts and per post type.

    Value counts per (metric, type) are computed once; the whole-table counts are their
    sums, so the post rows are scanned and shuffled once.
    """
    counts = _type_and_total_counts(metrics_long(posts), METRICS)
    stats = exact_box_stats(counts, ["metric", "is_total", "post_type"], "value")
    return stats.select(*BOX_COLUMNS)


def approx_box_stats(posts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As ``box_stats`` with sketch-based quartiles: one scan and one mergeable
    aggregation over the grouping sets (metric, post type) and (metric)."""
    stats = approx_stats(metrics_long(posts), ["metric", "post_type"], "value", accuracy,
                         rollup=True)
    return stats.withColumn("is_total", F.col("_level") == 1) \
        .withColumn("post_type", F.when(F.col("is_total"), F.lit(None).cast("string"))
                    .otherwise(F.col("post_type"))) \
        .select(*BOX_COLUMNS)


def whole_table_stats(long: DataFrame) -> DataFrame:
    """Quartiles and fences of each metric over all rows (one row per metric)."""
    return exact_box_stats(value_counts(long, ["metric"], "value"), ["metric"], "value")


def iqr_outliers(posts: DataFrame) -> DataFrame:
    """Post rows strictly outside the whole-table fences, ranked per metric by value."""
    long = metrics_long(posts)
    fences = F.broadcast(whole_table_stats(long).select(  # one row per metric
        "metric", "lower_fence", "upper_fence"))
    out = long.join(fences, "metric", "inner").filter(
        outside(F.col("value"), F.col("lower_fence"), F.col("upper_fence")))
    ranked = positions(out.select("metric", "post_id", "collected_at", "value"),
                       ["value", "post_id", "collected_at"], keys=["metric"])
    return ranked.select("metric", "position", "post_id", "collected_at", "value")


def count_outside_fences(long: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows, outliers and their share per metric, given one row of fences per metric."""
    counts = value_counts(long, ["metric"], "value")
    flagged = counts.join(F.broadcast(fences.select("metric", "lower_fence", "upper_fence")),
                          "metric", "inner")
    return flagged.groupBy("metric").agg(
        F.sum("_cnt").cast("long").alias("n_rows"),
        F.sum(F.when(outside(F.col("value"), F.col("lower_fence"), F.col("upper_fence")),
                     F.col("_cnt")).otherwise(0)).cast("long").alias("n_outliers")
    ).withColumn("outlier_share", F.col("n_outliers") / F.col("n_rows"))


def outlier_counts(posts: DataFrame) -> DataFrame:
    """Outliers per metric and their share of all rows; every metric appears, also without posts."""
    long = metrics_long(posts)
    metrics = posts.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    found = metrics.join(count_outside_fences(long, whole_table_stats(long)), "metric", "left")
    return found.fillna(0, ["n_rows", "n_outliers"])


def metric_tiles(posts: DataFrame) -> DataFrame:
    """Every post row's tile (1-4) of each metric over the whole table."""
    long = metrics_long(posts)
    tiles = assign_tiles(long, ["metric"], ["value", "post_id", "collected_at"])
    return tiles.select("metric", "post_id", "collected_at", "value", "tile")


def type_metric_tiles(posts: DataFrame) -> DataFrame:
    """Every post row's tile (1-4) of each metric within its post type."""
    long = metrics_long(posts)
    tiles = assign_tiles(long, ["metric", "post_type"], ["value", "post_id", "collected_at"])
    return tiles.select("metric", "post_id", "collected_at", "post_type", "value", "tile")


def box_stats_by_account(posts: DataFrame) -> DataFrame:
    """Quartiles, fences and outliers of each metric per publishing account.

    Accounts are heavily skewed: ranks are computed over range-partitioned value counts,
    so the largest account is spread over many tasks.
    """
    long = metrics_long(posts, "account_id")
    counts = value_counts(long, ["metric", "account_id"], "value")
    stats = exact_box_stats(counts, ["metric", "account_id"], "value", count_outliers=True)
    return stats.select("metric", "account_id", "n_rows", "q1", "median", "q3", "lower_fence",
                        "upper_fence", "n_outliers")


def follows_zero_box_stats(posts: DataFrame) -> DataFrame:
    """Box statistics of follows per mille when a missing follow count means zero."""
    ratio = F.when(F.col("impressions").isNull() | (F.col("impressions") == 0), F.lit(None)) \
        .otherwise(F.expr("(1000 * coalesce(CAST(follows AS BIGINT), 0)) div "
                          "nullif(CAST(impressions AS BIGINT), 0)"))
    long = posts.select(F.lit("follows_per_mille").alias("metric"), "post_type",
                        ratio.alias("value"))
    counts = _type_and_total_counts(long, ["follows_per_mille"])
    stats = exact_box_stats(counts, ["metric", "is_total", "post_type"], "value", count_outliers=True)
    return stats.select("is_total", "post_type", "n_rows", "q1", "median", "q3", "lower_fence",
                        "upper_fence", "n_outliers")


def publish_time_parse(posts: DataFrame) -> DataFrame:
    """Publish-time text parsed to a wall-clock timestamp and its calendar date."""
    ts = parse_timestamp("publish_time")
    return posts.select("post_id", "collected_at", "publish_time", ts.alias("publish_ts")) \
        .withColumn("publish_date", calendar_date("publish_ts"))


def post_violations(posts: DataFrame) -> DataFrame:
    """Every constraint the strict post load checks (publish time after parsing)."""
    parsed = posts.withColumn("publish_time", parse_timestamp("publish_time"))
    return C.violations(parsed, "post_id", not_null=REQUIRED, max_length=MAX_LENGTH,
                        with_enforced=False)


def strict_post_load(posts: DataFrame, path: str) -> DataFrame:
    """Write the post table only when no row breaks a constraint; otherwise raise and
    leave the previous table untouched."""
    C.assert_no_violations(post_violations(posts), "post")
    return replace_table(_typed(posts.select(*POST_COLUMNS)), path)


def post_duplicate_keys(posts: DataFrame) -> DataFrame:
    """Post ids in several rows: distinct rows, distinct snapshots and their time span."""
    dup = duplicate_keys(posts.select(*POST_COLUMNS), "post_id", extra=[
        F.count_distinct("collected_at").cast("long").alias("n_snapshots"),
        F.min("collected_at").alias("first_collected_at"),
        F.max("collected_at").alias("last_collected_at")])
    return dup.select("post_id", "n_rows", "n_distinct", "n_snapshots", "first_collected_at",
                      "last_collected_at")


def post_latest_snapshot(posts: DataFrame) -> DataFrame:
    """The most recently collected row of each post, unchanged."""
    return latest_by(posts.select(*POST_COLUMNS), "post_id", "collected_at")


def merge_snapshots(table: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a snapshot ``table`` keyed by post id: the newer
    collected_at wins, and replaying rows already merged changes nothing."""
    rows = updates.select(*POST_COLUMNS)
    if table is not None:
        rows = table.select(*POST_COLUMNS).unionByName(rows)
    return latest_by(rows, "post_id", "collected_at")


def upsert_snapshots(spark, updates: DataFrame, path: str) -> DataFrame:
    """Merge ``updates`` into the lasting snapshot table at ``path``."""
    return merge_table(spark, path, lambda table: merge_snapshots(table, updates))


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(*[parse_timestamp("publish_time").alias("publish_time")
                         if c == "publish_time" else F.col(c) for c in rows.columns])


def load_posts(posts: DataFrame, output_dir: str | None = None,
               failed: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Load the latest snapshot of each post, quarantining snapshots that break a rule.

    Older snapshots are neither loaded nor rejected. With ``output_dir`` the loaded rows
    replace ``post`` and rejected ones go to ``post_quarantine``; the load fails and writes
    nothing when fewer than two rows would load. ``failed`` names an array column with rules
    that a row is already known to break. Returns (loaded, quarantined).
    """
    known = [F.col(failed).alias("_known")] if failed else []
    latest = _typed(latest_by(posts.select(*POST_COLUMNS, *known), "post_id", "collected_at"))
    checks = [F.when(F.col(c).isNull(), F.lit(f"{C.NOT_NULL}:{c}")) for c in REQUIRED]
    checks += [F.when(F.char_length(F.col(c)) > n, F.lit(f"{C.MAX_LENGTH}:{c}"))
               for c, n in MAX_LENGTH.items()]
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    flagged = latest.withColumn("_failed", F.concat("_known", broken) if failed else broken).drop("_known")
    loaded = flagged.filter(F.size("_failed") == 0).drop("_failed")
    quarantine = flagged.filter(F.size("_failed") > 0) \
        .withColumn("failed_rules", F.array_join("_failed", ",")).drop("_failed")
    if output_dir is not None:
        # Both outputs derive from the latest snapshots; keep them while writing.
        flagged.persist()
        try:
            loaded, quarantine = replace_with_rejects(loaded, quarantine, output_dir, "post",
                                                      C.at_least_two_rows)
        finally:
            flagged.unpersist()
    return loaded, quarantine


def post_load(posts: DataFrame, output_dir: str | None = None) -> DataFrame:
    """The loaded post table (see ``load_posts``)."""
    return load_posts(posts, output_dir)[0]


def post_null_profile(posts: DataFrame) -> DataFrame:
    """Null count of every post column over all rows."""
    return null_profile(posts.select(*POST_COLUMNS))


def post_count_by_type(posts: DataFrame) -> DataFrame:
    """Posts per exact post type, smallest count first."""
    counts = posts.groupBy("post_type").agg(F.count(F.lit(1)).cast("long").alias("n_posts"))
    ranked = positions(counts, ["n_posts", "post_type"], cast="int")
    return ranked.select("position", "post_type", "n_posts")


def _with_publish(posts: DataFrame) -> DataFrame:
    return posts.withColumn("publish_ts", parse_timestamp("publish_time")) \
        .withColumn("publish_date", calendar_date("publish_ts"))


def daily_aggregates(rows: DataFrame, *keys: str) -> DataFrame:
    """Posts, impressions and likes per (keys, publication date)."""
    return rows.groupBy(*keys, "publish_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("likes").cast("long").alias("total_likes"))


def daily_totals(posts: DataFrame) -> DataFrame:
    """Totals per publication date in date order; unparseable times form a null date."""
    totals = daily_aggregates(_with_publish(posts))
    ranked = positions(totals, ["publish_date"], cast="int")
    return ranked.select("position", "publish_date", "n_posts", "total_impressions",
                         "total_likes")


def daily_totals_by_account(posts: DataFrame) -> DataFrame:
    """Totals per account and publication date (partial aggregation absorbs the hot account)."""
    totals = daily_aggregates(_with_publish(posts), "account_id")
    return totals.select("account_id", "publish_date", "n_posts", "total_impressions",
                         "total_likes")


def weekday_effect(posts: DataFrame) -> DataFrame:
    """Posting volume, mean impressions and likes per ISO weekday of publication."""
    rows = _with_publish(posts).filter(F.col("publish_ts").isNotNull()) \
        .withColumn("weekday", iso_weekday("publish_ts"))
    return rows.groupBy("weekday").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.avg(F.col("impressions").cast("double")).alias("mean_impressions"),
        F.avg(F.col("likes").cast("double")).alias("mean_likes"),
        F.sum("impressions").cast("long").alias("total_impressions"))


def type_mean_variance(posts: DataFrame) -> DataFrame:
    """Mean and sample variance of impressions and mean ratios per exact post type."""
    wide = engagement_ratios(posts)
    return wide.groupBy("post_type").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.avg(F.col("impressions").cast("double")).alias("mean_impressions"),
        F.var_samp(F.col("impressions").cast("double")).alias("var_impressions"),
        *[F.avg(F.col(m).cast("double")).alias(f"mean_{m}") for m in METRICS[1:]])


def post_report(posts: DataFrame, output_dir: str | None = None) -> DataFrame:
    """The whole exploration job behind the eight-panel post report.

    Loads posts under constraints, then stacks every panel's data as rows of
    (panel, series, label, value): posts per type, null counts, box statistics of the
    five metrics (all posts and per type), outlier counts and daily impression and like
    totals. With ``output_dir`` each panel table is also written on its own.
    """
    loaded, _ = load_posts(posts, output_dir)
    if output_dir is None:
        loaded = checkpointed(loaded)
    loaded_raw = loaded.withColumn("publish_time", F.col("publish_time").cast("string"))

    def keep(frame: DataFrame, name: str) -> DataFrame:
        # Each panel is computed once: written when a folder is given, else checkpointed.
        if output_dir is None:
            return checkpointed(frame)
        return replace_table(frame, table_at(output_dir, name))

    counts = keep(post_count_by_type(loaded_raw), "posts_by_type")
    nulls = keep(null_profile(loaded.select("follows", "plays", "data_comment")), "null_counts")
    boxes = keep(box_stats(loaded_raw), "box_stats")
    outliers = keep(count_outside_fences(metrics_long(loaded_raw), boxes.filter(F.col("is_total"))),
                    "outlier_counts")
    daily = keep(daily_aggregates(loaded.withColumn("publish_date", calendar_date("publish_time"))),
                 "daily_totals")

    def stack(frame, panel, series, label, values):
        return frame.select(F.lit(panel).alias("panel"), series.alias("series"),
                            label.cast("string").alias("label"),
                            F.inline(F.array(*[F.struct(F.lit(k).alias("stat"),
                                                        v.cast("double").alias("value"))
                                               for k, v in values.items()])))

    parts = [
        stack(counts, "posts_by_type", F.lit("n_posts"), F.col("post_type"),
              {"n_posts": F.col("n_posts")}),
        stack(nulls, "null_counts", F.col("column_name"), F.col("column_name"),
              {"n_null": F.col("n_null"), "n_rows": F.col("n_rows")}),
        stack(boxes.filter(F.col("is_total")), "box_stats_all", F.col("metric"), F.lit("all"),
              {c: F.col(c) for c in ["q1", "median", "q3", "lower_fence", "upper_fence"]}),
        stack(boxes.filter(~F.col("is_total")), "box_stats_by_type", F.col("metric"),
              F.col("post_type"),
              {c: F.col(c) for c in ["q1", "median", "q3", "lower_fence", "upper_fence"]}),
        stack(outliers, "outlier_counts", F.col("metric"), F.col("metric"),
              {"n_outliers": F.col("n_outliers")}),
        stack(daily, "daily_impressions", F.lit("total_impressions"), F.col("publish_date"),
              {"total": F.col("total_impressions")}),
        stack(daily, "daily_likes", F.lit("total_likes"), F.col("publish_date"),
              {"total": F.col("total_likes")}),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def hour_of_day_effect(posts: DataFrame) -> DataFrame:
    """Posting volume, mean impressions, likes and likes per mille by hour of publication
    (0-23); posts whose publish time does not parse are left out."""
    rows = _with_publish(posts).filter(F.col("publish_ts").isNotNull()) \
        .withColumn("hour", F.hour("publish_ts").cast("int")) \
        .withColumn("likes_per_mille", per_mille("likes", "impressions"))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.avg(F.col("impressions").cast("double")).alias("mean_impressions"),
        F.avg(F.col("likes").cast("double")).alias("mean_likes"),
        F.avg(F.col("likes_per_mille").cast("double")).alias("mean_likes_per_mille"),
        F.sum("impressions").cast("long").alias("total_impressions"))


def account_engagement_ranking(posts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` accounts by median likes per thousand impressions (the tile-2 break, as
    in ``box_stats``), then by post count, then account id; accounts whose median is null
    rank last. A top-k report: the limit is the point of it."""
    long = metrics_long(posts, "account_id").filter(F.col("metric") == "likes_per_mille")
    counts = value_counts(long, ["account_id"], "value")
    stats = exact_box_stats(counts, ["account_id"], "value")
    ordered = stats.withColumn(
        "_by_median", F.when(F.col("median").isNull(), F.lit(2 ** 63 - 1))
        .otherwise(-F.col("median"))).withColumn("_by_posts", -F.col("n_rows"))
    ranked = positions(ordered, ["_by_median", "_by_posts", "account_id"], cast="int")
    return ranked.filter(F.col("position") <= top).select(
        "position", "account_id", F.col("n_rows").alias("n_posts"),
        F.col("median").alias("median_likes_per_mille"),
        F.col("q1").alias("q1_likes_per_mille"), F.col("q3").alias("q3_likes_per_mille"))
