"""Patterns across posts: hashtags, publication rhythm, peak days, growth and rank correlation."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import calendar_date, parse_timestamp, per_mille
from tessera.operators.dedup import latest_by
from tessera.operators.distribution import box_stats, value_counts
from tessera.operators.ranking import BEFORE, running_counts
from tessera.plans.posts import daily_aggregates
from tessera.plans.tables_io import merge_table

# '#', then a letter, digit or underscore, then letters, combining marks, digits and underscores.
HASHTAG = r"#([\p{L}\p{N}_][\p{L}\p{M}\p{N}_]*)"
LONGEST_LAG = 60
COUNTS = ["comments", "follows", "impressions", "likes", "reach", "saves", "shares"]


def _latest(posts: DataFrame, *columns: str) -> DataFrame:
    """These columns of the most recently collected row of each post."""
    return latest_by(posts.select("post_id", "collected_at", *columns), "post_id", "collected_at")


def hashtag_engagement(posts: DataFrame) -> DataFrame:
    """Posts, accounts and mean engagement per lower-cased caption hashtag.

    A post counts once per hashtag. Sums are taken per hashtag and account first, so a
    hashtag in most captions is spread over many tasks.
    """
    latest = _latest(posts, "account_id", "description", "impressions", "likes", "reach")
    tags = F.array_distinct(F.regexp_extract_all(F.lower("description"), F.lit(HASHTAG), F.lit(1)))
    metrics = {"impressions": F.col("impressions").cast("long"),
               "likes_per_mille": per_mille("likes", "impressions"),
               "reach_per_mille": per_mille("reach", "impressions")}
    rows = latest.select("account_id", F.explode(tags).alias("hashtag"),
                         *[value.alias(name) for name, value in metrics.items()])
    per_account = rows.groupBy("hashtag", "account_id").agg(
        F.count(F.lit(1)).alias("_posts"),
        *[F.sum(m).alias(f"_sum_{m}") for m in metrics], *[F.count(m).alias(f"_n_{m}") for m in metrics])
    return per_account.groupBy("hashtag").agg(
        F.sum("_posts").cast("long").alias("n_posts"), F.count(F.lit(1)).cast("long").alias("n_accounts"),
        *[F.try_divide(F.sum(f"_sum_{m}").cast("double"), F.sum(f"_n_{m}").cast("double")).alias(f"mean_{m}")
          for m in metrics])


def publication_periodicity(posts: DataFrame) -> DataFrame:
    """Autocorrelation of daily impressions and likes at lags of 1 to 60 days.

    Every date between the first and the last publication counts, dates without posts as 0.
    A lag not shorter than the series, and a constant series, give null. The work after the
    daily totals grows with the number of dates, not of posts.
    """
    dated = posts.withColumn("publish_date", calendar_date(parse_timestamp("publish_time")))
    totals = daily_aggregates(dated.filter(F.col("publish_date").isNotNull()))
    days = totals.agg(F.min("publish_date").alias("_first"), F.max("publish_date").alias("_last")) \
        .select(F.explode(F.sequence("_first", "_last")).alias("publish_date"))
    wide = days.join(totals, "publish_date", "left").select(
        F.unix_date("publish_date").alias("_day"),
        *[F.coalesce(f"total_{m}", F.lit(0)).cast("double").alias(m) for m in ("impressions", "likes")])
    series = wide.unpivot(["_day"], ["impressions", "likes"], "metric", "_x")
    means = series.groupBy("metric").agg(F.avg("_x").alias("_mean"))
    moved = series.join(means, "metric").select("metric", "_day", (F.col("_x") - F.col("_mean")).alias("_x"))
    lags = F.sequence(F.lit(0), F.lit(LONGEST_LAG))
    earlier = moved.select("metric", F.col("_x").alias("_before"), "_day", F.explode(lags).alias("lag")) \
        .withColumn("_day", F.col("_day") + F.col("lag"))
    products = moved.join(earlier, ["metric", "_day"]).groupBy("metric", "lag").agg(
        F.sum(F.col("_x") * F.col("_before")).alias("_sum"))
    whole = products.filter("lag = 0").select("metric", F.col("_sum").alias("_whole"))
    grid = posts.sparkSession.createDataFrame([("impressions",), ("likes",)], "metric string") \
        .withColumn("lag", F.explode(F.sequence(F.lit(1), F.lit(LONGEST_LAG))))
    return grid.join(products, ["metric", "lag"], "left").join(whole, "metric", "left").select(
        "metric", "lag", F.try_divide("_sum", "_whole").alias("autocorrelation"))


def peak_day_drivers(posts: DataFrame) -> DataFrame:
    """Publication dates whose impressions lie above the upper fence of all dates, each with
    its most seen post (the lowest post id on ties)."""
    latest = _latest(posts, "account_id", "publish_time", "impressions")
    dated = latest.withColumn("publish_date", calendar_date(parse_timestamp("publish_time")))
    days = dated.filter(F.col("publish_date").isNotNull()).groupBy("publish_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("total_impressions"),
        F.max(F.struct("impressions", (-F.col("post_id")).alias("_rank"), "post_id", "account_id")).alias("_top"))
    days = days.withColumn("metric", F.lit("total_impressions"))
    stats = box_stats(value_counts(days, ["metric"], "total_impressions"), ["metric"], "total_impressions")
    fence = F.broadcast(stats.select("metric", "median", "upper_fence"))  # one row
    return days.join(fence, "metric").filter(F.col("total_impressions") > F.col("upper_fence")).select(
        "publish_date", "n_posts", "total_impressions", F.col("median").alias("median_impressions"),
        F.col("_top.post_id").alias("top_post_id"), F.col("_top.account_id").alias("top_account_id"),
        F.try_divide(F.col("_top.impressions").cast("double"), F.col("total_impressions").cast("double"))
        .alias("top_share"))


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Each snapshot of each post with its number, its period of validity and its growth
    since the previous snapshot."""
    rows = snapshots.select("post_id", "collected_at", "impressions", "likes") \
        .dropDuplicates(["post_id", "collected_at"])
    by_time = Window.partitionBy("post_id").orderBy("collected_at")
    return rows.select(
        "post_id", "collected_at", F.row_number().over(by_time).alias("snapshot_no"),
        F.lead("collected_at").over(by_time).alias("valid_to"), "impressions", "likes",
        *[(F.col(c) - F.lag(c).over(by_time)).alias(f"gained_{c}") for c in ("impressions", "likes")])


def merge_snapshot_history(spark, posts: DataFrame, location: str) -> DataFrame:
    """Merge snapshots into the history table at ``location``; late ones find their place,
    and merging the same ones again changes nothing."""
    rows = posts.select("post_id", "collected_at", "impressions", "likes")
    return merge_table(spark, location, lambda stored: snapshot_history(
        rows if stored is None else stored.select(rows.columns).unionByName(rows)))


def metric_rank_correlation(posts: DataFrame) -> DataFrame:
    """Spearman correlation of every pair of engagement counts over posts that have them all.

    Each value's average rank comes from value counts; the join that returns the ranks to
    the posts is skewed where many posts share a value, which adaptive execution splits.
    """
    complete = _latest(posts, *COUNTS).dropna(subset=COUNTS).select("post_id", *COUNTS)
    long = complete.unpivot(["post_id"], COUNTS, "metric", "value")
    ranks = running_counts(value_counts(long, ["metric"], "value"), ["metric"], ["value"], weight="_cnt") \
        .select("metric", "value", (F.col(BEFORE) + (F.col("_cnt") + 1) / 2).alias("_rank"))
    wide = long.join(ranks, ["metric", "value"]).groupBy("post_id").agg(
        *[F.max(F.when(F.col("metric") == c, F.col("_rank"))).alias(c) for c in COUNTS])
    pairs = list(combinations(COUNTS, 2))
    row = wide.agg(F.count(F.lit(1)).cast("long").alias("n_posts"),
                   *[F.stddev_pop(c).alias(f"_s_{c}") for c in COUNTS],
                   *[F.covar_pop(a, b).alias(f"_c_{a}_{b}") for a, b in pairs])

    def correlation(a, b):
        r = F.try_divide(F.col(f"_c_{a}_{b}"), F.col(f"_s_{a}") * F.col(f"_s_{b}"))
        return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))

    return row.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.col("n_posts"),
                 correlation(a, b).alias("correlation")) for a, b in pairs])))
