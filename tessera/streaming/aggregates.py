"""Running per-key aggregates over streams, rewritten in full after every micro-batch.

The grouping keys (publication dates, channels) have bounded cardinality, so complete
output mode keeps every key in state and each micro-batch replaces the output table with
the full, current result. No watermark is set: late rows still count, as they must.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions import calendar_date, lifetime_value, parse_timestamp
from tessera.operators.joins import bounded_broadcast


def _replace_output(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def daily_totals_updates(posts: DataFrame) -> DataFrame:
    """Streaming aggregate: posts, impressions and likes per publication date."""
    dated = posts.withColumn("publish_date", calendar_date(parse_timestamp("publish_time")))
    return dated.groupBy("publish_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_posts"),
        F.sum("impressions").cast("long").alias("total_impressions"),
        F.sum("likes").cast("long").alias("total_likes"))


def start_daily_totals(posts_stream: DataFrame, output_path: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain daily totals at ``output_path`` while post snapshots arrive."""
    writer = daily_totals_updates(posts_stream).writeStream.outputMode("complete") \
        .option("checkpointLocation", checkpoint).foreachBatch(_replace_output(output_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def channel_means_updates(acquisitions: DataFrame, channels: DataFrame) -> DataFrame:
    """Streaming aggregate: rows and means of cost, revenue, conversion rate and lifetime
    value per channel matched exactly by name; unmatched and null channels drop out."""
    names = bounded_broadcast(channels.groupBy(F.col("name").alias("channel")).agg(
        F.min("channel_id").cast("long").alias("channel_id"), F.min("name").alias("name")))
    matched = acquisitions.join(names, "channel", "inner")
    return matched.groupBy("channel_id", "name").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.avg("cost").alias("mean_cost"),
        F.avg(F.col("revenue").cast("double")).alias("mean_revenue"),
        F.avg("conversion_rate").alias("mean_conv_rate"),
        F.avg(lifetime_value("revenue", "cost", "conversion_rate")).alias("mean_lifetime_value"))


def start_channel_means(acquisitions_stream: DataFrame, channels: DataFrame, output_path: str,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain per-channel running means at ``output_path`` while acquisitions arrive."""
    writer = channel_means_updates(acquisitions_stream, channels).writeStream \
        .outputMode("complete").option("checkpointLocation", checkpoint) \
        .foreachBatch(_replace_output(output_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
