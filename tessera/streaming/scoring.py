"""Scoring requests as they arrive.

The saved model is loaded once when the query starts. Repeated deliveries are recognised by
request id: a small stateful operator keeps one flag per request id ever seen. It passes on
the earliest delivery of a new id, so the stream picks the same delivery as the batch job,
and of later ones only their number. No timeout or watermark is set because a redelivery may
come arbitrarily late. Each micro-batch writes its predictions, quarantined requests and
redeliveries into folders named by its batch id, which a replay after a failure overwrites
instead of duplicating.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tessera.plans.classifier import FEATURES, KEY
from tessera.plans.requests import REQUEST_ID, score_records
from tessera.sources.json_records import explode_records, with_payload_check
from tessera.streaming.runner import read_output

PREDICTION_SCHEMA = "request_id bigint, record_index int, sample_id bigint, prediction bigint"
QUARANTINE_SCHEMA = "request_id bigint, reason string, first_received_at timestamp_ntz, n_deliveries bigint"
REDELIVERY_SCHEMA = "request_id bigint, n_later bigint"

_DELIVERY_SCHEMA = ("request_id bigint, is_first boolean, received_at timestamp_ntz, payload string, "
                    "n_deliveries bigint")


def _count_deliveries(key: tuple, deliveries: Iterator[pd.DataFrame],
                      state: GroupState) -> Iterator[pd.DataFrame]:
    """One row per request id and micro-batch: how often it came, and its earliest delivery
    if it is new."""
    earliest, n_deliveries = None, 0
    for rows in deliveries:
        n_deliveries += len(rows)
        rows = rows if earliest is None else pd.concat([earliest, rows], ignore_index=True)
        earliest = rows.sort_values(["received_at", "payload"], na_position="first", kind="stable").head(1)
    yield earliest.assign(is_first=not state.exists, n_deliveries=n_deliveries)[
        ["request_id", "is_first", "received_at", "payload", "n_deliveries"]]
    state.update((True,))


def counted_deliveries(requests_stream: DataFrame) -> DataFrame:
    """The stream of requests, each request id at most once per micro-batch."""
    return requests_stream.select(REQUEST_ID, "received_at", "payload") \
        .groupBy(REQUEST_ID).applyInPandasWithState(
            _count_deliveries, outputStructType=_DELIVERY_SCHEMA, stateStructType="seen boolean",
            outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)


def start_request_scoring(requests_stream: DataFrame, model: PipelineModel, output_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each request once, appending to ``<output_dir>/predictions``.

    ``read_quarantine`` returns the requests that could not be scored."""
    out = output_dir.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> None:
            rows.write.mode("overwrite").parquet(f"{out}/{name}/batch_id={batch_id}")

        batch.persist()
        first = batch.filter("is_first").select(
            REQUEST_ID, "payload", F.col("received_at").alias("first_received_at"), "n_deliveries")
        checked = with_payload_check(first, "payload", KEY, FEATURES).persist()
        try:
            write(score_records(model, explode_records(checked, [REQUEST_ID], KEY, FEATURES)), "predictions")
            write(checked.filter(F.col("reason").isNotNull())
                  .select(REQUEST_ID, "reason", "first_received_at", "n_deliveries"), "request_quarantine")
            write(batch.filter("not is_first").select(REQUEST_ID, F.col("n_deliveries").alias("n_later")),
                  "redeliveries")
        finally:
            checked.unpersist()
            batch.unpersist()

    deliveries = counted_deliveries(requests_stream)
    writer = deliveries.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The requests that a scoring stream could not score, with the reason and the number of
    their deliveries so far, those of later micro-batches included."""
    out = output_dir.rstrip("/")
    rejected = read_output(spark, f"{out}/request_quarantine", QUARANTINE_SCHEMA)
    later = read_output(spark, f"{out}/redeliveries", REDELIVERY_SCHEMA) \
        .groupBy(REQUEST_ID).agg(F.sum("n_later").alias("n_later"))
    return rejected.join(later, REQUEST_ID, "left").select(
        REQUEST_ID, "reason", "first_received_at",
        (F.col("n_deliveries") + F.coalesce("n_later", F.lit(0))).alias("n_deliveries"))
