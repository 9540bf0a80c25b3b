"""Scoring requests: decode JSON payloads, quarantine unusable ones, score records with a
saved classifier and build per-request responses.

A request may be delivered more than once (same id and payload, later arrival); every
job counts it once.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ranking import nearest_rank_percentiles
from tessera.plans.classifier import FEATURES, KEY, score
from tessera.plans.tables_io import table_at, write_table
from tessera.sources.json_records import explode_records, with_payload_check

REQUEST_ID = "request_id"
RECORD_COLUMNS = [REQUEST_ID, "record_index", KEY, *FEATURES]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id: the payload of its earliest delivery (deliveries normally
    repeat the same payload), its first arrival and its number of deliveries."""
    first = requests.groupBy(REQUEST_ID).agg(
        F.min(F.struct("received_at", "payload")).alias("_first"),
        F.count(F.lit(1)).cast("long").alias("n_deliveries"))
    return first.select(REQUEST_ID, F.col("_first.payload").alias("payload"),
                        F.col("_first.received_at").alias("first_received_at"), "n_deliveries")


def checked_requests(requests: DataFrame, dedupe: bool = True) -> DataFrame:
    """Requests (one per id unless ``dedupe`` is off) with their parsed records and the
    reason they cannot be scored, null when they can."""
    rows = distinct_requests(requests) if dedupe else requests
    return with_payload_check(rows, "payload", KEY, FEATURES)


def request_records(requests: DataFrame) -> DataFrame:
    """Typed records of every valid request, one row per record."""
    return explode_records(checked_requests(requests), [REQUEST_ID], KEY, FEATURES) \
        .select(*RECORD_COLUMNS)


def request_quarantine(requests: DataFrame) -> DataFrame:
    """Requests whose payload cannot be scored, with the reason."""
    checked = checked_requests(requests)
    return checked.filter(F.col("reason").isNotNull()).select(
        REQUEST_ID, "reason", "first_received_at", "n_deliveries")


def score_records(model: PipelineModel, records: DataFrame) -> DataFrame:
    """0/1 prediction for each record."""
    scored = score(model, records, keep=[REQUEST_ID, "record_index", KEY])
    return scored.select(REQUEST_ID, "record_index", KEY, F.col("label").alias("prediction"))


def score_request_batch(requests: DataFrame, model: PipelineModel,
                        output_dir: str | None = None) -> DataFrame:
    """Score every stored request once: the scheduled alternative to the stream.

    With ``output_dir`` predictions go to ``predictions`` and unusable requests to
    ``request_quarantine``.
    """
    checked = checked_requests(requests)
    records = explode_records(checked, [REQUEST_ID], KEY, FEATURES)
    predictions = score_records(model, records)
    if output_dir is not None:
        write_table(predictions, table_at(output_dir, "predictions"))
        write_table(checked.filter(F.col("reason").isNotNull()).select(
            REQUEST_ID, "reason", "first_received_at", "n_deliveries"),
            table_at(output_dir, "request_quarantine"))
    return predictions


def prediction_responses(requests: DataFrame, predictions: DataFrame) -> DataFrame:
    """The JSON response of each valid request: ``{"predictions": [...]}`` in record order.

    ``predictions`` holds one row per record of every valid request, as ``score_request_batch``
    returns them. So a request with predictions is valid, and only the payloads of the others
    are parsed here, to tell empty arrays from unusable payloads. A request's predictions are
    gathered in one place, bounded by its own record count.
    """
    per_request = predictions.groupBy(REQUEST_ID).agg(
        F.sort_array(F.collect_list(F.struct("record_index", "prediction"))).alias("_p"))
    scored = F.col("_p").isNotNull()
    joined = distinct_requests(requests).join(per_request, REQUEST_ID, "left") \
        .withColumn("payload", F.when(~scored, F.col("payload")))
    valid = checked_requests(joined, dedupe=False).filter(scored | F.col("reason").isNull())
    preds = F.coalesce(F.transform("_p", lambda x: x["prediction"]),
                       F.array().cast("array<bigint>"))
    return valid.select(REQUEST_ID, F.when(scored, F.size("_p")).otherwise(F.size("_records")).cast("int").alias("n_records"),
                        F.to_json(F.struct(preds.alias("predictions"))).alias("response"))


# A first delivery later than this after sending counts as late.
LATE_AFTER_SECONDS = 600


def request_delivery_lag(requests: DataFrame) -> DataFrame:
    """Intake health of the scoring service per day of sending: requests, deliveries,
    redelivered requests, mean and largest delay of the first delivery in seconds, and
    requests whose first delivery came more than ten minutes after sending."""
    per_request = requests.groupBy(REQUEST_ID).agg(
        F.min("sent_at").alias("sent_at"), F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("_deliveries"))
    lag = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("first_received_at")) / 1e6
    rows = per_request.withColumn("sent_date", F.to_date("sent_at")).withColumn("_lag", lag)
    return rows.groupBy("sent_date").agg(
        F.count(F.lit(1)).cast("long").alias("n_requests"),
        F.sum("_deliveries").cast("long").alias("n_deliveries"),
        F.count_if(F.col("_deliveries") > 1).cast("long").alias("n_redelivered"),
        F.avg("_lag").alias("mean_lag_seconds"),
        F.max("_lag").alias("max_lag_seconds"),
        F.count_if(F.col("_lag") > LATE_AFTER_SECONDS).cast("long").alias("n_late"))


def request_lag_percentiles(requests: DataFrame) -> DataFrame:
    """Median and 95th-percentile delay (seconds) from sending to first delivery per day
    of sending, exact by the nearest-rank rule."""
    per_request = requests.groupBy(REQUEST_ID).agg(
        F.min("sent_at").alias("sent_at"), F.min("received_at").alias("first_received_at"))
    lags = per_request.select(
        F.to_date("sent_at").alias("sent_date"),
        (F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("first_received_at")) / 1e6)
        .alias("lag_seconds"))
    result = nearest_rank_percentiles(lags, ["sent_date"], "lag_seconds", [50, 95])
    return result.select("sent_date", F.col("n_values").cast("long").alias("n_requests"),
                         F.col("p50").alias("median_lag_seconds"),
                         F.col("p95").alias("p95_lag_seconds"))
