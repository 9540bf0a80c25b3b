"""How well the saved classifier serves: thresholds, features it relies on, and input drift."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions import is_missing
from tessera.plans.classifier import FEATURES, LABEL, binary_metrics, score
from tessera.plans.requests import REQUEST_ID, checked_requests
from tessera.session import shuffle_partitions
from tessera.sources.json_records import explode_records

THRESHOLDS = range(5, 100, 5)


def threshold_report(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Right and wrong calls of the validation rows at thresholds of 5 to 95 %, from one
    aggregation; precision and recall are null where nothing was called or is positive."""
    rows = score(model, split.filter("split = 'valid'"), keep=[LABEL])
    positive = F.col(LABEL) == 1
    counts = rows.agg(*[F.count_if((F.col("probability") > pct / 100) & kind).alias(f"{name}{pct}")
                        for pct in THRESHOLDS for name, kind in (("tp", positive), ("fp", ~positive))],
                      F.count_if(positive).alias("p"), F.count_if(~positive).alias("n"))
    table = counts.select(F.inline(F.array(*[F.struct(
        F.lit(pct).alias("threshold_pct"), F.col(f"tp{pct}").alias("true_positives"),
        F.col(f"fp{pct}").alias("false_positives"), (F.col("n") - F.col(f"fp{pct}")).alias("true_negatives"),
        (F.col("p") - F.col(f"tp{pct}")).alias("false_negatives")) for pct in THRESHOLDS])))
    right = F.col("true_positives")
    return table.withColumn("precision", F.try_divide(right, right + F.col("false_positives"))) \
        .withColumn("recall", F.try_divide(right, right + F.col("false_negatives")))


def feature_importance(model: PipelineModel, split: DataFrame) -> DataFrame:
    """What the validation log loss gains when a feature is set to its training mean in every row."""
    means = split.filter("split = 'train'").agg(
        *[F.avg(F.when(~is_missing(f), F.col(f))).alias(f) for f in FEATURES]).first()  # one row
    # Samples stored in id order have all validation rows in their last files.
    valid = split.filter("split = 'valid'").repartition(shuffle_partitions(split.sparkSession))
    versions = valid.withColumn(
        "feature", F.explode(F.array(F.lit("none"), *[F.lit(f) for f in FEATURES])))
    neutral = versions.select("feature", LABEL, *[
        F.when(F.col("feature") == f, F.lit(means[f]).cast("double")).otherwise(F.col(f)).alias(f) for f in FEATURES])
    losses = binary_metrics(score(model, neutral, keep=["feature", LABEL]), LABEL, "probability", ["feature"])
    pairs = losses.agg(F.max(F.when(F.col("feature") == "none", F.col("logloss"))).alias("base_logloss"),
                       F.collect_list(F.struct("feature", "logloss")).alias("_all"))  # one entry per feature
    return pairs.select("base_logloss", F.inline("_all")).filter("feature <> 'none'").select(
        "feature", "base_logloss", F.col("logloss").alias("neutral_logloss"),
        (F.col("logloss") - F.col("base_logloss")).alias("importance"))


def request_feature_drift(requests: DataFrame, split: DataFrame) -> DataFrame:
    """Per month of sending and feature: how far the records' values lie from the training rows'."""
    first = requests.groupBy(REQUEST_ID).agg(F.min(F.struct("received_at", "payload", "sent_at")).alias("_first"))
    used = first.select(REQUEST_ID, "_first.payload", F.trunc(F.to_date("_first.sent_at"), "month").alias("month"))
    records = explode_records(checked_requests(used, dedupe=False), ["month"], "sample_id", FEATURES)
    long = records.unpivot(["month"], FEATURES, "feature", "value")
    known = split.filter("split = 'train'").unpivot([], FEATURES, "feature", "value").filter(~is_missing("value"))
    training = known.groupBy("feature").agg(
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"),
        F.min("value").alias("_least"), F.max("value").alias("_most"))
    outside = (F.col("value") < F.col("_least")) | (F.col("value") > F.col("_most"))
    shift = F.avg("value") - F.max("_mean")
    return long.join(F.broadcast(training), "feature", "left").groupBy("month", "feature").agg(  # one row per feature
        F.count(F.lit(1)).cast("long").alias("n_records"),
        F.avg(F.col("value").isNull().cast("double")).alias("missing_share"),
        (shift / F.when(F.max("_std") == 0, F.lit(1.0)).otherwise(F.max("_std"))).alias("mean_shift"),
        F.avg(F.when(F.col("value").isNotNull(), outside.cast("double"))).alias("outside_share"))
