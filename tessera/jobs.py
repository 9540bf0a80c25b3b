"""Runnable jobs: each takes a session and a data folder holding the input tables
(``<folder>/<table>.parquet``) and returns the job's result as a DataFrame.

Jobs that write tables, exports, models or streaming checkpoints put them under the
session's shared folder (``spark.checkpoint.dir``), in a fresh sub-folder per run, unless a
``location`` is given: loads then replace, and upserts merge into, the tables kept there. The
classifier is saved per data folder by ``classifier_train_and_score``; the scheduled
``score_request_batch`` fails without it, while the exploratory scoring jobs train it
first when it is missing.
"""

from __future__ import annotations

import hashlib

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera import __version__
from tessera.operators.profile import null_profile
from tessera.plans import channel_trends as ct
from tessera.plans import channels as ch
from tessera.plans import classifier as clf
from tessera.plans import model_checks as mc
from tessera.plans import post_trends as pt
from tessera.plans import posts as po
from tessera.plans import requests as rq
from tessera.plans.tables_io import table_at
from tessera.session import work_path
from tessera.sources.csv import read_csv, write_csv
from tessera.sources.json_records import encode_record_batches
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import aggregates as sagg
from tessera.streaming import scoring as sscore
from tessera.streaming.runner import read_output, run_available

_TRAINED: dict[str, PipelineModel] = {}
# Files read per micro-batch by the streaming jobs, so a backlog is worked off in bounded
# batches rather than one huge one.
STREAM_FILES_PER_TRIGGER = 1000


def _acq(spark, folder):
    return read_table(spark, folder, "acquisitions"), read_table(spark, folder, "acq_channels")


def _posts(spark, folder):
    return read_table(spark, folder, "posts")


def _samples(spark, folder):
    return read_table(spark, folder, "cell_samples")


def _requests(spark, folder):
    return read_table(spark, folder, "score_requests")


# ---- channel value -------------------------------------------------------------------

def channel_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each acquisition row with the id of the channel whose name matches its text exactly."""
    return ch.channel_encode(*_acq(spark, folder))


def lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each acquisition row with its lifetime value (revenue - cost) * conversion_rate / cost."""
    return ch.lifetime_value(_acq(spark, folder)[0])


def customer_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every constraint violation the strict customer load checks, per customer id and rule."""
    return ch.customer_violations(*_acq(spark, folder))


def customer_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids in several rows, telling exact repeats from conflicting rows."""
    return ch.customer_duplicate_keys(_acq(spark, folder)[0])


def unknown_channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Channel texts that match no dimension name, with row and customer counts."""
    return ch.unknown_channel_report(*_acq(spark, folder))


def customer_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The typed customer table; rows breaking its constraints are quarantined."""
    return ch.customer_load(*_acq(spark, folder), location or work_path(spark, "customer_load", unique=True))


def strict_customer_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The typed customer table, or an error and the previous table if any row breaks a constraint."""
    location = location or work_path(spark, "customer_load", unique=True)
    return ch.strict_customer_load(*_acq(spark, folder), table_at(location, "customer"))


def channel_value_report(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Whole channel job: load, report unknown channels, rank channels by mean cost, revenue, rate and lifetime value."""
    location = location or work_path(spark, "channel_value_report", unique=True)
    return ch.channel_value_report(*_acq(spark, folder), location).orderBy("position")


def channel_monthly_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cost, revenue and lifetime value per acquisition channel and month."""
    return ct.channel_monthly_value(*_acq(spark, folder), read_table(spark, folder, "acquisition_dates"))


def channel_name_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The channel that each misspelt channel text means, with its rows and customers."""
    return ct.channel_name_repair(*_acq(spark, folder))


def channel_ltv_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, Tukey fences and outlier counts of lifetime value per channel."""
    return ch.channel_ltv_box_stats(*_acq(spark, folder))


def channel_means_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-channel running means maintained over acquisitions read as a stream."""
    run = work_path(spark, "channel_means_stream", unique=True)
    query = sagg.start_channel_means(stream_table(spark, folder, "acquisitions", STREAM_FILES_PER_TRIGGER),
                                     read_table(spark, folder, "acq_channels"),
                                     f"{run}/means", f"{run}/checkpoint")
    run_available(query)
    schema = ("channel_id bigint, name string, n_rows bigint, mean_cost double, "
              "mean_revenue double, mean_conv_rate double, mean_lifetime_value double")
    return read_output(spark, f"{run}/means", schema)


# ---- post exploration ----------------------------------------------------------------

def post_engagement_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's impressions and likes, shares, follows and reach per thousand impressions."""
    return po.post_engagement_ratios(_posts(spark, folder))


def post_metrics_long(spark: SparkSession, folder: str) -> DataFrame:
    """The five post metrics as one long (post, metric, value) table, nulls kept."""
    return po.post_metrics_long(_posts(spark, folder))


def quartile_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Tile-maximum quartile breaks of each metric over all posts."""
    return po.quartile_breaks(_posts(spark, folder))


def quartile_breaks_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Tile-maximum quartile breaks of each metric within each post type."""
    return po.quartile_breaks_by_type(_posts(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles and Tukey fences of each metric for all posts and per post type."""
    return po.box_stats(_posts(spark, folder))


def approx_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based box statistics within a stated rank error, in one aggregation."""
    return po.approx_box_stats(_posts(spark, folder))


def iqr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Posts outside the whole-table fences of each metric, ranked by value."""
    return po.iqr_outliers(_posts(spark, folder))


def outlier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers per metric and their share of all posts."""
    return po.outlier_counts(_posts(spark, folder))


def metric_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's equal-count tile (1-4) of each metric over all posts."""
    return po.metric_tiles(_posts(spark, folder))


def type_metric_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Each post's equal-count tile (1-4) of each metric within its post type."""
    return po.type_metric_tiles(_posts(spark, folder))


def box_stats_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics and outlier counts of each metric per publishing account."""
    return po.box_stats_by_account(_posts(spark, folder))


def follows_zero_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of follows per mille when a missing follow count means zero."""
    return po.follows_zero_box_stats(_posts(spark, folder))


def publish_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Export publish-time text parsed to a wall-clock timestamp and date."""
    return po.publish_time_parse(_posts(spark, folder))


def post_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every constraint violation the strict post load checks, per post id and rule."""
    return po.post_violations(_posts(spark, folder))


def post_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids in several rows, telling exact repeats from re-collected snapshots."""
    return po.post_duplicate_keys(_posts(spark, folder))


def post_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The typed post table from the latest snapshot of each post; bad snapshots are quarantined."""
    return po.post_load(_posts(spark, folder), location or work_path(spark, "post_load", unique=True))


def strict_post_load(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """The typed post table, or an error and the previous table if any row breaks a constraint."""
    location = location or work_path(spark, "post_load", unique=True)
    return po.strict_post_load(_posts(spark, folder), table_at(location, "post"))


def post_latest_snapshot(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Upserts all snapshots into a post snapshot table, newest collection winning."""
    location = location or work_path(spark, "post_snapshots", unique=True)
    return po.upsert_snapshots(spark, _posts(spark, folder), table_at(location, "post_snapshot"))


def post_snapshot_history(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Merges snapshots into a history table with each one's period of validity and growth."""
    location = location or work_path(spark, "post_history", unique=True)
    return pt.merge_snapshot_history(spark, _posts(spark, folder), table_at(location, "post_history"))


def hashtag_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, accounts and mean engagement per caption hashtag."""
    return pt.hashtag_engagement(_posts(spark, folder))


def publication_periodicity(spark: SparkSession, folder: str) -> DataFrame:
    """Autocorrelation of daily impressions and likes at lags of 1 to 60 days."""
    return pt.publication_periodicity(_posts(spark, folder))


def peak_day_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Publication dates with unusually high impressions and the most seen post of each."""
    return pt.peak_day_drivers(_posts(spark, folder))


def metric_rank_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank correlation of every pair of engagement counts across posts."""
    return pt.metric_rank_correlation(_posts(spark, folder))


def posts_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Posts written as CSV and read back with a declared schema, losing nothing."""
    posts = _posts(spark, folder)
    out = work_path(spark, "posts_csv", unique=True)
    write_csv(posts, out)
    return read_csv(spark, out, posts.schema)


def post_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every post column."""
    return po.post_null_profile(_posts(spark, folder))


def post_count_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per exact post type, smallest count first."""
    return po.post_count_by_type(_posts(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, impressions and likes per publication date, in date order."""
    return po.daily_totals(_posts(spark, folder))


def daily_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals maintained over posts read as a stream, late rows included."""
    run = work_path(spark, "daily_totals_stream", unique=True)
    query = sagg.start_daily_totals(stream_table(spark, folder, "posts", STREAM_FILES_PER_TRIGGER), f"{run}/totals",
                                    f"{run}/checkpoint")
    run_available(query)
    schema = "publish_date date, n_posts bigint, total_impressions bigint, total_likes bigint"
    return read_output(spark, f"{run}/totals", schema)


def daily_totals_by_account(spark: SparkSession, folder: str) -> DataFrame:
    """Posts, impressions and likes per account and publication date."""
    return po.daily_totals_by_account(_posts(spark, folder))


def weekday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Posting volume, mean impressions and likes per ISO weekday."""
    return po.weekday_effect(_posts(spark, folder))


def type_mean_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and variance of impressions and mean ratios per post type."""
    return po.type_mean_variance(_posts(spark, folder))


def account_engagement_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 accounts with the highest median likes per thousand impressions."""
    return po.account_engagement_ranking(_posts(spark, folder))


def hour_of_day_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Posting volume, mean impressions, likes and likes per mille per hour of publication."""
    return po.hour_of_day_effect(_posts(spark, folder))


def post_report(spark: SparkSession, folder: str) -> DataFrame:
    """Whole post job: load under constraints, then the data of the eight report panels."""
    out = work_path(spark, "post_report", unique=True)
    return po.post_report(_posts(spark, folder), output_dir=out)


# ---- classifier ----------------------------------------------------------------------

def _split(spark, folder):
    return clf.train_valid_split(_samples(spark, folder))


def model_registry(spark: SparkSession, folder: str) -> str:
    """Table listing the classifier versions trained on ``folder``."""
    tag = hashlib.sha1(f"{folder.rstrip('/')}|{__version__}|{clf.ROUNDS}".encode()).hexdigest()[:16]
    return work_path(spark, "models", tag, "versions")


def latest_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """The newest saved classifier for ``folder``; ``ModelNotFound`` when there is none."""
    return clf.load_model(clf.latest_model_folder(spark, model_registry(spark, folder)))


def train_classifier(spark: SparkSession, folder: str) -> tuple[str, PipelineModel, DataFrame]:
    """Train on the data folder and publish a new model version; returns (its folder,
    model, split)."""
    split = _split(spark, folder).checkpoint(eager=True)
    model, stats = clf.fit_classifier(split)
    registry = model_registry(spark, folder)
    target = work_path(spark, "models", registry.rsplit("/", 2)[-2], unique=True)
    clf.publish_model(spark, model, stats, registry, target)
    _TRAINED[registry] = model
    return target, model, split


def saved_classifier(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved classifier for ``folder``, training it first if none was saved yet."""
    try:
        return latest_classifier(spark, folder)
    except clf.ModelNotFound:
        return train_classifier(spark, folder)[1]


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each labelled sample marked 'train' (first 70% in sample id order) or 'valid'."""
    return _split(spark, folder).select("sample_id", "split", "target")


def split_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Label counts and shares in the training and validation sets."""
    return clf.split_label_counts(_split(spark, folder))


def sample_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and NaN counts of every labelled-sample column."""
    return null_profile(_samples(spark, folder), count_nan=True)


def holdout_export(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows without label, unscaled, exported as CSV files."""
    out = work_path(spark, "holdout_export", unique=True)
    return clf.export_holdout(_split(spark, folder), out)


def holdout_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The exported test set read back from every CSV file with a declared schema."""
    out = work_path(spark, "holdout_export", unique=True)
    rows = clf.export_holdout(_split(spark, folder), out)
    return read_csv(spark, out, rows.schema)


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Training mean and population deviation of the scaled columns."""
    split = _split(spark, folder)
    return clf.scaler_fit(split.filter(F.col("split") == "train"))


def scaler_apply(spark: SparkSession, folder: str) -> DataFrame:
    """All samples with the scaled columns standardised by the training statistics."""
    split = _split(spark, folder).checkpoint(eager=True)
    stats = clf.scaler_fit(split.filter(F.col("split") == "train"))
    scaled = clf.scaler_apply(split, stats)
    return scaled.select("sample_id", "split", "mean_radius", "mean_texture")


def classifier_train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Split, export the test rows as CSV, train, save, reload and label the exported rows."""
    export = work_path(spark, "holdout_export", unique=True)
    target, _, split = train_classifier(spark, folder)
    exported = clf.export_holdout(split, export)
    reloaded = clf.load_model(target)
    rows = read_csv(spark, export, exported.schema)
    return clf.score(reloaded, rows).select("sample_id", F.col("label").alias("prediction"))


def training_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Log loss and error on training and validation rows after each boosting round."""
    return clf.training_curve(saved_classifier(spark, folder), _split(spark, folder))


def best_round_select(spark: SparkSession, folder: str) -> DataFrame:
    """The boosting round with the lowest validation log loss."""
    curve = training_curve(spark, folder).checkpoint(eager=True)
    return clf.best_round(curve)


def best_round_train_and_score(spark: SparkSession, folder: str) -> DataFrame:
    """Train, keep the trees up to the best validation round, save, reload and score the test rows."""
    _, model, split = train_classifier(spark, folder)
    best = clf.best_round(clf.training_curve(model, split)).first()["round"]
    target = work_path(spark, "best_round", unique=True)
    clf.save_model(clf.first_rounds(model, best), clf.scaler_fit(split.filter(F.col("split") == "train")), target)
    scored = clf.score(clf.load_model(target), clf.holdout_rows(split))
    return scored.select("sample_id", F.lit(best).alias("best_round"), "probability",
                         F.col("label").alias("prediction"))


def threshold_report(spark: SparkSession, folder: str) -> DataFrame:
    """Right and wrong calls of the saved classifier at each decision threshold."""
    return mc.threshold_report(saved_classifier(spark, folder), _split(spark, folder))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """What the saved classifier's predictions lose without each feature."""
    return mc.feature_importance(saved_classifier(spark, folder), _split(spark, folder).checkpoint(eager=True))


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the records sent for scoring lie from the training rows, per month and feature."""
    return mc.request_feature_drift(_requests(spark, folder), _split(spark, folder))


def holdout_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of label 1 and the 0/1 label of each test row under the saved model."""
    model = saved_classifier(spark, folder)
    return clf.score(model, clf.holdout_rows(_split(spark, folder)))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the in-memory and the reloaded model side by side."""
    model = _TRAINED.get(model_registry(spark, folder)) or train_classifier(spark, folder)[1]
    copy = work_path(spark, "model_roundtrip", unique=True)
    split = _split(spark, folder)
    clf.save_model(model, clf.scaler_fit(split.filter(F.col("split") == "train")), copy)
    loaded = clf.load_model(copy)
    rows = clf.holdout_rows(split).withColumn("_row", F.monotonically_increasing_id()) \
        .checkpoint(eager=True)
    before = clf.score(model, rows, keep=["_row", "sample_id"])
    after = clf.score(loaded, rows, keep=["_row"])
    return before.join(after.withColumnRenamed("probability", "probability_after"), "_row") \
        .select("sample_id", F.col("probability").alias("probability_before"),
                "probability_after")


def holdout_request_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows encoded as JSON record arrays, one payload per batch of 1,000."""
    return encode_record_batches(clf.holdout_rows(_split(spark, folder)), "sample_id", 1000)


# ---- scoring requests ----------------------------------------------------------------

def request_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of every valid scoring request, one row per record."""
    return rq.request_records(_requests(spark, folder))


def request_delivery_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of sending: requests, redeliveries and first-delivery delays."""
    return rq.request_delivery_lag(_requests(spark, folder))


def request_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per day of sending: exact median and 95th-percentile first-delivery delay."""
    return rq.request_lag_percentiles(_requests(spark, folder))


def request_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring requests whose payload cannot be scored, with the reason."""
    return rq.request_quarantine(_requests(spark, folder))


def score_request_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Scheduled scoring with the model ``classifier_train_and_score`` saved for this
    folder; fails with ``ModelNotFound`` when there is none."""
    model = latest_classifier(spark, folder)
    out = work_path(spark, "score_request_batch", unique=True)
    rq.score_request_batch(_requests(spark, folder), model, out)
    return spark.read.parquet(f"{out}/predictions")


def score_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests scored once each as they arrive on a stream, restart-safe."""
    model = saved_classifier(spark, folder)
    run = work_path(spark, "score_request_stream", unique=True)
    query = sscore.start_request_scoring(stream_table(spark, folder, "score_requests", STREAM_FILES_PER_TRIGGER), model,
                                         f"{run}/out", f"{run}/checkpoint")
    run_available(query)
    out = read_output(spark, f"{run}/out/predictions", sscore.PREDICTION_SCHEMA)
    return out.select("request_id", "record_index", "sample_id", "prediction")


def prediction_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The JSON response of each valid request: its predictions in record order."""
    requests = _requests(spark, folder)
    model = saved_classifier(spark, folder)
    predictions = rq.score_request_batch(requests, model)
    return rq.prediction_responses(requests, predictions)
