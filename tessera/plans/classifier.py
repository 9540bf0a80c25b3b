"""Boosted-tree binary classifier: positional split, scaling, training, saving and scoring.

The labelled table has a unique-per-row ordering key (``sample_id``), numeric features
and a 0/1 ``target``. The trained model is a standard ``PipelineModel``:

1. a ``SQLTransformer`` holding the fitted scaler constants, which standardises chosen
   columns (null or NaN give null);
2. a ``SQLTransformer`` that fills missing features with training means and adds a
   missing-value indicator per feature, because MLlib trees cannot branch on NaN;
3. a ``VectorAssembler``;
4. a ``GBTClassifier`` minimising logistic loss.

Saving the pipeline therefore saves the scaler statistics with the trees.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import is_missing, threshold_label
from tessera.operators.ranking import BEFORE, GROUP_SIZE, running_counts
from tessera.plans.tables_io import write_table
from tessera.sources.csv import write_csv
from tessera.sources.tables import path_exists

KEY = "sample_id"
LABEL = "target"
SCALED = ["mean_radius", "mean_texture"]
FEATURES = ["mean_radius", "mean_texture", "mean_perimeter", "mean_area", "mean_smoothness",
            "mean_compactness", "mean_concavity", "mean_concave_points", "mean_symmetry",
            "mean_fractal_dimension", "worst_radius", "worst_area"]
TEST_SIZE = 0.3
# Boosting settings: logistic loss, 100 rounds, learning rate 0.3, depth 6, 256 bins.
ROUNDS = 100
LEARNING_RATE = 0.3
MAX_DEPTH = 6
MAX_BINS = 256
SEED = 42
# Least and most bytes of cached training rows per partition. Every boosting round runs several
# jobs with one task per partition. So small training sets use few partitions, and larger ones
# one for each core until these become too large.
TRAIN_PARTITION_BYTES = 4 * 1024 * 1024
MAX_TRAIN_PARTITION_BYTES = 128 * 1024 * 1024


class ModelNotFound(FileNotFoundError):
    """Raised when scoring is asked for but no saved model exists."""


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(x: float) -> str:
    """A double literal that parses back to exactly ``x``."""
    if math.isnan(x):
        return "CAST('NaN' AS DOUBLE)"
    return f"CAST({repr(float(x))} AS DOUBLE)"


def train_valid_split(samples: DataFrame, order: str = KEY, test_size: float = TEST_SIZE) -> DataFrame:
    """Every row with ``split``: the first ``floor(n * (1 - test_size))`` rows in ``order``
    (computed in binary64, nulls first) are 'train', the rest 'valid'. No sampling.

    Only the ``order`` column is shuffled, to find the value where the sets meet; the rows
    are then told apart by comparison with it."""
    ranked = running_counts(samples.select(order), [], [order])
    cut = F.floor(F.col(GROUP_SIZE).cast("double") * F.lit(1.0 - test_size))
    last = ranked.filter(F.col(BEFORE) == cut - 1).select(order).first()
    if last is None:
        return samples.withColumn("split", F.lit("valid"))
    key, border = F.col(order), F.lit(last[0]).cast(samples.schema[order].dataType)
    at_border = key.eqNullSafe(border)
    earlier = F.coalesce(key < border, border.isNotNull())
    ties, in_train = ranked.filter(at_border).agg(F.count(F.lit(1)), F.count_if(F.col(BEFORE) < cut)).first()
    if ties == in_train:
        return samples.withColumn("split", F.when(earlier | at_border, "train").otherwise("valid"))
    # The sets meet between rows of one value: so many of these are 'train'.
    tied = running_counts(samples.filter(at_border), [], [order]).withColumn(
        "split", F.when(F.col(BEFORE) < in_train, "train").otherwise("valid")).drop(BEFORE, GROUP_SIZE)
    others = samples.filter(~at_border).withColumn("split", F.when(earlier, "train").otherwise("valid"))
    return others.unionByName(tied)


def split_label_counts(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per (split, label) and their share of the split."""
    counts = split.groupBy("split", label).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    totals = counts.groupBy("split").agg(F.sum("n_rows").alias("_split_n"))
    return counts.join(F.broadcast(totals), "split").select(  # one row per split
        "split", F.col(label).cast("long").alias(label), "n_rows",
        (F.col("n_rows") / F.col("_split_n")).alias("share"))


def scaler_fit(train: DataFrame, columns: Sequence[str] = SCALED) -> DataFrame:
    """Mean and population standard deviation (1 when 0) of each column over values that
    are neither null nor NaN, in one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(~is_missing(c), F.col(c))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").cast("long").alias("n_values"),
                        F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("std"))
               for i, c in enumerate(columns)]
    return row.select(F.inline(F.array(*entries)))


def _scaled_sql(c: str, mean: float | None, std: float) -> str:
    if mean is None:
        return "CAST(NULL AS DOUBLE)"
    return (f"CASE WHEN {_q(c)} IS NULL OR isnan({_q(c)}) THEN NULL "
            f"ELSE ({_q(c)} - {_lit(mean)}) / {_lit(std)} END")


def _fitted(stats: DataFrame) -> list[tuple[str, float | None, float]]:
    return [(r["column_name"], r["mean"], r["std"]) for r in stats.collect()]  # one row per column


def scaler_apply(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Replace the fitted columns by ``(x - mean) / std`` (a one-row-per-column table from
    ``scaler_fit``); null and NaN give null, other columns pass through."""
    fitted = {name: (mean, std) for name, mean, std in _fitted(stats)}
    return df.select(*[F.expr(_scaled_sql(c, *fitted[c])).alias(c) if c in fitted else F.col(c)
                       for c in df.columns])


SCALED_SUFFIX = "__scaled"
INPUT_SUFFIX = "__in"
MISSING_SUFFIX = "__missing"


def scaler_stage(stats: Sequence[tuple[str, float | None, float]]) -> SQLTransformer:
    """A pipeline stage adding ``<column>__scaled`` for every fitted column."""
    parts = ["*"] + [f"{_scaled_sql(c, mean, std)} AS {_q(c + SCALED_SUFFIX)}"
                     for c, mean, std in stats]
    return SQLTransformer(statement="SELECT " + ", ".join(parts) + " FROM __THIS__")


def missing_stage(features: Sequence[str], scaled: Sequence[str],
                  means: dict[str, float | None]) -> SQLTransformer:
    """A pipeline stage adding, per feature, ``__in`` (the possibly scaled value with
    missing values replaced by the training mean) and ``__missing`` (1.0 when missing)."""
    parts = ["*"]
    for f in features:
        src = _q(f + SCALED_SUFFIX) if f in scaled else _q(f)
        fill = _lit(means[f]) if means.get(f) is not None else "CAST(0.0 AS DOUBLE)"
        parts.append(f"CASE WHEN {src} IS NULL OR isnan({src}) THEN {fill} ELSE {src} END "
                     f"AS {_q(f + INPUT_SUFFIX)}")
        parts.append(f"CASE WHEN {src} IS NULL OR isnan({src}) THEN 1.0 ELSE 0.0 END "
                     f"AS {_q(f + MISSING_SUFFIX)}")
    return SQLTransformer(statement="SELECT " + ", ".join(parts) + " FROM __THIS__")


def _feature_means(df: DataFrame, features: Sequence[str], scaled: Sequence[str]) -> dict[str, float | None]:
    cols = [f + SCALED_SUFFIX if f in scaled else f for f in features]
    row = df.agg(*[F.avg(F.when(~is_missing(c), F.col(c))).alias(f"m{i}")
                   for i, c in enumerate(cols)]).collect()[0]
    return {f: row[f"m{i}"] for i, f in enumerate(features)}


def training_partitions(n_bytes: int, cores: int) -> int:
    """Into how many partitions of equal size the training rows are dealt."""
    least, most = (max(1, math.ceil(n_bytes / size)) for size in (MAX_TRAIN_PARTITION_BYTES, TRAIN_PARTITION_BYTES))
    return max(least, min(most, cores))


def fit_classifier(split: DataFrame, features: Sequence[str] = FEATURES,
                   scaled: Sequence[str] = SCALED, label: str = LABEL,
                   rounds: int = ROUNDS, learning_rate: float = LEARNING_RATE,
                   max_depth: int = MAX_DEPTH, max_bins: int = MAX_BINS,
                   seed: int = SEED) -> tuple[PipelineModel, DataFrame]:
    """Fit scaler, missing-value handling and boosted trees on the 'train' rows.

    Returns the fitted pipeline and the scaler statistics table. Validation rows never
    influence any fitted value.
    """
    train = split.filter(F.col("split") == "train").drop("split")
    stats = scaler_fit(train, scaled)
    scaler = scaler_stage(_fitted(stats))
    means = _feature_means(scaler.transform(train), features, scaled)
    missing = missing_stage(features, scaled, means)
    inputs = [f + suffix for f in features for suffix in (INPUT_SUFFIX, MISSING_SUFFIX)]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    gbt = GBTClassifier(labelCol=label, featuresCol="features", lossType="logistic",
                        maxIter=rounds, stepSize=learning_rate, maxDepth=max_depth,
                        maxBins=max_bins, seed=seed, checkpointInterval=10)
    prepared = Pipeline(stages=[scaler, missing, assembler]).fit(train)
    row_bytes = 8 * (len(inputs) + 2)
    parts = training_partitions(train.count() * row_bytes, train.sparkSession.sparkContext.defaultParallelism)
    # Samples stored in id order have no training rows in their last files, so they are dealt anew.
    dealt = train.coalesce(1) if parts == 1 else train.repartition(parts)
    train_features = prepared.transform(dealt).select(label, "features").persist()
    try:
        trees = gbt.fit(train_features)
    finally:
        train_features.unpersist()
    return PipelineModel(stages=[scaler, missing, assembler, trees]), stats


def save_model(model: PipelineModel, stats: DataFrame, folder: str) -> None:
    """Save the pipeline and its scaler statistics together under ``folder``, which must
    not exist yet."""
    model.write().save(f"{folder.rstrip('/')}/pipeline")
    write_table(stats, f"{folder.rstrip('/')}/scaler_stats", mode="errorifexists")


def load_model(folder: str) -> PipelineModel:
    """Load a model saved by ``save_model``; a missing folder raises ``ModelNotFound``."""
    path = f"{folder.rstrip('/')}/pipeline"
    if not path_exists(SparkSession.getActiveSession(), path):
        raise ModelNotFound(f"no saved classifier at {folder}: train one first")
    return PipelineModel.load(path)


def publish_model(spark, model: PipelineModel, stats: DataFrame, registry: str,
                  folder: str) -> None:
    """Save a model into the fresh ``folder`` and append it to the ``registry`` table of
    saved versions; earlier versions are kept."""
    save_model(model, stats, folder)
    entry = spark.createDataFrame([(folder,)], "folder string") \
        .withColumn("saved_at", F.current_timestamp())
    entry.write.mode("append").parquet(registry)


def latest_model_folder(spark, registry: str) -> str:
    """Folder of the newest version in a model registry; ``ModelNotFound`` when empty."""
    newest = None
    if path_exists(spark, registry):
        newest = spark.read.parquet(registry).agg(F.max(F.struct("saved_at", "folder"))).collect()
    if not newest or newest[0][0] is None:
        raise ModelNotFound(f"no saved classifier in {registry}: train one first")
    return newest[0][0]["folder"]


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = (KEY,)) -> DataFrame:
    """Probability of label 1 and the 0/1 label (1 only when probability > 0.5)."""
    scored = model.transform(rows)
    prob = vector_to_array("probability")[1]
    return scored.select(*keep, prob.alias("probability")) \
        .withColumn("label", threshold_label("probability"))


def holdout_rows(split: DataFrame, label: str = LABEL) -> DataFrame:
    """The 'valid' rows without their label, unscaled: the test set a client sends."""
    return split.filter(F.col("split") == "valid").drop("split", label)


def export_holdout(split: DataFrame, folder: str) -> DataFrame:
    """Write the test set as CSV files with a header line into ``folder``."""
    rows = holdout_rows(split)
    write_csv(rows, folder)
    return rows


def trees_of(model: PipelineModel) -> GBTClassificationModel:
    """The boosted-tree stage of a fitted classifier pipeline."""
    return model.stages[-1]


def training_curve(model: PipelineModel, split: DataFrame, label: str = LABEL) -> DataFrame:
    """Log loss and error rate on 'train' and 'valid' after each boosting round, as
    ``binary_metrics`` defines them.

    One pass finds the leaf of every tree that a row falls into. The running sums of the
    leaves' predictions are the margins after each round, with the probability
    ``p = 1 / (1 + exp(-2 * margin))`` that the trees' logistic loss defines. Each task sends
    one row per dataset and round."""
    trees = trees_of(model)
    leaves = trees.copy({trees.leafCol: "_leaves", trees.predictionCol: "", trees.probabilityCol: "",
                         trees.rawPredictionCol: ""})
    found = PipelineModel(stages=[*model.stages[:-1], leaves]).transform(split.filter(F.col(label).isNotNull()))
    sums = found.select(F.col("split").alias("dataset"), F.col(label).cast("double").alias("y"),
                        vector_to_array("_leaves").alias("leaves")) \
        .mapInArrow(_round_sums(_leaf_margins(trees)), "dataset string, round int, n long, loss double, wrong double")
    mean = lambda total: F.sum(total) / F.sum("n")
    return sums.groupBy("dataset", "round").agg(mean("loss").alias("logloss"), mean("wrong").alias("error"))


def _leaf_margins(trees: GBTClassificationModel) -> np.ndarray:
    """What each leaf adds to the margin: one line per tree, its leaves in the order that
    numbers them, which is also the order in which the model's description lists them."""
    described = re.split(r"\n\s*Tree \d+ \(weight .*\):", trees.toDebugString)[1:]
    values = [np.array(re.findall(r"Predict: (\S+)", tree), float) for tree in described]
    table = np.zeros((len(values), max(map(len, values))))
    for line, leaves, weight in zip(table, values, trees.treeWeights):
        line[: len(leaves)] = leaves * weight
    return table


def _round_sums(margins: np.ndarray):
    """Rows, summed log loss and wrong labels after each round, per dataset of a task."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rounds, totals = len(margins), {}
        for batch in batches:
            leaves = batch["leaves"].flatten().to_numpy().reshape(-1, rounds).astype(int)
            y = batch["y"].to_numpy()[:, None]
            p = 1 / (1 + np.exp(-2 * np.cumsum(margins[np.arange(rounds), leaves], axis=1)))
            inner = np.clip(p, 1e-15, 1 - 1e-15)
            losses = -y * np.log(inner) - (1 - y) * np.log(1 - inner)
            names = np.array(batch["dataset"].to_pylist())
            for name in set(names.tolist()):
                own = names == name
                totals[name] = totals.get(name, 0) + np.array(
                    [np.full(rounds, own.sum()), losses[own].sum(axis=0), ((p > 0.5) != y)[own].sum(axis=0)])
        for name, (n, loss, wrong) in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * rounds), pa.array(np.arange(1, rounds + 1), pa.int32()),
                 pa.array(n.astype(np.int64)), pa.array(loss), pa.array(wrong)],
                names=["dataset", "round", "n", "loss", "wrong"])
    return sums


def binary_metrics(rows: DataFrame, label: str, probability: str,
                   by: Sequence[str] = ()) -> DataFrame:
    """Mean log loss (probabilities clipped to [1e-15, 1 - 1e-15]) and error rate (label
    differs from ``probability > 0.5``) per ``by`` group."""
    y = F.col(label).cast("double")
    p = F.col(probability)
    pc = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1.0 - 1e-15))
    loss = -y * F.log(pc) - (1.0 - y) * F.log(1.0 - pc)
    wrong = ((p > 0.5).cast("double") != y).cast("double")
    return rows.groupBy(*by).agg(F.avg(loss).alias("logloss"), F.avg(wrong).alias("error"))


def best_round(curve: DataFrame) -> DataFrame:
    """The round with the lowest 'valid' log loss, the earliest on ties."""
    best = curve.filter(F.col("dataset") == "valid").agg(
        F.min(F.struct("logloss", "round", "error")).alias("_b"))
    return best.select(F.col("_b.round").alias("round"), F.col("_b.logloss").alias("logloss"),
                       F.col("_b.error").alias("error"))


def first_rounds(model: PipelineModel, rounds: int) -> PipelineModel:
    """The same classifier with only the trees of its first rounds, without training again."""
    trees = trees_of(model)
    context = SparkSession.getActiveSession().sparkContext
    package = context._jvm.org.apache.spark.ml
    kept = context._gateway.new_array(package.regression.DecisionTreeRegressionModel, rounds)
    weights = context._gateway.new_array(context._jvm.double, rounds)
    for i in range(rounds):
        kept[i], weights[i] = trees.trees[i]._java_obj, float(trees.treeWeights[i])
    shorter = GBTClassificationModel(package.classification.GBTClassificationModel(trees.uid, kept, weights))
    return PipelineModel(stages=[*model.stages[:-1], shorter])
