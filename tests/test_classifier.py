import math

import pytest
from pyspark.sql import functions as F

from tessera.plans import classifier as clf
from tessera.plans import model_checks


def rule_samples(spark, n=600):
    # Made-up labelled samples whose label follows a known rule of two features.
    rows = []
    for i in range(n):
        a, b = float(i % 10), float((i * 7) % 10)
        target = int((a >= 6 and b >= 3) or b >= 8)
        feats = [a, b] + [float((i * k) % 13) for k in range(3, 13)]
        if i % 97 == 0:
            feats[5] = float("nan")
        if i % 89 == 0:
            feats[6] = None
        rows.append((1000 + i, *feats, target))
    schema = "sample_id long, " + ", ".join(f"{f} double" for f in clf.FEATURES) + ", target long"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("n,train", [(10, 7), (90, 62), (569, 398)])
def test_positional_split(spark, n, train):
    df = spark.createDataFrame([(i, i % 2) for i in range(n, 0, -1)], "sample_id long, target long")
    split = clf.train_valid_split(df).collect()
    train_ids = sorted(r["sample_id"] for r in split if r["split"] == "train")
    assert train_ids == list(range(1, train + 1))
    assert len(split) == n


@pytest.mark.parametrize("ids", [[], [5], [None, None, 1, 1], [7] * 10, [1, 2, 3, 3, 3, 3, 3, 4, 5, 6],
                                 [None] * 8 + [1, 2], [1, 2, 3, 4, 5, 6, 6, 8, 9, 10]])
def test_split_between_rows_of_one_id(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "sample_id long")
    split = [(r["sample_id"], r["split"]) for r in clf.train_valid_split(df).collect()]
    order = sorted(ids, key=lambda i: (i is not None, i or 0))
    cut = math.floor(len(ids) * 0.7)
    assert sorted(split, key=str) == sorted(
        ((i, "train" if at < cut else "valid") for at, i in enumerate(order)), key=str)


def test_scaler_uses_training_rows_only(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5.0, "train"), (2, 2.0, 5.0, "train"), (3, 3.0, 5.0, "train"),
         (4, float("nan"), None, "train"), (5, 100.0, 7.0, "valid")],
        "sample_id long, mean_radius double, mean_texture double, split string")
    stats = clf.scaler_fit(df.filter("split = 'train'"))
    got = {r["column_name"]: r for r in stats.collect()}
    assert got["mean_radius"]["n_values"] == 3
    assert got["mean_radius"]["mean"] == 2.0
    assert abs(got["mean_radius"]["std"] - 0.816497) < 1e-6
    assert got["mean_texture"]["std"] == 1.0
    scaled = {r["sample_id"]: r for r in clf.scaler_apply(df, stats).collect()}
    assert [round(scaled[i]["mean_radius"], 6) for i in (1, 2, 3)] == [-1.224745, 0.0, 1.224745]
    assert scaled[4]["mean_radius"] is None and scaled[4]["mean_texture"] is None
    assert scaled[1]["mean_texture"] == 0.0


def test_binary_metrics_golden(spark):
    df = spark.createDataFrame([(1, 0.9), (0, 0.2), (1, 0.5), (0, 0.6)], "y long, p double")
    r = clf.binary_metrics(df, "y", "p").collect()[0]
    assert abs(r["logloss"] - 0.484485) < 1e-6
    assert r["error"] == 0.5


def test_best_round_takes_earliest_minimum(spark):
    curve = spark.createDataFrame(
        [("valid", 1, 0.5, 0.1), ("valid", 2, 0.3, 0.2), ("valid", 3, 0.3, 0.1),
         ("valid", 4, 0.4, 0.0), ("train", 4, 0.01, 0.0)],
        "dataset string, round int, logloss double, error double")
    assert clf.best_round(curve).collect()[0]["round"] == 2


def test_train_save_load_score_and_curve(spark, scratch):
    split = clf.train_valid_split(rule_samples(spark)).checkpoint()
    model, stats = clf.fit_classifier(split, rounds=5)
    folder = f"{scratch}/model"
    clf.save_model(model, stats, folder)
    loaded = clf.load_model(folder)
    hold = clf.holdout_rows(split)
    a = {r["sample_id"]: r for r in clf.score(model, hold).collect()}
    b = {r["sample_id"]: r for r in clf.score(loaded, hold).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k]["probability"] == b[k]["probability"]
        assert 0.0 <= a[k]["probability"] <= 1.0 and not math.isnan(a[k]["probability"])
    truth = {r["sample_id"]: r["target"] for r in split.collect()}
    errors = sum(a[k]["label"] != truth[k] for k in a)
    assert errors == 0
    curve = clf.training_curve(model, split).collect()
    assert len(curve) == 10
    assert all(r["logloss"] >= 0 and 0 <= r["error"] <= 1 for r in curve)
    last = [r for r in curve if r["dataset"] == "valid" and r["round"] == 5][0]
    assert last["error"] == errors / len(a)


def test_loading_a_missing_model_fails(scratch):
    with pytest.raises(clf.ModelNotFound):
        clf.load_model(f"{scratch}/missing")


def test_shortened_model_and_reports_agree_with_the_curve(spark, scratch):
    split = clf.train_valid_split(rule_samples(spark, 400)).checkpoint()
    model, stats = clf.fit_classifier(split, rounds=4)
    curve = {(r["dataset"], r["round"]): r for r in clf.training_curve(model, split).collect()}
    clf.save_model(clf.first_rounds(model, 2), stats, f"{scratch}/short")
    rows = clf.score(clf.load_model(f"{scratch}/short"), split.filter("split = 'valid'"), keep=["target"])
    found = clf.binary_metrics(rows, "target", "probability").first()
    assert math.isclose(found.logloss, curve["valid", 2].logloss) and found.error == curve["valid", 2].error

    report = {r.threshold_pct: r for r in model_checks.threshold_report(model, split).collect()}
    n_valid = split.filter("split = 'valid'").count()
    assert all(sum(r[1:5]) == n_valid for r in report.values()) and len(report) == 19
    assert math.isclose((report[50].false_positives + report[50].false_negatives) / n_valid, curve["valid", 4].error)
    importance = model_checks.feature_importance(model, split).collect()
    assert {r.feature for r in importance} == set(clf.FEATURES)
    assert all(math.isclose(r.base_logloss, curve["valid", 4].logloss) for r in importance)


def test_training_rows_use_every_core():
    megabyte = 1024 * 1024
    assert [clf.training_partitions(n * megabyte, cores=12) for n in (0, 4, 20, 400, 2560)] == [1, 1, 5, 12, 20]


def test_importance_deals_out_rows_stored_together(spark):
    # Made-up samples in one file, as if stored in id order.
    split = clf.train_valid_split(rule_samples(spark, 100)).coalesce(1).checkpoint()
    model, _ = clf.fit_classifier(split, rounds=1)
    plan = model_checks.feature_importance(model, split)._jdf.queryExecution().toString()
    assert "RoundRobinPartitioning" in plan
