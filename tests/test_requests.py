import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import classifier as clf
from tessera.plans import requests as rq
from tessera.sources.json_records import encode_record_batches, record_is_valid
from tessera.sources.tables import read_table


def _reject_constant(text):
    raise ValueError(text)


def python_check(payload):
    """Plain-Python statement of the payload rule, used as the expected result."""
    if payload is None:
        return "null_payload", None
    try:
        value = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not isinstance(value, list):
        return "not_array", None
    for rec in value:
        if not isinstance(rec, dict):
            return "bad_record", None
        sid = rec.get("sample_id")
        integral = (isinstance(sid, int) and not isinstance(sid, bool)) or \
            (isinstance(sid, float) and sid.is_integer())
        if not integral or not -2**63 <= int(sid) < 2**63:
            return "bad_record", None
        for f in clf.FEATURES:
            v = rec.get(f)
            if v is not None and (isinstance(v, bool) or not isinstance(v, (int, float))):
                return "bad_record", None
    return None, value


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_records_and_quarantine_match_python(spark, root, data):
    requests = read_table(spark, f"{root}/{data}", "score_requests")
    raw = requests.collect()
    by_id = {}
    for r in raw:
        by_id.setdefault(r["request_id"], []).append(r)
    want_records, want_quarantine = set(), {}
    for rid, deliveries in by_id.items():
        earliest = min(deliveries, key=lambda d: (d["received_at"], d["payload"] is not None,
                                                  d["payload"] or ""))
        payload = earliest["payload"]
        reason, value = python_check(payload)
        if reason:
            want_quarantine[rid] = (reason, min(d["received_at"] for d in deliveries), len(deliveries))
            continue
        for i, rec in enumerate(value):
            feats = tuple(None if rec.get(f) is None else float(rec[f]) for f in clf.FEATURES)
            want_records.add((rid, i, int(rec["sample_id"])) + feats)
    got_records = {tuple(r) for r in rq.request_records(requests).collect()}
    assert got_records == want_records
    got_quarantine = {r["request_id"]: (r["reason"], r["first_received_at"], r["n_deliveries"])
                      for r in rq.request_quarantine(requests).collect()}
    assert got_quarantine == want_quarantine


def test_payload_batches_round_trip(spark, root):
    split = clf.train_valid_split(read_table(spark, f"{root}/odd", "cell_samples"))
    rows = clf.holdout_rows(split)
    batches = encode_record_batches(rows, "sample_id", 100).orderBy("batch_no").collect()
    decoded = [rec for b in batches for rec in json.loads(b["payload"])]
    assert [b["n_records"] for b in batches[:-1]] == [100] * (len(batches) - 1)
    assert [b["batch_no"] for b in batches] == list(range(len(batches)))
    expected = sorted((r.asDict() for r in rows.collect()), key=lambda d: d["sample_id"])
    assert [d["sample_id"] for d in decoded] == [d["sample_id"] for d in expected]
    for got, want in zip(decoded, expected):
        for k, v in want.items():
            if v is None or v != v:
                assert got[k] is None
            else:
                assert got[k] == v


def test_responses_follow_record_order(spark):
    # Made-up requests: one valid with two records, one empty, one broken.
    rec = {f: 1.0 for f in clf.FEATURES}
    payload = json.dumps([dict(rec, sample_id=5), dict(rec, sample_id=6)])
    requests = spark.createDataFrame(
        [(1, payload), (2, "[]"), (3, "[{")], "request_id long, payload string") \
        .withColumn("received_at", F.current_timestamp().cast("timestamp_ntz"))
    predictions = spark.createDataFrame([(1, 1, 6, 0), (1, 0, 5, 1)],
                                        "request_id long, record_index int, sample_id long, prediction long")
    got = {r["request_id"]: (r["n_records"], json.loads(r["response"]))
           for r in rq.prediction_responses(requests, predictions).collect()}
    assert got == {1: (2, {"predictions": [1, 0]}), 2: (0, {"predictions": []})}


def test_responses_parse_only_payloads_without_predictions(spark):
    # Made-up requests: the payload of the first is no longer stored, the others were not scored.
    requests = spark.createDataFrame(
        [(1, None), (2, "[]"), (3, None), (None, '[{"sample_id": 5}]')], "request_id long, payload string") \
        .withColumn("received_at", F.current_timestamp().cast("timestamp_ntz"))
    predictions = spark.createDataFrame([(1, 0, 6, 1)],
                                        "request_id long, record_index int, sample_id long, prediction long")
    got = {tuple(r) for r in rq.prediction_responses(requests, predictions).collect()}
    assert got == {(1, 1, '{"predictions":[1]}'), (2, 0, '{"predictions":[]}'), (None, 1, '{"predictions":[]}')}


def test_each_field_of_a_record_is_looked_up_once(spark):
    assert str(record_is_valid(F.col("record"), "id", ["x1", "x2"])).count("x1") == 1
