"""Every job without a SQL statement runs end to end on the smallest data set and returns
the columns it documents; model-dependent jobs run after the training job."""

import pytest

from tessera import jobs

EXPECTED = {
    "classifier_train_and_score": ["sample_id", "prediction"],
    "training_curve": ["dataset", "round", "logloss", "error"],
    "best_round_select": ["round", "logloss", "error"],
    "holdout_probabilities": ["sample_id", "probability", "label"],
    "model_roundtrip": ["sample_id", "probability_before", "probability_after"],
    "holdout_request_payloads": ["batch_no", "n_records", "payload"],
    "score_request_batch": ["request_id", "record_index", "sample_id", "prediction"],
    "score_request_stream": ["request_id", "record_index", "sample_id", "prediction"],
    "prediction_responses": ["request_id", "n_records", "response"],
    "approx_box_stats": ["metric", "is_total", "post_type", "n_rows", "q1", "median", "q3",
                         "lower_fence", "upper_fence"],
    "post_report": ["panel", "series", "label", "stat", "value"],
}


@pytest.mark.parametrize("name", list(EXPECTED))
def test_job_runs(spark, root, name):
    result = getattr(jobs, name)(spark, f"{root}/sf0.001")
    assert result.columns == EXPECTED[name]
    assert result.count() > 0
