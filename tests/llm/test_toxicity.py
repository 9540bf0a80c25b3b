import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.toxicity import score_toxicity, train_toxicity_model


def test_held_out_quality(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = train_toxicity_model(docs, labels.filter(~held_out))
    found = score_toxicity(docs.join(labels, "doc_id").filter(held_out), model)
    # Toxic words stand only in the English texts of this table.
    rows = found.filter("doc.lang = 'en'").select("doc.toxic", "score").collect()
    toxic, flagged = np.array([r.toxic for r in rows]) == 1, np.array([r.score for r in rows]) >= 0.5
    assert flagged[toxic].mean() > 0.85 and flagged[~toxic].mean() < 0.03
    odd = spark.createDataFrame([(None, None), (1, ""), (1, "?!"), (2, "word " * 100_000)], "doc_id long, text string")
    scores = [r.score for r in score_toxicity(odd, model).collect()]
    assert scores[:3] == [0, 0, 0] and 0 <= scores[3] <= 1
    assert score_toxicity(odd.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[(1, None), (None, 1)], [(1, 1), (2, 1)], [(1, 0), (2, 0)]])
def test_without_labels_of_both_kinds_every_score_is_zero(spark, labels):
    docs = spark.createDataFrame([(1, "a text"), (2, "more")], "doc_id long, text string")
    model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [r.score for r in score_toxicity(docs, model).collect()] == [0, 0]
