import random

from pyspark.sql import functions as F

from tessera.llm.language import predict_language, train_language_model


def test_held_out_accuracy(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    model = train_language_model(docs.filter(~held_out))
    found = predict_language(docs.filter(held_out), model).collect()
    right = [r.lang_pred == r.doc.lang for r in found]
    assert len(right) > 200 and sum(right) > 0.96 * len(right)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts_and_labels(spark):
    """Made-up texts in two alphabets."""
    rnd = random.Random(2)
    schema = "doc_id long, text string, lang string, score string"
    rows = [(k, " ".join("".join(rnd.choices(letters, k=6)) for _ in range(20)), lang, "clash")
            for k in range(60) for lang, letters in (("aa", "abcd"), ("zz", "wxyz"))]
    model = train_language_model(spark.createDataFrame(
        rows + [(None, None, None, None), (1, None, "aa", ""), (1, "", "aa", ""), (2, "x", None, "")], schema))
    assert model.languages == ["aa", "zz"]
    odd = [(1, None, None, None), (None, "", None, None), (2, "12 !?", None, None), (2, "wxyz " * 200_000, "aa", "s")]
    found = predict_language(spark.createDataFrame(odd, schema), model).collect()
    assert [r.lang_pred for r in found] == ["und", "und", "und", "zz"]
    assert found[3].doc.score == "s" and found[3].score > 0.9


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a text", None)], "doc_id long, text string, lang string")
    assert train_language_model(docs) is None
    assert [r.lang_pred for r in predict_language(docs, None).collect()] == ["und"]
    assert predict_language(docs.limit(0), None).count() == 0


def test_rare_languages_are_learnt(spark):
    """Made-up texts: three in one alphabet among thousands in another."""
    rnd = random.Random(3)
    text = lambda letters: " ".join("".join(rnd.choices(letters, k=5)) for _ in range(30))
    rows = [(k, text("abcdefgh"), "common") for k in range(8000)] + [(-k, text("stuvwxyz"), "rare") for k in range(3)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=200)
    new = spark.createDataFrame([(text("stuvwxyz"),), (text("abcdefgh"),)], "text string")
    assert [r.lang_pred for r in predict_language(new, model).collect()] == ["rare", "common"]
