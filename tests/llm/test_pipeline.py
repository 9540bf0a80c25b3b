import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_runs_from_documents_to_sequences(spark, root, size):
    docs = spark.read.parquet(f"{root}/{size}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{root}/{size}")
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    assert kept < everything and len(kept) > 0.6 * len(everything)


def test_stages_keep_the_columns(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, f"{root}/sf0.001").dtypes == docs.dtypes


def test_language_stage_drops_only_texts_in_other_languages(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet").select("doc_id", "text", "lang", "source", "n_chars")
    # The opening of an Italian, a Dutch, a Finnish and a Russian book; no document is labelled with these.
    foreign = ["Nel mezzo del cammin di nostra vita mi ritrovai per una selva oscura, ché la diritta via era smarrita.",
               "Ik ben makelaar in koffi, en woon op de Lauriergracht, en het is mijn gewoonte niet, romans te schrijven.",
               "Mieleni minun tekevi, aivoni ajattelevi lähteäni laulamahan, saa'ani sanelemahan, sukuvirttä suoltamahan.",
               "Все счастливые семьи похожи друг на друга, каждая несчастливая семья несчастлива по-своему. Всё смешалось."]
    rows = [(-k, text, None, None, None) for k, text in enumerate(foreign, 1)]
    kept = corpus_pipeline.known_language(spark, docs.union(spark.createDataFrame(rows, docs.schema)), "")
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert not ids & {-1, -2, -3, -4}
    assert len(ids) > 0.995 * docs.count()


def test_without_labels_and_without_documents(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == docs.count()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{root}/sf0.001").count() == 0


def test_a_text_stays_when_another_one_with_its_id_is_a_copy(spark):
    a, b, c = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    rows = [(1, a), (2, a), (2, b), (2, b), (3, c), (4, c), (4, None), (None, a), (5, b)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((tuple(r[:2]) for r in kept), key=str) == sorted([(1, a), (5, b), (3, c), (4, None), (None, a)], key=str)
