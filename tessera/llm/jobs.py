"""One function per corpus job: (spark, input folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near
from tessera.llm.centroids import cluster_vectors
from tessera.llm.decontamination import benchmark_hits
from tessera.llm.fill_in_middle import MIDDLE, PREFIX, fill_in_middle, part, restore
from tessera.llm.language import predict_language, train_language_model
from tessera.llm.packing import pack
from tessera.llm.personal_data import KINDS, find_personal_data
from tessera.llm.quality import judge_quality
from tessera.llm.repeated_passages import repeated_passages
from tessera.llm.toxicity import score_toxicity, train_toxicity_model
from tessera.llm.token_counts import count_tokens, piece_vocabulary
from tessera.llm.web_archive import read_archive, write_archive
from tessera.session import work_path
from tessera.sources.tables import read_table

#: Tokenizer files in the folder that the environment variable TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of distinct 5-word shingles and its near-duplicate group."""
    return near.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, ten words or more at a time."""
    found = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "benchmark"))
    return found.select(
        "doc.doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hit_items"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    return pack(read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def _fold(folds: int, held_out: int):
    """Whether a document belongs to the fold that models never learn from."""
    key = F.crc32(F.col("doc_id").cast("string"))
    return F.coalesce(F.pmod(key, F.lit(folds)) == held_out, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learnt from the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _fold(4, 2)
    model = train_language_model(docs.filter(~held_out))
    found = predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ",")
    return found.select(
        "doc.doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text measures and whether the quality rules keep it."""
    found = judge_quality(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept", "n_removed_words")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learnt from the labels outside the held-out fold."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(5, 0)
    model = train_toxicity_model(docs, read_table(spark, folder, "labels").filter(~held_out))
    found = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc.doc_id", "doc.held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share a passage of 50 words or more with another place."""
    return repeated_passages(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of unigram pieces."""
    vocabulary, by_bytes = piece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))
    found = count_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), vocabulary, by_bytes)
    return found.select("doc.doc_id", "n_tokens")


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages and lists the records that the archive holds."""
    location = work_path(spark, "web_archive", unique=True)
    return read_archive(write_archive(read_table(spark, folder, "pages"), location)).drop("payload")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster of 40, its distance from the centroid and the clusters' inertia."""
    return cluster_vectors(read_table(spark, folder, "embeddings"), dimensions=64, clusters=40, rounds=5, seed=2)


def infilling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the training
    text and of the document restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    output, form = F.col("output"), F.col("form")
    length = lambda mark: F.when(form != "plain", F.char_length(part(output, mark)).cast("long"))
    return found.select("doc.doc_id", "n", "form", length(PREFIX).alias("prefix_chars"),
                        length(MIDDLE).alias("middle_chars"), F.sha2(output, 256).alias("output_sha256"),
                        F.sha2(restore(output, form), 256).alias("restored_sha256"))
