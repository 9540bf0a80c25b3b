"""Prepares a corpus for language-model training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it
kept; its result is written as Parquet and read again for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import benchmark_hits
from tessera.llm.jobs import TOKENIZER
from tessera.llm.language import SHORT_TEXT, least_score, predict_language, train_language_model
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack
from tessera.llm.personal_data import find_personal_data, redact
from tessera.session import work_path
from tessera.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without letters and texts in none of the languages that docs are labelled with.

    The model learns from three quarters of the ids. The labelled texts of the others tell how
    sure it is of a text in a known language. Without labels all documents stay."""
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    model = train_language_model(docs.filter(~held_out))
    if model is None:
        return docs
    sure = F.col("score") >= least_score(docs.filter(held_out), model)
    found = predict_language(docs, model).filter(F.col("lang_pred") != "und")
    return found.filter(sure | (F.length("doc.text") < SHORT_TEXT)).select("doc.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def not_in_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that repeat a passage of the benchmark."""
    found = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    return found.filter(F.size("hit_words") == 0).select("doc.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data, and the words that reveal it, in every text."""
    found = find_personal_data(docs).select("doc.*", "spans")
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", not_in_benchmark),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the documents of a folder; returns what the last one gives."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name.replace(" ", "_"), unique=True)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
