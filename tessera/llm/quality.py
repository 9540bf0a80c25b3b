"""Rules that tell prose from boilerplate, junk and repetition, in Spark's own functions.

Besides measures of the text itself, each line is compared with the whole corpus: a line
that many documents of one host have is boilerplate. It counts as removed from all of them
but the one with the smallest id, and a document that loses most of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import checkpointed

_SPACE = r"[\x20\x09-\x0D]+"
_BLANKS = " \t\n\x0b\f\r"
#: Low bits of a window's key that hold its position.
_POSITION = (1 << 24) - 1


def words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE, -1))


def _repeated_windows(found: Column) -> Column:
    """Sorted positions of the 3-word windows that occur twice or more.

    Windows are sorted by hash and position, and neighbours of equal hash compared."""
    keys = F.array_sort(F.transform(
        F.sequence(F.lit(0), F.size(found) - 3),
        lambda i: F.xxhash64(found[i], found[i + 1], found[i + 2]).bitwiseAND(~_POSITION).bitwiseOR(i)))
    return F.when(F.size(found) >= 4, keys).otherwise(F.array().cast("array<bigint>"))


def _covered(found: Column, keys: Column) -> Column:
    """How many words lie in repeated windows, from the sorted keys of all windows."""
    place = lambda key: key.bitwiseAND(_POSITION).cast("int")

    def same(a: Column, b: Column) -> Column:
        p, q = place(a), place(b)
        return ((a.bitwiseAND(~_POSITION) == b.bitwiseAND(~_POSITION)) & (found[p] == found[q])
                & (found[p + 1] == found[q + 1]) & (found[p + 2] == found[q + 2]))

    repeated = F.filter(keys, lambda key, i: ((i > 0) & same(key, F.get(keys, i - 1)))
                        | ((i < F.size(keys) - 1) & same(key, F.get(keys, i + 1))))
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("total"))
    return F.aggregate(
        F.array_sort(F.transform(repeated, place)), start,
        lambda done, p: F.struct(p.alias("last"), (done["total"] + F.least(F.lit(3), p - done["last"])).alias("total")),
        lambda done: done["total"])


def judge_quality(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = "source", most_documents: int = 50, least_left: float = 0.5) -> DataFrame:
    """One row per row of docs: (id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_removed_words, base_failed, kept).

    A line, in lower case and without outer blanks, is removed if more than most_documents
    documents of its host have it. A document is kept if it has 50 words or more, at most
    half of them in repeated 3-word windows, and at least least_left of them after the
    removal. Null texts have no words; a null host is a host of its own. Rows that repeat an
    id count as one document, rows without an id as one each. Texts may have up to 2^24 words."""
    text, key = _text_and_key(id_column, text_column, host_column)
    removed = (_removed_lines(docs, id_column, text_column, host_column, most_documents)
               .groupBy("key").agg(F.sum("n").alias("n_removed_words")))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(_BLANKS)) != "")
    rows = docs.select(F.col(id_column), key.alias("key"), words(text).alias("words"), lines.alias("lines"),
                       F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    rows = rows.withColumn("windows", _repeated_windows(F.col("words")))
    base = rows.select(
        id_column, "key", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _covered(F.col("words"), F.col("windows")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (base.join(removed, "key", "left").drop("key")
            .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0).cast("long")))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("n_words") - F.col("n_removed_words") >= least_left * F.col("n_words"))))


def without_frequent_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           host_column: str = "source", most_documents: int = 50) -> DataFrame:
    """The rows of docs, their texts without the lines that `judge_quality` counts as removed.

    Texts that lose no line, null ones among them, stay as they are."""
    removed = (_removed_lines(docs, id_column, text_column, host_column, most_documents)
               .groupBy("key").agg(F.collect_set("place").alias("places")))
    text, key = _text_and_key(id_column, text_column, host_column)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), key.alias("key")).join(removed, "key", "left")
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, k: ~F.array_contains("places", k)), "\n")
    new = F.when(F.col("places").isNull(), F.col("doc")[text_column]).otherwise(left)
    return rows.select(*(new.alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns))


def _text_and_key(id_column: str, text_column: str, host_column: str) -> tuple[Column, Column]:
    """A row's text, never null, and a digest that equal rows share."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return text, F.md5(F.to_json(F.struct(
        F.col(id_column).alias("a"), F.col(host_column).alias("b"), F.md5(text).alias("c"))))


def _removed_lines(docs: DataFrame, id_column: str, text_column: str, host_column: str, most_documents: int) -> DataFrame:
    """(key, place, n) of each line to remove: its number in the text and its words."""
    text, key = _text_and_key(id_column, text_column, host_column)
    docs = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                       F.coalesce(F.col(host_column), F.lit("")).alias("host"), key.alias("key"))
    lines = docs.select("id", "host", "key", F.posexplode(F.split("text", "\n", -1)).alias("place", "line"))
    lines = (lines.withColumn("line", F.lower(F.btrim("line", F.lit(_BLANKS)))).filter("line <> ''")
             .select("id", "host", "key", "place", F.xxhash64("line").alias("hash"),
                     F.size(F.split("line", _SPACE, -1)).alias("n")))

    # Repeats within a row go before documents are counted.
    def hashes(rows: DataFrame) -> DataFrame:
        return rows.select("id", "host", F.explode(F.array_distinct(F.transform(
            F.split("text", "\n", -1), lambda line: F.xxhash64(F.lower(F.btrim(line, F.lit(_BLANKS))))))).alias("hash"))

    # Only ids that several rows have need a distinct over their lines.
    again = bounded_broadcast(checkpointed(docs.groupBy("id").agg(F.count("*").alias("n")).filter("n > 1").select("id")))
    frequent = (hashes(docs.join(again, "id", "left_anti"))
                .unionByName(hashes(docs.join(again, "id", "left_semi")).distinct())
                .groupBy("host", "hash").agg(F.count("*").alias("documents"), F.min("id").alias("first"))
                .filter(F.col("documents") > most_documents).select("host", "hash", "first"))
    return lines.join(frequent, ["host", "hash"]).filter("not id <=> first").select("key", "place", "n").distinct()
