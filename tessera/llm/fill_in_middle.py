"""Rearranges texts for fill-in-the-middle training.

A text of n units (lines) is cut after a and after b of them, 0 <= a <= b <= n, and its
middle moves to the end, behind marks that tell a model what came before and after it. One
regular expression per row does the cutting: it takes exactly a units, then b - a, then the
rest. The counted groups are possessive, so a match never goes back and needs no stack
however many lines a text has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = r"(?:[^\n]*+\n|[^\n]++)"


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each row of docs: (doc, n, form, output), doc being the whole input row.

    n counts lines. Form psm is <P>prefix<S>suffix<M>middle, spm is <S>suffix<P>prefix<M>middle
    and plain the text itself. `percent` of the texts are rearranged, `spm_percent` of these
    as spm; cuts and form depend on the id and the seed only. Plain are also empty texts, null
    texts (which count as empty) and texts that hold one of the marks. Rows with a null id
    all have the same draw; repeated rows give repeated results."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.coalesce(text_column, F.lit("")).alias("text"),
                       F.sha2(key, 256).alias("digest"))
    rows = rows.withColumn("n", F.regexp_count("text", F.lit(LINE)).cast("long"))
    draw = lambda k: F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")
    holds = lambda mark: F.contains("text", F.lit(mark))
    plain = (F.col("text") == "") | holds(PREFIX) | holds(SUFFIX) | holds(MIDDLE) | (draw(2) % 100 >= percent)
    cuts = draw(0) % (F.col("n") + 1), draw(1) % (F.col("n") + 1)
    a, b = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(r"(?s)\A(%s{%d}+)(%s{%d}+)(.*+)", F.lit(LINE), a, F.lit(LINE), b - a)
    moved = lambda order: F.regexp_replace("text", pattern, F.lit(order))
    return rows.select(
        "doc", "n", "text",
        F.when(plain, "plain").when(draw(3) % 100 < spm_percent, "spm").otherwise("psm").alias("form"),
        F.when(F.col("form") == "plain", F.col("text"))
        .when(F.col("form") == "psm", moved(f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2"))
        .otherwise(moved(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")).alias("output")).drop("text")


def part(output: Column, mark: str) -> Column:
    """What follows a mark in a rearranged text, up to the next mark."""
    found = F.substring_index(output, mark, -1)
    for other in (PREFIX, SUFFIX, MIDDLE):
        found = F.substring_index(found, other, 1)
    return found


def restore(output: Column, form: Column) -> Column:
    """The original text."""
    return F.when(form == "plain", output).otherwise(
        F.concat(part(output, PREFIX), part(output, MIDDLE), part(output, SUFFIX)))
