"""Finds personal data in whole texts, and terms that give it away.

Addresses and numbers with a fixed form (e-mail and IP addresses, payment cards, phone
numbers) are found by pattern; these are the protected entities. A term that stands almost
only near one entity still reveals it once the entity itself is gone. How much it reveals is
the pointwise mutual information of term and entity, estimated from their co-occurrence in
the corpus, as a share of the entity's information content: 1 if the term occurs nowhere
else, 0 if it is as frequent elsewhere. Few texts hold most entities, too few to judge the
terms beside each; so terms are also judged by how often they stand near any entity of a kind.
Terms above a threshold are generalised, those above a higher one removed, wherever they stand.

All work is done by Spark's own functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.joins import bounded_broadcast
from tessera.session import checkpointed

KINDS = ["email", "ip", "card", "phone", "term", "reveal"]

#: Characters on each side of an entity in which terms count as near it when they are judged.
REACH = 80

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# A match can only begin where a run of its first characters begins, or where the previous
# match ended. Saying so, with possessive repeats, keeps long texts linear.
_EMAIL = (r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_TERM = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]++"

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
_BEGINS = "array<struct<at:int,steps:array<struct<gap:int,length:int,match:string>>>>"
_BLOCK = 128


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str, kind: int, valid: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all matches, in code points: a match begins after the gaps and matches
    before it.

    Adding to an array copies it, so matches are handled in blocks of `_BLOCK`: first each
    block's begin is found, then the spans in it."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.transform(F.arrays_zip(matches.alias("match"), F.split(text, pattern, -1).alias("gap")), lambda step: F.struct(
        F.length(step["gap"]).alias("gap"), F.length(step["match"]).alias("length"), step["match"].alias("match")))

    def add(done: Column, step: Column) -> Column:
        start = done["at"] + step["gap"]
        end = start + step["length"]
        found = F.concat(done["found"], F.array(F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), step["match"].alias("value"))))
        if valid:
            found = F.when(valid(step["match"]), found).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def begin(done: Column, block: Column) -> Column:
        size = F.aggregate(block, F.lit(0), lambda sum_, step: sum_ + step["gap"] + step["length"])
        return F.struct((done["at"] + size).alias("at"),
                        F.concat(done["begins"], F.array(F.struct(done["at"].alias("at"), block.alias("steps")))).alias("begins"))

    def in_blocks(steps: Column) -> Column:
        # The last gap has no match.
        blocks = F.transform(F.sequence(F.lit(1), F.size(steps) - 1, F.lit(_BLOCK)),
                             lambda k: F.slice(steps, k, F.least(F.lit(_BLOCK), F.size(steps) - k)))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(_BEGINS).alias("begins"))
        return F.flatten(F.transform(F.aggregate(blocks, none, begin, lambda done: done["begins"]), lambda block: F.aggregate(
            block["steps"], F.struct(block["at"].alias("at"), F.array().cast(_SPANS).alias("found")), add,
            lambda done: done["found"])))

    return F.when(text.rlike(pattern), _once(steps, in_blocks)).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def entity_spans(text: Column) -> Column:
    """The personal data of a text that has a fixed form, by start and kind."""
    return F.array_sort(F.concat(
        _spans(text, _EMAIL, 0),
        _spans(text, _IP, 1, lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        _spans(text, _CARD, 2, lambda v: F.length(_digits(v)).between(12, 19) & F.call_function("luhn_check", _digits(v))),
        _spans(text, _PHONE, 3, lambda v: F.length(_digits(v)).between(9, 15))))


def find_personal_data(docs: DataFrame, text_column: str = "text", generalise: float = 0.9,
                       remove: float = 0.97, texts: int = 3) -> DataFrame:
    """One row for each row of docs: (doc, spans), doc being the whole input row.

    spans are (start, kind, end, value) by start; kind indexes KINDS, where 'term' is to be
    generalised and 'reveal' removed. Positions count code points, end is exclusive. A term
    needs `texts` different texts that have it near the same entity, or near entities of the
    same kind, so that a single text and its copies lose no words. Terms are runs of two or more
    letters and digits that begin with a letter. Labels that stand almost
    only beside entities count as revealing too. Null texts are empty and have no spans."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts_only = docs.select(text.alias("text"))
    revealing = _revealing_terms(texts_only, generalise, remove, texts)
    holding = (_terms(texts_only.select(F.md5("text").alias("digest"), "text"), "digest")
               .join(bounded_broadcast(revealing), "term")
               .groupBy("digest").agg(F.map_from_entries(F.collect_set(F.struct("term", "kind"))).alias("terms")))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.md5(text).alias("digest"),
                       text.alias("text"), entity_spans(text).alias("entities"))
    return (rows.join(holding, "digest", "left")
            .select("doc", F.when(F.col("terms").isNull(), F.col("entities"))
                    .otherwise(F.array_sort(F.concat("entities", _term_spans()))).alias("spans")))


def _terms(docs: DataFrame, *columns: str) -> DataFrame:
    """Every term of the texts, in lower case, with the given columns."""
    found = docs.select(*columns, F.explode(F.regexp_extract_all("text", F.lit(_TERM), F.lit(0))).alias("term"))
    return found.select(*columns, F.lower("term").alias("term"))


def _term_spans() -> Column:
    """Spans of the `terms` in `text` that lie outside its `entities`."""
    found = _spans(F.col("text"), _TERM, 4, lambda v: F.map_contains_key("terms", F.lower(v)))
    apart = F.filter(found, lambda term: ~F.exists(
        "entities", lambda entity: (entity["start"] < term["end"]) & (term["start"] < entity["end"])))
    return F.transform(apart, lambda term: F.struct(
        term["start"].alias("start"), F.element_at("terms", F.lower(term["value"])).alias("kind"),
        term["end"].alias("end"), term["value"].alias("value")))


def _revealing_terms(docs: DataFrame, generalise: float, remove: float, texts: int) -> DataFrame:
    """(term, kind) of the terms that reveal an entity."""
    entity = (docs.filter(F.size(entity_spans(F.col("text"))) > 0).groupBy("text").agg(F.count("*").alias("copies"))
              .select("text", "copies", F.explode(entity_spans(F.col("text"))).alias("entity")))
    start, end = F.col("entity.start"), F.col("entity.end")
    sides = F.array(
        F.struct(F.greatest(start - REACH, F.lit(0)).alias("at"), F.least(start, F.lit(REACH)).alias("size")),
        F.struct(end.alias("at"), F.lit(REACH).alias("size")))
    # One more character on each side shows whether a term is cut.
    parts = checkpointed(
        entity.select(F.md5("text").alias("digest"), "copies", F.col("entity.kind").alias("kind"),
                      F.lower("entity.value").alias("entity"), "text", F.explode(sides).alias("side"))
        .select("digest", "copies", "kind", "entity", F.greatest(F.col("side.at") - 1, F.lit(0)).alias("from"),
                F.substring("text", F.greatest(F.col("side.at"), F.lit(1)), F.col("side.size") + 2).alias("part")))
    near = (parts.select("digest", "copies", "kind", "entity", "from", F.length("part").alias("size"),
                         F.explode(_spans(F.col("part"), _TERM, 4)).alias("term"))
            .filter("(term.start > 0 or `from` = 0) and term.end < size")
            .select("digest", "copies", "kind", "entity", F.lower("term.value").alias("term"),
                    (F.col("from") + F.col("term.start")).alias("start")))
    total = float(max(docs.agg(F.sum(F.length("text"))).first()[0] or 1, 4 * REACH))

    def together(key: str) -> DataFrame:
        return (near.select("digest", "copies", key, "term", "start").distinct().groupBy(key, "term")
                .agg(F.sum("copies").alias("near"), F.countDistinct("digest").alias("texts"))
                .filter(F.col("texts") >= texts))

    one = together("entity").withColumn("rarity", F.log(total / (2 * REACH * F.col("texts"))))
    rarity = parts.groupBy("kind").agg(F.log(total / F.sum(F.col("copies") * F.length("part"))).alias("rarity"))
    # Where entities are dense, many terms stand near some by chance. With at most total / 5
    # terms, less than one does so in this many texts.
    any_ = together("kind").join(F.broadcast(rarity), "kind").filter(F.col("texts") * F.col("rarity") >= math.log(total / 5))
    judged = checkpointed(one.select("term", "near", "rarity").unionByName(any_.select("term", "near", "rarity"))
                          .filter("rarity > 0"))
    everywhere = (_terms(docs).join(bounded_broadcast(judged.select("term").distinct()), "term")
                  .groupBy("term").agg(F.count("*").alias("all")))
    share = 1 - F.log(F.greatest(F.col("all") / F.col("near"), F.lit(1.0))) / F.col("rarity")
    return checkpointed(judged.join(everywhere, "term").groupBy("term").agg(F.max(share).alias("share"))
                        .filter(F.col("share") >= generalise)
                        .select("term", F.when(F.col("share") >= remove, 5).otherwise(4).alias("kind")))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced: entities by their kind in brackets, general terms by
    '[term]', removed ones by nothing. Overlapping spans are replaced once, by the first."""
    marks = F.array(*(F.lit(f"[{kind}]" if kind != "reveal" else "") for kind in KINDS))
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def replace(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(done["out"], gap, F.element_at(marks, span["kind"] + 1)))
            .otherwise(done["out"]).alias("out"))

    joined = F.aggregate(spans, state, replace,
                         lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, joined).otherwise(text)
