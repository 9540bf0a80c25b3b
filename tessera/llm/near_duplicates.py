"""Exact Jaccard similarity join of whole texts on word shingles.

Two texts are linked when their shingle sets have a Jaccard similarity of at least the
threshold. A set that can reach it with another lacks at most `slack` of its own shingles
there, so among its `slack + l` rarest shingles at least `l` are shared (a multi-match
prefix of level l).

1. Every shingle goes to the bucket of its hash, where its document frequency is counted;
   shingles of a single document are dropped, as they can never be shared.
2. A document stays in the search if enough of its shingles came back. Equal sets become
   one class.
3. Classes sharing a shingle of their level-1 prefix form a family.
4. Within a family, each class lengthens its prefix to the level with the least estimated
   cost, asks for that many shared prefix shingles, and verifies what is left exactly.
   Classes known to be connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.words import mix, ranges, split_words, text_slices
from tessera.session import checkpointed, shuffle_partitions

#: Texts and shingles that are scattered together. Texts are numbered by 16 bits.
BLOCK_TEXTS = 1 << 15
BLOCK_SHINGLES = 1 << 20
#: Shingles of a family that one task compares; larger families are compared part by part.
PART_SHINGLES = 4_000_000

_SCATTERED = ("bucket int, block long, shingles binary, texts binary, counts binary, "
              "ids array<long>, sizes array<int>, digests array<binary>")
_SCATTERED_ARROW = pa.schema([
    ("bucket", pa.int32()), ("block", pa.int64()), ("shingles", pa.binary()), ("texts", pa.binary()),
    ("counts", pa.binary()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
    ("digests", pa.list_(pa.binary()))])
_SETS = "id long, n_shingles int, digest binary, shared binary, prefix array<long>"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every row of docs.

    component_id is the smallest id reachable by links, the row's own included. Texts of
    fewer than `words` words have one shingle, the whole text; texts without words and
    null texts have none and link with nothing. Rows with a null id keep a null
    component_id and link with nothing. Repeated rows are returned as often as given."""
    spark = docs.sparkSession
    buckets = min(60_000, 8 * shuffle_partitions(spark))
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    scattered = texts.mapInArrow(_scatter(words, buckets), _SCATTERED)
    counted = scattered.groupBy("bucket").applyInArrow(_count, _SCATTERED)
    sets = checkpointed(counted.groupBy("block").applyInArrow(_gather(percent), _SETS))

    classes = checkpointed(
        sets.filter("id is not null and n_shingles > 0").groupBy("digest")
        .agg(F.min("id").alias("class"), F.first("n_shingles").alias("n"),
             F.max("shared").alias("shared"), F.max("prefix").alias("prefix")))
    families = _families(classes.filter("prefix is not null"))
    links = families.groupBy("family", "parts").applyInArrow(_link(percent), "a long, b long")
    joined = components(links)

    found = (classes.select("digest", "class").join(joined, F.col("class") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "class").alias("found")))
    return (sets.select("id", "n_shingles", "digest").join(found, "digest", "left")
            .select(F.col("id").alias(id_column), F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("found", "id")).alias("component_id")))


def _families(classes: DataFrame) -> DataFrame:
    """Classes with the family they belong to, once for each pair of parts of the family."""
    tokens = classes.select("class", F.explode("prefix").alias("token"))
    hubs = tokens.groupBy("token").agg(F.min("class").alias("hub"))
    edges = tokens.join(hubs, "token").select(F.col("class").alias("a"), F.col("hub").alias("b"))
    family = checkpointed(
        components(edges).join(classes, F.col("node") == F.col("class"))
        .select(F.col("component").alias("family"), "class", "n", "shared"))
    sizes = (family.groupBy("family").agg(F.sum(F.length("shared") / 8).alias("total"))
             .select("family", F.ceil(F.col("total") / PART_SHINGLES).cast("int").alias("n_parts")))
    return (family.join(sizes, "family")
            .withColumn("part", F.pmod(F.xxhash64("class"), F.col("n_parts")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
            .withColumn("parts", F.concat_ws("-", F.least("part", "other"), F.greatest("part", "other")))
            .select("family", "parts", "class", "n", "shared"))


def _scatter(words: int, buckets: int):
    """Sends the shingles of each block of texts to their buckets, with a list of its texts.

    Blocks are named by partition and position, so docs must give the same rows in the same
    order when a lost task is repeated, as files do."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text"):
            ids += batch["id"].to_pylist()
            new = [np.unique(s) for s in split_words(batch["text"]).shingles(words)]
            sets += new
            held += sum(map(len, new))
            while len(ids) >= BLOCK_TEXTS or held >= BLOCK_SHINGLES:
                yield _block(block, ids[:BLOCK_TEXTS], sets[:BLOCK_TEXTS], buckets)
                ids, sets = ids[BLOCK_TEXTS:], sets[BLOCK_TEXTS:]
                held, block = sum(map(len, sets)), block + 1
        if ids:
            yield _block(block, ids, sets, buckets)
    return scatter


def _block(block: int, ids: list, sets: list[np.ndarray], buckets: int) -> pa.RecordBatch:
    digests = [np.array([s.sum(), mix(s + np.uint64(len(s))).sum()], np.uint64).tobytes() for s in sets]
    first = {}
    own = [i for i, d in enumerate(digests) if ids[i] is not None and first.setdefault(d, i) == i]
    shingles = np.concatenate([sets[i] for i in own] or [np.zeros(0, np.uint64)]) >> np.uint64(16)
    texts = np.repeat(np.array(own, np.uint16), [len(sets[i]) for i in own])
    bucket = (shingles % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    shingles, texts, bucket = shingles[order], texts[order], bucket[order]
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else bucket
    ranges = list(zip(starts.tolist(), [*starts[1:].tolist(), len(bucket)]))
    rows = [{"bucket": int(bucket[a]), "block": block, "shingles": _pack(shingles[a:b]),
             "texts": texts[a:b].tobytes()} for a, b in ranges]
    rows.append({"bucket": block % buckets, "block": block, "ids": ids,
                 "sizes": [len(s) for s in sets], "digests": digests})
    return pa.RecordBatch.from_pylist(rows, schema=_SCATTERED_ARROW)


def _pack(shingles: np.ndarray) -> bytes:
    """Shingles as six bytes each."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(packed: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, 6)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, :6] = data
    return wide.view("<u8").ravel()


def _count(table: pa.Table) -> pa.Table:
    """Keeps the shingles of a bucket that several texts have, with their number of texts."""
    lists = table.filter(pc.is_valid(table["ids"]))
    table = table.filter(pc.is_null(table["ids"]))
    packed = table["shingles"].to_pylist()
    shingles = _unpack(packed)
    texts = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint16)
    row = np.repeat(np.arange(len(packed)), [len(p) // 6 for p in packed])
    order = np.argsort(shingles)
    starts = np.flatnonzero(np.r_[True, np.diff(shingles[order]) != 0]) if len(order) else order
    runs = np.diff(starts, append=len(order))
    counts = np.zeros(len(order), np.uint32)
    counts[order] = np.repeat(runs, runs)
    shared = counts > 1
    shingles, texts, row, counts = shingles[shared], texts[shared], row[shared], counts[shared]
    ends = np.searchsorted(row, np.arange(len(packed) + 1)).tolist()
    blocks = table["block"].to_pylist()
    rows = [{"bucket": 0, "block": blocks[i], "shingles": _pack(shingles[a:b]),
             "texts": texts[a:b].tobytes(), "counts": counts[a:b].tobytes()}
            for i, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
    return pa.concat_tables([lists.select(_SCATTERED_ARROW.names).cast(_SCATTERED_ARROW),
                             pa.Table.from_pylist(rows, schema=_SCATTERED_ARROW)])


def _slack(size, percent: int):
    """How many shingles of a set of this size a linked set can lack at most."""
    return size - (percent * size + 99) // 100


def _gather(percent: int):
    """The texts of a block, with their shared shingles, rarest first, where these suffice
    for a link."""
    def gather(table: pa.Table) -> pa.Table:
        lists = table.filter(pc.is_valid(table["ids"])).to_pylist()[0]
        table = table.filter(pc.is_null(table["ids"]))
        shingles = _unpack(table["shingles"].to_pylist())
        texts = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint16)
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint32)
        sizes = np.array(lists["sizes"], np.int64)
        enough = np.bincount(texts, minlength=len(sizes)) >= np.maximum(1, sizes - _slack(sizes, percent))
        keep = enough[texts]
        shingles, texts, counts = shingles[keep], texts[keep], counts[keep]
        order = np.lexsort((shingles, counts, texts))
        shingles, texts = shingles[order], texts[order]
        ends = np.searchsorted(texts, np.arange(len(sizes) + 1))
        shared = [shingles[a:b] if b > a else None for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        prefix = [None if s is None else s[: _slack(n, percent) + 1 - (n - len(s))].astype(np.int64)
                  for s, n in zip(shared, sizes.tolist())]
        return pa.table({
            "id": pa.array(lists["ids"], pa.int64()),
            "n_shingles": pa.array(sizes, pa.int32()),
            "digest": pa.array(lists["digests"], pa.binary()),
            "shared": pa.array([None if s is None else s.tobytes() for s in shared], pa.binary()),
            "prefix": pa.array(prefix, pa.list_(pa.int64()))})
    return gather


def _link(percent: int):
    """A spanning forest of the links within a part of a family."""
    def link(table: pa.Table) -> pa.Table:
        part = _Family(table["n"].to_numpy(), table["shared"].to_pylist(), percent)
        pairs = np.array(part.forest(), np.int64).reshape(-1, 2)
        ids = table["class"].to_numpy()
        return pa.table({"a": ids[pairs[:, 0]], "b": ids[pairs[:, 1]]})
    return link


class _Family:
    """Shingle sets with an index from shingle to sets, for searches by multi-match prefix."""

    def __init__(self, sizes: np.ndarray, shared: list[bytes], percent: int):
        self.percent, self.sizes = percent, sizes.astype(np.int64)
        lengths = np.array([len(s) // 8 for s in shared], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        owner = np.repeat(np.arange(len(shared)), lengths)
        _, codes, counts = np.unique(np.frombuffer(b"".join(shared), "<u8"),
                                     return_inverse=True, return_counts=True)
        self.codes = codes[np.lexsort((codes, counts[codes], owner))]
        self.counts = counts
        # A shingle belongs to the prefixes of its own level and above.
        self.spare = _slack(self.sizes, percent) - (self.sizes - lengths)
        level = np.arange(len(owner)) - self.starts[owner] - self.spare[owner] + 1
        by_code = np.argsort(self.codes, kind="stable")
        self.listed, self.level = owner[by_code], level[by_code]
        self.lists = np.concatenate([[0], np.cumsum(counts)])
        self.marked = np.zeros(len(counts), bool)
        self.open = np.ones(len(shared), bool)

    def forest(self) -> list[tuple[int, int]]:
        pairs = []
        for root in range(len(self.sizes)):
            reached = [root] if self.open[root] else []
            self.open[root] = False
            while reached:
                one = reached.pop()
                found = self._linked(one).tolist()
                self.open[found] = False
                reached += found
                pairs += [(one, other) for other in found]
        return pairs

    def _linked(self, one: int) -> np.ndarray:
        """Sets not reached so far that are linked with this one."""
        codes = self.codes[self.starts[one] : self.starts[one + 1]]
        level, codes_used = self._cheapest_prefix(one, codes)
        hits = ranges(self.lists[codes_used], self.counts[codes_used])
        hits = hits[self.level[hits] <= level]
        matches = np.bincount(self.listed[hits], minlength=len(self.open))
        size = self.sizes[one]
        near = np.flatnonzero((matches >= level) & self.open
                              & (self.percent * np.maximum(self.sizes, size) <= 100 * np.minimum(self.sizes, size)))
        if not len(near):
            return near
        lengths = self.starts[near + 1] - self.starts[near]
        self.marked[codes] = True
        common = np.add.reduceat(self.marked[self.codes[ranges(self.starts[near], lengths)]],
                                 np.cumsum(lengths) - lengths, dtype=np.int64)
        self.marked[codes] = False
        return near[100 * common >= self.percent * (size + self.sizes[near] - common)]

    def _cheapest_prefix(self, one: int, codes: np.ndarray) -> tuple[int, np.ndarray]:
        """The level whose prefix costs least: entries to read, and candidates to verify,
        of which there are at most the entries divided by the matches asked for."""
        read = np.cumsum(self.counts[codes])
        levels = 2 ** np.arange(max(1, int(len(codes) - self.spare[one]).bit_length()))
        ends = np.minimum(self.spare[one] + levels, len(codes))
        cost = read[ends - 1] * (1 + len(codes) / levels)
        best = int(np.argmin(cost))
        return int(levels[best]), codes[: ends[best]]


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of docs without all but one document of each near-duplicate group.

    The document with the smallest id stays. Different texts under one id are documents of
    their own, and rank behind those that have an id to themselves. Of rows that repeat an id and a text one stays; rows with a null id all do."""
    rows = _one_text_per_id(docs.select(
        F.struct(*docs.columns).alias("doc"), F.col(id_column).cast("long").alias("id"),
        F.col(text_column).alias("text")))
    listed = checkpointed(
        near_duplicates(rows, "id").filter("id is not null").groupBy("id")
        .agg(F.max(F.col("component_id") != F.col("id")).alias("copy"), F.count("*").alias("times"))
        .filter("copy or times > 1"))
    once = rows.join(listed, "id", "left_anti")
    repeated = rows.join(listed.filter("not copy"), "id", "left_semi").dropDuplicates(["id"])
    return once.select("doc.*").unionByName(repeated.select("doc.*"))


def _one_text_per_id(rows: DataFrame) -> DataFrame:
    """The rows (doc, id, text), with new ids above all others where one id has several texts."""
    keyed = rows.withColumn("key", F.xxhash64("text"))
    ids = checkpointed(keyed.filter("id is not null").groupBy("id")
                       .agg(F.min("key").alias("low"), F.max("key").alias("high"))
                       .filter("low <> high").select("id"))
    if ids.isEmpty():
        return rows
    texts = checkpointed(keyed.join(ids, "id", "left_semi").select("id", "key").distinct())
    largest = rows.agg(F.max("id")).first()[0]
    new = texts.withColumn("new", F.lit(largest + 1) + F.monotonically_increasing_id())
    # Checkpointed, because the search needs the same rows in the same order every time.
    return checkpointed(keyed.join(new, ["id", "key"], "left")
                        .select("doc", F.coalesce("new", "id").alias("id"), "text"))
