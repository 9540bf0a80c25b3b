"""Finds benchmark passages inside documents by multi-pattern search.

Words are runs of letters, digits and non-ASCII characters, with A-Z folded. A benchmark
item gives one pattern for each `window` consecutive words, or a single one if it is
shorter. The search follows Wu and Manber: a table of hashed text blocks tells how far the
next possible occurrence is, so most of the text is never looked at; where it gives no
shift, the patterns that end their common length in this block are compared directly. Many
places of a text batch advance together, as numpy vectors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.words import text_slices

#: Benchmark characters searched in one pass over the documents; a larger benchmark takes
#: more passes, so that the broadcast patterns stay bounded.
PASS_CHARS = 4_000_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
              for c in range(256))
_LANE = 256
_TABLE_BITS = 18


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text",
                   window: int = 10) -> DataFrame:
    """One row for each row of docs: (doc, n_words, hit_words, hit_items).

    doc is the whole input row, hit_words the positions of the words inside any occurrence
    of a pattern, hit_items the ids (as strings) of the items with an occurrence. Null
    texts have no words; items without words or without an id have no patterns."""
    spark = docs.sparkSession
    items = (benchmark.select(F.col(item_column).cast("string").alias("item"),
                              F.col(item_text_column).alias("text"))
             .filter("item is not null and text is not null"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = size // PASS_CHARS + 1
    found = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("hit_words"),
        F.array().cast("array<string>").alias("hit_items"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in found.schema])
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).collect()
        patterns = spark.sparkContext.broadcast(_patterns(part, window))
        found = found.mapInArrow(_search(patterns), schema)
    return found.drop("text")


def _patterns(items: list, window: int) -> dict[bytes, list[str]]:
    patterns = defaultdict(set)
    for item, text in items:
        words = _words(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            patterns[b" " + b" ".join(words[k : k + window]) + b" "].add(item)
    return {pattern: sorted(ids) for pattern, ids in patterns.items()}


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


class _Searcher:
    """Shift table and suffix buckets for patterns of similar length."""

    def __init__(self, patterns: list[bytes]):
        self.common = common = min(map(len, patterns))
        self.block = block = min(8, common)
        self.shifts = np.full(1 << _TABLE_BITS, common - block + 1, np.int32)
        heads = np.frombuffer(b"".join(p[:common] for p in patterns), np.uint8).reshape(-1, common)
        for start in range(common - block + 1):
            window = np.zeros((len(heads), 8), np.uint8)
            window[:, :block] = heads[:, start : start + block]
            self.shifts[self._slot(window.view("<u8").ravel())] = common - block - start
        self.buckets = defaultdict(list)
        for pattern in patterns:
            self.buckets[pattern[common - block : common]].append(pattern)

    def _slot(self, blocks: np.ndarray) -> np.ndarray:
        return (blocks * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)

    def occurrences(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """All (position, pattern) in text, which must end with eight spare bytes."""
        last = len(text) - 8 - self.common
        if last < 0:
            return
        blocks = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))
        mask = np.uint64(2 ** (8 * self.block) - 1)
        place = np.arange(0, last + 1, _LANE)
        end = np.minimum(place + _LANE, last + 1)
        stops = []
        while len(place):
            shift = self.shifts[self._slot(blocks[place + (self.common - self.block)] & mask)]
            stops.append(place[shift == 0])
            place = place + np.maximum(shift, 1)
            ahead = place < end
            place, end = place[ahead], end[ahead]
        for at in np.concatenate(stops).tolist():
            for pattern in self.buckets.get(text[at + self.common - self.block : at + self.common], ()):
                if text.startswith(pattern, at):
                    yield at, pattern


def _search(patterns):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = patterns.value
        by_length = defaultdict(list)
        for pattern in items:
            by_length[min(len(pattern), 48) // 12].append(pattern)
        searchers = [_Searcher(group) for group in by_length.values()]
        for batch in text_slices(batches, "text"):
            words = [_words(text) for text in batch["text"].to_pylist()]
            texts = [b" " + b" ".join(w) + b" \n" for w in words]
            starts = np.cumsum([0, *map(len, texts)])
            joined = b"".join(texts) + bytes(8)
            spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
            hits = [set(found) for found in batch["hit_words"].to_pylist()]
            ids = [set(found) for found in batch["hit_items"].to_pylist()]
            for searcher in searchers:
                for at, pattern in searcher.occurrences(joined):
                    k = int(np.searchsorted(starts, at, side="right")) - 1
                    first = int(np.searchsorted(spaces, at) - np.searchsorted(spaces, starts[k]))
                    hits[k].update(range(first, first + pattern.count(b" ") - 1))
                    ids[k].update(items[pattern])
            yield pa.RecordBatch.from_arrays([
                batch["doc"], batch["text"], pa.array([len(w) for w in words], pa.int64()),
                pa.array([sorted(h) for h in hits], pa.list_(pa.int32())),
                pa.array([sorted(i) for i in ids], pa.list_(pa.string())),
            ], names=["doc", "text", "n_words", "hit_words", "hit_items"])
    return search
