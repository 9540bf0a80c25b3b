"""Finds passages that occur in several places of a corpus, by a sparse suffix array.

Only suffixes at minimisers are kept: places whose next `GRAM` words hash lowest among
`SPREAD` neighbouring places. Equal passages have equal minimisers: each window of 50 words
has one that at least `AHEAD` of its words follow. Suffixes whose next `AHEAD` words occur
once are dropped; the others are sorted over the whole corpus, and neighbours are extended to
the right and to the left for as long as they agree.

Where many texts share a shorter passage, such as a notice, its suffixes can stand between two
that agree further to the left. Only there are the windows before the suffix looked up by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import combine, mix, ranges, split_words, text_slices
from tessera.session import checkpointed

GRAM, SPREAD, AHEAD = 8, 32, 19


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      words: int = 50) -> DataFrame:
    """(id, n_repeated_words, passages, other_ids) of the documents that share a passage.

    passages are the (start, end) word positions, merged, of runs of `words` words or more
    (50 at least) that occur elsewhere too; other_ids name documents that were found to have
    them, not all. Words are compared by 32-bit hashes, without regard to A-Z case. Null
    texts, rows with a null id and documents without such a passage give no row. Rows that
    repeat an id are taken as one document, and a row that repeats another one adds nothing."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).filter(
        "id is not null and text is not null")
    starts = texts.mapInArrow(_minimisers, "key long, id long, place int")
    # Written first: Spark splits a hot key of a join only where both sides come as they are.
    repeated = checkpointed(starts.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select("key"))
    places = checkpointed(starts.join(repeated, "key", "left_semi")
                          .groupBy("id").agg(F.collect_set("place").alias("places")))
    suffixes = texts.join(places, "id").mapInArrow(
        _suffixes(words), "ahead binary, id long, place int, behind binary, least int")
    order = ["ahead", "id", "place"]
    found = "id long, start int, end int, other long, hash long, ahead binary, place int, behind binary, least int"
    compared = checkpointed(suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
                            .mapInArrow(_neighbours(words, True), found))
    # The first and last suffix of each partition meet those of the next one here.
    edges = (compared.filter("ahead is not null").select(suffixes.columns)
             .coalesce(1).sortWithinPartitions(*order).mapInArrow(_neighbours(words, False), found))
    compared = compared.filter("ahead is null").unionByName(edges)
    windows = compared.filter("hash is not null").select("hash", F.struct("id", "start").alias("at"))
    equal = checkpointed(windows.groupBy("hash").agg(F.min("at").alias("first"), F.max("at").alias("last"))
                         .filter("first <> last"))
    hidden = windows.join(equal, "hash").select(
        "at.id", "at.start", (F.col("at.start") + words).alias("end"),
        F.when(F.col("at") == F.col("first"), F.col("last.id")).otherwise(F.col("first.id")).alias("other"))
    matches = compared.filter("hash is null").select(hidden.columns).unionByName(hidden).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"),
        F.collect_set("other").alias("other_ids"))
    none = F.array().cast("array<struct<start:int,end:int>>")
    last = lambda done: F.element_at(done, -1)
    merged = F.aggregate("spans", none, lambda done, span: F.when(
        (F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"]),
        F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], span["end"]).alias("end")))))
        .otherwise(F.concat(done, F.array(span))))
    total = F.aggregate("passages", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end"] - s["start"])
    return (matches.withColumn("passages", merged)
            .select(F.col("id").alias(id_column), total.alias("n_repeated_words"), "passages",
                    F.array_sort("other_ids").alias("other_ids")))


def _lowest(grams: np.ndarray, begin: int, end: int) -> np.ndarray:
    """The minimiser of each window of 50 words in a text whose words are begin to end."""
    if end - begin < SPREAD + AHEAD - 1:
        return np.zeros(0, np.int64)
    view = np.lib.stride_tricks.sliding_window_view(grams[begin : end - AHEAD + 1], SPREAD)
    return view.argmin(axis=1) + np.arange(len(view))


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found = split_words(batch["text"])
        grams, keys = combine(found.hashes, GRAM), combine(found.hashes, AHEAD)
        places = [np.unique(_lowest(grams, a, b)) for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())]
        owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
        place = np.concatenate(places)
        yield pa.RecordBatch.from_arrays([
            pa.array(keys[found.bounds[owner] + place].view(np.int64)), batch["id"].take(pa.array(owner)),
            pa.array(place.astype(np.int32))], names=["key", "id", "place"])


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """One binary value per length, of so many of the 4-byte values."""
    offsets = np.append(0, np.cumsum(lengths * 4)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _suffixes(words: int):
    """The hashes of the words after and, backwards, before each place that is among the
    places of its text: as far as the windows reach whose minimiser it is. The first of these
    begins as many words before the place as `behind` has, the last one `least` words."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = split_words(batch["text"])
            grams, short = combine(found.hashes, GRAM), np.maximum(found.hashes >> np.uint64(32), 1).astype(np.uint32)
            rows = [np.zeros((5, 0), np.int64)]
            for k, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                place, first, n = np.unique(_lowest(grams, a, b), return_index=True, return_counts=True)
                wanted = np.isin(place, batch["places"][k].values.to_numpy())
                least = place - first - n + 1
                size = np.minimum(words - least, b - a - place)
                rows.append(np.stack([np.full(len(place), k), place, place - first, least, size])[:, wanted])
            owner, place, most, least, size = np.concatenate(rows, axis=1)
            at = found.bounds[owner] + place
            back = np.repeat(at - 1, most) - ranges(np.zeros_like(most), most)
            yield pa.RecordBatch.from_arrays(
                [_binary(short[ranges(at, size)], size), batch["id"].take(pa.array(owner)),
                 pa.array(place.astype(np.int32)), _binary(short[back], most), pa.array(least.astype(np.int32))],
                names=["ahead", "id", "place", "behind", "least"])
    return cut


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """The 4-byte values of each binary value in a row, filled up with 0."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[values.offset : values.offset + len(values) + 1] // 4
    rows = np.zeros((len(values), width), np.uint32)
    if offsets[-1] > offsets[0]:
        rows[np.arange(width) < np.diff(offsets)[:, None]] = np.frombuffer(data, np.uint32)[offsets[0] : offsets[-1]]
    return rows


def _common(rows: np.ndarray) -> np.ndarray:
    """How many words each row has in common with the next, from the first on."""
    differ = np.ones((len(rows) - 1, rows.shape[1] + 1), bool)
    differ[:, :-1] = (rows[1:] != rows[:-1]) | (rows[1:] == 0)
    return differ.argmax(axis=1)


def _neighbours(words: int, edges: bool):
    """Passages of `words` words or more that neighbouring suffixes share: id, start, end and
    the other's id. Also the id, start and hash of each window that a neighbour may hide, and
    with edges the first and last suffix."""
    names = ["id", "start", "end", "other", "hash", "ahead", "place", "behind", "least"]
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary(), pa.int32()]

    def pack(**columns) -> pa.RecordBatch:
        arrays = {n: c if isinstance(c, pa.Array) else pa.array(c) for n, c in columns.items()}
        return pa.RecordBatch.from_arrays(
            [arrays[n].cast(k) if n in arrays else pa.nulls(len(arrays["id"]), k) for n, k in zip(names, kinds)], names=names)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if last is None and edges:
                yield pack(**{n: batch[n] for n in batch.schema.names if n in names}).slice(0, 1)
            rows = batch if last is None else pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
            last = batch.slice(batch.num_rows - 1)
            id_, place, least = (rows[n].to_numpy() for n in ("id", "place", "least"))
            ahead, behind = _matrix(rows["ahead"], words), _matrix(rows["behind"], SPREAD - 1)
            right, left = _common(ahead), _common(behind)
            other = (id_[1:] != id_[:-1]) | (place[1:] != place[:-1])
            k = np.flatnonzero(other & (right + left >= words))
            one, two = np.append(k, k + 1), np.append(k + 1, k)
            yield pack(id=id_[one], start=place[one] - np.tile(left[k], 2), end=place[one] + np.tile(right[k], 2), other=id_[two])
            # Beyond a neighbour that agrees to the right but not to the left, another may agree.
            hidden, start = np.full(len(id_), SPREAD), np.where(other, np.maximum(left + 1, words - right), SPREAD)
            hidden[1:] = start
            hidden[:-1] = np.minimum(hidden[:-1], start)
            hidden, most = np.maximum(hidden, least), (behind > 0).sum(axis=1)
            for size in range(1, SPREAD):
                k = np.flatnonzero((hidden <= size) & (size <= most))
                whole = np.concatenate([behind[k, :size][:, ::-1], ahead[k, : words - size]], axis=1)
                k, whole = k[whole[:, -1] > 0], whole[whole[:, -1] > 0]
                if len(k):
                    yield pack(id=id_[k], start=place[k] - size, hash=_hashes(whole))
        if last is not None and edges:
            yield pack(**{n: last[n] for n in last.schema.names})
    return compare


def _hashes(rows: np.ndarray) -> np.ndarray:
    """A hash of each row's values and their order."""
    total = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        total = mix(total + column)
    return total.view(np.int64)
