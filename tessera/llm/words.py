"""Vectorised word splitting and hashing over whole Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = np.zeros(256, dtype=bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of text handled at once; bounds the memory of a task.
RANGE_BYTES = 1 << 20

_ASCII_LOWER = np.arange(256, dtype=np.uint8)
_ASCII_LOWER[ord("A") : ord("Z") + 1] += 32

_WEIGHTS = np.random.default_rng(20240229).integers(1, 2**63, 4096, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the n + 1 offsets of the texts in it.

    Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a batch of texts: 64-bit hashes, and where each text's words begin."""

    hashes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> list[np.ndarray]:
        """Per text, the hashes of its runs of `size` words in text order; a shorter text
        that has words gives one hash of its whole sequence."""
        rolled = combine(self.hashes, size)
        found = []
        for start, end in zip(self.bounds[:-1].tolist(), self.bounds[1:].tolist()):
            if end - start >= size:
                found.append(rolled[start : end - size + 1])
            elif end > start:
                found.append(combine(self.hashes[start:end], end - start) + np.uint64(end - start))
            else:
                found.append(rolled[:0])
        return found


def combine(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive values (none if there are fewer)."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total += hashes[k : k + count] * _WEIGHTS[k % len(_WEIGHTS)]
    return mix(total)


def split_words(texts: pa.Array, separators: np.ndarray = WHITESPACE, lower: bool = True) -> Words:
    """Splits every text at bytes marked in `separators` and hashes its words.

    `lower` folds A-Z first. Two equal words always get equal hashes; different ones get
    equal hashes with a chance of about 2^-56."""
    data, offsets = text_bytes(texts)
    starts, hashes, begin = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while begin < len(data):
        end = _cut(data, separators, begin)
        found, values = _hash_range(data[begin:end], offsets - begin, separators, lower)
        starts.append(found + begin)
        hashes.append(values)
        begin = end
    return Words(np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets))


def _cut(data: np.ndarray, separators: np.ndarray, begin: int) -> int:
    """Where to stop so that no word is cut and the range stays near RANGE_BYTES."""
    end = begin + RANGE_BYTES
    while end < len(data):
        gaps = np.flatnonzero(separators[data[end : end + 4096]])
        if len(gaps):
            return end + int(gaps[0])
        end += 4096
    return len(data)


def _hash_range(data: np.ndarray, edges: np.ndarray, separators: np.ndarray, lower: bool):
    inside = ~separators[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = edges[(edges >= 0) & (edges < len(data))]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    place = np.arange(len(data), dtype=np.int32)
    place[starts[0] :] -= np.repeat(starts.astype(np.int32), np.diff(starts, append=len(data)))
    values = (_ASCII_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1)
    values *= _WEIGHTS[place & 4095]
    values *= inside
    return starts, mix(np.add.reduceat(values, starts))


def text_slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cuts record batches so that each holds about RANGE_BYTES of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + RANGE_BYTES)))
            yield batch.slice(start, stop - start)
            start = stop


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the ranges that begin at starts, one range after the other."""
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths)
