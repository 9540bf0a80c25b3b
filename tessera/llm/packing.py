"""Packs tokenised documents into training sequences of a fixed length.

A document is cut into full sequences and one shorter piece; very short ones are bundled
first. How the pieces share sequences is a cutting-stock problem over the histogram of their
lengths, in steps of `STEP` tokens. Column generation solves its linear program: each new pattern is the most
valuable filling of one sequence at the current prices, found by dynamic programming. The
solution is rounded down, what it leaves is packed best-fit, and the pieces of each length
take the places of the patterns by their rank. Only the histogram reaches the driver.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import tokenizer_json, word_tokenizer
from tessera.llm.words import text_slices
from tessera.session import checkpointed

STEP = 16
#: Pieces of fewer tokens are packed in bundles of up to twice as many, so that rounding each
#: one up to whole steps doesn't waste room.
SHORT = 256

#: The linear program is solved to this share of its optimum.
GAP = 0.002


def pack(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
         sequence_tokens: int = 2048, end_token: int = 1) -> DataFrame:
    """One row per piece: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    Every document ends with end_token, so that a null or empty text is one token long.
    start counts the document's tokens before the piece, offset those before it in its
    sequence. ids_crc32 is the checksum of the piece's ids as little-endian 32-bit numbers.
    Repeated rows and null ids are packed like any other row."""
    if sequence_tokens % STEP:
        raise ValueError(f"sequence_tokens must be a multiple of {STEP}")
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = checkpointed(texts.mapInArrow(
        _cut(tokenizer, sequence_tokens, end_token),
        f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, "
        "steps int, task int, place long, inner int"))

    counts = checkpointed(pieces.groupBy("steps", "task").agg((F.max("place") + 1).alias("n")))
    before = Window.partitionBy("steps").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))),
                          ["steps", "task"])
              .withColumn("rank", F.col("before") + F.col("place")))

    demand = {row.steps: row.n for row in counts.groupBy("steps").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(patterns(demand, sequence_tokens // STEP)),
        "steps int, first long, sequences long, per_sequence long, first_sequence long, slot int")
    rank = F.col("rank") - F.col("first")
    placed = (ranked.join(F.broadcast(places), "steps")
              .filter((rank >= 0) & (rank < F.col("sequences") * F.col("per_sequence")))
              .withColumn("sequence_id", F.col("first_sequence") + rank % F.col("sequences"))
              .withColumn("slot", F.col("slot") + F.floor(rank / F.col("sequences"))))
    ahead = Window.partitionBy("sequence_id").orderBy("slot", "inner").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        F.col("id").alias(id_column), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
        F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))


def _cut(tokenizer, sequence_tokens: int, end_token: int):
    """Tokenises documents and cuts them.

    place numbers a task's pieces of equal steps. The pieces of a bundle have one place, and
    inner numbers them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_tokenizer(tokenizer.value), TaskContext.get().partitionId(), Counter()
        end = np.array([end_token], np.uint32)
        bundled = min(2 * SHORT, sequence_tokens)
        for batch in text_slices(batches, "text"):
            ids, bounds = encoder.encode(batch["text"])
            rows, source, bundle = [], [], []

            def place(items: list[list[int]]) -> None:
                steps = -(-sum(item[1] for item in items) // STEP)
                for inner, item in enumerate(items):
                    item += [steps, task, seen[steps], inner]
                seen[steps] += bool(items)

            for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                own = np.concatenate([ids[a:b], end])
                for start in range(0, len(own), sequence_tokens):
                    piece = own[start : start + sequence_tokens]
                    rows.append([start, len(piece), zlib.crc32(piece.astype("<u4")), len(own)])
                    source.append(k)
                    if len(piece) >= min(SHORT, sequence_tokens):
                        place([rows[-1]])
                        continue
                    if sum(item[1] for item in bundle) + len(piece) > bundled:
                        place(bundle)
                        bundle = []
                    bundle.append(rows[-1])
            place(bundle)
            columns = [pa.array(c) for c in zip(*rows)]
            kinds = [pa.int64()] * 4 + [pa.int32()] * 2 + [pa.int64(), pa.int32()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(source)), *(c.cast(k) for c, k in zip(columns, kinds))],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "steps", "task", "place", "inner"])
    return cut


def patterns(demand: dict[int, int], capacity: int) -> list[tuple[Counter, int]]:
    """Fillings of a sequence, each with how often it is used, that hold exactly the demand:
    so many pieces of each size from 1 to capacity."""
    sizes = sorted(demand)
    if not sizes:
        return []
    wanted = np.array([demand[s] for s in sizes], float)
    columns = [Counter({s: capacity // s}) for s in sizes]
    inverse = np.diag([1 / (capacity // s) for s in sizes])
    used, least = inverse @ wanted, 0.0
    while True:
        prices = inverse.sum(axis=0)
        value, filling = _best_filling(sizes, prices, capacity)
        # Prices divided by the best value overcharge no filling: no solution is below that.
        least = max(least, prices @ wanted / value)
        if used.sum() <= (1 + GAP) * least:
            break
        change = inverse @ np.array([filling[s] for s in sizes], float)
        ratio = np.where(change > 1e-9, used / np.maximum(change, 1e-9), np.inf)
        out = int(np.argmin(ratio))
        step = max(0.0, ratio[out])
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
        used = np.maximum(used - step * change, 0)
        used[out] = step
        columns[out] = filling
    left, chosen = Counter(demand), []
    for filling, times in zip(columns, used):
        times = min([int(times + 1e-6), *(left[s] // n for s, n in filling.items())])
        if times:
            chosen.append((filling, times))
            left.subtract({s: n * times for s, n in filling.items()})
    return chosen + [(filling, 1) for filling in _best_fit(left, capacity)]


def _best_filling(sizes: list[int], prices: np.ndarray, capacity: int) -> tuple[float, Counter]:
    """The filling of highest total price (unbounded knapsack by dynamic programming)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    array = np.array(sizes)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(array, room, side="right")
        best[room], last[room] = best[room - 1], -1
        if fits:
            values = best[room - array[:fits]] + prices[:fits]
            k = int(np.argmax(values))
            if values[k] > best[room] + 1e-12:
                best[room], last[room] = values[k], k
    filling, room = Counter(), capacity
    while room:
        if last[room] < 0:
            room -= 1
        else:
            filling[sizes[last[room]]] += 1
            room -= sizes[last[room]]
    return best[capacity], filling


def _best_fit(left: Counter, capacity: int) -> list[Counter]:
    """Packs the few pieces that rounding leaves, largest first, where least room remains."""
    fillings, room = [], []
    for size in sorted(left, reverse=True):
        for _ in range(left[size]):
            fits = [k for k, r in enumerate(room) if r >= size]
            k = min(fits, key=room.__getitem__, default=len(room))
            if k == len(room):
                fillings.append(Counter())
                room.append(capacity)
            fillings[k][size] += 1
            room[k] -= size
    return fillings


def _places(chosen: list[tuple[Counter, int]]) -> list[tuple[int, ...]]:
    """For each size in each pattern: which ranks of that size it takes, and where they go."""
    taken, sequence, rows = Counter(), 0, []
    for filling, times in chosen:
        slot = 0
        for size, each in filling.items():
            rows.append((size, taken[size], times, each, sequence, slot))
            taken[size] += each * times
            slot += each
        sequence += times
    return rows
