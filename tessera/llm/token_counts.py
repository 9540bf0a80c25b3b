"""Counts the pieces of a unigram tokenizer without producing them.

Texts are taken word by word. An Aho-Corasick automaton lists all vocabulary pieces that end
at each character; dynamic programming carries the best score and its number of pieces.
Ties go to the longest last piece, and a character outside the vocabulary costs ten more than
the worst piece. Such a character counts as its bytes if the vocabulary has a piece for every
byte; otherwise a run of them is one piece.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_slices

#: Stands for a blank in the vocabulary, and before each text.
MARK = "▁"
CACHED_WORDS = 500_000
#: Scores are multiples of 1 / _STEPS, so that their sums are exact and ties are real ones.
_STEPS = 64


class PieceCounter:
    """vocabulary lists (piece, score); by_bytes tells whether there is a piece for every byte."""

    def __init__(self, vocabulary: list[tuple[str, float]], by_bytes: bool = False):
        self.by_bytes = by_bytes
        self.unknown = min((score for _, score in vocabulary), default=0.0) - 10.0
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {piece for piece, _ in vocabulary if len(piece) == 1}
        # No piece reaches over the end of a word, unless the vocabulary has such pieces.
        inside = any(MARK in piece.lstrip(MARK) for piece, _ in vocabulary)
        self.word = re.compile(".+" if inside else f"{MARK}*[^{MARK}]+|{MARK}+", re.DOTALL)
        self.known: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        total, known = 0, self.known
        for word in self.word.findall(MARK + text.replace(" ", MARK)):
            pieces = known.get(word)
            if pieces is None:
                pieces = self._count_word(word)
                if len(word) < 100:
                    known[word] = pieces
            total += pieces
        return total

    def _count_word(self, word: str) -> int:
        scores, counts, unknown = [0.0], [0], [False]
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        at, match = next(matches, (len(word), None))
        for end, character in enumerate(word):
            best, length = None, 1
            while at == end:
                score = match[1] + scores[end + 1 - match[0]]
                if best is None or score > best:
                    best, length = score, match[0]
                at, match = next(matches, (len(word), None))
            outside = character not in self.single and (best is None or scores[end] + self.unknown > best)
            if outside:
                best, length = scores[end] + self.unknown, 1
            start = end + 1 - length
            more = 1 if not outside else len(character.encode()) if self.by_bytes else not unknown[start]
            scores.append(best)
            unknown.append(outside)
            counts.append(counts[start] + more)
        return counts[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], by_bytes: bool = False,
                 text_column: str = "text") -> DataFrame:
    """One row for each row of docs: (doc, n_tokens), doc being the whole input row.

    vocabulary and by_bytes are those of PieceCounter. Null and empty texts have no tokens;
    rows that repeat are counted each."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_column).alias("text"),
                       F.lit(0).cast("long").alias("n_tokens"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(sent.value, by_bytes)
        for batch in text_slices(batches, "text"):
            counts = [counter.count(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(counts, pa.int64())],
                                             names=["doc", "n_tokens"])

    return rows.mapInArrow(count, rows.drop("text").schema)


def piece_vocabulary(path: str) -> tuple[list[tuple[str, float]], bool]:
    """Pieces and scores of a sentencepiece model, and whether it has a piece for every byte.

    The scores of a merge model only number its pieces in the order in which they were
    merged, the most frequent first. Its piece k gets the log-probability that Zipf's law
    gives to rank k. Counts are then those of a unigram model with these pieces; they are near
    those of the merge model, which joins pairs in order instead of seeking the best sum."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    found = [(model.id_to_piece(k), model.get_score(k)) for k in every
             if not (model.is_unknown(k) or model.is_control(k) or model.is_byte(k))]
    # Runs of blanks, which are merged last, have the score -1e9 there.
    if all(score in (-k, -1e9) for k, (_, score) in enumerate(found)):
        total = math.log(sum(1 / (k + 1) for k in range(len(found))))
        found = [(piece, -math.log(k + 1) - total) for k, (piece, _) in enumerate(found)]
    return [(piece, round(score * _STEPS) / _STEPS) for piece, score in found], any(map(model.is_byte, every))
