"""Predicts the language of whole texts with a bidirectional recurrent network over bytes.

The network reads a text in stretches of `STRETCH` bytes and gives every byte a probability
for each language; a text's probabilities are the means over its bytes. It is trained in
numpy on a bounded sample of labelled texts, sent to the tasks, and applied to every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.recurrent import Adam, Trace, gru_gradients, run_gru
from tessera.llm.sampling import sample_by_label
from tessera.llm.words import text_bytes, text_slices

STRETCH = 64
UNITS = 12
#: Texts of fewer characters say little about how sure the model is of a language.
SHORT_TEXT = 100
#: Stands for the bytes missing in the last stretch of a text.
_PAD = 256
_TOGETHER = 4096


class LanguageModel:
    """Two recurrent layers, one per reading direction, and a softmax at every byte."""

    def __init__(self, languages: list[str], seed: int = 0):
        self.languages = languages
        rnd = np.random.default_rng(seed)
        normal = lambda *shape: rnd.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"in0": normal(3 * UNITS, 257), "in1": normal(3 * UNITS, 257),
                        "own0": normal(3 * UNITS, UNITS), "own1": normal(3 * UNITS, UNITS),
                        "out0": normal(len(languages), UNITS), "out1": normal(len(languages), UNITS),
                        "bias": np.zeros((len(languages), 1), np.float32)}

    def _read(self, rows: np.ndarray, traces=(None, None)) -> list[list[np.ndarray]]:
        """States of both directions at each byte; rows are (bytes, stretches)."""
        w, last = self.weights, len(rows) - 1
        ahead = run_gru(lambda t: w["in0"].take(rows[t], axis=1, mode="clip"), w["own0"], last + 1, traces[0])
        back = run_gru(lambda t: w["in1"].take(rows[last - t], axis=1, mode="clip"), w["own1"], last + 1, traces[1])
        return [ahead, back[::-1]]

    def _label(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        odds = self.weights["out0"] @ ahead
        odds += self.weights["out1"] @ back
        odds += self.weights["bias"]
        np.exp(odds, out=odds)
        odds /= odds.sum(axis=0)
        return odds

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """For each stretch, the sum over its bytes of each language's probability."""
        total = np.zeros((len(self.languages), len(rows)), np.float32)
        for start in range(0, len(rows), _TOGETHER):
            part = np.ascontiguousarray(rows[start : start + _TOGETHER].T)
            real = part != _PAD
            for t, states in enumerate(zip(*self._read(part))):
                total[:, start : start + _TOGETHER] += self._label(*states) * real[t]
        return total.T

    def train(self, rows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 192) -> None:
        """Fits the label of every byte to its text's language; languages are drawn alike often."""
        rnd, adam, w = np.random.default_rng(1), Adam(self.weights, 0.01), self.weights
        chance = 1 / np.bincount(labels)[labels]
        chance /= chance.sum()
        for step in range(steps):
            adam.rate = 0.01 * (1 - step / steps) + 0.0005
            chosen = rnd.choice(len(rows), batch, p=chance)
            part, traces = rows[chosen].T, (Trace([], [], [], []), Trace([], [], [], []))
            states = self._read(part, traces)
            gradients = {k: np.zeros_like(v) for k, v in w.items()}
            above = ([], [])
            for t, (ahead, back) in enumerate(zip(*states)):
                off = self._label(ahead, back)
                off[labels[chosen], np.arange(batch)] -= 1
                off *= (part[t] != _PAD) / np.float32(part.size)
                gradients["bias"] += off.sum(axis=1, keepdims=True)
                for k, state in enumerate((ahead, back)):
                    gradients[f"out{k}"] += off @ state.T
                    above[k].append(w[f"out{k}"].T @ off)
            for k in (0, 1):
                turn = slice(None, None, -1 if k else 1)
                inputs, gradients[f"own{k}"] = gru_gradients(
                    states[k][turn], traces[k], w[f"own{k}"], above[k][turn])
                np.add.at(gradients[f"in{k}"].T, part[turn].ravel(), np.concatenate(inputs, axis=1).T)
            adam.step(gradients)


def stretches(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All stretches of all texts, filled up with _PAD, and the text each belongs to."""
    data, offsets = text_bytes(texts)
    lengths = np.diff(offsets)
    count = -(-lengths // STRETCH)
    owner = np.repeat(np.arange(len(lengths)), count)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = offsets[owner] + within * STRETCH
    place = start[:, None] + np.arange(STRETCH)
    inside = place < offsets[owner + 1][:, None]
    rows = np.full(place.shape, _PAD, np.int16)
    rows[inside] = data[place[inside]]
    return rows, owner


def train_language_model(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "lang", sample: int = 1500) -> LanguageModel | None:
    """A model of all languages that texts are labelled with; None without any.

    It learns from at most `sample` texts of each language, however rare, those with the
    smallest hash of id and text, and from 256 characters of each at a place that depends on
    this hash."""
    text, key = F.col(text_column), F.xxhash64(id_column, text_column)
    place = 1 + F.pmod(key, F.greatest(F.length(text) - 255, F.lit(1)))
    rows = sample_by_label(
        labelled.filter(text.isNotNull() & F.col(label_column).isNotNull())
        .select(key.alias("key"), F.substring(text, place.cast("int"), F.lit(256)).alias("text"),
                F.col(label_column).alias("label")), sample)
    languages = sorted({row.label for row in rows})
    if not languages:
        return None
    parts, owner = stretches(pa.array([row.text for row in rows], pa.string()))
    labels = np.array([languages.index(row.label) for row in rows])[owner]
    model = LanguageModel(languages)
    if len(parts):
        model.train(parts, labels)
    return model


def predict_language(docs: DataFrame, model: LanguageModel | None, text_column: str = "text") -> DataFrame:
    """One row for each row of docs: (doc, lang_pred, score), doc being the whole input row.

    score is the mean probability of the predicted language over the text. Texts that are
    null or have no letter get 'und' and the score 0, as does every text without a model."""
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    if model is None:
        return rows
    sent = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col(f"doc.`{text_column}`").rlike(r"\p{L}"), F.lit(False))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Taken from the row itself, so that no text is sent twice.
        for batch in batches:
            text = pc.struct_field(batch["doc"], text_column)
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pc.if_else(batch["letters"], text, None)], names=["doc", "text"])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in text_slices(texts(batches), "text"):
            parts, owner = stretches(batch["text"])
            total = np.zeros((batch.num_rows, len(model.languages)))
            np.add.at(total, owner, model.probabilities(parts))
            length = total.sum(axis=1)
            best = total.argmax(axis=1)
            score = total.max(axis=1) / np.maximum(length, 1e-9)
            names = [model.languages[b] if n else "und" for b, n in zip(best.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["doc"], pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0))],
                names=["doc", "lang_pred", "score"])

    return rows.select("doc", letters.alias("letters")).mapInArrow(predict, rows.schema)


def least_score(labelled: DataFrame, model: LanguageModel, text_column: str = "text", label_column: str = "lang",
                lost: float = 0.002) -> float:
    """The score that all but a share `lost` of the texts in known languages reach.

    It is taken over all labelled texts of at least SHORT_TEXT characters, which should be
    texts that the model did not learn from."""
    known = labelled.filter(F.col(label_column).isNotNull() & (F.length(text_column) >= SHORT_TEXT))
    found = predict_language(known.select(text_column), model, text_column)
    return found.agg(F.percentile_approx("score", lost, 10_000)).first()[0] or 0.0
