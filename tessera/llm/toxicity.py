"""Scores texts for toxicity with a bidirectional recurrent network over words.

Each word enters by two vectors: one for the whole word, one for its characters (its
beginnings and endings), which also reaches words never seen in training. Two recurrent
layers read windows of `WINDOW` words that overlap by half; attention pools their states. A
text scores as high as its worst window. The network is trained in numpy on a bounded sample
of labelled texts. Only texts are labelled, so training first gives every window the label
of its text, and then takes only the worst window of each toxic text as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.recurrent import Adam, Trace, gru_gradients, run_gru
from tessera.llm.sampling import sample_by_label
from tessera.llm.words import ranges, text_bytes, text_slices

WINDOW, STRIDE = 32, 16
UNITS, WIDTH = 8, 8
_SLOTS = 1 << 13
#: Words and affixes found in fewer sampled texts are ignored.
FEWEST_TEXTS = 5
#: Bytes taken from the beginning (positive) or end (negative) of a word.
_AFFIXES = (3, 4, 5, 6, -4)
_TOGETHER = 4096

_FOLD = np.array([c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 0
                  for c in range(256)], np.uint8)


def word_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table slots (words, 1 + affixes) of all words, and the n + 1 bounds of each text's words."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), _FOLD[data], np.zeros(8, np.uint8)])
    inside = padded[8:-8] > 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    length = (ends - starts).astype(np.uint64)
    eights = np.ndarray(len(padded) - 7, "<u8", padded.tobytes(), strides=(1,))
    head, tail = eights[starts + 8], eights[ends]
    short = np.where(length >= 8, np.uint64(2**64 - 1), (np.uint64(1) << (8 * (length % 8))) - np.uint64(1))
    parts = [(head & short) * np.uint64(0xD6E8FEB86659FD93) + (tail >> np.uint64(8)) * (length > 8) + length]
    for size in _AFFIXES:
        keep = np.uint64(2 ** (8 * abs(size)) - 1)
        parts.append(head & short & keep if size > 0 else tail >> np.uint64(64 + 8 * size))
    slots = np.stack(parts, axis=1) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(51)
    return (slots.astype(np.int32) + np.arange(len(parts), dtype=np.int32) * _SLOTS,
            np.searchsorted(starts, offsets))


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indices (windows, WINDOW) of all overlapping windows, -1 where a text has ended,
    and the text each belongs to. Every text has one window at least."""
    size = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(size - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(size)), count)
    start = bounds[owner] + ranges(np.zeros(len(count), np.int64), count) * STRIDE
    place = start[:, None] + np.arange(WINDOW)
    return np.where(place < bounds[owner + 1][:, None], place, -1), owner


class ToxicityModel:
    def __init__(self, seed: int = 0):
        rnd = np.random.default_rng(seed)
        normal = lambda *shape: rnd.normal(0, 0.3, shape).astype(np.float32)
        self.weights = {"table": normal(_SLOTS * (1 + len(_AFFIXES)), WIDTH) / 3,
                        "in0": normal(3 * UNITS, 2 * WIDTH), "in1": normal(3 * UNITS, 2 * WIDTH),
                        "own0": normal(3 * UNITS, UNITS), "own1": normal(3 * UNITS, UNITS),
                        "attention": normal(2 * UNITS), "out": normal(2 * UNITS), "bias": np.zeros(1, np.float32)}

    def vectors(self, slots: np.ndarray) -> np.ndarray:
        """Word and character vectors of each word, and zeros for a missing one at the end."""
        table = self.weights["table"]
        vectors = np.zeros((len(slots) + 1, 2 * WIDTH), np.float32)
        vectors[:-1, :WIDTH] = table[slots[:, 0]]
        for k in range(1, slots.shape[1]):
            vectors[:-1, WIDTH:] += table[slots[:, k]]
        return vectors

    def _read(self, vectors: np.ndarray, part: np.ndarray, traces=(None, None)):
        w = self.weights
        words = [vectors.take(part[:, t], axis=0).T for t in range(WINDOW)]
        ahead = run_gru(lambda t: w["in0"] @ words[t], w["own0"], WINDOW, traces[0])
        back = run_gru(lambda t: w["in1"] @ words[-1 - t], w["own1"], WINDOW, traces[1])[::-1]
        states = np.stack([np.concatenate(pair) for pair in zip(ahead, back)])
        attention = np.einsum("h,thb->tb", w["attention"], states)
        attention[(part < 0).T] = -30
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,thb->hb", attention, states)
        score = 1 / (1 + np.exp(-(w["out"] @ pooled + w["bias"])))
        return words, states, attention, pooled, score

    def scores(self, slots: np.ndarray, place: np.ndarray) -> np.ndarray:
        found = [np.zeros(0, np.float32)]
        for k in range(0, len(place), _TOGETHER):
            part = place[k : k + _TOGETHER]
            real = part[part >= 0]
            first, last = (int(real.min()), int(real.max()) + 1) if len(real) else (0, 0)
            found.append(self._read(self.vectors(slots[first:last]), np.where(part < 0, -1, part - first))[-1])
        return np.concatenate(found)

    def train(self, slots: np.ndarray, place: np.ndarray, owner: np.ndarray, toxic: np.ndarray,
              steps: int = 350) -> None:
        label = toxic[owner]
        # What few texts have says nothing of others.
        texts, ends = np.zeros(len(self.weights["table"]), np.int32), np.searchsorted(owner, np.arange(len(toxic) + 1))
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            texts[np.unique(slots[place[a:b][place[a:b] >= 0]])] += 1
        self.rare = texts < FEWEST_TEXTS
        self.weights["table"][self.rare] = 0
        self._fit(slots, place, label, np.ones(len(place)), steps)
        for _ in range(2):
            score, worst = self._worst(slots, place, owner, len(toxic))
            # Of a toxic text only the worst window is sure to be toxic. Clean windows that
            # look toxic are seen more often.
            weight = np.where(label == 1, score == worst[owner], 0.05 + score)
            self._fit(slots, place, label, weight, steps)
        self._centre(self._worst(slots, place, owner, len(toxic))[1], toxic)

    def _worst(self, slots, place, owner, texts: int) -> tuple[np.ndarray, np.ndarray]:
        score, worst = self.scores(slots, place), np.zeros(texts, np.float32)
        np.maximum.at(worst, owner, score)
        return score, worst

    def _centre(self, worst: np.ndarray, toxic: np.ndarray) -> None:
        """Moves the bias so that 0.5 parts the sampled texts with the fewest errors."""
        order = np.argsort(worst)
        errors = np.concatenate([[0], np.cumsum(2 * toxic[order] - 1)])
        best = np.flatnonzero(errors == errors.min())
        best = int(best[len(best) // 2])
        if 0 < best < len(worst):
            cut = np.clip(worst[order[best - 1 : best + 1]], 1e-6, 1 - 1e-6)
            self.weights["bias"] -= np.log(cut / (1 - cut)).mean()

    def _fit(self, slots, place, label, weight, steps: int, batch: int = 192) -> None:
        rnd, adam, w = np.random.default_rng(1), Adam(self.weights, 0.01), self.weights
        if not 0 < label.sum() < len(label):
            steps = 0
        chance = weight / np.where(label == 1, 2 * weight[label == 1].sum(), 2 * weight[label == 0].sum())
        for step in range(steps):
            adam.rate = 0.01 * (1 - step / steps) + 0.0005
            chosen = rnd.choice(len(place), batch, p=chance)
            used, part = np.unique(place[chosen], return_inverse=True)
            own = slots[used[used >= 0]]
            part = part.reshape(batch, WINDOW) - int(used[0] < 0)
            traces = (Trace([], [], [], []), Trace([], [], [], []))
            words, states, attention, pooled, score = self._read(self.vectors(own), part, traces)
            off = ((score - label[chosen]) / batch).astype(np.float32)
            above = w["out"][:, None] * off
            share = np.einsum("hb,thb->tb", above, states)
            share = attention * (share - (attention * share).sum(axis=0))
            above = attention[:, None] * above + w["attention"][:, None] * share[:, None]
            gradients = {"out": pooled @ off, "bias": off.sum(keepdims=True),
                         "attention": np.einsum("tb,thb->h", share, states)}
            inputs = np.zeros((WINDOW, 2 * WIDTH, batch), np.float32)
            for k in (0, 1):
                turn, half = slice(None, None, -1 if k else 1), slice(k * UNITS, (k + 1) * UNITS)
                found, gradients[f"own{k}"] = gru_gradients(
                    list(states[turn, half]), traces[k], w[f"own{k}"], list(above[turn, half]))
                gradients[f"in{k}"] = sum(g @ x.T for g, x in zip(found, words[turn]))
                inputs[turn] += np.stack([w[f"in{k}"].T @ g for g in found])
            each = np.zeros((len(own) + 1, 2 * WIDTH), np.float32)
            np.add.at(each, part.T.ravel(), inputs.transpose(0, 2, 1).reshape(-1, 2 * WIDTH))
            gradients["table"] = np.zeros_like(w["table"])
            np.add.at(gradients["table"], own[:, 0], each[:-1, :WIDTH])
            for k in range(1, own.shape[1]):
                np.add.at(gradients["table"], own[:, k], each[:-1, WIDTH:])
            gradients["table"][self.rare] = 0
            adam.step(gradients)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         label_column: str = "toxic", toxic: int = 2000, clean: int = 4000,
                         longest: int = 5000) -> ToxicityModel | None:
    """Learns from at most `toxic` and `clean` labelled texts, those with the smallest hash of
    their id; of these, texts of more than `longest` characters are left out. None unless
    there are texts of both kinds, as nothing tells them apart then."""
    spark = docs.sparkSession
    labels = labels.select(F.xxhash64(id_column).alias("key"), F.col(id_column).alias("id"),
                           F.col(label_column).cast("int").alias("label")).filter("id is not null")
    chosen = [(row.id, row.label) for kind, n in ((1, toxic), (0, clean))
              for row in sample_by_label(labels.filter(F.col("label") == kind), n)]
    sample = spark.createDataFrame(chosen, labels.select("id", "label").schema)
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .filter(F.length("text") <= longest).join(F.broadcast(sample), "id")
            .select("text", "label").orderBy(F.xxhash64("text"), "text", "label").limit(toxic + clean).collect())
    if {row.label for row in rows} != {0, 1}:
        return None
    model = ToxicityModel()
    slots, bounds = word_features(pa.array([r.text for r in rows], pa.string()))
    model.train(slots, *windows(bounds), np.array([r.label for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """One row for each row of docs: (doc, score), doc being the whole input row.

    score is the highest of all windows, 0 for texts that are null or have no word, and for
    every text without a model."""
    if model is None:
        return docs.select(F.struct(*docs.columns).alias("doc"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(text_column).alias("text"),
                       F.lit(0.0).alias("score"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in text_slices(batches, "text"):
            slots, bounds = word_features(batch["text"])
            place, owner = windows(bounds)
            worst = np.zeros(batch.num_rows)
            np.maximum.at(worst, owner, model.scores(slots, place))
            worst[np.diff(bounds) == 0] = 0
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(worst)], names=["doc", "score"])

    return rows.mapInArrow(score, rows.drop("text").schema)
