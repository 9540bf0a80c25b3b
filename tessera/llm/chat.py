"""Formats conversations as training texts with a loss mask.

A turn becomes <|im_start|>role<|im_sep|>text<|im_end|>. Where a role or text holds one of
these marks, or a control string of another common template, a backslash behind its first
character breaks it. Strings that already have such backslashes get one more, so that taking
one away restores the text.

All turns of a slice are written at once: the lengths of their segments give each one's
offset, and the bytes of marks, roles and texts are scattered to these places in one buffer,
which becomes the column of formatted texts without another copy.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ranges, text_bytes, text_slices

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that no formatted role or text contains; each has "<" or "[" only in front.
CONTROLS = [START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]

_REST = "|".join(re.escape(control[1:]) for control in CONTROLS)
_CONTROL = rf"([<\[])(\\*(?:{_REST}))"
_ESCAPED = re.compile(rf"([<\[])\\(\\*(?:{_REST}))")

#: A conversation of more bytes continues in further rows.
PART_BYTES = 1 << 22

_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_DIGEST_ARROW = [("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                 ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]


def format_conversations(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text",
                         learn: str = "assistant") -> DataFrame:
    """(id, part, text, loss) for every conversation. loss lists the (start, end) of each text
    of role `learn`, in code points, end exclusive.

    Turns stand in ascending order, null turns first; ties are ordered by role and text, and
    repeated rows are kept. Null roles and texts are empty. Rows without an id form one
    conversation. One of more than PART_BYTES continues in parts 1, 2, ..., which follow each
    other in the same partition, so that no task holds a very large conversation whole."""
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                        F.coalesce(role_column, F.lit("")).alias("role"),
                        F.coalesce(text_column, F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    found = ordered.select("id", "role", "text").mapInArrow(
        _formatted(learn), f"id {kind}, part int, text string, loss array<struct<start: long, end: long>>")
    return found.withColumnRenamed("id", id_column)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted text."""
    turns = [turn.removesuffix(END).split(SEPARATOR) for turn in text.split(START)[1:]]
    return [(unescape(role), unescape(said)) for role, said in turns]


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What each conversation of `format_conversations` holds, read back from its text.

    turns_sha256 is the digest of role, line break, text, line break of every turn,
    loss_sha256 that of all texts to learn; lengths count code points."""
    kind = formatted.schema[id_column].dataType.simpleString()
    rows = formatted.select(F.col(id_column).alias("id"), "part", "text", "loss")
    return rows.mapInArrow(_digests, f"id {kind}, {_DIGESTS}").withColumnRenamed("id", id_column)


def escape(texts: pa.Array) -> pa.Array:
    """The texts without any control string."""
    return pc.replace_substring_regex(texts, _CONTROL, r"\1\\\2")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _formatted(learn: str):
    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, turns in _whole_conversations(text_slices(batches, "text")):
            yield _assemble(turns, part, learn)
    return formatted


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Regroups sorted turns so that only very large conversations continue in the next table.

    Each table comes with the number of parts that its first conversation already has."""
    held, part = None, 0
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        last = int(_beginnings(held)[-1])
        if last:
            yield part, held[:last]
            held, part = held[last:], 0
        if held.num_rows > 1 and pc.sum(pc.binary_length(held["text"])).as_py() > PART_BYTES:
            # One turn stays, to tell whether the next table continues the conversation.
            yield part, held[:-1]
            held, part = held[-1:], part + 1
    if held:
        yield part, held


def _beginnings(turns: pa.Table) -> np.ndarray:
    """Where a conversation begins."""
    codes = turns["id"].combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
    return np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])


def _assemble(turns: pa.Table, part: int, learn: str) -> pa.RecordBatch:
    roles, texts = turns["role"].combine_chunks(), turns["text"].combine_chunks()
    segments = {0: START, 1: escape(roles), 2: SEPARATOR, 3: escape(texts), 4: END}
    sources = {k: text_bytes(s) for k, s in segments.items() if not isinstance(s, str)}
    lengths = np.empty((len(turns), len(segments)), np.int64)
    for k, segment in segments.items():
        lengths[:, k] = np.diff(sources[k][1]) if k in sources else len(segment)
    ends = np.cumsum(lengths).reshape(lengths.shape)
    starts = ends - lengths

    buffer = pa.allocate_buffer(int(ends[-1, -1]))
    written = np.frombuffer(buffer, np.uint8)
    for k, segment in segments.items():
        if k in sources:
            written[ranges(starts[:, k], lengths[:, k])] = sources[k][0]
        else:
            written[starts[:, k, None] + np.arange(len(segment))] = np.frombuffer(segment.encode(), np.uint8)

    first = _beginnings(turns)
    characters = np.r_[0, np.cumsum((written & 0xC0) != 0x80, dtype=np.int32)]
    learnt = np.flatnonzero(pc.equal(roles, learn).to_numpy(zero_copy_only=False))
    origin = characters[starts[first, 0]][np.searchsorted(first, learnt, side="right") - 1]
    spans = [pa.array((characters[place[learnt, 3]] - origin).astype(np.int64)) for place in (starts, ends)]
    bounds = np.r_[starts[first, 0], len(written)].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [turns["id"].combine_chunks().take(pa.array(first)),
         pa.array([part] + [0] * (len(first) - 1), pa.int32()),
         pa.StringArray.from_buffers(len(first), pa.py_buffer(bounds), buffer),
         pa.ListArray.from_arrays(pa.array(np.searchsorted(learnt, np.r_[first, len(turns)]), pa.int32()),
                                  pa.StructArray.from_arrays(spans, names=["start", "end"]))],
        names=["id", "part", "text", "loss"])


class _Digest:
    """What has been read of a conversation so far."""

    def __init__(self, key):
        self.key, self.turns, self.loss = key, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def read(self, text: str, loss: list[dict[str, int]]) -> None:
        for role, said in read_turns(text):
            self.turns.update(f"{role}\n{said}\n".encode())
            self.n_turns += 1
        for span in loss:
            learnt = unescape(text[span["start"] : span["end"]])
            self.loss.update(learnt.encode())
            self.loss_chars += len(learnt)
        self.formatted_chars += len(text)

    def row(self) -> dict:
        return {"id": self.key, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.loss.hexdigest(),
                "formatted_chars": self.formatted_chars}


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, whose parts follow each other."""
    current = None
    for batch in batches:
        schema, done = pa.schema([("id", batch.schema.field("id").type), *_DIGEST_ARROW]), []
        for row in batch.to_pylist():
            if row["part"] == 0:
                done += [current.row()] if current else []
                current = _Digest(row["id"])
            current.read(row["text"], row["loss"])
        yield pa.RecordBatch.from_pylist(done, schema=schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.row()], schema=schema)
