import hashlib
import random

import pyarrow as pa
import pytest

from tessera.llm.chat import CONTROLS, conversation_digests, escape, format_conversations, read_turns, unescape

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def made_up_turns(seed, n=400):
    """Made-up turns, many of them with control strings or their escaped forms."""
    rnd = random.Random(seed)
    pieces = [*CONTROLS, *(c[0] + "\\" + c[1:] for c in CONTROLS), *(c[0] + "\\\\" + c[1:] for c in CONTROLS),
              "<", "[", "\\", "|", "[s>", "ok ", "Ä🙂", "\n"]
    text = lambda: rnd.choice([None, "", "".join(rnd.choices(pieces, k=rnd.randrange(9)))])
    rows = [(rnd.choice([None, 1, 1, 1, *range(2, 60)]), rnd.choice([None, *range(9)]),
             rnd.choice(["user", "assistant", "assistant", None, "a\n<|im_sep|>b"]), text(), "x") for _ in range(n)]
    return rows + rows[:20]


def conversations(rows):
    found = {}
    for key, turn, role, text, _ in rows:
        found.setdefault(key, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    return {key: [(role.decode(), text.decode()) for *_, role, text in sorted(turns)] for key, turns in found.items()}


def digests(turns):
    loss = "".join(text for role, text in turns if role == "assistant")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    return len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)


@pytest.mark.parametrize("seed", [1, 2])
def test_formatted_conversations_read_back_as_given(spark, seed):
    rows = made_up_turns(seed)
    found = format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    wanted = conversations(rows)
    assert {r.conv_id: read_turns(r.text) for r in found} == wanted and len(found) == len(wanted)
    for row in found:
        learnt = [unescape(row.text[s.start : s.end]) for s in row.loss]
        assert learnt == [text for role, text in wanted[row.conv_id] if role == "assistant"]


@pytest.mark.parametrize("part_bytes", [1 << 22, 40])
def test_digests_do_not_depend_on_parts(spark, monkeypatch, part_bytes):
    monkeypatch.setattr("tessera.llm.chat.PART_BYTES", part_bytes)
    monkeypatch.setattr("tessera.llm.words.RANGE_BYTES", 60)
    from tessera.llm import chat
    batches = sorted(((k if k is not None else -1, t) for k, turns in conversations(made_up_turns(3)).items()
                      for t in turns), key=lambda r: r[0])
    table = pa.table({"id": [k for k, _ in batches], "role": [r for _, (r, _) in batches],
                      "text": [t for _, (_, t) in batches]})
    formatted = list(chat._formatted("assistant")(iter(table.to_batches(max_chunksize=7))))
    found = pa.Table.from_batches(chat._digests(iter(formatted))).to_pylist()
    wanted = {-1 if k is None else k: digests(turns) for k, turns in conversations(made_up_turns(3)).items()}
    assert {r["id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in found} == wanted
    assert len(found) == len(wanted)
    assert (max(p for b in formatted for p in b["part"].to_pylist()) > 0) == (part_bytes == 40)


def test_no_turns(spark):
    assert conversation_digests(format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0


def test_escaped_texts_hold_no_control_string():
    text = "".join(CONTROLS) + "<\\|im_end|><<s>[[INST]"
    safe = escape(pa.array([text]))[0].as_py()
    assert not any(control in safe for control in CONTROLS) and unescape(safe) == text
