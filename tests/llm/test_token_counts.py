import os
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tessera.llm.token_counts import PieceCounter, count_tokens, piece_vocabulary

ODD = ["", " ", "  ", "a  b ", "日本語 テスト", "x" * 3000, "\n\t", "<unk>", "▁a▁", "é𝔘𝔘𝔘 b𝔘", "a<unk>𝔘", "𝔘 𝔘", " " * 40 + "a"]


def field(number, value):
    """One field of a protocol buffer message."""
    if isinstance(value, int):
        tag, data = 0, number_bytes(value)
    elif isinstance(value, float):
        tag, data = 5, struct.pack("<f", value)
    else:
        tag, data = 2, number_bytes(len(value)) + value
    return number_bytes(number << 3 | tag) + data


def number_bytes(value):
    found = b""
    while value > 127:
        found += bytes([value & 127 | 128])
        value >>= 7
    return found + bytes([value])


def reference(vocabulary, by_bytes):
    """Counts by sentencepiece's own unigram model of the vocabulary."""
    unknown, byte = 2, 6
    pieces = [("<unk>", 0.0, unknown)] + [(p, s, 1) for p, s in vocabulary]
    pieces += [(f"<0x{k:02X}>", 0.0, byte) for k in range(256)] if by_bytes else []
    data = b"".join(field(1, field(1, p.encode()) + field(2, s) + field(3, kind)) for p, s, kind in pieces)
    unigram = field(3, 1) + field(35, int(by_bytes)) + field(40, 0) + field(41, 2**32 - 1) + field(42, 2**32 - 1) + field(43, 2**32 - 1)
    blanks_stay = field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1)
    model = SentencePieceProcessor(model_proto=data + field(2, unigram) + field(3, blanks_stay))
    return lambda text: len(model.encode(text))


@pytest.mark.parametrize("by_bytes", [False, True])
@pytest.mark.parametrize("seed", range(4))
def test_small_vocabularies_with_many_ties(seed, by_bytes):
    rnd = random.Random(seed)
    pieces = {"".join(rnd.choices("ab▁c", k=rnd.randrange(1, 5))) for _ in range(25)} | {"▁"}
    if seed % 2:
        pieces = {p for p in pieces if "▁" not in p.lstrip("▁")}
    vocabulary = [(p, -float(rnd.randrange(1, 4))) for p in sorted(pieces)]
    count, expected = PieceCounter(vocabulary, by_bytes).count, reference(vocabulary, by_bytes)
    for text in ODD + ["".join(rnd.choices("abcdé ", k=rnd.randrange(30))) for _ in range(500)]:
        assert count(text) == expected(text), text


def test_whole_vocabulary(spark, root):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, by_bytes = piece_vocabulary(path)
    expected, merged = reference(vocabulary, by_bytes), SentencePieceProcessor(model_file=path)
    docs = spark.read.parquet(f"{root}/odd/documents.parquet").selectExpr("doc_id", "text", "1 as n_tokens")
    rows = count_tokens(docs, vocabulary, by_bytes).collect()
    for row in rows:
        assert row.n_tokens == expected(row.doc.text or ""), row.doc
    # Near the counts of the merge model that the pieces are from.
    total = sum(len(merged.encode(row.doc.text or "")) for row in rows)
    assert abs(sum(row.n_tokens for row in rows) / total - 1) < 0.05
    assert count_tokens(docs.limit(0), vocabulary, by_bytes).count() == 0
