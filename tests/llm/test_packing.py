import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.packing import pack, patterns

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "It's  we'll x　y\x1cz ́e é <|endoftext|>a<|startoftext|>", "İSTANBUL ΟΔΟΣ ΑΣ Σ", "\x85 a\x0bb",
       "x" * 20_000, "word " * 9_000, "日本語 テスト 12345 !!??", "한 ＡＢ ﬁ"]


def test_patterns_meet_the_demand_with_little_waste():
    rnd = random.Random(1)
    for demand in ({128: 5}, {3: 1}, {s: rnd.randrange(1, 5000) for s in rnd.sample(range(1, 129), 60)},
                   {s: rnd.randrange(4900, 5100) for s in range(1, 129)}):
        total = Counter()
        for filling, times in (chosen := patterns(demand, 128)):
            assert sum(s * n for s, n in filling.items()) <= 128
            total.update({s: n * times for s, n in filling.items()})
        assert total == Counter(demand)
    least = sum(s * n for s, n in demand.items()) / 128
    assert sum(times for _, times in chosen) < 1.01 * least


def test_pieces_hold_every_token_once(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.001/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-k, t) for k, t in enumerate(ODD, 1)], docs.schema))
    tokenizer = Tokenizer.from_file(TOKENIZER)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in pack(docs.repartition(3), TOKENIZER).collect():
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for doc_id, text in docs.collect():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for row in sorted(by_doc.pop(doc_id), key=lambda r: r.start):
            assert (row.start, row.doc_tokens) == (at, len(ids))
            assert zlib.crc32(ids[at:at + row.length]) == row.ids_crc32
            at += row.length
        assert at == len(ids)
    assert not by_doc
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        ends = np.cumsum([r.length for r in rows]).tolist()
        assert [r.offset for r in rows] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert sorted(by_sequence) == list(range(len(by_sequence)))


@pytest.mark.parametrize("rows", [[], [(None, None), (7, "a"), (7, "a")]])
def test_null_ids_repeated_rows_and_no_rows(spark, rows):
    found = pack(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)


def test_short_texts_fill_their_sequences(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "CASE WHEN id % 2 = 0 THEN repeat('a ', 19) END AS text")
    found = pack(docs, TOKENIZER).collect()
    tokens = sum(r.length for r in found)
    assert tokens == 3000 * 20 + 3000
    assert max(r.sequence_id for r in found) + 1 <= 1.05 * tokens / 2048 + 1
