import random
import re

import pytest

from tessera.llm import decontamination
from tessera.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(doc, items):
    found, hits, ids = words(doc), set(), set()
    for item, text in items:
        pattern = words(text)
        size = min(10, len(pattern))
        windows = {tuple(pattern[k:k + size]) for k in range(len(pattern) - size + 1)} if size else set()
        for k in range(len(found) - size + 1):
            if tuple(found[k:k + size]) in windows:
                hits.update(range(k, k + size))
                ids.add(str(item))
    return len(found), sorted(hits), sorted(ids)


@pytest.mark.parametrize("pass_chars", [4_000_000, 700])
def test_matches_direct_search(spark, monkeypatch, pass_chars):
    """Made-up items and documents that quote them."""
    monkeypatch.setattr(decontamination, "PASS_CHARS", pass_chars)
    rnd = random.Random(5)
    vocabulary = ["a", "b", "Él", "日本", "x9", "the", "water", "Über", "longer", "syllable"]
    items = [(k, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 3, 9, 10, 11, 30])))) for k in range(30)]
    items = [i for i in items if len(words(i[1])) != 1] + [(90, "Zebra"), (91, None), (92, "?!"), (93, items[0][1])]
    docs = [None, "", "zebra", "ZEBRA-crossing", "zebras", "..", "a" * 3000, "b " * 2000]
    for _ in range(120):
        text = rnd.choices(vocabulary, k=rnd.choice([2, 20, 300]))
        if rnd.random() < 0.5:
            text += [rnd.choice(items)[1] or ""] + rnd.choices(vocabulary, k=3)
        docs.append(rnd.choice([" ", "-\n", "... "]).join(text))
    rows = [(k, text, "clash") for k, text in enumerate(docs)]
    found = benchmark_hits(spark.createDataFrame(rows, "doc_id long, text string, n_words string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    for row in found.collect():
        assert (row.n_words, row.hit_words, row.hit_items) == brute_force(row.doc.text, items), row.doc
        assert row.doc.n_words == "clash"


def test_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.hit_words for r in benchmark_hits(docs, items).collect()] == [[]]
    assert benchmark_hits(docs.limit(0), items).count() == 0
