import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.repeated_passages import repeated_passages


def test_finds_passages_and_their_extent(spark):
    """Made-up texts: a long and a short passage, each in several texts."""
    rnd = random.Random(3)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    long, short = fresh(140), fresh(30)
    rows, expected = [(900, None), (None, " ".join(long)), (901, ""), (902, "few words")], {}
    for k in range(40):
        before = fresh(rnd.randrange(90))
        middle = [long, short, long[:52], fresh(60)][k % 4]
        rows.append((k, " ".join(before + middle + fresh(rnd.randrange(90))).upper()))
        if k % 4 in (0, 2):
            expected[k] = [(len(before), len(before) + len(middle))]
    rows += [(50, " ".join(["again"] * 200))]
    expected[50] = [(0, 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: [tuple(p) for p in r.passages] for r in repeated_passages(docs).collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == expected[k] for k in expected if k != 50)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_common_notice_hides_no_longer_passage(spark):
    """Made-up texts: all share a notice of 35 words, some pairs also the words before it."""
    rnd = random.Random(5)
    fresh = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    notice, rows, expected = fresh(35), [], {}
    for k in range(600):
        if k % 10 < 2:
            shared = fresh(16) if k % 10 == 0 else shared
            before = fresh(rnd.randrange(20, 60))
            expected[k] = ([(len(before), len(before) + 51)], [k + 1 - 2 * (k % 10)])
        else:
            before, shared = fresh(60), []
        rows.append((k, " ".join(before + shared + notice + fresh(30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: ([tuple(p) for p in r.passages], r.other_ids) for r in repeated_passages(docs).collect()}
    assert found == expected


def expected_words(rows, size=50):
    """The word positions of each id that lie in windows found at several places."""
    places, found = defaultdict(set), defaultdict(set)
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t)))
             for i, t in rows if i is not None and t is not None]
    for i, words in texts:
        for k in range(len(words) - size + 1):
            places[tuple(words[k:k + size])].add((i, k))
    for where in places.values():
        for i, k in where if len(where) > 1 else ():
            found[i].update(range(k, k + size))
    return found


def compare(docs, size=50):
    found = {r.doc_id: r for r in repeated_passages(docs, words=size).collect()}
    expected = expected_words(docs.select("doc_id", "text").collect(), size)
    assert {i: {k for a, b in r.passages for k in range(a, b)} for i, r in found.items()} == expected
    assert all(r.n_repeated_words == len(expected[i]) for i, r in found.items())


def test_given_documents_match_brute_force(spark, root):
    compare(spark.read.parquet(f"{root}/odd/documents.parquet"))


@pytest.mark.parametrize("size", [50, 70])
def test_texts_made_of_few_parts_match_brute_force(spark, size):
    """Made-up texts of parts that recur in many orders, with repeated rows and ids."""
    rnd = random.Random(size)
    parts = [" ".join(f"w{rnd.randrange(10**6)}" for _ in range(rnd.choice([3, 12, 20, 35, 45]))) for _ in range(60)]
    rows = [(k, " ".join(rnd.choices(parts, k=rnd.randrange(9))), "clash") for k in range(500)]
    rows += rows[:20] + [(k, rows[k + 50][1], None) for k in range(20)] + [(900, "a b " * 90, None), (901, "b a " * 70, None)]
    compare(spark.createDataFrame(rows, "doc_id long, text string, id string").repartition(5), size)
