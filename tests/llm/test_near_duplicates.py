import random

import pytest

from tessera.llm.near_duplicates import near_duplicates


def shingles(text, size=5):
    for space in "\t\n\v\f\r":
        text = (text or "").replace(space, " ")
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text).split(" ") if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows):
    sets = [shingles(t) for _, t in rows]
    group = {i: i for i, _ in rows}
    for a, (i, _) in enumerate(rows):
        for b, (j, _) in enumerate(rows[:a]):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = group[i], group[j]
                group = {k: min(x, y) if g in (x, y) else g for k, g in group.items()}
    return sorted((i, len(s), group[i]) for (i, _), s in zip(rows, sets))


def made_up_rows(seed, n=260):
    """Made-up texts: families of edited copies, a passage many texts share, odd rows."""
    rnd = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    passage = rnd.choices(vocabulary, k=30)
    bases = [rnd.choices(vocabulary, k=rnd.choice([3, 5, 12, 60, 150])) for _ in range(12)]
    texts = [None, "", " \n\t", "One two", "one  TWO", "one", "ÄÖ äö", "äö äö", "x " * 5000, "x " * 7000]
    while len(texts) < n:
        words = list(rnd.choice(bases))
        for _ in range(rnd.choice([0, 0, 1, 1, 2, 3, 5])):
            words[rnd.randrange(len(words))] = rnd.choice(vocabulary)
        if rnd.random() < 0.3:
            words += passage
        texts.append(rnd.choice([" ", "\n"]).join(words))
    ids = rnd.sample(range(10 * n), n)
    return list(zip(ids, texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_comparison_of_all_pairs(spark, seed):
    rows = made_up_rows(seed)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_families_are_compared_part_by_part(spark, monkeypatch):
    monkeypatch.setattr("tessera.llm.near_duplicates.PART_SHINGLES", 300)
    rows = made_up_rows(3)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_null_ids_repeated_rows_and_no_rows(spark):
    schema = "doc_id long, text string, component_id string"
    rows = [(None, "a b c d e f", "x"), (4, "a b c d e f", None), (4, "a b c d e f", None), (9, "a b c d e f", "y")]
    found = near_duplicates(spark.createDataFrame(rows, schema))
    assert sorted(map(tuple, found.collect()), key=str) == [(4, 2, 4), (4, 2, 4), (9, 2, 4), (None, 2, None)]
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
