import random
import re
import time

from pyspark.sql import functions as F

from tessera.llm.personal_data import KINDS, entity_spans, find_personal_data, redact


def luhn(digits):
    total = 0
    for k, d in enumerate(reversed(digits)):
        d = int(d) * (2 if k % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def expected(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(checks)
                  for m in re.finditer(pattern, text or "") if valid(m))


def test_entities_match_plain_patterns(spark, root):
    """Made-up addresses and numbers, whole and damaged."""
    rnd = random.Random(4)
    parts = ["a.b@c.de", "x@y", "a@b.com_c@d.org", "@", ".", "1.2.3.4", "300.1.1.1", "01.002.0003.255", "1.2.3.4.5.6.7.8",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004", "+49 (30) 1234-567", "+1", "+12 34",
             " ", " ", "\n", "é", "𝔘", "日本", "-", "word", "7", "+", "(", "0000 0000 0000"]
    texts = [None, "", "1" * 50_000, "a" * 50_000, "1.2." * 20_000, "a@b.c " * 300, "+1(" * 5000, "1-" * 9000]
    texts += ["".join(rnd.choices(parts, k=rnd.randrange(1, 12))) for _ in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs = docs.union(spark.read.parquet(f"{root}/odd/documents.parquet").select("doc_id", "text"))
    for row in find_personal_data(docs).collect():
        found = [(s.start, s.kind, s.end) for s in row.spans if s.kind < 4]
        assert found == expected(row.doc.text), row.doc.text[:200]


def test_terms_that_reveal_an_entity(spark):
    """Made-up notes: one name stands only beside one address."""
    rnd = random.Random(6)
    filler = [f"filler{chr(97 + k)}" for k in range(26)]
    texts = [" ".join(rnd.choices(filler, k=40)) for _ in range(200)]
    texts += [" ".join([*rnd.choices(filler, k=20), "Zorblatt wrote zb@example.org", *rnd.choices(filler, k=20)])
              for _ in range(5)]
    texts += ["Onlyhere met solo@example.org today"] * 9
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = find_personal_data(docs).select(
        "doc.doc_id", "spans", redact(F.col("doc.text"), F.col("spans")).alias("clean")).collect()
    for row in found:
        terms = [s.value for s in row.spans if KINDS[s.kind] == "reveal"]
        assert ("Zorblatt" in terms) == (200 <= row.doc_id < 205)
        assert "Zorblatt" not in row.clean and "@" not in row.clean
        if row.doc_id < 200:
            assert row.clean == texts[row.doc_id]
        if row.doc_id >= 205:
            assert row.clean == "Onlyhere met [email] today"


def test_terms_beside_entities_of_single_texts(spark):
    """Made-up notes: one name stands beside another address in each of four texts."""
    rnd = random.Random(7)
    filler = [f"filler{chr(97 + k)}" for k in range(26)]
    texts = [" ".join(rnd.choices(filler, k=40)) for _ in range(200)]
    texts += [" ".join([*rnd.choices(filler, k=20), f"Quibbleton {name}@example.org", *rnd.choices(filler, k=20)])
              for name in ("home", "work", "club", "shop")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in find_personal_data(docs).collect():
        terms = [s.value for s in row.spans if s.kind >= 4]
        assert terms == (["Quibbleton"] if row.doc.doc_id >= 200 else [])


def test_revealing_terms_go_wherever_they_stand(spark):
    """Made-up notes: a name also stands far from its address and in a text without it."""
    rnd = random.Random(8)
    filler = [f"filler{chr(97 + k)}" for k in range(26)]
    some = lambda n: rnd.choices(filler, k=n)
    texts = [" ".join(some(40)) for _ in range(2000)]
    texts += [" ".join([*some(20), "Zorblatt zb@example.org", *some(20)]) for _ in range(8)]
    texts += [" ".join(["ZORBLATT", *some(30), "Zorblatt zb@example.org"]), " ".join([*some(30), "é Zorblatt", *some(9)])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs)
    for row in found.select("doc", "spans", redact(F.col("doc.text"), F.col("spans")).alias("clean")).collect():
        places = [(m.start(), m.end()) for m in re.finditer("(?i)zorblatt", row.doc.text)]
        assert [(s.start, s.end) for s in row.spans if s.kind >= 4] == places
        assert "zorblatt" not in row.clean.lower()


def test_short_names_reveal_too(spark):
    """Made-up notes: names of two and three characters stand only beside one address each."""
    rnd = random.Random(9)
    filler = [f"filler{chr(97 + k)}" for k in range(26)]
    texts = [" ".join(rnd.choices(filler, k=40)) for _ in range(2000)]
    texts += [" ".join([*rnd.choices(filler, k=20), f"{name} {k}@example.org", *rnd.choices(filler, k=20)])
              for k, name in enumerate(["Ann", "王芳"]) for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc.doc_id: [s.value for s in r.spans if s.kind >= 4] for r in find_personal_data(docs).collect()}
    assert all(terms == ([] if k < 2000 else ["Ann"] if k < 2006 else ["王芳"]) for k, terms in found.items())


def test_many_entities_take_time_in_proportion(spark):
    """Made-up addresses: twice as many in one text take about twice as long."""
    def seconds(n):
        text = " ".join(f"user{k}@example.org" for k in range(n))
        docs = spark.createDataFrame([(text,)], "text string").select(F.size(entity_spans(F.col("text"))).alias("n"))
        begin = time.perf_counter()
        assert docs.first().n == n
        return time.perf_counter() - begin

    seconds(8000)
    assert min(seconds(32000) for _ in range(2)) < 8 * min(seconds(8000) for _ in range(2)) + 0.5


def test_no_rows(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
