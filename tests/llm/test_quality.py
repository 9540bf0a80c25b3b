import random
import re
from collections import Counter

from tessera.llm.quality import judge_quality, without_frequent_lines

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark, root):
    rnd = random.Random(8)
    texts = [None, "", "\n\n", " \v a", "a b c", "a b c a", "a b c a b c", "a a a a a", "x y " * 9000, "é b # |\n# |\n"]
    texts += [rnd.choice([" ", "\n", "\t\r"]).join(rnd.choices("abcdefgh#é", k=rnd.randrange(80))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, source string")
    docs = docs.unionByName(spark.read.parquet(f"{root}/odd/documents.parquet").select(docs.columns))
    found = judge_quality(docs).collect()
    assert len(found) == docs.count()
    expected = Counter((r.doc_id, *measures(r.text)) for r in docs.collect())
    assert Counter(tuple(r)[:6] for r in found) == expected
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)


def test_frequent_lines_deplete_documents(spark):
    """Made-up pages: a long notice on every page of one host, with and without own text."""
    own = lambda k: " ".join(f"w{k}x{j}" for j in range(70))
    notice = " ".join(f"notice{j}" for j in range(60))
    rows = [(k, f"{notice.upper()} \n{own(k)}", "a") for k in range(8)]
    rows += [(k, f"{notice}\nshort {k}", "a") for k in range(8, 12)] + [(20, notice, "b"), (8, f"{notice}\nshort 8", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = judge_quality(docs, most_documents=5).collect()
    assert {r.doc_id for r in found if r.kept} == {*range(8), 20} and len(found) == len(rows)
    assert {r.doc_id: r.n_removed_words for r in found} == {k: 60 * (k not in (0, 20)) for k in [*range(12), 20]}
    assert judge_quality(docs.limit(0)).count() == 0


def test_lines_are_counted_by_document_and_removed(spark):
    """Made-up pages: many rows of one document make no line frequent."""
    notice = " ".join(f"notice{j}" for j in range(60))
    rows = [(1, f"{notice}\nrow {k}", "a", "x") for k in range(60)] + [(2, notice, "a", "x"), (None, None, "a", "x")]
    rows += [(k, f"own {k}\n Common Line\n\nlast", "b", "x") for k in range(10, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, places string")
    found = judge_quality(docs, most_documents=5).collect()
    assert all(r.n_removed_words == 0 for r in found if r.doc_id in (1, 2, 10, None)) and len(found) == len(rows)
    clean = without_frequent_lines(docs, most_documents=5)
    assert clean.columns == docs.columns
    expected = [(i, f"own {i}\n" if i and i > 10 else t, h, x) for i, t, h, x in rows]
    assert sorted(map(tuple, clean.collect()), key=str) == sorted(expected, key=str)
