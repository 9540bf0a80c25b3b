import hashlib
import re

from pyspark.sql import functions as F

from tessera.llm.fill_in_middle import fill_in_middle, restore

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", " \r\n\tx\n", "ends in <\n<S\nP>\n$1\\", "holds <M>\n",
         "Ä🙂\n𝔘\n中文\n", "x" * 300_000, "line\n" * 60_000, "a b\n\n" * 3000 + "<", "a\nb", "  \x85 \x0b\n\x0c"]


def expected(key, text, percent=100, spm_percent=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    before, middle, after = ("".join(units[s]) for s in (slice(0, a), slice(a, b), slice(b, None)))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(units), "plain", text
    if h[3] % 100 < spm_percent:
        return len(units), "spm", f"<S>{after}<P>{before}<M>{middle}"
    return len(units), "psm", f"<P>{before}<S>{after}<M>{middle}"


def test_cuts_every_text_at_its_lines_and_restores_it(spark):
    rows = [(i if i else None, text, "x", i) for i, text in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fill_in_middle(docs).select("doc.doc_id", "doc.text", "n", "form", "output",
                                        restore(F.col("output"), F.col("form")).alias("restored")).collect()
    assert len(found) == len(rows)
    for row in found:
        assert (row.n, row.form, row.output) == expected(row.doc_id, row.text)
        assert row.restored == (row.text or "")
    assert {row.form for row in found} == {"plain", "spm", "psm"}


def test_shares_of_rearranged_texts(spark):
    docs = spark.createDataFrame([(i, f"a\n{i}\nb") for i in range(300)], "doc_id long, text string")
    found = fill_in_middle(docs, percent=60, spm_percent=20).select("doc.*", "n", "form", "output").collect()
    assert all((r.n, r.form, r.output) == expected(r.doc_id, r.text, 60, 20) for r in found)
    assert fill_in_middle(docs.limit(0)).count() == 0
