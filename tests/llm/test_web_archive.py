import base64
import hashlib
import os

from pyspark.sql import functions as F

from tessera.llm.web_archive import read_archive, read_manifest, write_archive


def test_round_trip(spark, root, scratch):
    pages = spark.read.parquet(f"{root}/sf0.01/pages.parquet").select("page_id", "url", "html")
    odd = [(-1, None, None), (-2, "a b\n", ""), (-3, "u", "twice"), (-4, "u", "twice"), (-4, "u", "twice"),
           (None, "u", "alone"), (-9, "u", "é" * 200_000)]
    pages = pages.union(spark.createDataFrame(odd, pages.schema))
    # Other numbers of tasks and another order of rows give the same files.
    manifests = [write_archive(p, f"{scratch}/{k}", roll_bytes=100_000, shard_records=50).collect()
                 for k, p in (("a", pages), ("b", pages.withColumn("id", F.lit("clash")).repartition(7)))]
    files = lambda k: {f: open(f"{scratch}/{k}/{f}", "rb").read() for f in os.listdir(f"{scratch}/{k}")
                       if f.endswith(".warc.gz")}
    assert files("a") == files("b") and len(files("a")) == len(manifests[0]) > 4
    rows = pages.collect()
    smallest = {}
    for r in rows:
        if r.page_id is not None:
            smallest[r.html or ""] = min(r.page_id, smallest.get(r.html or "", r.page_id))
    expected = []
    for r in rows:
        html = (r.html or "").encode()
        first = smallest.get(r.html or "", r.page_id)
        refers = first if r.page_id is not None and first != r.page_id else None
        expected.append((r.page_id, len(html), base64.b32encode(hashlib.sha1(html).digest()).decode(),
                         "response" if refers is None else "revisit", refers, html if refers is None else None))
    found = read_archive(read_manifest(spark, f"{scratch}/a")).collect()
    plain = [(*r[:5], None if r.payload is None else bytes(r.payload)) for r in found]
    assert sorted(plain, key=str) == sorted(expected, key=str)


def test_no_rows(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(write_archive(pages, f"file://{scratch}/none")).count() == 0
