"""A missing table counts as empty; a damaged one never does."""

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.plans.posts import upsert_snapshots
from tessera.plans.tables_io import (
    _Store, current_table, merge_table, replace_with_rejects, stage_table, table_version)
from tessera.sources.json_records import with_payload_check
from tessera.sources.tables import read_table, stream_table
from tessera.streaming.runner import read_output, run_available

SCHEMA = StructType([StructField("a", LongType())])


def damage(folder):
    """Overwrites the end of every Parquet file with made-up bytes."""
    for path in stored_files(folder):
        if path.endswith(".crc"):
            os.remove(path)
        elif path.endswith(".parquet"):
            with open(path, "r+b") as file:
                file.seek(-8, os.SEEK_END)
                file.write(b"damaged!")


def stored_files(folder):
    return sorted(os.path.join(place, name) for place, _, names in os.walk(folder) for name in names)


def test_upsert_over_a_damaged_table_fails_and_leaves_it(spark, root, scratch):
    posts, path = read_table(spark, f"{root}/sf0.001", "posts"), f"{scratch}/posts"
    upsert_snapshots(spark, posts.limit(50), path)
    damage(path)
    before = stored_files(path)
    with pytest.raises(Exception):
        upsert_snapshots(spark, posts, path)
    assert stored_files(path) == before


def test_output_of_a_stream(spark, scratch):
    assert read_output(spark, f"{scratch}/none", SCHEMA).count() == 0
    spark.range(5).toDF("a").write.parquet(f"{scratch}/some")
    assert read_output(spark, f"{scratch}/some", SCHEMA).count() == 5
    damage(f"{scratch}/some")
    with pytest.raises(Exception):
        read_output(spark, f"{scratch}/some", SCHEMA).collect()


def test_stream_reads_files_that_arrive_next_to_a_single_one(spark, scratch):
    def put(name, rows):
        spark.range(rows).toDF("a").coalesce(1).write.parquet(f"{scratch}/new-{name}")
        part = next(f for f in os.listdir(f"{scratch}/new-{name}") if f.endswith(".parquet"))
        os.makedirs(f"{scratch}/in", exist_ok=True)
        shutil.copy(f"{scratch}/new-{name}/{part}", f"{scratch}/in/{name}.parquet")

    def drain():
        run_available(stream_table(spark, f"{scratch}/in", "t").writeStream.format("parquet")
                      .option("checkpointLocation", f"{scratch}/state").trigger(availableNow=True)
                      .start(f"{scratch}/out"))
        return spark.read.parquet(f"{scratch}/out").count()

    put("t", 3)
    put("t_other", 100)
    assert drain() == 3
    put("t-2", 4)
    assert drain() == 7


@pytest.mark.parametrize("payload, reason", [
    ('[{"sample_id":1}]', None), (' [ {"sample_id":1} ] \n', None), ('[{"sample_id":1,"x":{"k":1,"k":2}}]', None),
    ('[{"sample_id":1}] junk', "not_json"), ('[{"sample_id":1}]]', "not_json"), ('[{"sample_id":1}]}', "not_json"),
    ("[]x", "not_json"), ("[][", "not_json"), ("[],[]", "not_json"), ("", "not_json"), ("1", "not_array"),
    ('{"sample_id":1}', "not_array"), ("[1]", "bad_record"), (None, "null_payload")])
def test_only_whole_json_texts_are_payloads(spark, payload, reason):
    rows = spark.createDataFrame([(payload,)], "payload string")
    assert with_payload_check(rows, "payload", "sample_id", ["x1"]).first().reason == reason


def test_two_upserts_at_once_both_stay(spark, scratch):
    """A second writer publishes while the first one is still merging."""
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "a long")
    path, waiting = f"{scratch}/t", [rows(2, 3)]

    def merge(new):
        def merged(stored):
            if waiting:
                merge_table(spark, path, merge(waiting.pop()))
            return new if stored is None else stored.union(new).distinct()
        return merged

    assert sorted(r.a for r in merge_table(spark, path, merge(rows(1))).collect()) == [1, 2, 3]
    assert sorted(r.a for r in current_table(spark, path).collect()) == [1, 2, 3]
    assert sorted(r.a for r in table_version(spark, path, 1).collect()) == [2, 3]


def test_two_replacing_loads_at_once_make_two_versions(spark, scratch):
    path = f"{scratch}/t"
    staged = [stage_table(spark.range(n).toDF("a"), path) for n in (3, 4, 5)]
    with ThreadPoolExecutor(3) as pool:
        assert sorted(pool.map(lambda load: load.publish(), staged)) == [1, 2, 3]
    assert sorted(table_version(spark, path, v).count() for v in (1, 2, 3)) == [3, 4, 5]


def test_a_taken_version_number_is_not_replaced(spark, scratch):
    path = f"{scratch}/t"
    store = _Store(spark, path)
    first, second = (stage_table(spark.range(n).toDF("a"), path).folder for n in (1, 2))
    assert store.publish(1, first) and not store.publish(1, second)
    assert store.load_of(1) == first and current_table(spark, path).count() == 1


def test_a_load_that_cannot_keep_its_rejects_is_not_published(spark, scratch):
    good, bad = spark.range(3).toDF("a"), spark.range(2).select(F.raise_error(F.lit("lost")).alias("a"))
    replace_with_rejects(spark.range(9).toDF("a"), good, scratch, "t")
    with pytest.raises(Exception, match="lost"):
        replace_with_rejects(good, bad, scratch, "t")
    assert current_table(spark, f"{scratch}/t").count() == 9
    assert current_table(spark, f"{scratch}/t_quarantine").count() == 3
