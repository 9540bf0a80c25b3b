from pyspark.sql import functions as F

from tessera.plans import classifier as clf
from tessera.plans import posts as P
from tessera.plans import requests as rq
from tessera.sources.tables import read_table, stream_table
from tessera.streaming import aggregates as sagg
from tessera.streaming import scoring as sscore
from tessera.streaming.runner import run_available
from tests.compare import normalized


def halves(df, key):
    first = df.filter(F.abs(F.xxhash64(key)) % 2 == 0)
    second = df.filter(F.abs(F.xxhash64(key)) % 2 == 1)
    return first, second


def test_daily_totals_stream_survives_restart(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    first, second = halves(posts, "collected_at")
    data = f"{scratch}/data"
    first.write.parquet(f"{data}/posts.parquet")
    out, ckpt = f"{scratch}/totals", f"{scratch}/ckpt"
    run_available(sagg.start_daily_totals(stream_table(spark, data, "posts"), out, ckpt))
    second.write.mode("append").parquet(f"{data}/posts.parquet")
    for _ in range(2):  # a restart, then a replay with nothing new
        run_available(sagg.start_daily_totals(stream_table(spark, data, "posts"), out, ckpt))
    want = P.daily_totals(posts).drop("position")
    assert normalized(spark.read.parquet(out).collect()) == normalized(want.collect())


def test_channel_means_stream_equals_batch(spark, root, scratch):
    acq = read_table(spark, f"{root}/odd", "acquisitions")
    dim = read_table(spark, f"{root}/odd", "acq_channels")
    first, second = halves(acq, "customer_id")
    data = f"{scratch}/data"
    first.write.parquet(f"{data}/acquisitions.parquet")
    out, ckpt = f"{scratch}/means", f"{scratch}/ckpt"
    run_available(sagg.start_channel_means(stream_table(spark, data, "acquisitions"), dim, out, ckpt))
    second.write.mode("append").parquet(f"{data}/acquisitions.parquet")
    run_available(sagg.start_channel_means(stream_table(spark, data, "acquisitions"), dim, out, ckpt))
    want = sagg.channel_means_updates(acq, dim)
    assert normalized(spark.read.parquet(out).select(*want.columns).collect()) == \
        normalized(want.collect())


def test_request_stream_scores_each_request_once(spark, root, scratch):
    split = clf.train_valid_split(read_table(spark, f"{root}/sf0.001", "cell_samples"))
    model, _ = clf.fit_classifier(split, rounds=3)
    requests = read_table(spark, f"{root}/odd", "score_requests")
    first, second = halves(requests, "request_id")
    # Redeliver every request of the first half once more, hours later.
    again = first.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 5 HOURS"))
    data = f"{scratch}/data"
    first.write.parquet(f"{data}/score_requests.parquet")
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_available(sscore.start_request_scoring(stream_table(spark, data, "score_requests"),
                                               model, out, ckpt))
    second.unionByName(again).write.mode("append").parquet(f"{data}/score_requests.parquet")
    run_available(sscore.start_request_scoring(stream_table(spark, data, "score_requests"),
                                               model, out, ckpt))
    got = spark.read.parquet(f"{out}/predictions").drop("batch_id")
    want = rq.score_request_batch(requests, model)
    assert normalized(got.select(*want.columns).collect()) == normalized(want.collect())
    found = sscore.read_quarantine(spark, out)
    want = rq.request_quarantine(requests.unionByName(again))
    assert found.columns == want.columns
    assert normalized(found.collect()) == normalized(want.collect())
    assert found.filter("n_deliveries > 1").count() > 0


def test_quarantine_of_a_stream_without_output(spark, scratch):
    assert sscore.read_quarantine(spark, f"{scratch}/none").count() == 0
