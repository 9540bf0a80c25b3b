import pytest
from pyspark.sql import functions as F

from tessera import jobs
from tessera.operators.constraints import ConstraintViolation, violations
from tessera.plans import channels as ch
from tessera.plans import posts as P
from tessera.plans.tables_io import current_table
from tessera.sources.tables import read_table


def test_strict_customer_load_keeps_previous_table(spark, root, scratch):
    acq = read_table(spark, f"{root}/odd", "acquisitions")
    dim = read_table(spark, f"{root}/odd", "acq_channels")
    clean = acq.dropna().dropDuplicates(["customer_id"])
    path = f"{scratch}/customer"
    ch.strict_customer_load(clean, dim, path)
    before = sorted(current_table(spark, path).collect())
    with pytest.raises(ConstraintViolation):
        ch.strict_customer_load(acq, dim, path)
    assert sorted(current_table(spark, path).collect()) == before


def test_one_row_tables_are_rejected(spark, root, scratch):
    acq = read_table(spark, f"{root}/sf0.001", "acquisitions").limit(1)
    dim = read_table(spark, f"{root}/sf0.001", "acq_channels")
    rules = {r["rule"] for r in ch.customer_violations(acq, dim).collect()}
    assert "min_rows" in rules
    with pytest.raises(ConstraintViolation):
        ch.load_customers(acq, dim, output_dir=f"{scratch}/out")


def test_load_quarantines_conflicting_ids(spark, scratch):
    dim = spark.createDataFrame([(1, "referral"), (2, "email marketing")], "channel_id long, name string")
    # Made-up acquisition rows: an exact repeat, a conflicting id, a null cost, an unknown channel.
    acq = spark.createDataFrame([
        (1, "referral", 10.0, 0.1, 100), (1, "referral", 10.0, 0.1, 100),
        (2, "referral", 10.0, 0.1, 100), (2, "referral", 11.0, 0.1, 100),
        (3, "email marketing", None, 0.2, 50), (4, "Referral", 5.0, 0.5, 20),
        (5, "email marketing", 4.0, 0.5, 40)],
        "customer_id long, channel string, cost double, conversion_rate double, revenue long")
    loaded, quarantine = ch.load_customers(acq, dim, output_dir=f"{scratch}/out")
    assert sorted(r["customer_id"] for r in loaded.collect()) == [1, 4, 5]
    assert {r["customer_id"]: r["channel_id"] for r in loaded.collect()} == {1: 1, 4: None, 5: 2}
    assert sorted((r["customer_id"], r["rule"]) for r in quarantine.collect()) == \
        [(2, "primary_key"), (2, "primary_key"), (3, "not_null")]
    report = ch.channel_value_report(acq, dim).collect()
    assert sorted((r["position"], r["channel_id"], r["n_customers"]) for r in report) == \
        [(1, 2, 1), (2, 1, 1)]


def test_strict_post_load_rejects_long_permalink(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    with pytest.raises(ConstraintViolation):
        P.strict_post_load(posts, f"{scratch}/post")
    loaded, quarantine = P.load_posts(posts)
    assert loaded.filter(F.char_length("permalink") > 50).count() == 0
    assert quarantine.filter(F.col("failed_rules").contains("max_length:permalink")).count() > 0


def test_snapshot_upserts_are_order_free_and_idempotent(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    old = posts.filter(F.col("collected_at") < F.lit("2025-01-01").cast("timestamp_ntz"))
    new = posts.filter(F.col("collected_at") >= F.lit("2025-01-01").cast("timestamp_ntz"))
    want = sorted(P.post_latest_snapshot(posts).collect())
    a, b = f"{scratch}/a", f"{scratch}/b"
    P.upsert_snapshots(spark, new, a)
    P.upsert_snapshots(spark, old, a)
    P.upsert_snapshots(spark, old, b)
    P.upsert_snapshots(spark, new, b)
    P.upsert_snapshots(spark, new, b)
    assert sorted(current_table(spark, a).collect()) == want
    assert sorted(current_table(spark, b).collect()) == want


def test_join_dimension_drops_unmatched_facts(spark):
    from tessera.operators.joins import join_dimension
    facts = spark.createDataFrame([(1, 1), (2, 2), (3, None), (4, 9)], "id long, channel_id long")
    dim = spark.createDataFrame([(1, "referral"), (2, "email marketing")], "cid long, name string")
    got = sorted((r["id"], r["name"]) for r in join_dimension(facts, "channel_id", dim, "cid").collect())
    assert got == [(1, "referral"), (2, "email marketing")]


def test_jobs_replace_or_extend_the_tables_at_a_location(spark, root, scratch):
    small, odd = f"{root}/sf0.001", f"{root}/odd"
    for folder in (small, odd):
        loaded = jobs.post_load(spark, folder, f"{scratch}/kept")
        assert loaded.count() == current_table(spark, f"{scratch}/kept/post").count()
    assert sorted(loaded.collect()) == sorted(jobs.post_load(spark, odd).collect())
    jobs.post_latest_snapshot(spark, small, f"{scratch}/kept")
    merged = jobs.post_latest_snapshot(spark, odd, f"{scratch}/kept")
    both = read_table(spark, small, "posts").unionByName(read_table(spark, odd, "posts"))
    assert merged.count() == both.select("post_id").distinct().count()


def test_failed_loads_keep_the_previous_table(spark, root, scratch):
    posts = read_table(spark, f"{root}/odd", "posts")
    valid = posts.join(P.load_posts(posts)[0].select("post_id", "collected_at"), ["post_id", "collected_at"],
                       "left_semi").dropDuplicates(["post_id"])
    path = f"{scratch}/post"
    n_rows = P.strict_post_load(valid, path).count()
    with pytest.raises(ConstraintViolation) as refused:
        P.strict_post_load(posts, path)
    assert refused.value.rules == ["max_length", "not_null", "primary_key"]
    assert current_table(spark, path).count() == n_rows > 0
    P.load_posts(posts, f"{scratch}/out")
    before = current_table(spark, f"{scratch}/out/post").count()
    with pytest.raises(ConstraintViolation):
        P.load_posts(posts.limit(1), f"{scratch}/out")
    assert current_table(spark, f"{scratch}/out/post").count() == before


def test_a_null_key_breaks_the_primary_key(spark):
    rows = spark.createDataFrame([(None, 1), (1, 1), (2, 1)], "id long, x long")
    assert [tuple(r) for r in violations(rows, "id").collect()] == [(None, "primary_key", "id", 1, True)]
