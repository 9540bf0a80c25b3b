"""Physical-plan checks: keyed windows only, no Python in relational jobs, broadcast
dimension joins and map-side partial aggregation."""

import re

import pytest

from tessera import jobs

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def nodes(plan):
    """All nodes of a physical plan, looking inside adaptive plans and query stages."""
    name = plan.nodeName()
    found = [plan]
    if name == "AdaptiveSparkPlan":
        return found + nodes(plan.executedPlan())
    if hasattr(plan, "plan") and "QueryStage" in name:
        return found + nodes(plan.plan())
    children = plan.children()
    for i in range(children.size()):
        found += nodes(children.apply(i))
    return found


def unpartitioned_windows(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan()
    return [n.toString() for n in nodes(plan) if n.nodeName() == "Window" and n.partitionSpec().isEmpty()]


@pytest.mark.parametrize("name", ["metric_tiles", "type_metric_tiles", "iqr_outliers"])
def test_ranked_rows_are_not_shuffled_again(spark, root, name):
    """Their ranks come from sorted partitions, so no window and no exchange follow."""
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    names = [n.nodeName() for n in nodes(df._jdf.queryExecution().executedPlan())]
    assert "BroadcastHashJoin" in names and not {"Window", "Exchange"} & set(names)


@pytest.mark.parametrize("name", ["box_stats", "quartile_breaks_by_type", "box_stats_by_account"])
def test_windows_are_partitioned(spark, root, name):
    df = getattr(jobs, name)(spark, f"{root}/sf0.001")
    assert "Window" in plan_of(df)
    assert unpartitioned_windows(df) == []


@pytest.mark.parametrize("name", ["channel_encode", "customer_violations", "box_stats", "metric_tiles",
                                  "post_violations", "daily_totals", "request_records", "post_load",
                                  "customer_duplicate_keys", "post_latest_snapshot"])
def test_no_python_in_relational_jobs(spark, root, name):
    assert not PYTHON_NODES.search(plan_of(getattr(jobs, name)(spark, f"{root}/sf0.001")))


def test_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert len(unpartitioned_windows(df)) == 1


def test_dimension_join_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan_of(jobs.channel_encode(spark, f"{root}/sf0.001"))


def test_daily_totals_combine_map_side(spark, root):
    plan = plan_of(jobs.daily_totals_by_account(spark, f"{root}/sf0.001"))
    assert "partial_count" in plan and "partial_sum" in plan
    assert "ReadSchema: struct<account_id:bigint,publish_time:string,impressions:bigint,likes:bigint>" in plan


@pytest.mark.parametrize("name", ["post_engagement_ratios", "daily_totals_by_account", "weekday_effect",
                                  "type_mean_variance", "approx_box_stats"])
def test_post_scans_skip_unused_columns(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scanned
    assert all("description" not in cols and "permalink" not in cols for cols in scanned)
