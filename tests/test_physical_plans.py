"""Check physical plan properties that matter at scale but do not affect results on small inputs."""

import re
from statistics import median

import pytest
from pyspark.sql import functions as F

from tagloom.operators.profiles import rated_item_tags, user_tag_weights
from tagloom.operators.skew import anchored
from tagloom.plans.directory import discover_queries
from tagloom.session import overridden
from tagloom.sources.scratch import materialize
from tests.support import tuples


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def query(spark, small_tables):
    return lambda name: discover_queries()[name](spark, small_tables)


def test_cleaning_reads_two_columns_and_tokenizes_once_without_a_shuffle(
    query, plan_of
):
    plan = plan_of(query("tag_occurrences"))
    assert "ReadSchema: struct<item_id:bigint,tag:string>" in plan
    assert "PushedFilters: [IsNotNull(item_id), IsNotNull(tag)]" in plan
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("broadcast_bytes", ["10000000", "0"])
def test_hot_user_is_distributed_across_partitions(spark, broadcast_bytes):
    user_id_expr = "if(id % 3 = 0, -1, id % 4999) user_id"
    ratings = spark.range(60_000).selectExpr(
        user_id_expr, "id div 3 item_id", "2D rating"
    )
    item_tags = spark.range(40_000).selectExpr(
        "id div 2 item_id", "hex(id % 7001) tag", "1 freq"
    )
    conf = {
        "spark.tagloom.broadcastBytes": broadcast_bytes,
        "spark.tagloom.hotKeyRows": "1000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    with overridden(spark, conf):
        for operator, value_col in (rated_item_tags, "contribution"), (
            user_tag_weights,
            "weight",
        ):
            result_df = operator(ratings, item_tags).withColumn(
                "task", F.spark_partition_id()
            )
            partition_stats = result_df.groupBy("task").agg(
                F.count("*"), F.sum(value_col)
            )
            _, sizes, totals = zip(*tuples(partition_stats))
            assert max(sizes) <= 3 * median(sizes) and sum(totals) == 240_000


def test_contributions_of_non_skewed_users_are_not_shuffled(query, plan_of):
    post_join_plan, _ = plan_of(query("tag_cloud_weights")).split("BroadcastHashJoin")
    assert "Exchange" not in post_join_plan


@pytest.mark.parametrize(
    "name",
    ["fuzzy_tag_pairs", "related_tags", "distinctive_user_tags", "baseline_rmse"],
)
def test_plan_has_no_cross_join_or_python_udf(query, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow", plan_of(query(name))
    )


@pytest.mark.parametrize("name", ["tag_audiences", "item_tag_suggestions"])
def test_top_k_limit_is_applied_before_shuffle(tiny_limits, query, plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(name)))


def test_prepartitioned_table_is_not_shuffled_or_sorted_again(
    spark, tiny_limits, plan_of
):
    df = spark.range(100).select((F.col("id") % 3).alias("key"), "id")
    with anchored(df, "key", spread_by="id") as partitioned:
        plan = plan_of(partitioned.join(spark.range(3).toDF("key")))
    post_cache_plan = plan.partition("InMemoryTableScan")[0]
    assert "SortMergeJoin" in post_cache_plan
    assert not re.search("Exchange|Sort ", post_cache_plan)


def test_aqe_skew_join_applies_to_materialized_tables(spark, tiny_limits, plan_of):
    key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id"))
    df = materialize(
        spark.range(50_000, numPartitions=8).select(key.alias("key"), "id")
    )
    joined_df = df.join(materialize(df.groupBy("key").count()), "key", "left")
    conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with overridden(spark, conf):
        joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)
