"""Check that skew-aware operators match plain Spark results and distribute hot keys across partitions."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.operators.ranking import (
    add_group_row_numbers,
    add_line_numbers,
    add_row_numbers,
    add_running_total,
    top_k_per_group,
)
from tagloom.operators.skew import (
    HotKeys,
    KeySet,
    anchored,
    split_into_tiles,
    fits_broadcast,
    lookup,
    repeat_rows,
    tiled_join,
    with_key_totals,
)
from tagloom.session import overridden
from tests.support import assert_same_rows, create_df, tuples, write_lines


@pytest.fixture(autouse=True)
def uncoalesced(spark, tiny_limits):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def facts(spark) -> DataFrame:
    """Return a skewed fact table in which 500 of the 600 rows have key 0."""
    key = F.when(F.col("id") % 6 > 0, 0).otherwise(F.col("id") + 1)
    return spark.range(600, numPartitions=8).select(key.alias("key"), "id")


def largest_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(tuples(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / sum(partition_sizes.values())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, facts, how):
    lookup_df = create_df(
        spark, [(0, "hot"), (7, "cold"), (8, "unused")], "key bigint, label string"
    )
    joined_df = lookup(facts, lookup_df, ["key"], how)
    assert_same_rows(joined_df, tuples(facts.join(lookup_df, "key", how)))
    assert largest_partition_fraction(joined_df) < 0.3


def test_tiled_join_emits_each_pair_once_across_partitions(facts):
    right_df = facts.where(F.col("id") < 40).withColumnRenamed("id", "other")
    joined_df = tiled_join(facts, right_df, "key", ("id", "other"))
    assert Counter(tuples(joined_df)) == Counter(tuples(facts.join(right_df, "key")))
    assert largest_partition_fraction(joined_df) < 0.3


def test_tiling_is_unaffected_by_max_hot_keys(spark):
    df = spark.range(100).select((F.col("id") % 5).alias("key"), "id")
    join_args = df, df.toDF("key", "other"), "key", ("id", "other")
    expected_tiles = tuples(split_into_tiles(*join_args, 6)[0])
    with overridden(spark, {"spark.tagloom.maxHotKeys": "2"}):
        hot_keys = HotKeys.find(df, ["key"])
        assert hot_keys.listed.count() == 2 and hot_keys.hot(df).count() == 100
        assert_same_rows(split_into_tiles(*join_args, 6)[0], expected_tiles)
        assert tiled_join(*join_args).count() == 2000


def test_lookup_uses_salted_join_when_matches_exceed_broadcast_limit(spark, facts):
    lookup_df = create_df(
        spark, [(0, "x" * 5000), (7, "cold")], "key bigint, label string"
    )
    with overridden(spark, {"spark.tagloom.broadcastBytes": "1000"}):
        joined_df = lookup(facts, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, tuples(facts.join(lookup_df, "key", "left")))
    assert largest_partition_fraction(joined_df) < 0.3


def test_prepartitioned_table_is_balanced_and_matches_plain_join(facts):
    lookup_df = facts.select("key").distinct().withColumn("twice", F.col("key") * 2)
    with anchored(facts, "key", spread_by="id") as partitioned:
        assert largest_partition_fraction(partitioned.rows) < 0.3
        assert_same_rows(
            partitioned.join(lookup_df).drop("band"),
            tuples(facts.join(lookup_df, "key")),
        )


def test_broadcast_requires_small_table_and_broadcast_joins_enabled(spark, facts):
    assert not fits_broadcast(facts, F.lit(1))
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.tagloom.broadcastBytes": "600",
    }
    with overridden(spark, conf):
        assert fits_broadcast(facts, F.lit(1))
        assert not fits_broadcast(facts, F.lit(2))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts = {"a": 1, "b": 5, "c": 6, "d": 503}
    repeated_df = repeat_rows(
        create_df(spark, counts.items(), "name string, n bigint"), "n", "copy"
    )
    expected = [(name, n, copy + 1) for name, n in counts.items() for copy in range(n)]
    assert_same_rows(repeated_df, expected)
    assert largest_partition_fraction(repeated_df) < 0.3


def test_duplicate_rows_get_consecutive_row_numbers_across_partitions(spark):
    df = create_df(
        spark, [(1, 5)] * 400 + [(1, None), (1, 9), (2, 3)], "key int, value int"
    )
    numbered_df = add_group_row_numbers(df, ["key"], ["value"])
    expected = [(1, 5, pos, 402) for pos in range(2, 402)]
    assert_same_rows(
        numbered_df, [*expected, (1, None, 1, 402), (1, 9, 402, 402), (2, 3, 1, 1)]
    )
    assert largest_partition_fraction(numbered_df) < 0.5


def test_running_total_of_hot_key_in_descending_order(facts):
    totals_df = add_running_total(facts, ["key"], [F.desc("id")], F.col("id")).where(
        F.col("key") == 0
    )
    ids = [n for n in range(599, 0, -1) if n % 6]
    assert_same_rows(
        totals_df,
        [
            (0, n, running_total, sum(ids))
            for n, running_total in zip(ids, accumulate(ids))
        ],
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_per_group(spark, k):
    df = spark.range(1500).withColumn("key", F.lit(1))
    top_df = top_k_per_group(df, ["key"], [F.desc("id")], k).select("id", "pos")
    assert_same_rows(top_df, [(1500 - pos, pos) for pos in range(1, k + 1)])


def test_rows_are_numbered_across_partitions(facts):
    numbered_df = add_row_numbers(facts.select("id"), [F.desc("id")], "n", start=10)
    assert_same_rows(numbered_df, [(599 - n, n + 10) for n in range(600)])
    assert add_row_numbers(facts.limit(0), ["id"], "n").count() == 0


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    for index, name in enumerate(["part-00009", "part-99999", "part-100000"]):
        write_lines(
            tmp_path / name, map(str, range(index * 300 + 1, index * 300 + 301))
        )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        numbered_df = add_line_numbers(spark.read.text(str(tmp_path)), "pos")
    assert_same_rows(numbered_df, [(str(n), n) for n in range(1, 901)])


@pytest.mark.parametrize("broadcast_bytes", ["1000", "0"])
def test_key_set_splits_rows_by_membership_and_distributes_duplicates(
    spark, broadcast_bytes
):
    key_expr = "if(id % 3 = 0, nullif(id, 0), 1) key"
    df = spark.range(0, 3000, 1, 8).selectExpr("'x' other", key_expr)
    conf = {
        "spark.tagloom.broadcastBytes": broadcast_bytes,
        "spark.tagloom.hotKeyRows": "50",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, conf):
        key_set = KeySet(
            create_df(spark, [(1,), (1,), (6,), (None,), (-5,)], "key bigint")
        )
        matched = tuples(key_set.holding(df).select("*", F.spark_partition_id()))
        unmatched = tuples(key_set.lacking(df))
    assert Counter(row[:2] for row in matched) == {("x", 1): 2000, ("x", 6): 1}
    assert max(Counter(row[2] for row in matched).values()) < 700
    assert len(unmatched) == 999 and ("x", None) in unmatched


def test_key_totals_keep_hot_key_distributed_among_small_groups(spark):
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id div 3) key", "id"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_key_totals(df, ["key"], first=F.min("id"))
        actual = tuples(totals_df.select("id", "first", F.spark_partition_id()))
    expected = [(n, n % 3 and n - n % 3 + 1) for n in range(30_000)]
    assert sorted(row[:2] for row in actual) == expected
    assert max(Counter(row[2] for row in actual).values()) < 4000
