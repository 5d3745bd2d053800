"""Skew-safe top-k, row numbers and running totals that never sort a large group in one task."""

from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagloom.operators.skew import HotKeys
from tagloom.sources.scratch import Materializer, materialize
from tagloom.tuning import BROADCAST_BYTES, IntSetting, get_shuffle_partitions

SortOrder = Sequence[Column | str]

# Up to this many rows per group, Spark applies a rank filter in every task before the shuffle.
_WINDOW_GROUP_LIMIT = IntSetting("spark.sql.optimizer.windowGroupLimitThreshold", 1000)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``pos``."""
    if k <= _WINDOW_GROUP_LIMIT.of(df):
        window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumn("pos", F.row_number().over(window)).where(
            F.col("pos") <= k
        )
    top = add_group_row_numbers(df, keys, order).where(F.col("pos") <= k)
    return top.withColumn("pos", F.col("pos").cast("int")).drop("group_size")


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order, 1).drop("pos")


def add_group_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based ``pos`` and ``group_size``. Tied rows get consecutive positions."""
    totals = add_running_total(df, keys, order, F.lit(1), hot_keys)
    return totals.withColumnsRenamed({"running": "pos", "total": "group_size"})


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    amount: Column,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add each group's cumulative sum of ``amount`` as ``running`` and its full sum as ``total``."""
    hot_keys = HotKeys.find(df, keys) if hot_keys is None else hot_keys
    totals = hot_keys.cold(df).withColumns(_window_sums(keys, order, amount))
    if not hot_keys:
        return totals
    return totals.unionByName(
        _range_partitioned_running_total(hot_keys.hot(df), keys, order, amount)
    )


def _window_sums(
    keys: Sequence[str], order: SortOrder, amount: Column
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        "running": F.sum(amount).over(running_window),
        "total": F.sum(amount).over(full_window),
    }


def _range_partitioned_running_total(
    df: DataFrame, keys: Sequence[str], order: SortOrder, amount: Column
) -> DataFrame:
    """Range-partition the groups, sum within each partition and add the earlier partitions' totals.

    The ``serial`` row ID lets a partition boundary fall between identical rows. It is materialized
    before the shuffle, and the partition ID after it, so that task retries see the same values.
    """
    with_ids = materialize(df.withColumn("serial", F.monotonically_increasing_id()))
    n_partitions = get_shuffle_partitions(df.sparkSession)
    partitioned = with_ids.repartitionByRange(n_partitions, *keys, *order, "serial")
    with_partition_ids = materialize(
        partitioned.drop("serial").withColumn("slice", F.spark_partition_id())
    )

    offsets = materialize(
        with_partition_ids.groupBy(*keys, "slice")
        .agg(F.sum(amount).alias("own"))
        .withColumns(_window_sums(keys, ["slice"], F.col("own")))
        .select(
            *keys, "slice", (F.col("running") - F.col("own")).alias("carried"), "total"
        )
    )
    local_running_total = _window_sums([*keys, "slice"], order, amount)["running"]
    return (
        with_partition_ids.join(offsets, [*keys, "slice"])
        .withColumn("running", F.col("carried") + local_running_total)
        .drop("slice", "carried")
    )


def add_row_numbers(
    df: DataFrame, order: SortOrder, output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers across the whole DataFrame, sorted by ``order``."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return add_row_numbers_without_shuffle(sorted_df, output_col, start)


def add_row_numbers_without_shuffle(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Materialize a DataFrame and number its rows in their current order, without a shuffle."""
    with_partition_ids = df.withColumn("run", F.spark_partition_id())
    return _number_sorted_runs(
        with_partition_ids, ["run"], output_col, start, materialize
    )


def add_line_numbers(lines: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based line numbers to a directory scan, continuing across files in name order.

    The files are read twice instead of being materialized, so they must not change in between.
    """
    with_metadata = lines.select(
        "*", "_metadata.file_name", "_metadata.file_block_start"
    )
    # Part numbers can overflow their zero padding, so sort by name length first.
    with_metadata = with_metadata.withColumn("name_length", F.octet_length("file_name"))
    run_keys = ["name_length", "file_name", "file_block_start"]
    return _number_sorted_runs(
        with_metadata, run_keys, output_col, 1, _with_fixed_splits
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Rebuild the scan from its RDD so its splits stay fixed when settings or executors change."""
    spark = scan.sparkSession
    jdf = spark._jsparkSession.createDataFrame(scan._jdf.rdd(), scan._jdf.schema())
    return DataFrame(jdf, spark)


def _number_sorted_runs(
    df: DataFrame,
    run_keys: list[str],
    output_col: str,
    start: int,
    materializer: Materializer,
) -> DataFrame:
    """Number rows that arrive in sorted runs, each read by one task and kept stable by ``materializer``.

    Only one row per run (a partition or file split) is collected to the driver.
    """
    with_ids = materializer(df.withColumn("serial", F.monotonically_increasing_id()))
    run_stats = (
        with_ids.groupBy(*run_keys)
        .agg(F.count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .toArrow()
        .sort_by([(column, "ascending") for column in run_keys])
    )
    offsets = pc.subtract(
        pc.cumulative_sum(run_stats["n_rows"]), run_stats["last_serial"]
    )
    offsets_df = df.sparkSession.createDataFrame(
        run_stats.select(run_keys).append_column("shift", offsets)
    )
    if run_stats.nbytes <= BROADCAST_BYTES.of(df):
        offsets_df = F.broadcast(offsets_df)
    return (
        with_ids.join(offsets_df, run_keys)
        .withColumn(output_col, F.col("serial") + F.col("shift") + (start - 1))
        .drop(*run_keys, "serial", "shift")
    )
