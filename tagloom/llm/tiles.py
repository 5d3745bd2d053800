"""Cogroup two DataFrames for NumPy processing, in size-bounded tiles balanced across tasks."""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.llm.tasks import Columns
from tagloom.operators.skew import split_into_tiles
from tagloom.tuning import get_shuffle_partitions

_MIN_TILE_ROWS = 128


def choose_tile_rows(spark: SparkSession, n_rows: int, max_rows: int) -> int:
    """Return a tile size of ``max_rows``, or less if needed to spread ``n_rows`` over all tasks."""
    rows_per_task = max(
        math.ceil(n_rows / get_shuffle_partitions(spark)), _MIN_TILE_ROWS
    )
    return max(min(rows_per_task, max_rows), 1)


def scan_tiles(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_rows: int,
    scan: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
    ids: tuple[str, str] = ("id", "id"),
    turn: Column | None = None,
) -> DataFrame:
    """Apply ``scan`` so that each left/right row pair with the same ``key`` is in exactly one call.

    Each call receives at most about ``tile_rows`` rows per side, and never an empty side. Rows with
    the same value in their side's ``ids`` column stay in the same tile. A key's tiles are assigned
    to tasks round-robin, starting at offset ``turn``, which defaults to a hash of the key.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(left_tile: pa.Table, right_tile: pa.Table) -> pa.Table:
        if not len(left_tile) or not len(right_tile):
            return arrow_schema.empty_table()
        return pa.table(
            list(scan(left_tile, right_tile)), names=arrow_schema.names
        ).cast(arrow_schema)

    apply.__name__ = scan.__name__
    left, right, tile_keys = split_into_tiles(left, right, key, ids, tile_rows)
    n_tasks = get_shuffle_partitions(left.sparkSession)
    offsets = [F.xxhash64(key) if turn is None else turn, *map(F.col, tile_keys[1:])]
    task_id = (
        sum(F.pmod(offset, F.lit(n_tasks)) for offset in offsets) % n_tasks
    ).cast("int")
    left_grouped, right_grouped = (
        df.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", *tile_keys)
        for df in (left.toDF(*left.columns), right.toDF(*right.columns))
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(apply, schema)
