"""Shuffle long, narrow tables as columnar batches.

In a row-based shuffle of such tables, most bytes are padding and repeated strings. A batch
(``parcel``) stores by column the rows that one task sends to one target partition (``address``).
"""

import math
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.functions.hashing import hash_salt
from tagloom.functions.parcels import pack, sum_parcels
from tagloom.tuning import BLOCK_RATINGS, HOT_KEY_ROWS, get_shuffle_partitions

# Rows aggregated per task, in multiples of ``BLOCK_RATINGS``.
_SUMMED_ROWS = 2


def pack_batches(df: DataFrame, table_name: str = "rows") -> DataFrame:
    """Pack rows with an int ``address`` into ``address, table, parcel`` rows, without a shuffle."""
    return df.mapInArrow(
        partial(pack, table_name), "address int, table string, parcel binary"
    )


def shuffle_batches(n_partitions: int, **tables: DataFrame) -> DataFrame:
    """Pack the named tables into batches and repartition with ``address`` as the partition ID."""
    batches = reduce(
        DataFrame.union, [pack_batches(df, name) for name, df in tables.items()]
    )
    return batches.repartitionById(n_partitions, "address")


def sum_materialized(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` by key over a union of a few materialized tables, each with unique keys.

    Map-side aggregation cannot reduce such input, so the rows are shuffled as columnar batches,
    across enough tasks for each partition to fit in memory.
    """
    native_sums = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    spark, n_rows = df.sparkSession, df.count()
    if n_rows <= HOT_KEY_ROWS.of(df):
        return native_sums
    n_cores = min(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark))
    n_tasks = max(math.ceil(n_rows / (_SUMMED_ROWS * BLOCK_RATINGS.of(df))), n_cores)
    with_partition_id = df.select(
        *keys, *measures, hash_salt(F.lit(n_tasks), *keys).alias("address")
    )
    sum_partition = partial(sum_parcels, list(keys), list(measures))
    return shuffle_batches(n_tasks, rows=with_partition_id).mapInArrow(
        sum_partition, native_sums.schema
    )
