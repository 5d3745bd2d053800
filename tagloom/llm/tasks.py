"""Helpers for running NumPy code over a DataFrame's texts in batches of a few megabytes."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.llm.ragged import Ragged, run_offsets
from tagloom.tuning import IntSetting, get_shuffle_partitions

BATCH_BYTES = 4 * 2**20

# For workloads that do not benefit from deduplicating words across a larger batch.
SMALL_BATCH_BYTES = 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Elements per row when a vector is split into segments to be summed across tasks.
_SEGMENT_SIZE = 1024

# Fan-in of the tree aggregation. Each level divides the number of buckets by this factor, starting
# from the number of shuffle partitions.
SUM_FAN_IN = IntSetting("spark.tagloom.sumFanIn", 256)

Columns = Sequence[np.ndarray | pa.Array | list]


def text_column() -> Column:
    """Return the ``text`` column as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def document_key() -> Column:
    """Return a key of id and text hash that distinguishes rows with null or duplicate ids."""
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_column()).alias("text_hash")).alias("key")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``document_key`` and nest all columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into one struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class _PickleByValue:
    """Wrapper that unpickles as its value, even where that value's class is not installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(value: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker receives it once and reuses it across tasks."""
    return SparkSession.active().sparkContext.broadcast(_PickleByValue(value))


def _release_memory() -> None:
    """Release unused Arrow memory, which an idle worker would hold while the JVM needs it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _batch_boundaries(sequences: Ragged, batch_bytes: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        run_offsets(sequences.starts * sequences.values.itemsize // batch_bytes)
    )


def make_batched_udf(
    func: Callable[..., pa.Array], return_type: str, batch_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it each argument as a ``Ragged``.

    The first argument determines the batch boundaries. If the session has no Arrow batch size limit
    configured, it is set to ``BATCH_BYTES``, since both the JVM and Python hold copies of a batch.
    """
    broadcast_func = share(func)
    conf = SparkSession.active().conf
    conf.set(_ARROW_BATCH_BYTES_KEY, conf.get(_ARROW_BATCH_BYTES_KEY, str(BATCH_BYTES)))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = list(
                map(Ragged.from_arrow, batch if isinstance(batch, tuple) else [batch])
            )
            for start, end in _batch_boundaries(columns[0], batch_bytes):
                yield broadcast_func.value(
                    *(column.between(start, end) for column in columns)
                )
            del batch, columns
        _release_memory()

    apply.__name__ = func.__name__
    return F.arrow_udf(apply, return_type)


def map_tasks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, casting them to ``schema``."""
    broadcast_func = share(func)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in broadcast_func.value(batches):
            yield pa.record_batch(list(columns), names=arrow_schema.names).cast(
                arrow_schema
            )
        _release_memory()

    apply.__name__ = func.__name__
    return df.mapInArrow(apply, schema)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[tuple]:
    """Yield size-bounded batches: the first column as a ``Ragged``, then the others unchanged."""
    for batch in batches:
        texts = Ragged.from_arrow(batch[0])
        for start, end in _batch_boundaries(texts, batch_bytes):
            yield texts.between(start, end), *batch[start:end].columns[1:]


def map_texts(
    df: DataFrame,
    func: Callable[..., Columns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch from ``iter_text_batches``. It may return any number of rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (func(*columns) for columns in iter_text_batches(batches, batch_bytes))

    apply.__name__ = func.__name__
    return map_tasks(df, apply, schema)


def sum_over_tasks(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[np.ndarray]],
    size: int,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Sum the vectors of length ``size`` that ``func`` computes from each task's text batches.

    The vectors are summed in segments on the executors, by a tree aggregation whose depth grows
    with the number of shuffle partitions. Only the total is collected to the driver.
    """

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total = sum(func(iter_text_batches(batches, batch_bytes)), np.zeros(size))
        segments = Ragged(total, np.append(np.arange(0, size, _SEGMENT_SIZE), size))
        nonzero = np.unique(np.flatnonzero(total) // _SEGMENT_SIZE)
        yield segments.starts[nonzero], segments.take(nonzero).to_lists()

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, values in zip(batch[0].to_pylist(), Ragged.from_arrow(batch[1])):
                totals[start] = totals.get(start, 0) + values
        if totals:
            yield list(totals), list(totals.values())

    schema = "start bigint, numbers array<double>"
    segments, n_buckets = map_tasks(
        df, compute_partial_sums, schema
    ), get_shuffle_partitions(df.sparkSession)
    while (n_buckets := n_buckets // max(SUM_FAN_IN.of(df), 2)) > 1:
        bucketed = segments.withColumn("lane", F.spark_partition_id() % n_buckets)
        segments = map_tasks(bucketed.repartition("start", "lane"), merge_sums, schema)
    summed = map_tasks(segments.repartition("start"), merge_sums, schema).toArrow()
    total = np.zeros(size)
    for start, values in zip(summed["start"].to_pylist(), summed["numbers"].to_numpy()):
        total[start : start + len(values)] = values
    return total
