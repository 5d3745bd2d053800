"""Intermediate tables written to shared storage, so that they survive executor loss."""

import atexit
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagloom.session import overridden
from tagloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files from finished queries remain until the next JVM garbage collection.
_PROMPT_SHUFFLE_CLEANUP = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Materializer = Callable[[DataFrame], DataFrame]

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)

_cleanup_lock = Lock()
_cleanup_blocks: Counter[SparkSession] = Counter()
_cleanup_settings: dict[SparkSession, ExitStack] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    folder = tempfile.mkdtemp(prefix="tagloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the current scratch directory."""
    return files.make_unique_path(_scope_folder.get() or get_scratch_root(spark), label)


def write_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    """Write a Parquet table, overwriting all existing partitions, and read it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(folder, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table to compute them once and truncate their lineage.

    Unlike a checkpoint, a Parquet table has a known size and supports column pruning, so Spark
    broadcasts it only when it is small and can split its skewed partitions when it is not.
    """
    return write_table(rows, new_scratch_path(rows.sparkSession, "table"))


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, store: Materializer = materialize
) -> tuple[DataFrame, list]:
    """Materialize ``rows`` and collect aggregate metrics during the write, avoiding another job."""
    observation = Observation()
    named_metrics = {f"total_{index}": metric for index, metric in enumerate(metrics)}
    materialized = store(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in named_metrics.items()]
        )
    )
    values = observation.get
    return materialized, [values[name] for name in named_metrics]


def materialize_with_count(
    rows: DataFrame, store: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized, (n_rows,) = materialize_with_metrics(rows, F.count("*"), store=store)
    return materialized, n_rows


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a temporary directory that is deleted on exit."""
    with files.temporary_folder(spark, get_scratch_root(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


@contextmanager
def prompt_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete each query's shuffle files when it finishes, while any thread is in this context."""
    with _cleanup_lock:
        if not _cleanup_blocks[spark]:
            _cleanup_settings[spark] = ExitStack()
            _cleanup_settings[spark].enter_context(
                overridden(spark, _PROMPT_SHUFFLE_CLEANUP)
            )
        _cleanup_blocks[spark] += 1
    try:
        yield
    finally:
        with _cleanup_lock:
            _cleanup_blocks[spark] -= 1
            if not _cleanup_blocks[spark]:
                del _cleanup_blocks[spark]
                _cleanup_settings.pop(spark).close()


@contextmanager
def tidy_scope(spark: SparkSession) -> Iterator[None]:
    """Open a ``scratch_scope`` that also deletes each query's shuffle files when it finishes."""
    with scratch_scope(spark), prompt_cleanup(spark):
        yield


def keeps_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        folder = new_scratch_path(spark, "table")
        with tidy_scope(spark):
            return write_table(operator(rows, *args, **kwargs), folder)

    return wrapper


class IterationCheckpoint:
    """Checkpoint loop state, keeping only the latest iteration to bound storage use."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._parent = _scope_folder.get() or get_scratch_root(spark)
        self._folder: files.OutputPathGuard | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may depend on the previous iteration, and read them back."""
        previous = self._folder
        self._folder = files.OutputPathGuard(
            self._spark, files.make_unique_path(self._parent, "pass")
        )
        materialized = write_table(rows, self._folder.path)
        if previous:
            previous.remove()
        return materialized
