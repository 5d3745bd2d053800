"""Base classes for streaming jobs: file sources, checkpoints and triggers.

Jobs persist all their state in tables instead of using Spark's state store or watermarks. Results
therefore do not depend on file arrival order or micro-batch boundaries, unless a job is configured
to expire old weeks.
"""

from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, field
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tagloom.session import overridden
from tagloom.sources import files
from tagloom.sources.history import HistoryTable
from tagloom.sources.lines import add_source_file_name, require_no_hidden_paths
from tagloom.sources.scratch import scratch_scope
from tagloom.sources.upserts import Reducer, UpsertTable
from tagloom.tuning import SHUFFLE_PARTITIONS, get_shuffle_partitions

_start_lock = Lock()


@dataclass
class StreamJob(ABC):
    """A job that streams from input directories and writes results and checkpoints to ``output_dir``.

    Input files must appear atomically. The job fails to start if an input directory contains a
    file that Spark would skip as hidden. ``max_files_per_batch`` limits the size of a micro-batch,
    which matters when starting on a backlog. Every sink is keyed by batch ID, so retrying a batch
    after a crash is idempotent. ``snapshot_every`` and ``keep_snapshots`` are passed to
    ``UpsertTable``.
    """

    spark: SparkSession
    _: KW_ONLY
    output_dir: str
    max_files_per_batch: int = 1000
    snapshot_every: int = 16
    keep_snapshots: int | None = 2
    _tables: dict[str, UpsertTable] = field(
        default_factory=dict, init=False, repr=False
    )

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def table(self) -> UpsertTable:
        """Return the output table."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output table."""

    def result(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table().read()

    def final_result(self) -> DataFrame:
        """Compact a stopped job's output table for cheaper reads and return the result."""
        self.table().compact()
        return self.result()

    def start(self, every: str = "1 minute") -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger. They run until stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self._start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def folder(self, *path_parts: str) -> str:
        """Return a path under the job's output directory."""
        return files.join(self.output_dir, *path_parts)

    def _start(self, **trigger_options: str | bool) -> list[StreamingQuery]:
        writers = self.writers()
        conf = {SHUFFLE_PARTITIONS: str(get_shuffle_partitions(self.spark))}
        # Each query copies the session config when it starts.
        with _start_lock, overridden(self.spark, conf):
            return [
                writer.trigger(**trigger_options).start(
                    checkpointLocation=self.folder("checkpoints", name)
                )
                for name, writer in writers.items()
            ]

    def _table(self, name: str, schema: str, reducer: Reducer) -> UpsertTable:
        """Return the named table, cached because it tracks which directories it may delete."""
        snapshot_options = self.snapshot_every, self.keep_snapshots
        table = UpsertTable(
            self.spark, self.folder(name), schema, reducer, *snapshot_options
        )
        return self._tables.setdefault(name, table)

    def _applying(self, stream_df: DataFrame) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self._apply(batch_df, batch_id)

        return stream_df.writeStream.foreachBatch(process_batch)

    def _set_aside(
        self, df: DataFrame, batch_id: int, table_name: str = "quarantine"
    ) -> None:
        df.write.mode("overwrite").parquet(self.folder(table_name, f"batch={batch_id}"))

    def _arriving_rows(self, input_dir: str, schema: str) -> DataFrame:
        return self._reader(input_dir).schema(schema).parquet(input_dir)

    def _arriving_lines(self, input_dir: str) -> DataFrame:
        return add_source_file_name(self._reader(input_dir).text(input_dir))

    def _reader(self, input_dir: str) -> DataStreamReader:
        files.make_folder(self.spark, input_dir)
        require_no_hidden_paths(self.spark, input_dir)
        return self.spark.readStream.options(
            recursiveFileLookup=True, maxFilesPerTrigger=self.max_files_per_batch
        )


@dataclass(kw_only=True)
class UpsertJob(StreamJob):
    """A job that reads from a single input directory, ``inbox``."""

    inbox: str


@dataclass(kw_only=True)
class StatefulJob(StreamJob):
    """A job that compares each batch with historical rows from the same weeks.

    History is retained indefinitely, or for ``keep_weeks`` weeks counted back from the latest week
    with an on-time row. Rows that depend on an expired week are written to ``too_late`` and
    otherwise ignored. Three weeks are enough if rows arrive in ``load_date`` order. A week's small
    segments are compacted whenever ``merge_every`` of them have accumulated.
    """

    keep_weeks: int | None = None
    merge_every: int = 16

    def _history(
        self, name: str, schema: str, week: Column, *sort_cols: str
    ) -> HistoryTable:
        maintenance_options = self.merge_every, self.keep_weeks
        return HistoryTable(
            self.spark, self.folder(name), schema, week, sort_cols, *maintenance_options
        )

    @property
    @abstractmethod
    def history(self) -> HistoryTable:
        """The history table, shared by all batches because it tracks what it may delete."""

    def _within_memory(
        self, df: DataFrame, first_week: Column, batch_id: int
    ) -> DataFrame:
        """Return rows whose oldest required week is retained and write the rest to ``too_late``."""
        if (cutoff_week := self.history.horizon(batch_id)) is None:
            return df
        self._set_aside(df.where(first_week < cutoff_week), batch_id, "too_late")
        return df.where(first_week >= cutoff_week)
