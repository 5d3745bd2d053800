"""A Parquet table with versioned, exactly-once upserts.

An upsert writes only its own rows, so its cost scales with the batch rather than the table. Rows
are merged by key on read, and once enough changes have accumulated the table is compacted into a
snapshot::

    snapshot-000000000015/    one row per key, up to and including version 15
    changes-000000000016/     the rows of version 16
    _commits/                 one commit marker per fully written directory
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagloom.parcels import sum_materialized
from tagloom.sources import files
from tagloom.sources.tables import column_names, empty_table

Reducer = Callable[[DataFrame], DataFrame]

_CHANGES_DIR = "changes"
_SNAPSHOT_DIR = "snapshot"
_COMMITS_DIR = "_commits"

# Rewrite a snapshot only once changes reach this fraction of its size, to limit write amplification.
_MIN_CHANGED_FRACTION = 0.1


@dataclass(frozen=True)
class _SumReducer:
    keys: Sequence[str]
    measures: Sequence[str]

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(
            *[F.sum(name).alias(name) for name in self.measures]
        )


def make_sum_reducer(keys: Sequence[str], measures: Sequence[str]) -> Reducer:
    """Return a reducer that sums the measures for each key."""
    return _SumReducer(keys, measures)


def latest(keys: Sequence[str], value_cols: Sequence[str]) -> Reducer:
    """Return a reducer that keeps the values from each key's latest version."""
    return lambda rows: rows.groupBy(*keys).agg(
        *[F.max_by(name, "version").alias(name) for name in value_cols]
    )


def make_append_reducer() -> Reducer:
    """Return a no-op reducer for append-only tables."""
    return lambda rows: rows


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer, merge-on-read table.

    ``fold`` reduces rows of ``schema``, plus a ``version`` column, to one row per key. It must
    give the same result when part of its input has already been reduced. Compaction is considered
    after every ``snapshot_every`` upserts.

    ``keep_snapshots``, if set, is the number of snapshots to retain and must be at least 2. Older
    data expires and can no longer be read. The table deletes only the expired directories written
    by this instance. Those from earlier runs are listed by ``expired`` for their owner to delete.
    """

    spark: SparkSession
    folder: str
    schema: str
    fold: Reducer
    snapshot_every: int = 16
    keep_snapshots: int | None = None
    _written: dict[str, list[files.OutputPathGuard]] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.keep_snapshots is not None and self.keep_snapshots < 2:
            raise ValueError("repeating the latest upsert needs the snapshot before it")

    def versions(self) -> list[int]:
        """Return the committed versions that have not been deleted, in ascending order."""
        return self._committed(_CHANGES_DIR)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Upsert rows with unique keys. Reapplying a committed version is a no-op."""
        applied_versions = self.versions()
        if version in applied_versions or version < self._horizon():
            return
        if applied_versions and version < applied_versions[-1]:
            raise ValueError(
                f"version {version} arrived after {applied_versions[-1]} in {self.folder}"
            )
        self._commit(_CHANGES_DIR, version, rows)
        if self._is_snapshot_due():
            self.compact()

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as they were just before version ``before``."""
        paths = self._parts(before)
        df = self._scan(paths)
        return (self.fold(df) if len(paths) > 1 else df).select(
            *column_names(self.schema)
        )

    def read_unfolded(self, before: int | None = None) -> DataFrame:
        """Read without merging by key. This avoids a shuffle, but a key may have several rows."""
        return self._scan(self._parts(before)).drop("version")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written by one committed version."""
        return self._scan([self._path(_CHANGES_DIR, version)]).drop("version")

    def compact(self) -> None:
        """Write the current rows as a snapshot, unless they are already in a single directory."""
        if len(self._parts()) > 1:
            self._commit(_SNAPSHOT_DIR, self.versions()[-1], self._read_whole())
            for expired_dir in self.expired():
                for guard in self._written.pop(expired_dir, []):
                    guard.remove()

    def expired(self) -> list[str]:
        """Return the directories that are past retention and no longer needed by any read."""
        cutoff = self._horizon()
        kinds = (_CHANGES_DIR, _SNAPSHOT_DIR)
        return [
            self._path(kind, version)
            for kind in kinds
            for version in self._committed(kind, cutoff)
        ]

    def _read_whole(self) -> DataFrame:
        """Read the current rows using a smaller shuffle, at the cost of predicate pushdown."""
        if isinstance(self.fold, _SumReducer):
            return sum_materialized(
                self.read_unfolded(), self.fold.keys, self.fold.measures
            )
        return self.read()

    def _horizon(self) -> float:
        """Return the retention cutoff: the oldest retained snapshot's version, or ``-inf``."""
        if (
            self.keep_snapshots
            and len(snapshots := self._committed(_SNAPSHOT_DIR)) >= self.keep_snapshots
        ):
            return snapshots[-self.keep_snapshots]
        return -inf

    def _is_snapshot_due(self) -> bool:
        base_path, *change_paths = self._parts()
        if not change_paths or len(change_paths) % self.snapshot_every:
            return False
        changed_bytes = sum(
            files.get_total_bytes(self.spark, path) for path in change_paths
        )
        return changed_bytes >= _MIN_CHANGED_FRACTION * files.get_total_bytes(
            self.spark, base_path
        )

    def _parts(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest snapshot and the changes committed after it."""
        if before is not None and before <= self._horizon():
            raise ValueError(
                f"the rows before version {before} have expired in {self.folder}"
            )
        latest_snapshot = self._committed(_SNAPSHOT_DIR, before)[-1:]
        return [self._path(_SNAPSHOT_DIR, version) for version in latest_snapshot] + [
            self._path(_CHANGES_DIR, version)
            for version in self._committed(_CHANGES_DIR, before)
            if not latest_snapshot or version > latest_snapshot[0]
        ]

    def _committed(self, kind: str, before: float | None = None) -> list[int]:
        markers = files.list_names(self.spark, files.join(self.folder, _COMMITS_DIR))
        versions = sorted(
            int(name.partition("-")[2]) for name in markers if name.startswith(kind)
        )
        return [version for version in versions if before is None or version < before]

    def _commit(self, kind: str, version: int, rows: DataFrame) -> None:
        version_col = F.lit(version).cast("bigint").alias("version")
        versioned_df = rows.select(*column_names(self.schema), version_col)
        marker_path = self._path(kind, version, _COMMITS_DIR)
        data_path = self._path(kind, version)
        if self.keep_snapshots:
            guards = [
                files.OutputPathGuard(self.spark, path)
                for path in (marker_path, data_path)
            ]
            self._written[data_path] = (
                guards if all(guard.is_new for guard in guards) else []
            )
        versioned_df.write.mode("overwrite").parquet(data_path, compression="zstd")
        files.write_note(self.spark, marker_path, "")

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = f"{self.schema}, version bigint"
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _path(self, kind: str, version: int, *subdirs: str) -> str:
        return files.join(self.folder, *subdirs, f"{kind}-{version:012d}")
