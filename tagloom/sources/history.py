"""An append-only Parquet table that is read, compacted and expired by time period.

It is the state store for streaming jobs that compare new rows with earlier rows close in time.
A batch reads and rewrites only the periods it touches, so its cost does not grow with the age of
the job::

    version-000000000016/added/period=2817/     segment: rows version 16 appended to the period
    version-000000000016/merged/period=2817/    segment: the period's earlier segments, compacted
    version-000000000016/state.json             manifest of all live segments as of version 16
    _commits/000000000016                       commit marker for a fully written version
"""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from tagloom.sources import files
from tagloom.sources.scratch import write_table
from tagloom.sources.tables import column_names, empty_table

_COMMITS_DIR = "_commits"
_STATE_FILE = "state.json"


class Segment(NamedTuple):
    """The rows of one period written by one version, compacted ``level`` times."""

    period: int
    version: int
    level: int


class _TableState(NamedTuple):
    version: int
    horizon: int | None
    pieces: list[Segment]


@dataclass(frozen=True)
class HistoryTable:
    """A single-writer table whose latest version can be safely retried after a crash.

    ``period`` maps each row of ``schema`` to a non-null integer, such as its week number. Files are
    sorted by ``order``. Every ``fan_in`` segments of the same period and level are compacted into
    one at the next level, so write amplification is logarithmic in the period's batch count.

    If ``keep_periods`` is set, only that many consecutive periods, ending with the newest, are
    retained. An instance deletes only the expired version directories that it wrote itself.
    Those from earlier runs are listed by ``expired`` for the caller to delete.
    """

    spark: SparkSession
    folder: str
    schema: str
    period: Column
    order: Sequence[str] = ()
    fan_in: int = 16
    keep_periods: int | None = None
    _written: dict[str, list[files.OutputPathGuard]] = field(
        default_factory=dict, init=False, repr=False
    )

    def __post_init__(self) -> None:
        if self.fan_in < 2:
            raise ValueError("a merge needs at least two pieces")
        if self.keep_periods is not None and self.keep_periods < 1:
            raise ValueError("at least the newest period must be kept")

    def horizon(self, version: int) -> int | None:
        """Return the earliest period fully retained for ``version``, or ``None`` if all are.

        It is monotonic and depends only on earlier versions, so a retry sees the same value.
        """
        return self._horizon(self._state_for(version), version)

    def append(self, version: int, rows: DataFrame) -> None:
        """Append rows at or after the ``horizon``. Retrying the latest version is a no-op."""
        state = self._state_for(version)
        if version == state.version:
            return
        commit_marker = files.join(self.folder, _COMMITS_DIR, f"{version:012d}")
        folder = self._folder(version)
        guards = [
            files.OutputPathGuard(self.spark, path) for path in (commit_marker, folder)
        ]
        self._written[folder] = guards if all(guard.is_new for guard in guards) else []

        horizon = self._horizon(state, version)
        retained = [
            segment
            for segment in state.pieces
            if horizon is None or segment.period >= horizon
        ]
        written_periods = self._write(rows, files.join(folder, "added"))
        segments = self._merge(retained, written_periods, version) + [
            Segment(period, version, 0) for period in written_periods
        ]
        manifest = json.dumps({"horizon": horizon, "pieces": segments})
        files.write_note(self.spark, files.join(folder, _STATE_FILE), manifest)
        files.write_note(self.spark, commit_marker, "")
        for expired_folder in self.expired():
            for guard in self._written.pop(expired_folder, []):
                guard.remove()

    def earlier(
        self, version: int, first_period: int | None, last_period: int | None
    ) -> DataFrame:
        """Read rows before ``version`` in an inclusive period range; empty if a bound is None."""
        if first_period is None or last_period is None:
            return self._scan([])
        in_range = [
            s
            for s in self._state_for(version).pieces
            if first_period <= s.period <= last_period
        ]
        return self._scan(
            segment
            for segment in in_range
            if segment.level or segment.version < version
        )

    def last_added(self) -> DataFrame:
        """Read the rows appended by the latest version."""
        version, _, segments = self._state()
        return self._scan(
            segment
            for segment in segments
            if segment.version == version and not segment.level
        )

    def pieces(self) -> list[Segment]:
        """Return the table's live segments."""
        return self._state().pieces

    def expired(self) -> list[str]:
        """Return the version directories that the current state no longer references."""
        latest_version, _, segments = self._state()
        live_versions = {latest_version, *(segment.version for segment in segments)}
        return [
            self._folder(version)
            for version in self._versions()
            if version not in live_versions
        ]

    def _horizon(self, state: _TableState, version: int) -> int | None:
        if version == state.version or not self.keep_periods or not state.pieces:
            return state.horizon
        new_horizon = (
            max(segment.period for segment in state.pieces) - self.keep_periods + 1
        )
        return new_horizon if state.horizon is None else max(new_horizon, state.horizon)

    def _merge(
        self, segments: list[Segment], periods: list[int], version: int
    ) -> list[Segment]:
        """Compact each period's lowest level with at least ``fan_in`` segments, in a single job."""
        counts = Counter(
            (segment.period, segment.level)
            for segment in segments
            if segment.period in periods
        )
        level_by_period = dict(
            sorted((key for key in counts if counts[key] >= self.fan_in), reverse=True)
        )
        if not level_by_period:
            return segments
        to_compact = {
            segment
            for segment in segments
            if level_by_period.get(segment.period) == segment.level
        }
        self._write(self._scan(to_compact), files.join(self._folder(version), "merged"))
        compacted = [
            Segment(period, version, level + 1)
            for period, level in level_by_period.items()
        ]
        return [
            segment for segment in segments if segment not in to_compact
        ] + compacted

    def _write(self, rows: DataFrame, folder: str) -> list[int]:
        """Write one segment per period and return the periods. Large periods span many tasks."""
        rows_with_period = rows.select(
            *column_names(self.schema), self.period.alias("period")
        )
        sorted_rows = rows_with_period.hint("rebalance", "period").sortWithinPartitions(
            "period", *self.order
        )
        write_table(sorted_rows, folder, partition_by="period")
        names = files.list_names(self.spark, folder)
        return [
            int(name.removeprefix("period="))
            for name in names
            if name.startswith("period=")
        ]

    def _scan(self, segments: Iterable[Segment]) -> DataFrame:
        paths = [
            files.join(
                self._folder(version),
                "merged" if level else "added",
                f"period={period}",
            )
            for period, version, level in segments
        ]
        if not paths:
            return empty_table(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _state_for(self, version: int) -> _TableState:
        state = self._state()
        if version < state.version:
            raise ValueError(
                f"version {version} arrived after {state.version} in {self.folder}"
            )
        return state

    def _state(self) -> _TableState:
        if not (versions := self._versions()):
            return _TableState(-1, None, [])
        path = files.join(self._folder(versions[-1]), _STATE_FILE)
        manifest = json.loads(files.read_control_file(self.spark, path))
        return _TableState(
            versions[-1],
            manifest["horizon"],
            [Segment(*segment) for segment in manifest["pieces"]],
        )

    def _versions(self) -> list[int]:
        return list(
            map(
                int, files.list_names(self.spark, files.join(self.folder, _COMMITS_DIR))
            )
        )

    def _folder(self, version: int) -> str:
        return files.join(self.folder, f"version-{version:012d}")
