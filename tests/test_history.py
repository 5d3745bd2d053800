"""Tests for HistoryTable partition pruning, compaction, crash recovery and retention."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tagloom.sources import files
from tagloom.sources.history import HistoryTable, Segment
from tests.support import assert_same_rows, crash, create_df

SCHEMA = "day bigint, name string"


def open_history(spark, folder: Path, **options: int) -> HistoryTable:
    return HistoryTable(
        spark, str(folder), SCHEMA, F.floor(F.col("day") / 10), ["day"], **options
    )


def append(history: HistoryTable, version: int, *rows: tuple) -> None:
    history.append(version, create_df(history.spark, rows, SCHEMA))


def test_reads_and_compacts_only_affected_periods(spark, tmp_path):
    history = open_history(spark, tmp_path, fan_in=2)
    append(history, 0, (-3, "old"))
    for version in range(1, 7):
        append(history, version, (10 + version, "new"), (10, None))
    assert sorted(history.pieces()) == [(-1, 0, 0), (1, 5, 0), (1, 6, 0), (1, 6, 2)]
    prior_df = history.earlier(6, 0, 1)
    assert_same_rows(
        prior_df, [(day, "new") for day in range(11, 16)] + [(10, None)] * 5
    )
    assert all("/period=1/" in path for path in prior_df.inputFiles())
    assert_same_rows(history.last_added(), [(16, "new"), (10, None)])
    assert_same_rows(history.earlier(7, -1, 0), [(-3, "old")])
    assert [int(path.name[-3:]) for path in sorted(tmp_path.glob("version-*"))] == [
        0,
        5,
        6,
    ]


def test_append_is_idempotent_after_failed_commit(spark, tmp_path, monkeypatch):
    history = open_history(spark, tmp_path, fan_in=2)
    append(history, 0, (1, "a"))
    append(history, 1, (2, "b"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="injected"):
        patch.setattr(files, "write_note", crash)
        append(history, 2, (3, "c"), (33, "never committed"))
    history = open_history(spark, tmp_path, fan_in=2)
    for _ in range(2):
        append(history, 2, (3, "c"))
        assert_same_rows(history.earlier(2, 0, 9), [(1, "a"), (2, "b")])
    assert_same_rows(history.last_added(), [(3, "c")])
    assert [Path(folder).is_dir() for folder in history.expired()] == [True, True]
    with pytest.raises(ValueError, match="arrived after 2"):
        append(history, 1, (2, "b"))


def test_retention_permanently_deletes_expired_periods(spark, tmp_path):
    history = open_history(spark, tmp_path, keep_periods=2)
    assert history.horizon(0) is None
    append(history, 0, (1, "a"))
    append(history, 1, (51, "b"))
    assert (history.horizon(1), history.horizon(2)) == (-1, 4)
    append(history, 2)
    assert history.pieces() == [Segment(5, 1, 0)]
    assert history.last_added().isEmpty() and history.earlier(2, None, None).isEmpty()
    assert not list(tmp_path.rglob("period=0"))
    assert open_history(spark, tmp_path, keep_periods=9).horizon(3) == 4
    assert open_history(spark, tmp_path).horizon(3) == 4
