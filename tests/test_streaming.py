"""Streaming results do not depend on batch sizes, restarts or crashes."""

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from tagloom.sources.tables import RATINGS_SCHEMA, TAG_EVENTS_SCHEMA
from tagloom.sources.upserts import UpsertTable
from tagloom.streaming.matches import TagRatingMatches
from tagloom.streaming.ratings import CurrentRatings, UserTagWeights
from tagloom.streaming.tag_counts import ItemTagCounts, WeeklyTagCounts
from tests.support import (
    assert_same_rows,
    crash,
    create_df,
    tuples,
    write_lines,
    write_parquet,
)

MONDAY = date(2024, 1, 1)


def day(day_offset: int) -> date:
    return MONDAY + timedelta(day_offset)


def at(day_offset: int, seconds: int = 0) -> int:
    return (day(day_offset) - date(1970, 1, 1)).days * 86_400 + seconds


def write_inbox_file(inbox: Path, rows: list[tuple], schema: str) -> None:
    """Write a Parquet file with a later modification time than the existing inbox files."""
    file_count = len(list(inbox.glob("*.parquet")))
    path = inbox / f"{file_count}.parquet"
    write_parquet(path, rows, schema)
    os.utime(path, (time.time() + file_count,) * 2)


@contextmanager
def crashing_after_upsert(monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Inject a failure after a batch is upserted but before its checkpoint is committed."""
    original_upsert = UpsertTable.upsert
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="injected"
    ):
        patch.setattr(
            UpsertTable, "upsert", lambda *args: crash(original_upsert(*args))
        )
        yield


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def folders(tmp_path, inbox) -> dict[str, str]:
    return {"inbox": str(inbox), "output_dir": str(tmp_path / "out")}


def test_item_tag_counts_recover_from_crash(
    spark, stop_words, inbox, folders, monkeypatch
):
    job = ItemTagCounts(spark, **folders, stop_words=stop_words, max_files_per_batch=1)
    assert job.result().count() == 0
    write_lines(
        inbox / "a.csv", ["header", "1,5,Fog,30", "1,5,Fog,30", "1,6,sun,never"]
    )
    with crashing_after_upsert(monkeypatch):
        job.catch_up()
    write_lines(inbox / "b.csv", ["2,5,fog,10", "2,5,the,99"])
    job.catch_up()
    assert_same_rows(job.result(), [(5, "fog", 3, 30), (6, "sun", 1, None)])
    assert tuples(spark.read.parquet(job.folder("quarantine")).select("line")) == [
        ("header",)
    ]


def test_hidden_inbox_file_raises_on_startup(spark, stop_words, inbox, folders):
    write_lines(inbox / "_b.csv", ["1,5,fog,30"])
    with pytest.raises(ValueError, match="_b.csv"):
        ItemTagCounts(spark, **folders, stop_words=stop_words).catch_up()


def test_user_tag_weights_are_idempotent_on_batch_replay(
    spark, inbox, folders, monkeypatch
):
    item_tags = create_df(
        spark, [(5, "fog", 2)], "item_id bigint, tag string, freq bigint"
    )
    job = UserTagWeights(spark, **folders, item_tags=item_tags)
    write_inbox_file(
        inbox, [(1, 5, 4.0, 0, MONDAY)] * 2 + [(1, 6, 4.0, 0, MONDAY)], RATINGS_SCHEMA
    )
    with crashing_after_upsert(monkeypatch):
        job.catch_up()
    write_inbox_file(inbox, [(1, 5, 0.5, None, MONDAY)], RATINGS_SCHEMA)
    job.catch_up()
    assert_same_rows(job.result(), [(1, "fog", 17.0, 3)])


def test_late_older_rating_does_not_overwrite_newer_rating(spark, inbox, folders):
    write_inbox_file(
        inbox, [(1, 5, 2.0, 100, day(0)), (1, 6, 1.0, 7, day(0))], RATINGS_SCHEMA
    )
    late_rows = [
        (1, 5, 5.0, 50, day(9)),
        (1, 5, 5.0, None, day(9)),
        (1, 6, 0.5, 7, day(9)),
    ]
    invalid_rows = [(1, 5, float("nan"), 999, day(9)), (1, 5, None, 999, day(9))]
    write_inbox_file(inbox, late_rows + invalid_rows, RATINGS_SCHEMA)
    job = CurrentRatings(spark, **folders, max_files_per_batch=1)
    (query,) = job.start(every="0 seconds")
    query.processAllAvailable()
    query.stop()
    assert_same_rows(job.result(), [(1, 5, 2.0, 100, day(0)), (1, 6, 0.5, 7, day(9))])
    assert spark.read.parquet(job.folder("quarantine")).count() == 2


def test_weekly_counts_deduplicate_on_time_events(
    spark, stop_words, inbox, folders, monkeypatch
):
    job = WeeklyTagCounts(
        spark, **folders, stop_words=stop_words, max_files_per_batch=1
    )
    sunday_event = (None, 5, "Fog", at(6))
    write_inbox_file(
        inbox,
        [(*sunday_event, day(6)), (1, 5, "fog", at(900), day(6))],
        TAG_EVENTS_SCHEMA,
    )
    with crashing_after_upsert(monkeypatch):
        job.catch_up()
    write_inbox_file(
        inbox, [(1, 5, "fog fog on fog", at(13, 86_399), day(13))], TAG_EVENTS_SCHEMA
    )
    boundary_events = [(*sunday_event, day(13)), (2, 5, "fog", at(6), day(13))]
    boundary_events += [(2, 6, "fog", at(6), day(13))]
    out_of_range_events = [
        (3, 7, "fog", ts, day(13)) for ts in (at(5, 86_399), None, 2**63 - 1)
    ]
    write_inbox_file(inbox, boundary_events + out_of_range_events, TAG_EVENTS_SCHEMA)
    job.catch_up()
    assert_same_rows(job.result(), [(day(0), "fog", 3, 2), (day(7), "fog", 3, 1)])
    assert spark.read.parquet(job.folder("off_time")).count() == 4


def test_weekly_counts_handle_out_of_order_files(spark, stop_words, inbox, folders):
    for item, offset in (5, 70), (6, 70), (5, 0), (5, 70):
        write_inbox_file(
            inbox, [(1, item, "fog", at(offset), day(offset))], TAG_EVENTS_SCHEMA
        )
    job = WeeklyTagCounts(
        spark, **folders, stop_words=stop_words, max_files_per_batch=1, snapshot_every=1
    )
    job.catch_up()
    assert_same_rows(job.result(), [(day(0), "fog", 1, 1), (day(70), "fog", 2, 2)])


def test_events_in_expired_weeks_are_routed_to_too_late(
    spark, stop_words, inbox, folders
):
    for offsets in [0], [14, 21], [0, 13, 14]:
        write_inbox_file(
            inbox, [(1, 5, "fog", at(n), day(n)) for n in offsets], TAG_EVENTS_SCHEMA
        )
    job = WeeklyTagCounts(
        spark, **folders, stop_words=stop_words, max_files_per_batch=1, keep_weeks=2
    )
    job.catch_up()
    assert_same_rows(job.result(), [(day(n), "fog", 1, 1) for n in (0, 14, 21)])
    too_late_df = spark.read.parquet(job.folder("too_late"))
    assert_same_rows(too_late_df.select("load_date"), [(day(0),), (day(13),)])
    assert len(job.history.pieces()) == 2


def test_row_whose_join_window_overlaps_expired_week_is_routed_to_too_late(
    spark, tmp_path
):
    folders = {
        name: str(tmp_path / name)
        for name in ("tags_inbox", "ratings_inbox", "output_dir")
    }
    job = TagRatingMatches(spark, **folders, keep_weeks=1)
    tags = [(1, 5, "Fog", at(7, seconds), day(7)) for seconds in (-1, 0)]
    write_inbox_file(tmp_path / "tags_inbox", tags, TAG_EVENTS_SCHEMA)
    job.catch_up()
    ratings = [(1, 5, 4.0, at(7, seconds), day(7)) for seconds in (3599, 3600)]
    write_inbox_file(tmp_path / "ratings_inbox", ratings, RATINGS_SCHEMA)
    job.catch_up()
    assert_same_rows(job.result(), [(1, 5, "Fog", at(7), 4.0, at(7, 3600))])
    assert tuples(spark.read.parquet(job.folder("too_late")).select("ts")) == [
        (at(7, 3599),)
    ]


def test_matches_handle_out_of_order_files(spark, tmp_path, monkeypatch):
    folders = {
        name: str(tmp_path / name)
        for name in ("tags_inbox", "ratings_inbox", "output_dir")
    }
    for tag_day, rating_day in (90, 40), (40, 0), (0, 90), (90, 90):
        tag = (1, 5, "Fog", at(tag_day), day(tag_day))
        rating = (1, 5, 4.0, at(rating_day, 9), day(rating_day))
        write_inbox_file(tmp_path / "tags_inbox", [tag], TAG_EVENTS_SCHEMA)
        write_inbox_file(tmp_path / "ratings_inbox", [rating], RATINGS_SCHEMA)
    job = TagRatingMatches(spark, **folders, max_files_per_batch=1, merge_every=2)
    with crashing_after_upsert(monkeypatch):
        job.catch_up()
    job.catch_up()
    expected = [(1, 5, "Fog", at(n), 4.0, at(n, 9)) for n in (0, 40, 90, 90, 90, 90)]
    assert_same_rows(job.result(), expected)


def test_matches_wait_for_the_slower_stream(spark, tmp_path):
    tags_dir = tmp_path / "tags"
    ratings_dir = tmp_path / "ratings"
    job = TagRatingMatches(
        spark,
        tags_inbox=str(tags_dir),
        ratings_inbox=str(ratings_dir),
        output_dir=str(tmp_path / "out"),
    )
    noon = at(0, 43_200)
    write_inbox_file(tags_dir, [(1, 5, "Fog", noon, day(0))] * 2, TAG_EVENTS_SCHEMA)
    write_inbox_file(
        tags_dir, [(9, 9, "far ahead", at(60), day(60))], TAG_EVENTS_SCHEMA
    )
    write_inbox_file(ratings_dir, [(8, 8, 1.0, at(7, 86_399), day(7))], RATINGS_SCHEMA)
    job.catch_up()
    assert job.result().count() == 0
    on_time_rows = [
        (1, 5, 4.0, noon + gap, day(7)) for gap in (-3601, -3600, 3600, 3601)
    ]
    write_inbox_file(
        ratings_dir, [*on_time_rows, (1, 5, 4.0, noon, day(8))], RATINGS_SCHEMA
    )
    job.catch_up()
    expected = [(1, 5, "Fog", noon, 4.0, noon + gap) for gap in (-3600, 3600)]
    assert_same_rows(job.result(), expected * 2)
