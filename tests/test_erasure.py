"""Tests for erasing users from a store of events and derived tag tables."""

import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagloom.jobs import erasure
from tagloom.jobs.erasure import TABLES, TagStore, erase_users
from tagloom.plans import catalogue_sql as sql
from tagloom.session import overridden
from tagloom.sources.buckets import BucketedTable
from tagloom.sources.tables import read_table
from tests.odd_tables import make_edge_case_tables, write_tables
from tests.support import (
    InjectedFailure,
    assert_same_rows,
    crash,
    create_df,
    collect_records,
    run_sql,
)

DAY = date(2024, 1, 1)

# Only user 1 applies "mist" to an item without "fog". Once that user is erased, the two tags have
# identical item sets and are merged.
TAG_EVENTS = [
    (2, 10, "Fog"),
    (3, 10, "mist"),
    (1, 11, "mist"),
    (1, 12, "sun"),
    (None, 12, "sun"),
]
TAG_EVENTS += [(2, 13, "rain"), (2, 13, "rain"), (1, 14, "the")]
RATINGS = [
    (1, 10, 5.0),
    (1, 13, 1.0),
    (1, None, 2.0),
    (2, 11, 3.0),
    (3, 12, 2.0),
    (3, 13, 1.0),
]
RATINGS += [(4, 10, 4.0), (5, 13, 0.5), (5, 13, 0.5), (None, 10, 1.0)]

EXPECTED_WITHOUT_USER_1 = [
    (2, "mist", 3.0, None),
    (3, "sun", 4.0, 2.0),
    (4, "fog", 4.0, 8.0),
    (4, "mist", 4.0, None),
]


def build(spark, data_dir: str, folder: Path, n_buckets: int) -> TagStore:
    tables = (
        read_table(spark, data_dir, name)
        for name in ("tag_events", "ratings", "stop_words")
    )
    return TagStore.build(str(folder), *tables, n_buckets=n_buckets)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    events = {"tag_events": TAG_EVENTS, "ratings": RATINGS}
    tables = {
        name: [(*row, None, DAY) for row in rows] for name, rows in events.items()
    }
    return write_tables(
        tmp_path_factory.mktemp("data"), {**tables, "stop_words": [("the",)]}
    )


@pytest.fixture(scope="module")
def original(spark, data_dir, tmp_path_factory) -> TagStore:
    return build(
        spark, data_dir, tmp_path_factory.mktemp("original") / "store", n_buckets=16
    )


@pytest.fixture
def store(spark, original, tmp_path) -> TagStore:
    return TagStore.open(
        spark, str(shutil.copytree(original.folder, tmp_path / "store"))
    )


def list_parquet_files(store: TagStore, table: str = "") -> set[Path]:
    return set(Path(store.folder, table).rglob("*.parquet"))


def assert_erased(store: TagStore, data_dir: str, *user_ids: int) -> None:
    """Assert that each table matches a rebuild without the users and no file retains their rows."""
    user_filter = f"coalesce(user_id NOT IN {list(user_ids)}, true)"
    unmerged = sql.item_tags_sql(f"FROM tag_events WHERE {user_filter}")
    merged = sql.merged_item_tags_sql(unmerged)
    expected_sql = {
        "tag_events": f"FROM tag_events WHERE {user_filter}",
        "ratings": f"FROM ratings WHERE {user_filter}",
        "unmerged_item_tags": unmerged,
        "mapping": sql.merge_tags_sql(sql.edges_sql(unmerged)),
        "item_tags": merged,
        "weights": sql.weights_sql(f"{sql.RATINGS} AND {user_filter}", merged),
    }
    for name in TABLES:
        actual = store.read(name)
        expected = run_sql(
            data_dir, f"SELECT {', '.join(actual.columns)} FROM ({expected_sql[name]})"
        )
        assert sorted(map(repr, collect_records(actual))) == sorted(
            map(repr, expected)
        ), name
    for file in list_parquet_files(store):
        stored_user_ids = pq.ParquetFile(file).read().to_pydict().get("user_id", [])
        assert not set(user_ids) & set(stored_user_ids), file


def test_erasure_updates_tag_merges_and_is_idempotent(spark, store, data_dir):
    assert store.read("mapping").isEmpty()
    rating_files = list_parquet_files(store, "ratings")
    assert_same_rows(
        erase_users(spark, store.folder, [1, 1, 99, None]), EXPECTED_WITHOUT_USER_1
    )
    assert_erased(store, data_dir, 1)
    assert_same_rows(store.read("mapping"), [("mist", "fog")])
    assert (
        len(rating_files - list_parquet_files(store, "ratings"))
        == 1
        < len(rating_files)
    )
    assert not Path(store.folder, "staged").exists()

    files_after_erasure = list_parquet_files(store)
    for user_ids in ([1], [99], []):
        assert erase_users(spark, store.folder, user_ids).isEmpty()
    assert list_parquet_files(store) == files_after_erasure
    assert_same_rows(store.last_changes(), EXPECTED_WITHOUT_USER_1)


def test_erasing_user_without_tag_events_skips_tag_merge(
    spark, store, data_dir, monkeypatch
):
    monkeypatch.setattr(erasure, "merge_by_usage", crash)
    tag_files = list_parquet_files(store, "tag_events") | list_parquet_files(
        store, "item_tags"
    )
    assert erase_users(spark, store.folder, [5]).isEmpty()
    assert_erased(store, data_dir, 5)
    assert tag_files <= list_parquet_files(store)


def test_erasure_recovers_from_staging_and_commit_failures(
    spark, store, data_dir, monkeypatch
):
    files_before = list_parquet_files(store)
    replace = BucketedTable.replace
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(erasure, "_derive_from", crash)
        erase_users(spark, store.folder, [1])
    assert files_before <= list_parquet_files(store) and store.read(
        "ratings"
    ).count() == len(RATINGS)

    def fail_during_commit(table: BucketedTable, buckets: list[int], df) -> None:
        if table.folder.endswith("tag_events"):
            return replace(table, buckets, df)
        df.write.parquet(f"{table.folder}/.spark-staging-killed")
        replace(table, buckets, df.limit(0))
        crash()

    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(BucketedTable, "replace", fail_during_commit)
        erase_users(spark, store.folder, [1])
    with pytest.raises(RuntimeError, match="unfinished"):
        store.read("weights")
    assert_same_rows(erase_users(spark, store.folder, [1]), EXPECTED_WITHOUT_USER_1)
    assert_erased(store, data_dir, 1)

    # The staged copies, the aborted writes and the change log all still contain user 4.
    erase_users(spark, store.folder, [4])
    assert_erased(store, data_dir, 1, 4)


def test_rejects_incomplete_store_and_accepts_empty_store(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        erase_users(spark, str(tmp_path), [1])
    empty_store = build(
        spark, write_tables(tmp_path / "data", {}), tmp_path / "store", n_buckets=2
    )
    assert erase_users(spark, empty_store.folder, [1]).isEmpty()


def test_erases_hot_key_user_when_id_list_exceeds_broadcast_limit(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", make_edge_case_tables())
    store = build(spark, data_dir, tmp_path / "store", n_buckets=3)
    user_ids = create_df(spark, [(593,), (2**40,), (None,)], "user_id bigint")
    with overridden(
        spark, {"spark.tagloom.broadcastBytes": "0", "spark.tagloom.hotKeyRows": "60"}
    ):
        erase_users(spark, store.folder, user_ids)
    assert_erased(store, data_dir, 593, 2**40)
