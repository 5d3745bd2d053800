from datetime import date

import pytest

from tagloom.jobs import incremental
from tagloom.jobs.incremental import (
    DictionaryStore,
    MappingStore,
    ProfileStore,
    SimilarityStore,
)
from tests.support import InjectedFailure, assert_same_rows, crash, create_df

OCCURRENCES_SCHEMA = "item_id bigint, tag string"
RATINGS = "user_id bigint, item_id bigint, rating double"


def test_catalogue_growth_adds_similarity_edge_between_unchanged_tags(spark, tmp_path):
    store = SimilarityStore(spark, str(tmp_path))
    store.apply(
        1,
        create_df(
            spark,
            [(1, "fog"), (1, "mist"), (2, "mist"), (3, "sun")],
            OCCURRENCES_SCHEMA,
        ),
    )
    store.publish("first")
    for _ in range(2):
        store.apply(
            2,
            create_df(
                spark, [(item, "sun") for item in range(4, 200)], OCCURRENCES_SCHEMA
            ),
        )
    assert store.item_tags.read().groupBy().sum("freq").first()[0] == 200
    changes = incremental.diff_edges(store.published("first"), store.publish("second"))
    assert_same_rows(changes.select("src", "dst", "status"), [("mist", "fog", "added")])


def test_profile_load_is_applied_exactly_once_after_crash_and_replay(
    spark, tmp_path, monkeypatch
):
    store = ProfileStore(spark, str(tmp_path))
    store.apply(
        1,
        create_df(spark, [(1, 10, 4.0)], RATINGS),
        create_df(spark, [(10, "a")], OCCURRENCES_SCHEMA),
    )
    ratings = create_df(spark, [(1, 10, 1.0), (2, 10, 3.0)], RATINGS)
    tags = create_df(spark, [(10, "a"), (10, "b")], OCCURRENCES_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
        patch.setattr(incremental, "rated_item_tags", crash)
        store.apply(2, ratings, tags)
    assert_same_rows(store.weights.read(), [(1, "a", 4.0)])
    with pytest.raises(ValueError, match="load 2 was interrupted"):
        store.apply(3, ratings, tags)
    for _ in range(2):
        ProfileStore(spark, str(tmp_path)).apply(2, ratings, tags)
    expected = [(1, "a", 10.0), (1, "b", 5.0), (2, "a", 6.0), (2, "b", 3.0)]
    assert_same_rows(store.weights.read(), expected)


def test_dictionary_ids_are_stable_across_loads(spark, tmp_path):
    first, second, third = [date(2024, month, 1) for month in (1, 4, 7)]
    store = DictionaryStore(spark, str(tmp_path))
    for day, tags in [
        (first, "mzm"),
        (second, "m"),
        (third, "zba"),
        (first, "q"),
        (third, "ab"),
    ]:
        store.apply(day, create_df(spark, [(tag,) for tag in tags], "tag string"))
    expected = [("m", 0, first), ("z", 1, first), ("a", 2, third), ("b", 3, third)]
    assert_same_rows(store.entries.read(), expected)


def test_mapping_publish_applies_inserts_updates_and_deletes_idempotently(
    spark, tmp_path
):
    schema = "tag string, canonical_tag string"
    old = [("same", "x"), ("moved", "x"), ("gone", "x")]
    new = [("same", "x"), ("moved", "y"), ("fresh", "y")]
    changes = [("moved", "update", "x", "y"), ("gone", "delete", "x", None)]
    changes += [("fresh", "insert", None, "y")]
    store = MappingStore(spark, str(tmp_path))
    store.publish(1, create_df(spark, old, schema))
    for _ in range(2):
        assert_same_rows(store.publish(2, create_df(spark, new, schema)), changes)
        assert_same_rows(store.read(), new)
    assert_same_rows(store.read(before=2), old)
