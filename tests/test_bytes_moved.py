"""Tests for the total bytes that jobs shuffle and write, end to end. All data is synthetic."""

import hashlib
import random
from collections import Counter
from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from tagloom.functions.parcels import unpack
from tagloom.operators import profiles
from tagloom.operators.tag_predictions import predict_from_profiles
from tagloom.parcels import shuffle_batches
from tagloom.plans.streams import stream_user_tag_weights
from tagloom.session import overridden
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import TABLE_SCHEMAS
from tests.support import assert_same_rows, create_df, tuples, write_parquet

RATINGS = "user_id bigint, item_id bigint, rating double"
ITEM_TAGS_SCHEMA = "item_id bigint, tag string, freq bigint"
WORDS = [hashlib.md5(str(n).encode()).hexdigest()[:12] for n in range(1000)]

# Disable automatic broadcast joins and pin the partition count so it is the same on any machine.
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "2",
}


@pytest.fixture
def moved(spark, shuffle_bytes) -> Iterator[Callable[[], int]]:
    """Yield a function returning the bytes the test has shuffled and written, including deleted tables."""

    def get_bytes_written() -> int:
        fs_statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        return sum(stats.getBytesWritten() for stats in fs_statistics)

    baseline_bytes = get_bytes_written()
    with overridden(spark, NO_BROADCAST_CONF):
        yield lambda: shuffle_bytes() + get_bytes_written() - baseline_bytes


class SyntheticDataset:
    """Random ratings and item tags, with the expected user-tag weights computed in plain Python."""

    def __init__(self, spark, n_users: int, n_rated: int, n_items: int, n_tags: int):
        rng = random.Random(1)
        self.tags = [
            {word: rng.randint(1, 3) for word in rng.sample(WORDS, n_tags)}
            for _ in range(n_items)
        ]
        self.votes = [
            (user, item, rng.randint(1, 10) / 2)
            for user in range(n_users)
            for item in rng.sample(range(n_items), n_rated)
        ]
        rng.shuffle(self.votes)
        self.weights = Counter()
        self.exposures = Counter()
        for user, item, rating in self.votes:
            for tag, freq in self.tags[item].items():
                self.weights[user, tag] += rating * freq
                self.exposures[user, tag] += freq
        self.weight_rows = [
            (*key, weight) for key, weight in sorted(self.weights.items())
        ]
        by_weight = sorted(self.weight_rows, key=lambda row: -row[2])
        self.strongest = {user: tag for user, tag, _ in reversed(by_weight)}
        tag_rows = [
            (item, *entry)
            for item, tag_freqs in enumerate(self.tags)
            for entry in tag_freqs.items()
        ]
        self.item_tags = materialize(
            create_df(spark, tag_rows, ITEM_TAGS_SCHEMA).coalesce(1)
        )
        self.ratings = materialize(create_df(spark, self.votes, RATINGS).coalesce(1))


@pytest.fixture(scope="module")
def busy(spark) -> SyntheticDataset:
    """Return a dataset with many ratings and few tags per item."""
    return SyntheticDataset(spark, n_users=1000, n_rated=60, n_items=2000, n_tags=3)


@pytest.fixture(scope="module")
def wide(spark) -> SyntheticDataset:
    """Return a dataset with few ratings and many tags per item, so the weights far exceed both inputs."""
    return SyntheticDataset(spark, n_users=1500, n_rated=3, n_items=60, n_tags=40)


@pytest.fixture(scope="module")
def wide_tables(wide, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("shop")
    load_dates = [date(2024, 1, day) for day in (1, 2, 3)]
    occurrences = [
        (item, tag)
        for item, tag_freqs in enumerate(wide.tags)
        for tag in Counter(tag_freqs).elements()
    ]
    tables = {
        "ratings": [
            (*rating_row, 0, load_dates[n % 3])
            for n, rating_row in enumerate(wide.votes)
        ],
        "tag_events": [
            (0, *occurrence, 0, load_dates[0]) for occurrence in occurrences
        ],
        "stop_words": [("the",)],
    }
    for name, rows in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(data_dir)


def test_shuffle_batches_routes_rows_unchanged_to_target_partition(spark):
    values = [
        (-(2**63), "", -0.5, date(1, 1, 1)),
        (None,) * 4,
        (2**63 - 1, "é\0😀", 1e300, None),
    ]
    rows = [
        (partition_id, partition_id, *row)
        for partition_id in (0, 2)
        for row in values * 2
    ]
    input_df = create_df(
        spark,
        rows,
        "address int, place int, id bigint, text string, x double, day date",
    )
    shuffled_df = shuffle_batches(3, rows=input_df).mapInArrow(
        unpack, input_df.drop("address").schema
    )
    assert_same_rows(shuffled_df.selectExpr("spark_partition_id() task", "*"), rows)


def build_expected_explanations(dataset: SyntheticDataset) -> list[tuple]:
    ratings_with_top_tag = (
        (*rating_row, dataset.strongest[rating_row[0]]) for rating_row in dataset.votes
    )
    return [
        (user, item, tag, dataset.tags[item][tag], 1, rating * dataset.tags[item][tag])
        for user, item, rating, tag in ratings_with_top_tag
        if tag in dataset.tags[item]
    ]


def test_explanations_shuffle_each_rating_once(busy, moved):
    explanations_df = profiles.explain_top_tags(busy.ratings, busy.item_tags)
    assert_same_rows(explanations_df, build_expected_explanations(busy))
    assert moved() < 12 * len(busy.votes)


def test_recommendations_exclude_only_rated_items_with_top_tag(busy, moved):
    rated_pairs = {rating_row[:2] for rating_row in busy.votes}
    expected = []
    for user, tag in busy.strongest.items():
        candidates = [
            (-tag_freqs[tag], item)
            for item, tag_freqs in enumerate(busy.tags)
            if tag in tag_freqs
        ]
        top_items = sorted(
            entry for entry in candidates if (user, entry[1]) not in rated_pairs
        )[:2]
        expected += [
            (user, rank, item, tag, -neg_freq)
            for rank, (neg_freq, item) in enumerate(top_items, 1)
        ]
    assert_same_rows(
        profiles.recommend_by_top_tag(busy.ratings, busy.item_tags, 2), expected
    )
    assert moved() < 12 * len(busy.votes)


def test_hot_users_are_split_across_partitions_preserving_sort_order(spark):
    tags = [*WORDS[:298], "\uffff", "😀"]
    item_tags_df = create_df(
        spark, [(item, tag, 2) for item, tag in enumerate(tags)], ITEM_TAGS_SCHEMA
    )
    ratings = [(user, item, 1.5) for user in range(-5, 56) for item in range(297, 300)]
    ratings += [(user, item, 1.5) for user in (-5, 20, 55) for item in range(297)]
    with overridden(
        spark, {"spark.tagloom.hotKeyRows": "50", "spark.tagloom.blockRatings": "50"}
    ):
        sorted_df = profiles.compute_sorted_weights(
            create_df(spark, ratings, RATINGS), item_tags_df
        )
    rows = tuples(sorted_df.selectExpr("*", "spark_partition_id() task"))
    assert [row[:3] for row in rows] == sorted(
        (user, tags[item], 3.0) for user, item, _ in ratings
    )
    assert len({partition_id for user, *_, partition_id in rows if user == 20}) > 1


def test_streaming_weight_aggregation_stays_within_io_budget(
    spark, wide, wide_tables, moved
):
    weights_df = stream_user_tag_weights(spark, wide_tables).drop("n_ratings")
    assert sorted(tuples(weights_df)) == wide.weight_rows
    assert moved() < 12 * len(wide.weights)


def test_predictions_do_not_shuffle_user_profiles(spark, wide, moved):
    pairs = [(user, user % 60) for user in range(1501)] + [(0, 0), (None, 0)]
    expected = []
    for user, item in pairs:
        shared_tags = {
            tag: n for tag, n in wide.tags[item].items() if (user, tag) in wide.weights
        }
        weight = sum(n * wide.weights[user, tag] for tag, n in shared_tags.items())
        exposure = sum(n * wide.exposures[user, tag] for tag, n in shared_tags.items())
        expected.append(
            (user, item, len(shared_tags), weight / exposure if shared_tags else None)
        )
    pairs_df = create_df(spark, pairs, "user_id bigint, item_id bigint")
    assert_same_rows(
        predict_from_profiles(wide.ratings, pairs_df, wide.item_tags), expected
    )
    assert moved() < 4 * len(wide.weights)


@pytest.fixture(scope="module")
def vast(spark) -> SyntheticDataset:
    """Return a dataset whose item catalogue is larger than its ratings table."""
    return SyntheticDataset(spark, n_users=2000, n_rated=3, n_items=1500, n_tags=30)


def test_large_catalogue_is_shuffled_in_batches_and_not_reshuffled_for_hot_user(
    spark, vast, moved
):
    ratings_df = vast.ratings.union(create_df(spark, [(-1, 0, 1.0)] * 200, RATINGS))
    with overridden(spark, {"spark.tagloom.hotKeyRows": "100"}):
        weights_df = profiles.user_tag_weights(ratings_df, vast.item_tags)[
            profiles.WEIGHT_COLUMNS
        ]
    hot_user_rows = sorted(
        (-1, tag, 200.0 * freq) for tag, freq in vast.tags[0].items()
    )
    assert sorted(tuples(weights_df)) == hot_user_rows + vast.weight_rows
    assert moved() < 35 * 1500 * 30
