"""Tests for the shuffle volume and disk usage of the large jobs, using synthetic data."""

import hashlib
import random
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from tagloom.jobs.incremental import ProfileStore
from tagloom.operators.item_neighbours import ItemInnerProducts
from tagloom.plans.directory import discover_queries
from tagloom.session import overridden
from tagloom.sources.scratch import materialize, get_scratch_root
from tagloom.sources.tables import TABLE_SCHEMAS, read_table
from tests.support import tuples, write_parquet

N_USERS, N_WEIGHTS = 2000, 600_000
LOW_BROADCAST_LIMIT_CONF = {"spark.tagloom.broadcastBytes": "10000"}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write tables in which each user rates three even-numbered items with 100 tags each.

    Each odd-numbered item has the same tags as the preceding even-numbered item.
    """
    folder = tmp_path_factory.mktemp("wide")
    day = date(2024, 1, 1)
    tags = [hashlib.md5(str(n).encode()).hexdigest()[:12] for n in range(1000)]
    ratings = [
        (user, (user + n) % 10 * 2, n + 1.0)
        for user in range(N_USERS)
        for n in range(3)
    ]
    rows_by_table = {
        "ratings": [(*rating, 0, day) for rating in ratings],
        "tag_events": [
            (0, i, tag, 0, day) for i in range(20) for tag in tags[i // 2 :: 10]
        ],
        "stop_words": [("the",)],
    }
    for name, rows in rows_by_table.items():
        write_parquet(folder / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(folder)


def test_item_blocks_emit_only_top_k_pairs(spark):
    entries = spark.range(1200).selectExpr(
        "id % 3 user_id", "id div 3 item_id", "0.5D unit"
    )
    pairs = tuples(
        ItemInnerProducts(materialize(entries), min_users=3).of_plain_items(k=1)
    )
    assert len(pairs) < 400**2 / 10
    assert {(item, int(item == 0), 3, 0.75) for item in range(400)} <= set(pairs)


def test_profile_load_leaves_minimal_shuffle_data(
    spark, tables, tmp_path, shuffle_bytes
):
    store = ProfileStore(spark, str(tmp_path))
    with overridden(spark, LOW_BROADCAST_LIMIT_CONF):
        store.apply(
            1, *(read_table(spark, tables, name) for name in ("ratings", "tag_events"))
        )
    assert shuffle_bytes() < N_WEIGHTS
    assert store.weights.read().count() == N_WEIGHTS


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("user_taste_segments", N_USERS),
        ("merge_effect_on_profiles", N_USERS),
        ("distinctive_user_tags", 10 * N_USERS),
        ("tag_cloud_weights", 200 * N_USERS),
        ("user_profiles", N_USERS),
        ("profile_explanations", N_USERS),
        ("normalized_user_profiles", N_WEIGHTS),
        ("user_profile_pages", 2 * N_USERS),
        ("top_tag_recommendations", N_USERS),
        ("user_tag_weights", N_WEIGHTS),
        ("user_profile_lookup", 300),
        ("tag_audiences", 20 * 1000),
    ],
)
def test_shuffle_size_is_bounded_for_large_catalogue(
    spark, tables, shuffle_bytes, name, n_rows
):
    with overridden(spark, LOW_BROADCAST_LIMIT_CONF):
        result = discover_queries()[name](spark, tables)
        assert len(result.toArrow()) == n_rows
    assert shuffle_bytes() < 4 * N_WEIGHTS
