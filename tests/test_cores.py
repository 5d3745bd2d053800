"""Tests for k-core filtering of the user-item rating graph."""

import json
from collections import Counter
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.functions.peeling import doomed_nodes
from tagloom.jobs.rating_core import publish_rating_core
from tagloom.operators import cores
from tagloom.session import overridden
from tagloom.sources.tables import RATINGS_SCHEMA
from tests.support import assert_same_rows, create_df, tuples

DAY = date(2024, 1, 1)
PAIRS_SCHEMA = "user_id bigint, item_id bigint"


def reference_k_core(pairs: set[tuple], min_items: int, min_users: int) -> set[tuple]:
    while True:
        users, items = Counter(user for user, _ in pairs), Counter(
            item for _, item in pairs
        )
        remaining = {
            (u, i) for u, i in pairs if users[u] >= min_items and items[i] >= min_users
        }
        if remaining == pairs:
            return remaining
        pairs = remaining


def assert_core_matches_reference(
    spark, pairs: set[tuple], min_items: int, min_users: int
) -> None:
    core = cores.compute_k_core(
        create_df(spark, pairs, PAIRS_SCHEMA), min_items, min_users
    )
    users, items = map(Counter, zip(*reference_k_core(pairs, min_items, min_users)))
    assert dict(tuples(core.users)) == users and dict(tuples(core.items)) == items


@given(
    st.sets(st.tuples(st.sampled_from("abcdef"), st.sampled_from("uvwxyz")), min_size=1)
)
@settings(deadline=None)
def test_local_peeling_cascades_removals_until_convergence(pairs):
    slack = {
        node: n - 2
        for node, n in Counter(node for pair in pairs for node in pair).items()
    }
    edges = [
        {"src": a, "dst": b, "src_spare": slack[a], "dst_spare": slack[b]}
        for a, b in pairs
    ]
    removed = doomed_nodes(pa.Table.from_pylist(edges))["node"].to_pylist()
    assert set(removed) == slack.keys() - {
        node for pair in reference_k_core(pairs, 2, 2) for node in pair
    }


def test_k_core_with_cascading_removals_and_duplicates(spark, tmp_path):
    core_rows = [
        (user, item, 4.0, None, DAY) for user, item in product([1, -(2**63)], [1, 2])
    ]
    core_rows += [(1, 1, 4.0, None, DAY), (1, 2, -7.0, 5, DAY)]
    # Item 4 has only one distinct rater. Its removal cascades to user 4, item 3 and then user 3.
    excluded_rows = [
        (u, i, 3.0, 0, DAY) for u, i in [(3, 2), (3, 3), (4, 3), (4, 4), (4, 4), (1, 5)]
    ]
    excluded_rows += [
        (1, 4, float("inf"), 0, DAY),
        (None, 4, 1.0, 0, DAY),
        (4, 1, None, 0, DAY),
    ]
    ratings = create_df(spark, core_rows + excluded_rows, RATINGS_SCHEMA)
    core = publish_rating_core(ratings, str(tmp_path), min_items=2, min_users=2)

    assert core.schema == ratings.schema
    assert_same_rows(core, core_rows)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/set_aside"), excluded_rows)
    n_rows = {
        "core": 6,
        "sparse_both": 4,
        "sparse_item": 1,
        "sparse_user": 1,
        "unusable": 3,
    }
    assert json.loads((tmp_path / "summary.json").read_text())["n_rows"] == n_rows
    assert_same_rows(publish_rating_core(core, f"{tmp_path}/again", 2, 2), core_rows)


@pytest.mark.parametrize("rows", [[], [(1, 1, 1.0, 0, DAY)] * 20])
def test_k_core_can_be_empty(spark, tmp_path, rows):
    assert publish_rating_core(
        create_df(spark, rows, RATINGS_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert spark.read.parquet(f"{tmp_path}/set_aside").count() == len(rows)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    dense = set(product(range(-9, 0), range(-9, 0)))
    # Every user in the chain also rates a hub item, which stays in the core. The cycle has no
    # endpoint for peeling to start from.
    chain = {(n, item) for n in range(3000) for item in (n, n + 1, -1)}
    cycle = {
        (5000 + n, item)
        for n in range(40)
        for item in (5000 + n, 5000 + (n + 1) % 40, -1)
    }
    remove_leaving = cores._BipartiteGraph.remove_leaving
    calls = []

    def remove_leaving_spy(*args: object) -> object:
        calls.append(args)
        assert len(calls) < 10
        return remove_leaving(*args)

    monkeypatch.setattr(cores._BipartiteGraph, "remove_leaving", remove_leaving_spy)
    assert_core_matches_reference(
        spark, dense | chain | cycle, min_items=3, min_users=2
    )


def test_k_core_is_exact_when_chain_exceeds_task_and_broadcast_limits(
    spark, tiny_limits
):
    pairs = set(product(range(-3, 0), range(-3, 0)))
    pairs |= {(n, item) for n in range(9) for item in (n, n + 1, -1)}
    limits = {"spark.tagloom.blockRatings": "6", "spark.tagloom.broadcastBytes": "99"}
    with overridden(spark, limits):
        assert_core_matches_reference(spark, pairs, min_items=3, min_users=2)
