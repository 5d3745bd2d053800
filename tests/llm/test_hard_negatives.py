import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm.anchor_trees import ORIGIN, AnchorTree, minimum_spanning_tree
from tagloom.llm.hard_negatives import MiningConfig, mine_hard_negatives
from tagloom.llm.ragged import Ragged
from tests.llm.corpora import documents
from tests.support import assert_same_rows

LABELLED_EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_triplets(
    rows: list[tuple], anchor_interval: int, config: MiningConfig
) -> list[tuple]:
    """Compute the expected triplets by brute force, using exact integer arithmetic."""
    points = {
        vec_id: ([math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    triplets, (min_pct, max_pct) = [], config.window
    for anchor in (vec_id for vec_id in points if vec_id % anchor_interval == 0):
        anchor_vector, label = points[anchor]
        ranked = sorted(
            (
                -sum(x * y for x, y in zip(anchor_vector, vector)),
                other,
                other_label == label,
            )
            for other, (vector, other_label) in points.items()
            if other != anchor and len(vector) == len(anchor_vector)
        )
        positives = [
            (other, -score) for score, other, same_label in ranked if same_label
        ]
        for positive, pos_score in positives[: config.n_positives]:
            negatives = [
                (other, -score)
                for score, other, same_label in ranked
                if not same_label
                and min_pct * pos_score <= 100 * -score <= max_pct * pos_score
            ]
            for rank, (negative, neg_score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets.append(
                    (anchor, positive, rank, negative, pos_score, neg_score)
                )
    return triplets


def run_mining(
    spark,
    rows: list[tuple],
    anchor_interval: int,
    config: MiningConfig = MiningConfig(),
):
    is_anchor = F.col("vec_id") % anchor_interval == 0
    return mine_hard_negatives(
        documents(spark, rows, LABELLED_EMBEDDINGS_SCHEMA), is_anchor, config
    )


def test_spanning_tree_is_minimal_and_topologically_ordered():
    anchors = np.random.default_rng(0).integers(-50, 50, (40, 3))
    order, parents, edges = minimum_spanning_tree(anchors)
    assert sorted(order) == list(range(40)) and parents[0] == ORIGIN
    assert (parents < np.arange(40)).all()

    points, component, total = [(0, 0, 0), *map(tuple, anchors)], list(range(41)), 0.0
    pairs = sorted(
        (math.dist(points[a], points[b]), a, b) for a in range(41) for b in range(a)
    )
    for length, a, b in pairs:
        if component[a] != component[b]:
            component, total = [
                component[a] if c == component[b] else c for c in component
            ], total + length
    assert edges.sum() == pytest.approx(total)


def test_search_prunes_most_scores_on_clustered_data_without_losing_candidates():
    rng = np.random.default_rng(1)
    centres = rng.integers(-100, 100, (20, 16))
    vectors = centres[np.arange(10_000) % 20] + rng.integers(-3, 4, (10_000, 16))
    ids = np.arange(10_000)
    labels = rng.integers(3, size=10_000)
    order, parents, edges = minimum_spanning_tree(vectors[:400])
    exact_scores = vectors[order] @ vectors.T
    lower_bounds, upper_bounds = MiningConfig().score_windows(
        Ragged(exact_scores.max(axis=1) - 500, np.arange(401))
    )

    tree = AnchorTree(
        vectors[order], parents, edges, labels[order], lower_bounds, upper_bounds
    )
    top_candidates, n_scored = tree.search(vectors, ids, labels, 5)
    assert n_scored < 0.12 * exact_scores.size
    for i, (scores, candidates) in enumerate(zip(exact_scores, top_candidates)):
        in_window = (scores >= lower_bounds.values[i]) & (
            scores <= upper_bounds.values[i]
        )
        eligible = np.flatnonzero(in_window & (labels != labels[order[i]]))
        assert (
            candidates.ids.tolist()
            == sorted(eligible, key=lambda row: -scores[row])[:5]
        )


@pytest.mark.parametrize(
    "mining",
    [
        MiningConfig(),
        MiningConfig(2, 3, (50, 120), scale=4, tree_anchors=7, tile_numbers=64 * 30),
    ],
)
def test_matches_brute_force_with_ties_label_skew_duplicates_and_small_tiles(
    spark, mining
):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(600, 4)) * rng.lognormal(0, 0.5, (600, 1))
    vectors[::3] = vectors[0]
    labels = rng.integers(8, size=600) * (rng.random(600) < 0.6)
    rows = list(zip(range(600), vectors.tolist(), labels.tolist()))
    expected = brute_force_triplets(rows, 7, mining)
    assert len(expected) > 400
    assert_same_rows(run_mining(spark, rows, 7, mining), expected)


def test_handles_invalid_rows_window_bounds_and_scores_beyond_double_precision(spark):
    valid_rows = [(0, [10.0], 1), (1, [10.0], 1), (2, [0.0], 1), (3, [-10.0], 1)]
    valid_rows += [
        (n, [float(x)], 2) for n, x in enumerate([11, 10, 8, 7, 0, -9, -10], 4)
    ]
    valid_rows += [
        (100, [2.0**30, 1.0], 1),
        (101, [2.0**30, 2.0], 1),
        (200, [], 1),
        (201, [], 1),
    ]
    valid_rows += [
        (102, [2.0**30, 3.0], 2),
        (103, [2.0**30, 1.0], 2),
        (202, [], 2),
        (300, [1.0], 3),
    ]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [1e30]]
    excluded_rows = [
        (400, [9.0], None),
        (None, [9.0], 2),
        valid_rows[0],
        valid_rows[5],
        (1, [99.0], 1),
    ]
    excluded_rows += [(n, vector, 2) for n, vector in enumerate(invalid_vectors, 500)]

    config = MiningConfig(scale=1)
    expected = brute_force_triplets(valid_rows, 100, config)
    assert {row[3] for row in expected} == {5, 6, 8, 103, 202}
    assert_same_rows(
        run_mining(spark, valid_rows + excluded_rows, 100, config), expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1), (1, [1.0], 1)]])
def test_returns_no_triplets_for_empty_or_single_label_input(spark, rows):
    assert run_mining(spark, rows, 1).collect() == []


def test_rejects_invalid_config():
    for options in ({"window": (100, 80)}, {"n_negatives": 0}):
        with pytest.raises(ValueError):
            MiningConfig(**options)
