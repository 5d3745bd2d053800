"""Tests for splits, baselines and error metrics on datasets small enough to verify by hand."""

import math
import random

import pytest
from tagloom.operators.baselines import fit_biases
from tagloom.operators.ratings import (
    hash_split,
    temporal_holdout_split,
    filter_valid_ratings,
)
from tests.support import assert_same_rows, create_df, tuples

RATINGS = "user_id bigint, item_id bigint, rating double"


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rank-2 ratings with duplicates and single-rating users.

    The input also includes invalid rows, which are filtered out.
    """
    rows = [
        (u + 2**40, i, 1 + (u % 5) * (i % 5) / 4) for u in range(50) for i in range(30)
    ]
    rows += random.Random(9).choices(rows, k=100) + [(u, 0, 1.0) for u in range(20)]
    rows += [
        (None, 1, 3.0),
        (1, None, 3.0),
        (1, 1, None),
        (1, 1, math.nan),
        (1, 1, math.inf),
    ]
    return filter_valid_ratings(create_df(spark, rows, RATINGS))


def test_hash_split_assigns_known_key_to_expected_bucket(spark):
    split = hash_split(create_df(spark, [(7, 15, 3.0), (7, 15, 1.0)], RATINGS))
    assert tuples(split.select("bucket", "split")) == [(51, "train")] * 2


def test_temporal_holdout_rounds_down_and_sorts_null_timestamps_first(spark):
    rows = [(1, n, 3.0, None if n == 8 else n) for n in range(9)] + [(2, 1, 3.0, 1)] * 4
    split = temporal_holdout_split(create_df(spark, rows, f"{RATINGS}, ts bigint"))
    assert tuples(split.where("split = 'test'")) == [(1, 7, 3.0, 7, 9, "test")]


def test_single_iteration_fits_item_biases_before_user_biases(spark):
    ratings = create_df(spark, [(1, 10, 5.0), (2, 10, 3.0), (2, 20, 1.0)], RATINGS)
    model = fit_biases(ratings, damping=2.0, sweeps=1)
    assert model.mean == 3.0
    assert_same_rows(model.items, [(10, 2, 0.5), (20, 1, -2 / 3)])
    assert_same_rows(model.users, [(1, 1, 0.5), (2, 2, (-0.5 - 4 / 3) / 4)])
