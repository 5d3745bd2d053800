"""Tests for the item-based nearest-neighbour model and its predictions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.jobs.neighbour_model import build_neighbour_model
from tagloom.operators.item_neighbours import (
    ItemInnerProducts,
    NeighbourModel,
    NeighbourSettings,
    fit_neighbours,
)
from tagloom.session import overridden
from tagloom.sources.scratch import materialize
from tagloom.sources.tables import read_table
from tests.support import LOW_THRESHOLDS_CONF, assert_same_rows, create_df

RATINGS = "user_id bigint, item_id bigint, rating double"


def test_reloaded_model_matches_hand_computed_predictions(spark, tmp_path):
    # Mean-centred ratings for users 1 to 3: items 10 and 11 are (2, 0, -2), item 12 is (1, -1, 0)
    # and item 13 is the negation of item 10. Item 14 has zero variance, and item 15 correlates
    # with item 10 but has only two users in common with it.
    item_ratings = {
        10: [5, 3, 1],
        11: [4, 2, 0],
        12: [4, 2, 3],
        13: [1, 3, 5],
        14: [3, 3, 3],
        15: [5, 1],
    }
    rows = [
        (user, item, float(x))
        for item, values in item_ratings.items()
        for user, x in enumerate(values, 1)
    ]
    rows += [(2, 10, 1.0), (2, 10, 5.0)]
    fit_neighbours(create_df(spark, rows, RATINGS), NeighbourSettings(k=2)).save(
        str(tmp_path)
    )
    model = NeighbourModel.load(spark, str(tmp_path))
    expected_neighbours = [
        (10, 1, 11, 1.0),
        (10, 2, 12, 0.5),
        (11, 1, 10, 1.0),
        (11, 2, 12, 0.5),
    ]
    expected_neighbours += [(12, 1, 10, 0.5), (12, 2, 11, 0.5)]
    assert_same_rows(model.neighbours, [(*row, 3) for row in expected_neighbours])
    assert model.settings.k == 2 and model.means.count() == 6

    history = create_df(
        spark, [(7, 11, 5.0), (7, 12, 1.0), (7, 12, 2.0), (7, 13, 5.0)], RATINGS
    )
    test_df = create_df(
        spark, [(7, 10, 0.0)] * 2 + [(7, 14, 0.0), (8, 11, 0.0), (7, 99, 0.0)], RATINGS
    )
    predicted = model.predict(history, test_df).select(
        "item_id", "n_neighbours", "prediction"
    )
    assert_same_rows(
        predicted, [(10, 2, 3 + (3 - 0.75) / 1.5)] * 2 + [(14, 0, 3.0), (11, 0, 2.0)]
    )


@pytest.mark.parametrize(
    "min_users, limits", [(3, LOW_THRESHOLDS_CONF), (2, {}), (1, {})]
)
def test_neighbours_match_dense_cosine_similarity_with_skewed_users(
    spark, min_users, limits
):
    rng = random.Random(min_users)
    values = np.full((150, 300), np.nan)
    for user in range(150):
        start = rng.randrange(60)
        items = (
            range(300)
            if user < 2
            else [0, *rng.sample(range(5 * start, 5 * start + 5), 3)]
        )
        values[user, items] = [rng.randint(1, 10) / 2 for _ in items]
    is_rated = ~np.isnan(values)
    deviations = np.nan_to_num(values - np.nanmean(values, axis=0))
    unit_vectors = deviations / np.linalg.norm(deviations, axis=0).clip(min=1e-6)
    sims = unit_vectors.T @ unit_vectors
    n_common = is_rated.T.astype(int) @ is_rated

    expected = []
    for item, rounded in enumerate(sims.round(9)):
        candidates = np.flatnonzero(
            (rounded > 0) & (n_common[item] >= min_users)
        ).tolist()
        top_k = sorted(
            set(candidates) - {item}, key=lambda other: (-rounded[other], other)
        )[:4]
        for pos, other in enumerate(top_k, 1):
            expected.append(
                (item, pos, other, sims[item, other], int(n_common[item, other]))
            )
    rows = [
        (user, item, values[user, item])
        for user, item in np.argwhere(is_rated).tolist()
    ]
    with overridden(spark, limits):
        model = fit_neighbours(
            create_df(spark, rows, RATINGS), NeighbourSettings(4, min_users)
        )
    assert_same_rows(model.neighbours, expected)


def test_skewed_user_does_not_generate_all_item_pairs(spark):
    user_expr = "if(id % 3 = 0, -1, id div 30 * 3 + id % 3) user_id"
    entries = materialize(
        spark.range(60_000).selectExpr(user_expr, "id div 3 item_id", "0.5D unit")
    )
    products = ItemInnerProducts(entries, min_users=3)
    assert products.items.agg(F.sum("n_rows")).first()[0] == 20_000 * 10
    pairs = products.of_other_items().groupBy("n_common", "sim").count()
    assert_same_rows(pairs, [(3, 0.75, 20_000 * 9)])


def test_model_beats_item_mean_baseline_when_neighbours_exist(
    spark, medium_tables, tmp_path
):
    predicted = build_neighbour_model(
        read_table(spark, medium_tables, "ratings"), str(tmp_path)
    )
    fallback, with_neighbours = (
        spark.read.parquet(f"{tmp_path}/errors").orderBy("has_neighbours").collect()
    )
    assert fallback.n_scored + with_neighbours.n_scored == predicted.count()
    assert (
        fallback.rmse == fallback.baseline_rmse
        and with_neighbours.rmse < with_neighbours.baseline_rmse
    )


def test_model_is_empty_without_valid_ratings(spark, tmp_path):
    assert build_neighbour_model(
        create_df(spark, [(None, 1, 1.0)], RATINGS), str(tmp_path)
    ).isEmpty()
    assert NeighbourModel.load(spark, f"{tmp_path}/model").means.isEmpty()
