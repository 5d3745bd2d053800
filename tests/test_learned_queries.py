"""Tests for ML and approximate queries, covering deterministic outputs and held-out quality."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tagloom.plans import catalogue_sql, predictions_sql, profiles_sql, similarity_sql
from tagloom.plans.directory import discover_queries, run_query
from tagloom.sources import files
from tests.support import assert_same_rows, run_sql

PAIR_COLUMNS = ["user_id", "item_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating"]


@pytest.fixture(scope="module")
def outputs(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("outputs")


@pytest.fixture(scope="module")
def runs(request, spark, medium_tables, outputs) -> dict:
    """Run the selected tests' queries concurrently and return their futures by test name.

    Each test must be named ``test_<query name>``.
    """
    test_names = [
        item.name for item in request.session.items if item.module is request.module
    ]
    query_names = [name for name in discover_queries() if f"test_{name}" in test_names]

    def run(name: str) -> pd.DataFrame:
        return (
            run_query(spark, name, medium_tables, str(outputs / name))
            .toArrow()
            .to_pandas()
        )

    with ThreadPoolExecutor(6) as pool:
        return {f"test_{name}": pool.submit(run, name) for name in query_names}


@pytest.fixture
def result(request, runs) -> pd.DataFrame:
    return runs[request.node.name].result()


@pytest.fixture
def written(request, outputs) -> Callable[[str], pd.DataFrame]:
    return lambda path: pd.read_parquet(
        outputs / request.node.name.removeprefix("test_") / path
    )


@pytest.fixture(scope="module")
def sql(medium_tables) -> Callable[[str], pd.DataFrame]:
    return lambda query: pd.DataFrame(run_sql(medium_tables, query))


@pytest.fixture(scope="module")
def ratings(sql) -> pd.DataFrame:
    return sql(predictions_sql.KEYED_RATING_SPLIT)


@pytest.fixture(scope="module")
def held_out(ratings) -> pd.DataFrame:
    return get_scorable_ratings(
        ratings[ratings.bucket < 80], ratings[ratings.bucket >= 80]
    )


@pytest.fixture(scope="module")
def weights(sql) -> pd.DataFrame:
    return sql(profiles_sql.USER_TAG_WEIGHTS)


@pytest.fixture(scope="module")
def directions(weights) -> pd.DataFrame:
    matrix = weights.pivot(index="user_id", columns="tag", values="weight").fillna(0.0)
    return normalize_rows(matrix[matrix.any(axis=1)])


def normalize_rows(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def to_tuples(df: pd.DataFrame) -> list[tuple]:
    return list(df.itertuples(index=False, name=None))


def get_scorable_ratings(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    scorable = test[test.user_id.isin(train.user_id) & test.item_id.isin(train.item_id)]
    return scorable.assign(
        baseline=scorable.item_id.map(train.groupby("item_id").rating.mean())
    )


def load_model_factors(read_output) -> list[pd.DataFrame]:
    tables = [read_output(f"model/{side}") for side in ("users", "items")]
    return [
        pd.DataFrame(np.stack(t.factors), index=t.iloc[:, 0], dtype=float)
        for t in tables
    ]


def compute_prediction_errors(read_output, df: pd.DataFrame) -> np.ndarray:
    users, items = load_model_factors(read_output)
    predictions = (users.loc[df.user_id].values * items.loc[df.item_id].values).sum(
        axis=1
    )
    return predictions - df.rating.values


def assert_user_factors_minimise_loss(read_output, df: pd.DataFrame) -> None:
    users, items = load_model_factors(read_output)
    error_grads = (
        items.loc[df.item_id].values
        * compute_prediction_errors(read_output, df)[:, None]
    )
    gradients = pd.DataFrame(
        error_grads + 0.1 * users.loc[df.user_id].values, index=df.user_id
    )
    assert gradients.groupby(level=0).mean().abs().max(axis=None) < 1e-4


def cells(matrix: pd.DataFrame, rows: pd.Series, columns: pd.Series) -> np.ndarray:
    return matrix.values[
        matrix.index.get_indexer(rows), matrix.columns.get_indexer(columns)
    ]


def top_k_per_row(matrix: pd.DataFrame, k: int) -> pd.DataFrame:
    return pd.DataFrame(np.sort(matrix.values, axis=1)[:, -k:], index=matrix.index)


def pairwise_cosine_similarity(vectors: pd.DataFrame) -> pd.DataFrame:
    normalized = normalize_rows(vectors)
    return (normalized @ normalized.T).mask(
        np.eye(len(normalized), dtype=bool), -np.inf
    )


def test_als_factors(result, written, ratings):
    counts = [ratings.groupby(f"{side}_id").size().items() for side in ("user", "item")]
    expected = [
        (side, *count) for side, rows in zip(("user", "item"), counts) for count in rows
    ]
    assert_same_rows(to_tuples(result[["side", "id", "n_ratings"]]), expected)
    assert np.stack(result.factors).shape[1] == 10
    assert (
        rmse(compute_prediction_errors(written, ratings)) < 0.7 * ratings.rating.std()
    )
    assert_user_factors_minimise_loss(written, ratings)


def test_als_holdout_predictions(result, held_out):
    assert_same_rows(
        to_tuples(result[RATING_COLUMNS]), to_tuples(held_out[RATING_COLUMNS])
    )
    assert (result.groupby(PAIR_COLUMNS).prediction.nunique() == 1).all()
    assert rmse(result.prediction - result.rating) < 0.9 * rmse(
        held_out.baseline - held_out.rating
    )


def test_als_error_by_activity(result, ratings, held_out):
    def bin_by_activity(key: str) -> pd.Series:
        counts = held_out[key].map(ratings[ratings.bucket < 80].groupby(key).size())
        return pd.cut(
            counts, [0, 4, 49, np.inf], labels=["few", "some", "many"]
        ).astype(str)

    errors = (held_out.baseline - held_out.rating).groupby(
        [bin_by_activity("user_id"), bin_by_activity("item_id")]
    )
    expected = errors.agg(["size", rmse]).reset_index()
    assert_same_rows(to_tuples(result.drop(columns="rmse")), to_tuples(expected))
    assert result.n_scored @ result.rmse**2 < 0.81 * (
        result.n_scored @ result.baseline_rmse**2
    )


def test_als_ranking_quality(result, held_out):
    def dcg(gains: pd.Series) -> float:
        return float((gains / np.log2(np.arange(len(gains)) + 2)).sum())

    expected = []
    items = held_out.groupby(PAIR_COLUMNS, as_index=False)[
        ["rating", "baseline"]
    ].mean()
    for user, user_items in items.round({"baseline": 9}).groupby("user_id"):
        gains = user_items.sort_values(
            ["baseline", "item_id"], ascending=[False, True]
        ).rating
        if len(user_items) > 1 and gains.max() > 0:
            expected.append(
                (user, len(user_items), dcg(gains) / dcg(gains.sort_values()[::-1]))
            )
    assert_same_rows(to_tuples(result.drop(columns="ndcg")), expected)
    assert result.ndcg.between(0, 1).all()
    assert result.ndcg.mean() > result.baseline_ndcg.mean()


def test_als_cross_validation(result, ratings):
    expected = []
    for fold, test in ratings.groupby(ratings.bucket // 20):
        scored = get_scorable_ratings(ratings.drop(test.index), test)
        expected.append(
            (fold, len(test), len(scored), rmse(scored.baseline - scored.rating))
        )
    assert_same_rows(to_tuples(result.drop(columns="rmse")), expected)
    assert (result.rmse < result.baseline_rmse).all()


def test_als_model_release(result, written, ratings, held_out):
    validation = get_scorable_ratings(
        ratings[ratings.bucket < 60], ratings[ratings.bucket.between(60, 79)]
    )
    assert (
        to_tuples(result[["n_validation", "n_test"]])
        == [(len(validation), len(held_out))] * 6
    )
    assert (
        result.chosen == (result.validation_rmse == result.validation_rmse.min())
    ).all()
    assert (result.chosen == result.test_rmse.notna()).all()
    assert result.test_rmse.max() == pytest.approx(
        rmse(compute_prediction_errors(written, held_out))
    )
    assert result.test_rmse.max() < held_out.rating.std()


def test_als_top_recommendations(result, written, ratings):
    users, items = load_model_factors(written)
    is_rated = pd.crosstab(ratings.user_id, ratings.item_id) > 0
    scores = (users @ items.T).mask(is_rated, -np.inf)
    np.testing.assert_allclose(
        result.score, cells(scores, result.user_id, result.item_id)
    )
    assert len(result.drop_duplicates(PAIR_COLUMNS)) == 10 * len(users)
    tenth_best = result.user_id.map(top_k_per_row(scores, 10)[0])
    assert (result.score >= tenth_best - 1e-9).mean() >= 0.9


def test_als_similar_items(result, written):
    cosines = pairwise_cosine_similarity(load_model_factors(written)[1])
    true_cosines = cells(cosines, result.item_id, result.other_item_id)
    np.testing.assert_allclose(result.cosine, true_cosines, atol=1e-6)
    assert len(result.drop_duplicates(["item_id", "other_item_id"])) == 10 * len(
        cosines
    )
    assert (
        true_cosines >= result.item_id.map(top_k_per_row(cosines, 10)[0])
    ).mean() >= 0.9


def test_als_fold_in_users(result, written, sql):
    pre_cutoff = sql(f"{catalogue_sql.RATINGS} AND {catalogue_sql.BEFORE_CUTOFF}")
    post_cutoff = sql(f"{catalogue_sql.RATINGS} AND NOT {catalogue_sql.BEFORE_CUTOFF}")
    new_user_ratings = post_cutoff[
        ~post_cutoff.user_id.isin(pre_cutoff.user_id)
        & post_cutoff.item_id.isin(pre_cutoff.item_id)
    ]
    counts = new_user_ratings.groupby("user_id").size().items()
    assert_same_rows(to_tuples(result[["user_id", "n_ratings"]]), counts)
    assert_user_factors_minimise_loss(
        written, pd.concat([pre_cutoff, new_user_ratings])
    )


def test_stream_prediction_error(result, written, sql):
    pre_cutoff = sql(f"{catalogue_sql.RATINGS} AND {catalogue_sql.BEFORE_CUTOFF}")
    post_cutoff = sql(f"{catalogue_sql.RATINGS} AND NOT {catalogue_sql.BEFORE_CUTOFF}")
    scored = get_scorable_ratings(pre_cutoff, post_cutoff)
    errors = post_cutoff.assign(
        baseline=scored.baseline - scored.rating,
        model=pd.Series(compute_prediction_errors(written, scored), scored.index),
    )
    expected = errors.groupby("load_date").agg(
        {"rating": "size", "baseline": ["count", rmse], "model": rmse}
    )
    assert_same_rows(to_tuples(result), to_tuples(expected.reset_index()))


def test_new_item_rating_predictions(result, sql):
    bucket_expr = "('0x' || md5('42:' || item_id)[:8])::BIGINT % 100"
    train = sql(f"{catalogue_sql.RATINGS} AND {bucket_expr} < 80")
    test = sql(f"{catalogue_sql.RATINGS} AND {bucket_expr} >= 80")
    assert_same_rows(to_tuples(result[RATING_COLUMNS]), to_tuples(test[RATING_COLUMNS]))
    user_means = result.user_id.map(train.groupby("user_id").rating.mean())
    baseline_rmse = rmse(user_means.fillna(train.rating.mean()) - result.rating)
    assert np.isfinite(result.prediction).all()
    assert rmse(result.prediction - result.rating) < 0.97 * baseline_rmse


def test_similar_users_by_profile(result, weights, directions):
    cosines = pairwise_cosine_similarity(directions)
    np.testing.assert_allclose(
        result.cosine, cells(cosines, result.user_id, result.other_user_id)
    )
    assert (result.cosine > 0).all() and result.pos.between(1, 5).all()
    actual_sums = result.groupby("user_id").cosine.sum()
    optimal_sums = top_k_per_row(cosines, 5).sum(axis=1)
    has_many_tags = weights.groupby("user_id").size() >= 50
    assert actual_sums.sum() >= 0.9 * optimal_sums.sum()
    assert actual_sums[has_many_tags].sum() >= 0.9 * optimal_sums[has_many_tags].sum()


def test_user_taste_segments(result, written, weights, directions):
    centroids = written("centres").pivot(
        index="segment", columns="tag", values="weight"
    )
    centroids = centroids.reindex(columns=directions.columns).fillna(0.0)
    distances = 1 - 2 * directions @ centroids.T + (centroids**2).sum(axis=1)
    result = result.set_index("user_id").sort_index()
    assert result.index.equals(directions.index) and len(centroids) == 8
    assert (result.n_tags == weights.groupby("user_id").size()[result.index]).all()
    assert (result.segment == distances.idxmin(axis=1)).all()
    np.testing.assert_allclose(result.sq_distance, distances.min(axis=1), atol=1e-9)
    assert (
        result.sq_distance.sum()
        <= 0.9 * ((directions - directions.mean()) ** 2).values.sum()
    )


def test_approx_tag_reach(result, sql):
    exact = sql(f"""
        SELECT tag, count(DISTINCT item_id) AS n_items, count(DISTINCT user_id) AS exact
        FROM ({catalogue_sql.RATINGS}) JOIN ({catalogue_sql.ITEM_TAGS}) USING (item_id) GROUP BY ALL
    """)
    joined = result.merge(exact, on=["tag", "n_items"])
    assert len(joined) == len(result) == len(exact)
    assert (
        (joined.reach - joined.exact).abs() <= (0.05 * joined.exact).clip(lower=1)
    ).all()


def test_approx_weight_quantiles(result, weights):
    by_tag = {
        tag: np.sort(group.values) for tag, group in weights.groupby("tag").weight
    }
    assert sorted(result.tag) == sorted(by_tag)
    for tag, n_users, *estimates in to_tuples(result):
        assert n_users == len(by_tag[tag])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = np.flatnonzero(by_tag[tag] == estimate) + 1
            assert np.abs(ranks - quantile * n_users).min() <= 0.005 * n_users + 1


def test_approx_similarity_edges(result, sql):
    exact = sql(similarity_sql.TAG_SIMILARITY_EDGES)
    matched = exact.merge(result[["src", "dst"]].drop_duplicates())
    assert_same_rows(to_tuples(result), to_tuples(matched))
    assert (result.sim < 0.8).sum() >= 0.95 * (exact.sim < 0.8).sum()


def test_tag_topics(result, written, sql):
    n_items = sql(catalogue_sql.ITEM_TAGS).item_id.nunique()
    np.testing.assert_allclose(result.groupby("item_id").share.sum(), np.ones(n_items))
    top_tags = written("topic_tags").sort_values("pos").groupby("topic").tag.agg(list)
    assert top_tags.map(len).tolist() == [10] * 12
    assert (result.leading_tags.map(list) == result.topic.map(top_tags)).all()


def test_learned_synonym_pairs(result, sql):
    known_synonyms = set(map(frozenset, to_tuples(sql("FROM tag_synonyms"))))
    assert known_synonyms.isdisjoint(map(frozenset, to_tuples(result[["src", "dst"]])))
    assert not result.duplicated(["src", "dst"]).any()
    ranked = result.sort_values("pos")
    assert ranked.pos.tolist() == list(range(1, len(result) + 1))
    assert ranked.score.is_monotonic_decreasing
