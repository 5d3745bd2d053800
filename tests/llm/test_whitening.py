import math
from collections import Counter
from datetime import date

import numpy as np
import pytest

from tagloom.llm import queries
from tagloom.llm.row_blocks import BlockConfig
from tagloom.llm.whitening import fit_whitening, whiten
from tests.llm.corpora import documents, read_table_rows
from tests.support import collect_records, tuples, write_parquet

VECTORS_SCHEMA = "vec_id bigint, vector array<double>"


def whiten_with_svd(
    train: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened vectors and explained variance ratios, without forming a covariance matrix."""
    _, singular_values, components = np.linalg.svd(
        train - train.mean(axis=0), full_matrices=False
    )
    whitened = (
        (vectors - train.mean(axis=0))
        @ components.T
        * math.sqrt(len(train))
        / singular_values
    )
    return whitened, singular_values**2 / (singular_values**2).sum()


def assert_close_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    assert actual == pytest.approx(expected * signs, abs=1e-6)


def test_matches_svd_across_blocks_and_panels_with_large_mean_and_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)) + 1e6
    vectors[::3] = vectors[0]
    df = documents(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    block_config = BlockConfig(block_numbers=6 * 23, task_blocks=2, panel_blocks=22)
    model = fit_whitening(df, blocking=block_config)
    expected, explained_ratios = whiten_with_svd(np.unique(vectors, axis=0), vectors)
    assert model.n == 601 and model.identity_error < 1e-9
    assert model.explained == pytest.approx(explained_ratios)

    whitened = sorted(
        tuples(whiten(df, model, block_config).select("vec_id", "whitened"))
    )
    assert_close_up_to_sign(np.array([vector for _, vector in whitened]), expected)


def test_handles_invalid_rows_extra_columns_and_zero_variance_dimension(spark):
    day = date(2024, 7, 1)
    valid_rows = [
        (1, [0.0, 5.0], day, "a"),
        (None, [4.0, 5.0], None, None),
        (1, [0.0, 5.0], day, "b"),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [9.0, 9.0, 9.0],
    ]
    schema = f"{VECTORS_SCHEMA}, block date, whitened string"
    df = documents(
        spark,
        [*valid_rows, *((9, vector, day, "") for vector in invalid_vectors)],
        schema,
    )
    model = fit_whitening(df, n_components=4)
    assert (model.n, model.sums.tolist(), model.variances.tolist()) == (2, [4, 10], [4])

    whitened_df = whiten(df, model).selectExpr("vec_id", "block", "key", "whitened[0]")
    assert Counter(tuples(whitened_df)) == {
        (1, day, "extra", -1): 2,
        (None, None, "extra", 1): 1,
    }
    assert whiten(df.limit(0), model).collect() == []


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 2])
def test_too_few_distinct_vectors_yield_no_components(spark, tmp_path, vectors):
    schema = "vec_id bigint, embedding array<float>"
    write_parquet(tmp_path / "embeddings.parquet", enumerate(vectors), schema)
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_query(spark, small_tables):
    _, vectors = zip(
        *sorted(read_table_rows(small_tables, "embeddings", "vec_id", "embedding"))
    )
    quantized = np.floor(256 * np.array(vectors)).astype(np.int64)
    train = np.unique(quantized, axis=0)
    expected, explained_ratios = whiten_with_svd(train, quantized)

    actual = collect_records(
        queries.whitened_embeddings(spark, small_tables).orderBy("vec_id", "component")
    )
    columns = {
        name: np.reshape([row[name] for row in actual], (-1, 4)) for name in actual[0]
    }
    assert_close_up_to_sign(columns["whitened"], expected[:, :4])
    assert (
        columns["deviation"].T
        == ((len(train) * quantized - train.sum(axis=0)) ** 2).sum(1)
    ).all()
    assert (columns["component"] == [1, 2, 3, 4]).all() and (
        columns["n"] == len(train)
    ).all()
    assert np.allclose(columns["explained"], explained_ratios[:4])
    assert columns["identity_error"].max() < 1e-9
