import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import regex

from tagloom.llm import queries
from tagloom.llm.pretokens import SPLIT_PATTERN
from tagloom.llm.pseudo_likelihood import (
    MaskedModelConfig,
    fit_masked_model,
    score_documents,
)
from tagloom.llm.window_network import Stretch, WindowNetwork
from tagloom.session import overridden
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import LOW_THRESHOLDS_CONF, assert_same_rows, collect_records, tuples

SMALL_DESIGN = MaskedModelConfig(vocabulary_size=30, grid_side=6, step_tokens=128)
LETTERS = "abcdefghijkl"


def generate_paired_text(seed: int, n_pairs: int = 100) -> str:
    """Generate synthetic text in which ``xa`` is always followed by ``xo`` for each letter ``x``."""
    return "".join(
        f" {x}a {x}o" for x in random.Random(seed).choices(LETTERS, k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    rare_token_rows = [(1000, "".join(f" rare{letter}" for letter in LETTERS))]
    return fit_masked_model(
        documents(
            spark, [(n, generate_paired_text(n)) for n in range(300)] + rare_token_rows
        ),
        SMALL_DESIGN,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = WindowNetwork(5, rng.uniform(1, 9, (3, 3)), radius=2, width=4)
    weights = rng.normal(0, 0.5, len(network.initial_weights(0)))
    inputs = rng.integers(5, size=24)
    cells = rng.integers(9, size=20)
    batch = Stretch(inputs, cells, counted=np.arange(20) % 7 > 0)

    def loss(params: np.ndarray) -> float:
        return -network.log_probabilities(params, batch)[batch.counted].sum()

    steps = np.eye(len(weights)) * 1e-6
    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-6 for step in steps
    ]
    assert network.gradient(weights, batch) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_masked_token_probabilities_sum_to_one(model):
    seen_tokens = [f" {x}{suffix}" for x in LETTERS for suffix in "ao"] + [
        f" rare{x}" for x in LETTERS
    ]
    scores = model.token_scores(
        make_text_batch(f" ba bo{token} co da" for token in [*seen_tokens, " unseen"])
    )
    assert np.exp(scores.values[scores.starts + 2]).sum() == pytest.approx(1, abs=1e-4)


@pytest.mark.parametrize("limits", [{}, LOW_THRESHOLDS_CONF])
def test_out_of_vocabulary_probabilities_are_proportional_to_counts(spark, limits):
    oov_counts = {" once": 1, " twice": 2, " often": 9, " " + "long" * 20: 300}
    corpus = [generate_paired_text(n) for n in range(30)] + [
        token * n for token, n in oov_counts.items()
    ]
    tokens = [
        " unseen",
        *oov_counts,
        *(f" {x}{suffix}" for x in LETTERS for suffix in "ao"),
    ]
    rows = [(n, f" ba bo{token} co da") for n, token in enumerate(tokens)]
    rows += [(None, " often twice often")] * 2
    with overridden(spark, limits):
        config = replace(SMALL_DESIGN, vocabulary_size=24)
        model = fit_masked_model(documents(spark, enumerate(corpus)), config)
        scored = collect_records(
            score_documents(documents(spark, [*rows, (-1, " p q r")]), model)
        )
    scores = {row["doc_id"]: row["log_likelihood"] for row in scored}
    likelihood_ratios = [
        math.exp(scores[tokens.index(token)] - scores[0]) for token in oov_counts
    ]
    assert likelihood_ratios == pytest.approx(list(oov_counts.values()), rel=1e-3)
    duplicate_log_ratios = [
        row["log_likelihood"] - scores[-1] for row in scored if row["doc_id"] is None
    ]
    assert np.exp(duplicate_log_ratios) == pytest.approx([9 * 2 * 9] * 2, rel=1e-3)

    token_scores = model.token_scores(
        make_text_batch(text for _, text in rows[: len(tokens)])
    )
    context_scores = token_scores.sums() - token_scores.values[token_scores.starts + 2]
    masked_scores = [scores[n] for n in range(len(tokens))] - context_scores
    assert np.exp(masked_scores).sum() == pytest.approx(1, abs=1e-4)


def test_predicts_tokens_from_bidirectional_context(model):
    held_out = make_text_batch([generate_paired_text(5000, 500)])
    scores = model.token_scores(held_out).values
    assert np.exp(scores[0::2].mean()) > 0.9 and np.exp(scores[1::2].mean()) > 0.9
    untrained = replace(model, state=model.network.initial_weights(0)[None])
    assert np.exp(untrained.token_scores(held_out).values.mean()) == pytest.approx(
        1 / 24, rel=0.05
    )


def test_document_score_sums_token_scores_independently_of_other_documents(
    spark, model
):
    words = generate_paired_text(6000).split()
    rows = [
        (1, generate_paired_text(6000)),
        (2, " " + " ".join(random.Random(0).sample(words, len(words)))),
    ]
    scored = (
        score_documents(documents(spark, rows).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    for (_, text), row in zip(rows, scored):
        expected = model.token_scores(make_text_batch([text])).values.sum()
        assert row.n_tokens == 200 and row.log_likelihood == pytest.approx(
            expected, 1e-4
        )
    assert scored[0].perplexity < 1.2 and scored[1].perplexity > 24


@pytest.mark.parametrize("corpus", [make_edge_case_documents(), []])
def test_handles_edge_case_rows_and_empty_corpus(spark, corpus):
    model = fit_masked_model(documents(spark, corpus))
    rows = make_edge_case_documents()
    scored = collect_records(score_documents(documents(spark, rows), model))
    empty_rows = [tuple(row.values()) for row in scored if not row["n_tokens"]]
    assert_same_rows(
        empty_rows, [(doc_id, 0, 0.0, 1.0) for doc_id, text in rows if not text]
    )
    assert len(scored) == len(rows) and all(
        1 <= r["perplexity"] < math.inf for r in scored
    )
    assert score_documents(documents(spark, []), model).collect() == []


def test_model_is_independent_of_partitioning(spark, small_tables):
    docs = queries.read_corpus_table(spark, small_tables)

    def compute_perplexities(n_partitions: int, shuffle_partitions: int) -> list[float]:
        conf = {
            "spark.sql.shuffle.partitions": str(shuffle_partitions),
            "spark.tagloom.sumFanIn": "4",
        }
        with overridden(spark, conf):
            model = fit_masked_model(
                docs.repartition(n_partitions), MaskedModelConfig(shard_tokens=2**13)
            )
            scored_df = score_documents(docs, model).select("doc_id", "perplexity")
        return [perplexity for _, perplexity in sorted(tuples(scored_df))]

    assert compute_perplexities(4, 2) == pytest.approx(
        compute_perplexities(64, 11), rel=1e-5
    )


def reference_log_likelihood(tokens: list[bytes], counts: Counter, model) -> float:
    """Compute the pseudo-log-likelihood token by token, directly from the weights and cell table."""
    config = model.design
    vocabulary = model.vocabulary
    shapes = model.network.shapes
    flat_params = np.split(
        model.state[0].astype(float), np.cumsum([math.prod(s) for s in shapes])[:-1]
    )
    embeddings, hidden_weights, bias, (row_weights, column_weights) = map(
        np.reshape, flat_params, shapes
    )
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    cell_counts = np.zeros(config.grid_side**2)
    for token, n in [*counts.items(), (None, 1)]:
        cell_counts[vocabulary.cells[ranks.get(token, -1)]] += n
    grid = cell_counts.reshape(config.grid_side, -1)

    def softmax_probability(index: int, prior: np.ndarray, logits: np.ndarray) -> float:
        return prior[index] * math.exp(logits[index]) / (prior * np.exp(logits)).sum()

    total = 0.0
    padding = [vocabulary.n_inputs - 1] * config.radius
    inputs = (
        padding
        + [vocabulary.inputs[ranks.get(token, -1)] for token in tokens]
        + padding
    )
    for pos, token in enumerate(tokens, config.radius):
        context = (
            inputs[pos - config.radius : pos]
            + inputs[pos + 1 : pos + config.radius + 1]
        )
        hidden = (
            hidden_weights @ np.concatenate([embeddings[:, n] for n in context])
            + bias[:, 0]
        )
        row, column = divmod(vocabulary.cells[ranks.get(token, -1)], config.grid_side)
        hidden_given_row = hidden + embeddings[:, vocabulary.n_inputs + row]
        total += math.log(
            softmax_probability(row, grid.sum(axis=1), row_weights @ hidden.clip(min=0))
        )
        total += math.log(
            softmax_probability(
                column, grid[row], column_weights @ hidden_given_row.clip(min=0)
            )
        )
        total += math.log(counts[token] / grid[row, column])
    return total


def test_query_matches_reference_and_beats_unigram_baseline(spark, small_tables):
    texts = read_table_rows(small_tables, "documents", "doc_id", "text")
    tokens = {
        n: [t.encode() for t in regex.findall(SPLIT_PATTERN, text)] for n, text in texts
    }
    counts = Counter(token for doc_tokens in tokens.values() for token in doc_tokens)
    scored = tuples(queries.pseudo_likelihood_scores(spark, small_tables))
    assert {row[0]: row[1] for row in scored} == {
        n: len(doc_tokens) for n, doc_tokens in tokens.items()
    }
    unigram_log_likelihood = sum(
        n * math.log(n / counts.total()) for n in counts.values()
    )
    assert unigram_log_likelihood < sum(row[2] for row in scored) < 0

    model = fit_masked_model(queries.read_corpus_table(spark, small_tables))
    for doc_id, _, log_likelihood, _ in sorted(scored)[:25]:
        expected = reference_log_likelihood(tokens[doc_id], counts, model)
        assert log_likelihood == pytest.approx(expected, rel=1e-4)
