"""Tests for document quality filtering. All texts, including low-quality ones, are synthetic."""

import math
import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tagloom.llm import queries, queries_sql
from tagloom.llm.quality import judge_quality
from tagloom.llm.robust_covariance import (
    EstimatorConfig,
    chi_square_isf,
    fit_robust_models,
)
from tagloom.llm.text_statistics import text_statistics
from tagloom.session import overridden
from tagloom.sources import scratch
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import (
    LOW_THRESHOLDS_CONF,
    assert_same_rows,
    create_df,
    collect_records,
    tuples,
)

GROUPED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"


def counted(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    categories = list(map(unicodedata.category, "".join(words)))
    return (
        len(words),
        len(categories),
        sum(map("".join(words).count, "#*$%&|<>")),
        categories.count("Lu"),
        sum(category[0] not in "LM" for category in categories),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(5)
            }
        ),
    )


def generate_alphabet_text(
    seed: int, alphabet: str = "abcdefghij", joint: str = " "
) -> str:
    rng = random.Random(seed)
    return joint.join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(80)
    )


def generate_numeric_text(seed: int) -> str:
    return generate_alphabet_text(seed, "0123456789", " | ")


def test_text_statistics_match_reference(spark):
    texts = [
        generate_text(n, 60, 2 + n % 3).replace(" w0 ", "\nw0\n") for n in range(40)
    ]
    texts += ["a " * n for n in (4, 5, 6, 60_000)]
    texts += ["x\r\nx\nx\n \n \n<#>", "a b c d e\na b c d\te"]
    rows = make_edge_case_documents() + list(enumerate(texts))
    stats_df = documents(spark, rows).select(
        "doc_id", text_statistics(F.col("text")).alias("counts")
    )
    assert_same_rows(
        stats_df.select("doc_id", "counts.*"), [(n, *counted(text)) for n, text in rows]
    )


def test_chi_square_critical_values_match_published_tables():
    critical_values = [chi_square_isf(0.05, dof) for dof in (1, 2, 5, 6)]
    assert critical_values == pytest.approx([3.841, 5.991, 11.070, 12.592], abs=1e-3)


def test_robust_estimate_matches_exhaustive_search_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    small_sample = (
        np.rint(1024 * rng.normal(size=(15, 2)) @ [[1, 0.9], [0, 0.3]]) / 1024
    )
    small_sample[:4] += [3, -3]
    large_sample = rng.normal(size=(6000, 2)) @ [[2, 1], [0, 1]] + [5, 7]
    large_sample[::3] = rng.normal([15, 0], 0.2, (2000, 2))
    rows = [
        ([name], x.tolist())
        for name, points in (("few", small_sample), (None, large_sample))
        for x in points
    ]

    def fit_models(n_partitions: int, conf: dict[str, str]) -> dict:
        features_df = create_df(
            spark, rows, "path array<string>, features array<double>"
        )
        with overridden(spark, conf):
            config = EstimatorConfig([1e-6, 1e-6], min_rows=10, tolerance=1e-3)
            models = collect_records(
                fit_robust_models(features_df.repartition(n_partitions), config)
            )
        return {model["stratum"][0]: model for model in models}

    models = fit_models(1, {})
    assert models == fit_models(7, LOW_THRESHOLDS_CONF)
    assert models[None]["centre"] == pytest.approx([5, 7], abs=0.1)
    covariance = np.linalg.inv(np.reshape(models[None]["precision"], (2, 2)))
    assert covariance == pytest.approx(np.array([[4, 2], [2, 2]]), rel=0.15)

    def corrected_covariance(points: np.ndarray, coverage: float) -> np.ndarray:
        truncated_variance = 1 + (1 - coverage) * math.log(1 - coverage) / coverage
        return np.cov(points.T, bias=True) / truncated_variance

    subsets = (small_sample[list(indices)] for indices in combinations(range(15), 9))
    mcd_subset = min(subsets, key=lambda points: np.linalg.det(np.cov(points.T)))
    deviations = small_sample - mcd_subset.mean(axis=0)
    distances = (
        deviations @ np.linalg.inv(corrected_covariance(mcd_subset, 0.6)) * deviations
    ).sum(axis=1)
    inliers = small_sample[distances <= -2 * math.log(0.025)]
    assert models["few"]["centre"] == pytest.approx(inliers.mean(axis=0))
    precision = np.linalg.inv(corrected_covariance(inliers, 0.975))
    assert models["few"]["precision"] == pytest.approx(precision.ravel())


def test_scores_documents_within_their_stratum(spark, tiny_limits):
    rows = [(generate_alphabet_text(n), "en", "essays", True) for n in range(80)]
    rows += [(generate_numeric_text(n), "en", "essays", False) for n in range(30)]
    rows += [(generate_alphabet_text(0).upper(), "en", "essays", False)] * 200
    rows += [(generate_numeric_text(n), None, "tables", True) for n in range(60)]
    rows += [
        (generate_alphabet_text(1), None, "tables", False),
        (generate_numeric_text(99), None, None, True),
    ]
    rows += [
        (generate_alphabet_text(n), "en", f"blog {n}", True) for n in range(100, 200)
    ]
    rows += [
        (generate_numeric_text(98), "en", "blog", False),
        (generate_alphabet_text(3), "rare", "blog", True),
    ]
    rows += [(generate_alphabet_text(4, joint="*** "), "rare", "blog", False)]
    docs = documents(
        spark, [(n, *row[:3]) for n, row in enumerate(rows)], GROUPED_DOCUMENTS_SCHEMA
    )
    results = sorted(tuples(judge_quality(docs).select("doc_id", "kept", "stratum")))
    assert [kept for _, kept, _ in results] == [row[3] for row in rows]
    strata = [stratum for _, _, stratum in results]
    assert (strata[0], strata[-3], strata[-1]) == (["en", "essays"], ["en"], [])


def test_handles_edge_case_rows_insufficient_samples_and_empty_input(spark):
    boundary_texts = [generate_text(1, 9), generate_text(1, 10)] + [
        f"{generate_text(2, n)} {generate_text(2, 5)}" for n in (44, 45)
    ]
    rows = [
        (*row, None, None)
        for row in make_edge_case_documents() + list(enumerate(boundary_texts, 100))
    ]

    def fails_base_rules(text: str | None) -> bool:
        n_words, *_, n_repeat_words = counted(text)
        return n_words < 10 or 5 * n_repeat_words > n_words

    quality_df = judge_quality(documents(spark, rows, GROUPED_DOCUMENTS_SCHEMA))
    expected = [
        (doc_id, fails_base_rules(text), not fails_base_rules(text), None)
        for doc_id, text, _, _ in rows
    ]
    assert list(map(fails_base_rules, boundary_texts)) == [True, False, True, False]
    assert_same_rows(
        quality_df.select("doc_id", "base_failed", "kept", "distance"), expected
    )
    assert judge_quality(documents(spark, [], GROUPED_DOCUMENTS_SCHEMA)).collect() == []


def test_query_matches_sql_and_flags_low_quality_without_python_udfs(
    spark, medium_tables, monkeypatch
):
    plans, write_table = [], scratch.write_table

    def capture_plan(df, path):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", capture_plan)
    quality_df = queries.document_quality(spark, medium_tables)
    assert not re.search("Python|Pandas|Arrow|RDD", "".join(plans))

    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{medium_tables}/documents.parquet'"
        )
        expected = connection.sql(queries_sql.DOCUMENT_QUALITY_COUNTS).fetchall()
    assert_same_rows(quality_df.drop("kept", "distance"), expected)

    kept_by_id = dict(
        tuples(quality_df.where("NOT base_failed").select("doc_id", "kept"))
    )
    labels = read_table_rows(medium_tables, "labels", "doc_id", "quality")
    is_good, is_kept = np.array(
        [(label, kept_by_id[n]) for n, label in labels if n in kept_by_id], bool
    ).T
    assert is_kept[is_good].mean() > 0.97 and is_kept[~is_good].mean() < 0.1
