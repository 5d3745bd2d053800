"""Toxicity scoring tests. All abusive text is synthetic, and the ``grob`` language is fictional."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tagloom.llm import lexicons, queries
from tagloom.llm.filters import BloomFilter
from tagloom.llm.label_model import LabelModel
from tagloom.llm.toxicity import fit_toxicity_model, score_toxicity
from tagloom.llm.voters import LABELING_FUNCTIONS, apply_labeling_functions
from tagloom.session import overridden
from tagloom.sources import scratch
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import LOW_THRESHOLDS_CONF, create_df, collect_records, tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, insults: list[str]) -> str:
    return (
        f"{generate_text(seed, 150)} {' '.join(random.Random(seed).sample(insults, 4))}"
    )


def scores(spark, model, texts: list[str | None]) -> list[float]:
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in sorted(tuples(scored_df))]


def reference_terms(text: str | None) -> list[dict[int, bytes | None]]:
    """Return one dict per word that maps term ids to stems (None for the whole-word hash)."""
    word_terms = []
    for word in re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()):
        stems = [word[:n] for n in range(3, 9) if n <= len(word)]
        word_terms.append(
            {int.from_bytes(stem, "little", signed=True): stem for stem in stems}
        )
        word_terms[-1][
            int.from_bytes(xxhash.xxh3_64_digest(word), "big", signed=True)
        ] = None
    return word_terms


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    true_positive_rates = [0.9, 0.8, 0.7, 0.6, 0.5]
    false_positive_rates = [0.05, 0.1, 0.02, 0.1, 0.1]
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], true_positive_rates, false_positive_rates
    )
    correlated_votes = votes[:, 4] ^ (rng.random(len(y_true)) < 0.03)
    votes = np.column_stack([votes, correlated_votes]).astype(int)

    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan))
    assert model.priors[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies() == pytest.approx(
        (votes == y_true[:, None]).mean(axis=0), abs=0.01
    )
    assert np.argwhere(np.triu(abs(model.correlations()) > 0.1, 1)).tolist() == [[4, 5]]
    majority_vote = votes.sum(axis=1) >= 3
    assert np.mean((model.posteriors(votes) > 0.5) == y_true) > np.mean(
        majority_vote == y_true
    )


def test_labeling_functions_match_whole_words_and_phrases():
    texts = ["You are an IDIOT, shut up!", "a foolproof scumble", "what the f**k", None]
    votes = apply_labeling_functions(
        make_text_batch(texts), BloomFilter(np.zeros(1, np.uint64))
    )
    matched_names = [
        {LABELING_FUNCTIONS[index] for index in np.flatnonzero(row)} for row in votes
    ]
    assert matched_names == [
        {"insults", "attack", "dismissal"},
        set(),
        {"masked_swearing"},
        set(),
    ]


def test_learns_stems_of_unknown_language_from_few_labels(spark):
    insults = [f"grob{suffix}" for suffix in "a e i o u an en in on un".split()]
    rows = [
        (n, generate_toxic_text(n, insults) if n % 8 == 0 else generate_text(n, 150))
        for n in range(400)
    ]
    labels = [(n, int(n % 8 == 0)) for n in range(80)] + [
        (8, 1),
        (9, 1),
        (None, 1),
        (81, None),
    ]
    model = fit_toxicity_model(
        documents(spark, rows), create_df(spark, labels, LABELS_SCHEMA)
    )
    texts = [
        f"{generate_text(900, 150)} Grobest groblin grobby",
        f"{generate_text(901, 30_000)} groba",
        "",
        None,
    ]
    texts += [
        f"{generate_text(902, 30_000)} {'groba ' * 800}",
        "groups grow on good ground",
    ]
    is_toxic = np.array(scores(spark, model, texts)) >= 0.3
    assert is_toxic.tolist() == [True, False, False, False, True, False]


def test_classifier_generalizes_beyond_labeling_functions_without_labels(spark):
    insults = "idiot moron stupid pathetic scum trash bastard grobnak".split()
    rows = [
        (n, generate_toxic_text(n, insults) if n % 8 == 0 else generate_text(n, 150))
        for n in range(400)
    ]
    model = fit_toxicity_model(
        documents(spark, rows), create_df(spark, [], LABELS_SCHEMA)
    )
    texts = generate_text(900, 100) + " grobnak" * 3, generate_text(901, 100)
    unlisted_insult_score, clean_score = scores(spark, model, texts)
    assert unlisted_insult_score > 0.5 and clean_score < 0.1


@pytest.mark.parametrize(
    ("n_labels", "limits"), [(30, {}), (1000, LOW_THRESHOLDS_CONF)]
)
def test_learns_rare_toxic_class_from_small_sample(spark, n_labels, limits):
    insults = [f"grob{suffix}" for suffix in "a e i o u an en in on un".split()]
    rows = [
        (n, generate_toxic_text(n, insults) if n < 6 else generate_text(n, 150))
        for n in range(1000)
    ]
    labels_df = create_df(
        spark, [(n, int(n < 6)) for n in range(n_labels)], LABELS_SCHEMA
    )
    with overridden(spark, limits):
        model = fit_toxicity_model(
            documents(spark, rows + rows[:1] * 9), labels_df, max_examples=40
        )
    toxic_score, clean_score = scores(
        spark, model, [generate_toxic_text(2000, insults), generate_text(2001, 150)]
    )
    assert toxic_score > 0.5 and clean_score < 0.02


def test_lexicon_keeps_term_that_needs_evidence_from_low_probability_examples(spark):
    # The high-confidence examples alone could give an evidence score of 907; with the rest it is 963.
    rows = [("ab", 1.0, 100.0), ("ab", 0.34, 40.0), ("cd", 0.0, 1e6)]
    examples_df = create_df(spark, rows, "text string, label double, weight double")
    lexicon_df = lexicons.learn_lexicon(examples_df, min_evidence=935)
    assert [term for term, _ in tuples(lexicon_df)] == lexicons.words_to_terms(
        ["ab"]
    ).tolist()


def test_lexicon_matches_reference_even_with_saturated_bloom_filter(spark):
    insults = "grobnak grobnik grobnok zut zutre quarg".split()
    rows = [
        (
            (generate_text(n, 80), 0.01)
            if n % 6
            else (generate_toxic_text(n, insults), 0.9)
        )
        for n in range(150)
    ]
    toxic_doc_freq, total_counts, toxic_counts, stems = (
        Counter(),
        Counter(),
        Counter(),
        {},
    )
    for text, label in rows:
        words = reference_terms(text)
        stems |= {term: stem for word in words for term, stem in word.items() if stem}
        for term, n in Counter(term for word in words for term in word).items():
            scaled_count = min(n, 5) * min(n / len(words) / 0.003, 1)
            toxic_doc_freq[term] += label
            total_counts[term] += scaled_count
            toxic_counts[term] += label * scaled_count

    base_rate = (sum(label for _, label in rows) + 1) / (len(rows) + 2)
    expected = {}
    for term, n in total_counts.items():
        precision = (toxic_counts[term] + base_rate) / (n + 1)
        evidence = toxic_counts[term] * math.log(precision / base_rate)
        evidence += (n - toxic_counts[term]) * math.log(
            (1 - precision) / (1 - base_rate)
        )
        if precision >= 0.7 and evidence >= 12 and toxic_doc_freq[term] > 1.5:
            expected[term] = evidence
    stems = {term: stems[term] for term in expected.keys() & stems}
    for shorter, longer in ((a, b) for a in stems for b in stems if a != b):
        if (
            stems[longer].startswith(stems[shorter])
            and toxic_counts[longer] >= 0.9 * toxic_counts[shorter]
        ):
            expected.pop(shorter, None)

    examples_df = create_df(spark, rows, "text string, label double").selectExpr(
        "*", "1D AS weight"
    )
    for n_bytes in (2**20, 16):
        with overridden(spark, {"spark.tagloom.broadcastBytes": str(n_bytes)}):
            assert dict(tuples(lexicons.learn_lexicon(examples_df))) == pytest.approx(
                expected
            )


def test_scores_match_reference_and_texts_are_shuffled_once(spark, monkeypatch):
    exchanges = []
    original_write_table = scratch.write_table

    def record_exchanges(df, path):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        exchanges.extend(re.findall(r"\) Exchange\nInput.*", plan))
        return original_write_table(df, path)

    insults = "idiot moron scum grobnak grobnik".split()
    texts = [
        generate_toxic_text(n, insults) if n % 8 == 0 else generate_text(n, 20 + n)
        for n in range(160)
    ]
    labels_df = create_df(
        spark, [(n, int(n % 8 == 0)) for n in range(80)], LABELS_SCHEMA
    )
    monkeypatch.setattr(scratch, "write_table", record_exchanges)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        docs_df = create_df(spark, enumerate(texts), "doc_id bigint, text string")
        model = fit_toxicity_model(docs_df, labels_df)
        scored = sorted(tuples(score_toxicity(docs_df, model)))
    assert sum(bool(re.search(r"\b(text|first)#", inputs)) for inputs in exchanges) == 1

    vocabulary = {row.term: row for row in model.vocabulary.collect()}
    for text, (_, score) in zip(texts, scored, strict=True):
        words = [word.keys() & vocabulary for word in reference_terms(text)]
        hits = Counter(
            min(word, key=lambda term: vocabulary[term].priority)
            for word in words
            if word
        )
        scale = 100 / max(len(words), 50)
        margin = model.weights @ [
            1,
            math.log1p(scale * hits.total()),
            math.log1p(hits.total()),
        ]
        margin += sum(
            vocabulary[term].weight * math.log1p(scale * n) for term, n in hits.items()
        )
        assert score == pytest.approx(1 / (1 + math.exp(-margin)))


@pytest.mark.parametrize("corpus", [make_edge_case_documents(), []])
def test_handles_edge_case_rows_and_empty_corpus(spark, corpus):
    labels_df = create_df(spark, [(doc_id, 0) for doc_id, _ in corpus], LABELS_SCHEMA)
    model = fit_toxicity_model(documents(spark, corpus), labels_df)
    rows = make_edge_case_documents()
    scored = tuples(
        score_toxicity(documents(spark, [*rows, (99, "stupid idiot")]), model)
    )
    assert len(scored) == len(rows) + 1 and all(0 <= score <= 1 for _, score in scored)
    assert [doc_id for doc_id, score in scored if score >= 0.3] == [99]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_query_finds_held_out_toxic_documents(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "labels", "doc_id", "toxic"))
    scored = collect_records(queries.toxicity_scores(spark, medium_tables))
    eval_rows = [row for row in scored if row["held_out"] and row["doc_id"] in labels]
    is_toxic, predicted = np.array(
        [(labels[r["doc_id"]], r["predicted"]) for r in eval_rows], bool
    ).T
    assert predicted[is_toxic].mean() >= 0.8 and predicted[~is_toxic].mean() <= 0.05
