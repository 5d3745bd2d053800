import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.language_filter import filter_known_languages, verify_languages
from tagloom.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tagloom.llm.lattice import PieceTrie
from tagloom.llm.pretokens import SPLIT_PATTERN
from tagloom.llm.vocabularies import read_ranks
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_records, tuples

LABELLED_DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
SUBWORDS = [b"a", b"b", b"ab", b"ba", b"aab", b"abab"]

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ku ki ta to mi",
    "ru": "ро ва ни ст ко",
    "th": "the ing er and ly",
}


def generate_language_text(language: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(SUBWORDS)
        if word.startswith(piece)
    ]
    return [
        [n, *rest]
        for n, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@given(st.lists(st.text("ab", min_size=1, max_size=9), max_size=5))
@settings(deadline=None)
def test_lattice_marginalizes_over_all_segmentations(words):
    log_probs = np.log(np.random.default_rng(0).dirichlet(np.ones(len(SUBWORDS)), 2).T)
    lattice = PieceTrie(SUBWORDS).lattice(make_text_batch(words))
    marginals = lattice.log_marginals(log_probs)
    expected_counts = Counter()
    for word, marginal in zip(words, marginals):
        paths = enumerate_segmentations(word.encode())
        likelihoods = np.array([np.exp(log_probs[path].sum(axis=0)) for path in paths])
        assert marginal == pytest.approx(np.log(likelihoods.sum(axis=0)))
        for path, posterior in zip(paths, likelihoods[:, 0] / likelihoods[:, 0].sum()):
            expected_counts.update(
                {piece: posterior * path.count(piece) for piece in path}
            )
    actual_counts = np.bincount(
        lattice.pieces, lattice.edge_posteriors(log_probs[lattice.pieces, 0]), 6
    )
    assert actual_counts == pytest.approx(
        [expected_counts[piece] for piece in range(len(SUBWORDS))]
    )


@pytest.fixture(scope="module")
def model(spark, ranks_file):
    rows = [
        (n, generate_language_text(language, n), language)
        for n in range(20)
        for language in SYLLABLES
    ]
    rows += [
        (None, None, "ka"),
        (1, "", "th"),
        (2, generate_language_text("ru", 0, 500), None),
    ]
    return fit_language_model(
        documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA), ranks_file
    )


def test_prediction_uses_full_text(spark, model):
    rows = [
        (1, generate_language_text("ka", 100, 2)),
        (2, generate_language_text("ru", 101, 2)),
        (3, generate_language_text("th", 102, 2).upper()),
        (
            4,
            generate_language_text("ka", 103, 3000)
            + " "
            + generate_language_text("ru", 104, 30_000),
        ),
        (5, generate_language_text("th", 105, 30_000).replace(" ", "")),
    ]
    predictions_df = identify_languages(documents(spark, rows), model).select(
        "doc_id", "lang_pred"
    )
    assert_same_rows(
        predictions_df, [(1, "ka"), (2, "ru"), (3, "th"), (4, "ru"), (5, "th")]
    )


def test_handles_edge_case_rows_and_empty_input(spark, model):
    rows = make_edge_case_documents()
    predictions = collect_records(identify_languages(documents(spark, rows), model))
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    ]
    assert_same_rows(
        [(row["doc_id"], row["lang_pred"] == "und") for row in predictions], expected
    )
    assert all(
        0 <= row["score"] <= 1 and math.isfinite(row["score"]) for row in predictions
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_keeps_known_languages_unchanged(spark, model):
    docs = documents(
        spark,
        [
            (1, generate_language_text("ka", 7)),
            (2, "1234 !!"),
            (3, None),
            (4, "日本語"),
        ],
    )
    assert collect_records(filter_known_languages(docs, model)) == collect_records(
        docs.where("doc_id = 1")
    )


def test_filter_rejects_unknown_languages_with_single_language_model(spark, ranks_file):
    rows = [(n, generate_language_text("ka", n), "ka") for n in range(20)]
    model = fit_language_model(
        documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA),
        ranks_file,
        TrainingConfig(iterations=1),
    )
    unknown_lang_rows = [
        (1, generate_language_text("ru", 1, 300)),
        (2, generate_language_text("th", 2)),
        (3, "xq zzj qwv pfft"),
    ]
    docs = documents(
        spark,
        [
            *unknown_lang_rows,
            (4, generate_language_text("ka", 40)),
            (5, f"{generate_language_text('ka', 50)} Москва"),
        ],
    )
    assert {
        row["score"] for row in collect_records(identify_languages(docs, model))
    } == {1.0}
    assert_same_rows(filter_known_languages(docs, model).select("doc_id"), [(4,), (5,)])


def test_filter_keeps_text_matching_multiple_languages(spark, ranks_file):
    docs = documents(
        spark,
        [(1, "same words", lang) for lang in ("aa", "bb", "cc")],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    model = fit_language_model(docs, ranks_file, TrainingConfig(iterations=1))
    assert filter_known_languages(docs, model).count() == 3


def test_model_without_labels_predicts_und_and_keeps_alphabetic_text(spark, ranks_file):
    docs = documents(
        spark, [(1, "words", None), (2, "123", None)], LABELLED_DOCUMENTS_SCHEMA
    )
    model = fit_language_model(docs, ranks_file)
    assert_same_rows(
        identify_languages(docs, model), [(1, "und", 0.0, 1), (2, "und", 0.0, 0)]
    )
    assert_same_rows(filter_known_languages(docs, model).select("doc_id"), [(1,)])


@pytest.mark.parametrize("block_languages", [1, 2])
def test_breaks_ties_alphabetically(spark, ranks_file, block_languages):
    docs = documents(
        spark,
        [(1, "same words", "zz"), (2, "same words", "aa")],
        LABELLED_DOCUMENTS_SCHEMA,
    )
    config = TrainingConfig(iterations=1, block_languages=block_languages)
    predictions_df = identify_languages(
        docs, fit_language_model(docs, ranks_file, config)
    )
    assert_same_rows(predictions_df, [(1, "aa", 0.5, 2), (2, "aa", 0.5, 2)])


def test_scales_to_1000_languages(spark, ranks_file):
    words = [
        p.decode() for p in read_ranks(ranks_file) if regex.fullmatch(b" [a-z]{7}", p)
    ]
    rows = [(n, 3 * word, f"l{n}") for n, word in enumerate(words[:1000])]
    docs = documents(spark, rows, LABELLED_DOCUMENTS_SCHEMA)
    predictions_df = identify_languages(
        docs, fit_language_model(docs, ranks_file, TrainingConfig(iterations=1))
    )
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred"),
        [(n, f"l{n}") for n in range(1000)],
    )


def test_blockwise_fit_and_predict_match_brute_force(spark, ranks_file):
    pieces = set(read_ranks(ranks_file))
    train_rows = [("Kato kami", "a"), ("to mi", "a"), ("tomato", "b"), ("mika 12", "c")]
    test_texts = ["kato", "mika to", "ma", "ma", "zebra"]

    def enumerate_paths(word: bytes) -> list[list[bytes]]:
        split_points = [n for n in range(1, len(word) + 1) if word[:n] in pieces]
        return (
            [
                [word[:n], *rest]
                for n in split_points
                for rest in enumerate_paths(word[n:])
            ]
            if word
            else [[]]
        )

    def score_paths(
        text: str, lang_probs: Counter, background_probs: Counter, uniform_weight: float
    ) -> list[list[tuple]]:
        def path_probability(path: list[bytes]) -> float:
            return math.prod(
                0.99 * lang_probs[p]
                + 0.01 * (background_probs[p] + uniform_weight / len(pieces))
                for p in path
            )

        words = [
            w for w in regex.findall(SPLIT_PATTERN, text.lower()) if w.strip().isalpha()
        ]
        return [
            [(path, path_probability(path)) for path in enumerate_paths(word.encode())]
            for word in words
        ]

    piece_probs = {
        lang: Counter(dict.fromkeys(pieces, 1 / len(pieces))) for lang in "abc"
    }
    for lang in "abc" * 2:
        counts, texts = Counter(), [text for text, label in train_rows if label == lang]
        for word_paths in (
            w
            for text in texts
            for w in score_paths(text, piece_probs[lang], Counter(), 1)
        ):
            for path, prob in word_paths:
                counts.update(
                    {
                        p: path.count(p) * prob / sum(q for _, q in word_paths)
                        for p in path
                    }
                )
        piece_probs[lang] = Counter(
            {piece: n / counts.total() for piece, n in counts.items()}
        )
    background_probs = Counter(
        {piece: n / 6 for piece, n in sum(piece_probs.values(), Counter()).items()}
    )

    docs = documents(
        spark, [(0, *row) for row in train_rows], LABELLED_DOCUMENTS_SCHEMA
    )
    model = fit_language_model(
        docs, ranks_file, TrainingConfig(iterations=2, block_languages=2)
    )
    rows = [(test_texts.index(text), text) for text in test_texts]
    predictions = sorted(tuples(identify_languages(documents(spark, rows), model)))
    for text, (_, lang_pred, score, _) in zip(test_texts, predictions, strict=True):
        joint = Counter(lang for _, lang in train_rows)
        for lang in joint:
            for word_paths in score_paths(
                text, piece_probs[lang], background_probs, 0.5
            ):
                joint[lang] *= sum(prob for _, prob in word_paths)
        ((best_lang, max_joint),) = joint.most_common(1)
        assert (lang_pred, score) == (
            best_lang,
            pytest.approx(max_joint / joint.total(), rel=1e-4),
        )


def test_corrects_labels_and_drops_unknown_languages(spark, ranks_file):
    unchanged_rows = [
        (n, generate_language_text(lang, n), lang)
        for n in range(400)
        for lang in ("ka", "th")
    ]
    unchanged_rows += [
        (900, generate_language_text("th", 900, 3), "ka"),
        (901, " ".join(["日本語"] * 40), "rare"),
    ]
    mislabelled_rows = [
        (1000, generate_language_text("ka", 1000), "th"),
        (None, generate_language_text("ka", 1001), None),
    ] * 2
    unknown_lang_rows = [
        (n, generate_language_text("ru", n), "th") for n in range(2000, 2010)
    ]
    unknown_lang_rows += [
        (3000, "αβγ δεζ " * 20, None),
        (3001, None, "ka"),
        (3002, "12 !", "th"),
    ]
    verified_df = verify_languages(
        documents(
            spark,
            unchanged_rows + mislabelled_rows + unknown_lang_rows,
            LABELLED_DOCUMENTS_SCHEMA,
        ),
        ranks_file,
    )
    expected = unchanged_rows + [
        (doc_id, text, "ka") for doc_id, text, _ in mislabelled_rows
    ]
    assert_same_rows(
        verified_df, tuples(documents(spark, expected, LABELLED_DOCUMENTS_SCHEMA))
    )


def test_query_is_accurate_on_held_out_documents(spark, medium_tables):
    labels = dict(read_table_rows(medium_tables, "documents", "doc_id", "lang"))
    predictions = collect_records(queries.document_languages(spark, medium_tables))
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and 0.2 < len(is_correct) / len(labels) < 0.3
    assert np.mean(is_correct) > 0.95
