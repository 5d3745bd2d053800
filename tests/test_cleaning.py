import pytest

from tagloom.operators.cleaning import (
    MAX_LITERAL_STOP_WORDS,
    clean_tags,
    lowercase_tags,
    extract_terms,
    count_stop_term_hits,
)
from tagloom.operators.vocabulary import compute_corpus_stats, count_item_tags
from tests.support import assert_same_rows, create_df, tuples

EVENTS_SCHEMA = "item_id bigint, tag string"

CASES = {
    "Time-Travel": ["time - travel"],
    "Dr. Strange": ["dr . strange"],
    "isn't": ["isn ' t"],
    "The Force": ["the force"],
    "good movie": ["good movie"],
    "DVD": [],
    "R": [],
    "''": [],
    "é": ["é"],
    "based on a true story": ["true", "story"],
    "bad bad bad plot": ["bad", "bad", "bad", "plot"],
    "wait... for the end": ["wait", "...", "end"],
    "Amélie": ["amélie"],
    "Ame\u0301lie": ["ame \u0301 lie"],
    "ΟΔΟΣ": ["οδος"],
    "snake_case²": ["snake_case²"],
    "a\u00a0wide\u3000gap\x1f\x85": ["a wide gap"],
    " \t\n": [],
    "": [],
    None: [],
}


@pytest.fixture(scope="module")
def events(spark):
    return create_df(spark, [*enumerate(CASES), (None, "no item")], EVENTS_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(events, stop_words):
    return sorted(
        tuples(clean_tags(events, stop_words).select("item_id", "term_pos", "tag"))
    )


@pytest.mark.parametrize("item_id, raw", list(enumerate(CASES)))
def test_clean_tags_returns_expected_terms(cleaned, item_id, raw):
    assert [tag for item, _, tag in cleaned if item == item_id] == CASES[raw]


def test_dropped_and_kept_term_counts_sum_to_total(events, stop_words, cleaned):
    n_dropped = sum(row[1] for row in tuples(count_stop_term_hits(events, stop_words)))
    assert n_dropped + len(cleaned) == extract_terms(events).count()


def test_very_long_tag_is_cleaned_without_truncation(spark, stop_words):
    events = create_df(spark, [(1, "fog " * 50_000 + "x" * 200_000)], EVENTS_SCHEMA)
    counts_df = count_item_tags(clean_tags(events, stop_words))
    assert_same_rows(counts_df, [(1, "fog", 50_000), (1, "x" * 200_000, 1)])


def test_stop_word_list_above_literal_limit_is_fully_applied(spark):
    words = [(f"w{n}",) for n in range(MAX_LITERAL_STOP_WORDS + 10)]
    stop_words = create_df(spark, [(None,), *words, *words], "word string")
    events = create_df(spark, [(1, words[-1][0]), (2, "fog")], EVENTS_SCHEMA)
    assert tuples(clean_tags(events, stop_words).select("tag")) == [("fog",)]
    assert tuples(count_stop_term_hits(events, stop_words)) == [(*words[-1], 1, 1, 1)]


def test_max_phrase_tokens_is_configurable(spark, stop_words):
    events = create_df(spark, [(1, "the dark sea")], EVENTS_SCHEMA)
    terms_df = clean_tags(events, stop_words, max_phrase_tokens=2).select("tag")
    assert_same_rows(terms_df, [("dark",), ("sea",)])


def test_corpus_stats_are_zero_when_no_terms_remain(spark, stop_words):
    item_tags_df = count_item_tags(
        clean_tags(create_df(spark, [(1, "the")], EVENTS_SCHEMA), stop_words)
    )
    assert tuples(compute_corpus_stats(item_tags_df)) == [(0, 0, 0, 0)]


def test_lowercase_tags_ignores_turkish_locale(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = spark._jvm.java.util.Locale.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        tags = ["CAFÉ NOIR", "İSTANBUL", "ΟΔΥΣΣΕΥΣ"]
        lowercased_df = lowercase_tags(
            create_df(spark, enumerate(tags), "item_id bigint, tag string")
        )
        assert_same_rows(lowercased_df, enumerate(map(str.lower, tags)))
        assert lowercased_df.dtypes[1] == ("tag", "string")
    finally:
        locale_class.setDefault(original_locale)
