import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm.recompression import RecompressionParse
from tagloom.llm.repeated_passages import remove_repeated_passages, deduplicate_passages
from tagloom.llm.words import mix64
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, tuples


def brute_force_repeated_passages(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_hash: dict[int, int] = {}
    for doc_id, words in sorted(row for row in tokenized if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_hash.setdefault(hash(words[start : start + window]), doc_id)
    result = []
    for doc_id, words in tokenized:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                doc_id is not None
                and first_doc_by_hash[hash(words[start : start + window])] < doc_id
            ):
                removed.update(range(start, start + window))
        deduped_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), len(removed), deduped_text))
    return result


def cut(spark, rows: list[tuple], window: int) -> list[tuple]:
    deduped_rows = tuples(remove_repeated_passages(documents(spark, rows), window))
    return [(*row[:3], b" ".join(row[3].encode().split())) for row in deduped_rows]


@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=12), min_size=1, max_size=4
    ),
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 12)), max_size=20),
    st.integers(1, 50),
)
@settings(max_examples=300, deadline=None)
def test_anchors_and_digests_depend_only_on_window_contents(phrases, repeats, window):
    text = [
        word
        for index, n_repeats in repeats
        for word in phrases[index % len(phrases)] * n_repeats
    ]
    words = mix64(np.array([*text, 4], np.uint64))
    starts = np.arange(len(text) - window + 1)
    parse = RecompressionParse(words, window)
    anchors = parse.anchors(5)
    digests = parse.digests(starts, starts + window)
    for start in starts[::7]:
        window_parse = RecompressionParse(words[start : start + window], window)
        assert anchors[start] == window_parse.anchors(5)[0]
        assert (
            digests[start] == window_parse.digests(starts[:1], starts[:1] + window)[0]
        )

    spans = [(start, end) for start in starts for end in (start + window, len(text))]
    span_words = [tuple(text[start:end]) for start, end in spans]
    digests = parse.digests(*np.array(spans, int).reshape(-1, 2).T)
    assert (
        len(set(span_words)) == len(set(digests)) == len(set(zip(span_words, digests)))
    )


def test_unrelated_texts_have_few_passages_and_disjoint_anchors():
    texts = mix64(np.random.default_rng(0).zipf(1.1, (2, 100_000)).astype(np.uint64))
    anchors_a, anchors_b = (
        RecompressionParse(words, 50).anchors(5)[:-49] for words in texts
    )
    assert np.count_nonzero(np.diff(anchors_a)) < len(anchors_a) / 15
    assert set(anchors_a).isdisjoint(anchors_b)


@pytest.mark.parametrize("window", [4, 50])
def test_matches_brute_force_on_overlapping_excerpts(spark, tiny_limits, window):
    rng = random.Random(window)
    sources = [
        generate_text(n, 200, size).split()
        for n, size in enumerate([2, 30, 5000, 5000])
    ]
    sources += [["la"] * 200, ["tick", "tock"] * 100, generate_text(9, 23).split() * 9]
    rows = []
    for doc_id in rng.sample(range(-50, 10**12), 80):
        words = []
        for _ in range(rng.randrange(4)):
            start = rng.randrange(120)
            words += rng.choice(sources)[start : start + rng.randrange(35, 80)]
            words += generate_text(rng.getrandbits(32), rng.randrange(20)).split()
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    assert_same_rows(
        cut(spark, rows, window), brute_force_repeated_passages(rows, window)
    )


def test_handles_edge_case_rows_and_window_size_boundary(spark):
    passage = generate_text(1, 50)
    long_text = generate_text(0, 150_000)
    rows = make_edge_case_documents() + [
        (100, passage),
        (100, passage),
        (None, passage),
        (101, passage),
    ]
    rows += [
        (101, passage),
        (101, f"x {passage} y"),
        (102, passage.rsplit(maxsplit=1)[0]),
    ]
    rows += [
        (103, passage.upper()),
        (104, f"{generate_text(2, 60)} {generate_text(2, 60)}"),
    ]
    rows += [(105, long_text[-900:]), (106, long_text[3333:])]
    assert_same_rows(cut(spark, rows, 50), brute_force_repeated_passages(rows, 50))
    assert cut(spark, [], 50) == []


def test_deduplication_preserves_columns_and_surrounding_whitespace(spark):
    passage = generate_text(1, 60)
    schema = "doc_id bigint, text string, n_chars bigint"
    rows = [
        (1, f" {passage}\n", -1),
        (2, f" Début\n\n{passage} fin\n", -1),
        (3, passage, -1),
    ]
    docs = documents(spark, [*rows, (4, None, None)], schema)
    expected_df = documents(
        spark, [rows[0], (2, " Début\n\nfin\n", 12), (4, None, None)], schema
    )
    assert_same_rows(
        deduplicate_passages(docs, length_column="n_chars"), tuples(expected_df)
    )
