import random
import re
import time
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import suffix_array
from tagloom.llm.decontamination import (
    SearchConfig,
    drop_contaminated,
    find_contamination,
    longest_matches,
)
from tagloom.llm.suffix_array import Patterns, SuffixArray
from tagloom.sources.scratch import IterationCheckpoint
from tests.llm.corpora import documents, make_edge_case_documents, generate_text
from tests.support import assert_same_rows, create_df, collect_records

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(
    rows: list[tuple], items: list[tuple], ngram_size: int
) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        result.append(
            (
                doc_id,
                len(words),
                sorted(hit_positions),
                sorted(map(str, matched_ids)),
                is_contaminated,
            )
        )
    return result


@given(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 1, 1, 2, 70_000]), max_size=120),
    st.lists(st.sampled_from([1, 1, 1, 2, 3]), min_size=1, max_size=30),
)
@settings(max_examples=300, deadline=None)
def test_suffix_array_search_matches_linear_scan(text, pattern):
    text, starts = [*text, 0], np.arange(len(pattern))
    index = SuffixArray(np.array(text, np.int32))
    ids = np.array(pattern, np.int32)
    lengths, positions = index.longest_matches(
        Patterns(ids, starts, len(pattern) - starts)
    )
    lower_bounds, upper_bounds = index.intervals(Patterns(ids, starts, lengths))
    with patch.multiple(suffix_array, _NAMING_COST=0, _LONGEST_STRIDE=1):
        lengths_with_naming, _ = index.longest_matches(
            Patterns(ids, starts, len(pattern) - starts)
        )
    assert lengths_with_naming.tolist() == lengths.tolist()

    def find_occurrences(query: list[int]) -> list[int]:
        return [
            pos for pos in range(len(text)) if text[pos : pos + len(query)] == query
        ]

    for start, length in enumerate(lengths):
        expected_positions = find_occurrences(pattern[start : start + length])
        assert positions[start] in expected_positions
        assert (
            sorted(index.suffixes[lower_bounds[start] : upper_bounds[start]])
            == expected_positions
        )
        assert start + length == len(pattern) or not find_occurrences(
            pattern[start:][: length + 1]
        )


@pytest.mark.parametrize(
    "search", [SearchConfig(5), SearchConfig(5, block_bytes=250, shard_bytes=300)]
)
def test_dense_overlaps_match_brute_force_for_any_block_and_shard_size(spark, search):
    rng = random.Random(3)
    rows = [(n, generate_text(n, rng.randrange(90), vocabulary=4)) for n in range(60)]
    items = [
        (n, generate_text(1000 + n, rng.randrange(2, 14), vocabulary=5))
        for n in range(25)
    ]
    result_df = find_contamination(
        documents(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA), 5, search
    )
    assert_same_rows(result_df, brute_force_contamination(rows, items, 5))


def test_only_hits_are_checkpointed_between_blocks(spark, monkeypatch):
    items = [(n, generate_text(500 + n, 13)) for n in range(8)]
    checkpoints = []
    original_store = IterationCheckpoint.store

    def store_spy(self, df):
        stored_df = original_store(self, df)
        checkpoints.append((stored_df.columns, stored_df.count()))
        return stored_df

    clean_rows = [(n, generate_text(n, 100)) for n in range(50)] + [(None, None)]
    contaminated_rows = [(1, " ".join(text for _, text in items))] * 2 + [
        (None, text) for _, text in items
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    monkeypatch.setattr(IterationCheckpoint, "store", store_spy)
    clean_df = drop_contaminated(
        docs_df, benchmark_df, search=SearchConfig(block_bytes=250)
    )
    assert_same_rows(
        collect_records(clean_df), collect_records(documents(spark, clean_rows))
    )
    assert [columns for columns, _ in checkpoints] == [
        ["key", "hit_words", "item_ids"]
    ] * 2
    assert all(num_rows < len(contaminated_rows) for _, num_rows in checkpoints)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    rows = make_edge_case_documents()
    tail = " ".join(generate_text(0, 150_000).split()[-20:])
    items = [
        (1, None),
        (2, ""),
        (3, "..."),
        (9, "TRAILING, spaces"),
        (10, "spaces"),
        (11, tail),
    ]
    items += [(9, "TRAILING, spaces"), (10, "straße"), (None, "no id"), (12, "école")]
    docs_df = documents(spark, rows)
    benchmark_df = create_df(spark, items, BENCHMARK_SCHEMA)
    assert_same_rows(
        find_contamination(docs_df, benchmark_df),
        brute_force_contamination(rows, items, 13),
    )
    assert_same_rows(
        find_contamination(docs_df, benchmark_df.limit(0)),
        brute_force_contamination(rows, [], 13),
    )
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert longest_matches(docs_df, benchmark_df.limit(0)).collect() == []


def test_periodic_text_does_not_duplicate_matches(spark):
    rows = [(1, "la " * 100_000)]
    benchmark_df = create_df(spark, [(7, "la " * 1000)], BENCHMARK_SCHEMA)
    (record,) = collect_records(
        find_contamination(documents(spark, rows), benchmark_df)
    )
    assert len(record["hit_words"]) == 100_000 and record["item_ids"] == ["7"]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_text(1, 13)
    rows = [
        (1, f"{generate_text(2, 247)} {item_text}"),
        (2, f"{generate_text(2, 248)} {item_text}"),
        (3, None),
    ]
    docs_df = documents(spark, [*rows, (4, item_text.rsplit(maxsplit=1)[0])])
    clean_df = drop_contaminated(
        docs_df, create_df(spark, [(1, item_text)], BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        collect_records(clean_df), collect_records(docs_df.where("doc_id > 1"))
    )


@pytest.mark.parametrize(
    "search", [SearchConfig(), SearchConfig(block_bytes=20, shard_bytes=8)]
)
def test_longest_matches_returns_lengths_and_positions(spark, search):
    docs_df = documents(
        spark, [(9, "b c d x"), (4, "x x B, c d y b c d"), (2, "a b"), (None, "q")]
    )
    benchmark_df = create_df(
        spark,
        [(1, "a b c d e"), (2, "unseen"), (3, "p q"), (4, "y a")],
        BENCHMARK_SCHEMA,
    )
    expected = [("1", 3, 4, 2, 1), ("3", 1, None, 0, 1), ("4", 1, 2, 0, 1)]
    assert_same_rows(longest_matches(docs_df, benchmark_df, search), expected)


@pytest.mark.parametrize("vocabulary", [1, 5000])
def test_search_time_is_near_linear_in_match_length(vocabulary):
    def time_search(num_words: int) -> float:
        ids = np.random.default_rng(0).integers(1, vocabulary + 1, num_words)
        starts = np.arange(num_words)
        start_time = time.process_time()
        index = SuffixArray(np.append(ids, 0))
        lengths, _ = index.longest_matches(Patterns(ids, starts, num_words - starts))
        assert (lengths == num_words - starts).all()
        return time.process_time() - start_time

    assert time_search(100_000) < 40 * time_search(10_000)


def test_very_long_benchmark_item_is_fully_matched(spark):
    item_text = generate_text(0, 100_000)
    docs_df = documents(spark, [(1, f"so {item_text}")])
    benchmark_df = create_df(spark, [(7, item_text)], BENCHMARK_SCHEMA)
    assert_same_rows(longest_matches(docs_df, benchmark_df), [("7", 100_000, 1, 1, 0)])
    result_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "size(hit_words)", "item_ids"
    )
    assert_same_rows(result_df, [(100_000, ["7"])])
