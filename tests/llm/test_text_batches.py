import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from tokenizers import Regex, pre_tokenizers

from tagloom.llm.pretokens import SPLIT_PATTERN, MemoCache, Pretokenizer
from tagloom.llm.ragged import Ragged
from tagloom.llm.tasks import make_batched_udf, sum_over_tasks
from tagloom.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    WHITE_SPACE,
    hash_strings,
    split_words,
)
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows

SPLITTER = Pretokenizer()


def by_text(tokens: Ragged, offsets: np.ndarray) -> list[list[str]]:
    strings = [bytes(token).decode() for token in tokens]
    return [strings[start:end] for start, end in zip(offsets, offsets[1:])]


@given(edge_case_text_strategy)
@settings(max_examples=500, deadline=None)
def test_pretokenizer_matches_reference_regex_split(texts):
    reference = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    pretokens = SPLITTER.split(make_text_batch(texts))
    expected = [
        [piece for piece, _ in reference.pre_tokenize_str(text)] for text in texts
    ]
    assert by_text(pretokens.spellings, pretokens.offsets) == expected


@given(edge_case_text_strategy)
@settings(deadline=None)
def test_splits_words_on_separators(texts):
    words = split_words(make_text_batch(texts), WHITE_SPACE, fold_case=False)
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert by_text(words.spellings, words.positions.offsets) == expected

    words = split_words(make_text_batch(texts), ASCII_NON_ALPHANUMERICS, fold_case=True)
    lowercased = [text.encode().lower().decode() for text in texts]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text) for text in lowercased
    ]
    assert by_text(words.spellings, words.positions.offsets) == expected


def test_hashes_depend_on_every_byte_but_not_on_batch_order():
    strings = [
        "a",
        "a\x00",
        "a" * 8,
        "a" * 9,
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
        "a" * 99 + "b",
    ]
    hashes = hash_strings(make_text_batch(strings).to_binary())
    assert len(set(hashes)) == len(strings)
    assert (
        hash_strings(make_text_batch(strings[::-1]).to_binary()).tolist()
        == hashes[::-1].tolist()
    )


def test_cache_computes_only_misses_and_respects_size_limit():
    cache_misses = []

    def compute_lengths(strings: pa.Array) -> pa.Array:
        cache_misses.extend(strings.to_pylist())
        return pc.binary_length(strings)

    cache = MemoCache(compute_lengths, max_bytes=200)
    for strings in (
        [b"a", b"bb", b"a"],
        [],
        [b"bb", b"ccc"],
        [b"d" * 500, b"a"],
        [b"bb"],
    ):
        values, indices = cache.lookup(pa.array(strings, pa.binary()))
        assert values.take(indices).to_pylist() == list(map(len, strings))
        assert cache.keys.nbytes <= 200
    assert cache_misses == [b"a", b"bb", b"ccc", b"d" * 500, b"bb"]


def test_results_are_independent_of_batching(spark):
    def get_lengths(texts: Ragged) -> pa.Array:
        return pa.array(texts.lengths)

    def count_bytes(batches):
        return (np.bincount(texts.values, minlength=3000) for (texts,) in batches)

    rows = make_edge_case_documents()
    docs = documents(spark, rows)
    encoded = [(text or "").encode() for _, text in rows]
    lengths_df = docs.select(
        "doc_id", make_batched_udf(get_lengths, "bigint", batch_bytes=16)("text")
    )
    assert_same_rows(
        lengths_df, [(row[0], len(text)) for row, text in zip(rows, encoded)]
    )
    counts = sum_over_tasks(docs.select("text"), count_bytes, 3000, batch_bytes=16)
    assert (
        counts.tolist() == np.bincount(list(b"".join(encoded)), minlength=3000).tolist()
    )
