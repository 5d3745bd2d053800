import json
import random

import pytest
from hypothesis import given, settings

from tagloom.llm import queries
from tagloom.llm.token_counts import TokenCounter, count_tokens
from tagloom.llm.vocabularies import TokenizerFile
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    read_table_rows,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def counter(json_file) -> TokenCounter:
    return TokenCounter(TokenizerFile.read(json_file))


@pytest.fixture(scope="module")
def count(library):
    return lambda text: len(library.encode(text or "", add_special_tokens=False))


@given(texts=edge_case_text_strategy)
@settings(max_examples=200, deadline=None)
def test_counts_match_reference_tokenizer(counter, count, texts):
    assert counter.count(make_text_batch(texts)).to_pylist() == list(map(count, texts))


def test_handles_overlapping_pairs_and_long_words(counter, count):
    texts = [character * n for character in "a0.-" for n in range(1, 70)]
    texts.append("".join(random.Random(1).choices("etaoinshr", k=20_000)))
    assert counter.count(make_text_batch(texts)).to_pylist() == list(map(count, texts))


def test_special_tokens_do_not_span_document_boundaries(counter, count):
    texts = ["<|endof", "text|>", "<|endoftext|>"]
    assert counter.count(make_text_batch(texts)).to_pylist() == [
        count(texts[0]),
        count(texts[1]),
        1,
    ]


def test_handles_edge_case_rows_and_empty_input(spark, json_file, count):
    rows = make_edge_case_documents()
    expected = [
        (doc_id, len((text or "").encode()), count(text)) for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), json_file), expected)
    assert count_tokens(documents(spark, []), json_file).collect() == []


def test_rejects_tokenizer_with_normalizer(json_file, tmp_path):
    tokenizer_config = json.loads(json_file.read_text()) | {
        "normalizer": {"type": "Lowercase"}
    }
    (tmp_path / "lowering.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        TokenizerFile.read(tmp_path / "lowering.json")


def test_query_matches_reference_tokenizer(spark, small_tables, count):
    rows = read_table_rows(small_tables, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()), count(text), count(text) > 512) for i, text in rows
    ]
    assert_same_rows(queries.document_token_counts(spark, small_tables), expected)
