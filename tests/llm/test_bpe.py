import random
from hashlib import sha256

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries
from tagloom.llm.bpe import (
    TreeCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from tagloom.llm.pretokens import SPLIT_PATTERN
from tagloom.llm.vocabularies import read_ranks
from tests.llm.corpora import (
    make_text_batch,
    documents,
    make_edge_case_documents,
    read_table_rows,
    edge_case_text_strategy,
)
from tests.support import assert_same_rows, create_df


def build_tiktoken_encoding(codec: TreeCodec) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(ranks_file) -> TreeCodec:
    return TreeCodec(read_ranks(ranks_file))


@pytest.fixture(scope="module")
def encode(codec):
    return build_tiktoken_encoding(codec).encode_ordinary


@given(texts=edge_case_text_strategy)
@settings(max_examples=200, deadline=None)
def test_encoding_matches_tiktoken_and_round_trips(codec, encode, texts):
    token_ids = codec.encode(make_text_batch(texts))
    assert token_ids.to_lists().to_pylist() == list(map(encode, texts))
    assert codec.decode(token_ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


@given(
    merged_tokens=st.lists(
        st.text("abc", min_size=2, max_size=5), unique=True, max_size=25
    ),
    parts=st.lists(st.text("abc", min_size=1, max_size=40), min_size=3, max_size=3),
)
@settings(deadline=None)
def test_join_is_associative_and_matches_tiktoken_for_any_ranks(merged_tokens, parts):
    codec = TreeCodec(
        [bytes([byte]) for byte in range(256)]
        + [token.encode() for token in merged_tokens]
    )
    a, b, c = (codec.reduce(part.encode()) for part in parts)
    text = "".join(parts)
    assert codec.join(codec.join(a, b), c) == codec.join(a, codec.join(b, c))
    assert codec.join((), a) == a == codec.join(a, ())
    assert codec.encode(
        make_text_batch([text])
    ).values.tolist() == build_tiktoken_encoding(codec).encode_ordinary(text)


def test_encodes_very_long_word(codec, encode):
    word = "".join(random.Random(1).choices("etaoinshr", k=20_000))
    assert codec.encode(make_text_batch([word])).values.tolist() == encode(word)


def test_round_trips_edge_case_documents(spark, ranks_file, encode):
    rows = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    encoded_df = encode_documents(
        documents(spark, make_edge_case_documents()), ranks_file
    )
    assert_same_rows(encoded_df, [(doc_id, encode(text)) for doc_id, text in rows])
    decoded_df = decode_documents(encoded_df, ranks_file)
    assert_same_rows(decoded_df, [(doc_id, text.encode()) for doc_id, text in rows])
    assert encode_and_decode(documents(spark, []), ranks_file).collect() == []


def test_decoding_skips_nulls_and_rejects_unknown_ids(spark, ranks_file, codec):
    schema = "doc_id bigint, ids array<int>"
    encoded_df = create_df(
        spark, [(1, None), (2, [None, codec.ranks[b"\xc3"]])], schema
    )
    assert_same_rows(decode_documents(encoded_df, ranks_file), [(1, b""), (2, b"\xc3")])
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode_documents(create_df(spark, [(1, [10**6])], schema), ranks_file).collect()


def test_round_trip_query_matches_tiktoken(spark, small_tables, encode):
    expected = []
    for doc_id, text in read_table_rows(small_tables, "documents", "doc_id", "text"):
        token_ids = encode(text)
        digests = [
            sha256(s.encode()).hexdigest()
            for s in (",".join(map(str, token_ids)), text)
        ]
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(queries.bpe_round_trip(spark, small_tables), expected)
