import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import queries, token_files
from tagloom.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from tagloom.llm.ragged import Ragged
from tagloom.llm.token_files import decode_shard, read_token_files, write_token_files
from tagloom.session import overridden
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    read_table_rows,
)
from tests.support import assert_same_rows, crash, collect_records


def sequences(lists: list[list[int]]) -> Ragged:
    return Ragged.from_arrow(pa.array(lists, pa.list_(pa.int64())))


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6), st.integers(3, 4))
@settings(deadline=None)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = code_lengths(np.array(counts), max_length).tolist()
    candidates = product(range(1, max_length + 1), repeat=len(counts))
    feasible = [
        candidate for candidate in candidates if sum(2.0**-n for n in candidate) <= 1
    ]
    assert tuple(lengths) in feasible
    assert np.dot(counts, lengths) == (np.array(feasible) @ counts).min()


def test_max_code_length_is_enforced_on_skewed_counts():
    counts = 2 ** np.arange(40)
    lengths = code_lengths(counts, 12)
    assert lengths.max() == 12 and (0.5**lengths).sum() == 1
    with pytest.raises(ValueError, match="cannot code 40 ids"):
        code_lengths(counts, 5)


def test_codes_are_canonical():
    # Ids 1, 3, 0 and 4 get the codes 0, 10, 110 and 111.
    encoded = HuffmanCode(np.array([3, 1, 0, 2, 3], np.uint8), 2).encode(
        sequences([[1, 3, 0, 4, 1]])
    )
    assert encoded.payloads.values.tolist() == [0b0_10_110_11, 0b1_0_000000]
    assert encoded.checkpoints.values.tolist() == [0, 3, 9]


@given(
    st.lists(st.lists(st.integers(0, 39), max_size=60), max_size=6), st.integers(1, 9)
)
@settings(deadline=None)
def test_round_trip_and_blocks_decode_independently(id_lists, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), 24), block_size)
    encoded = code.encode(sequences(id_lists))
    assert code.decode(encoded).to_lists().to_pylist() == id_lists
    for index, (ids, checkpoints) in enumerate(zip(id_lists, encoded.checkpoints)):
        for block, bit_offset in enumerate(checkpoints):
            expected = ids[block * block_size :][:block_size]
            payload = encoded.payloads.between(index, index + 1)
            single_block = EncodedSequences(
                np.array([len(expected)]), payload, sequences([[bit_offset]])
            )
            assert code.decode(single_block).values.tolist() == expected


def test_edge_case_rows_round_trip_in_order_across_shards(
    spark, json_file, library, tmp_path
):
    rows = (
        make_edge_case_documents()
        + [(2**40 - n, generate_text(n, 40)) for n in range(60)]
        + [(-5, "first")] * 9
    )
    output_dir = tmp_path / "a folder"
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_files(
            documents(spark, rows), str(output_dir), json_file, shard_bytes=500
        )
    actual = sorted(
        collect_records(read_token_files(spark, str(output_dir))),
        key=lambda row: row["start"],
    )

    expected = [(doc_id, [*library.encode(text or "").ids, 0]) for doc_id, text in rows]
    assert_same_rows([(row["doc_id"], row["ids"]) for row in actual], expected)
    ordered_ids = sorted(
        (doc_id for doc_id, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row["doc_id"] for row in actual] == ordered_ids
    assert [row["start"] for row in actual] == [
        0,
        *np.cumsum([len(r["ids"]) for r in actual[:-1]]),
    ]

    shards = [
        decode_shard(path.read_bytes())
        for path in sorted(output_dir.glob("shards-*/part-*"))
    ]
    assert len(shards) > 8
    assert [
        doc_id for doc_ids, _ in shards for doc_id in doc_ids.to_pylist()
    ] == ordered_ids


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpora_without_text(spark, json_file, tmp_path, rows):
    write_token_files(documents(spark, rows), str(tmp_path), json_file)
    expected = [(doc_id, start, 1, [0]) for start, (doc_id, _) in enumerate(rows)]
    assert_same_rows(read_token_files(spark, str(tmp_path)), expected)


def test_ignores_orphan_files_and_detects_corrupt_shards(spark, json_file, tmp_path):
    docs_df = documents(spark, [(1, "some text")])
    write_token_files(docs_df, str(tmp_path), json_file)
    (shard,) = tmp_path.glob("shards-*/part-*")
    shard.with_name("from-a-lost-task.huff").write_bytes(shard.read_bytes())
    assert read_token_files(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), json_file)
    # Deliberately truncate the shard to simulate corruption.
    for truncated in (shard.read_bytes()[:-1], b""):
        with pytest.raises(ValueError, match="damaged"):
            decode_shard(truncated)


def test_detects_missing_shard(spark, json_file, tmp_path):
    docs_df = documents(spark, [(n, generate_text(n, 40)) for n in range(3)])
    write_token_files(docs_df, str(tmp_path), json_file, shard_bytes=1)
    # Deliberately empty one shard to simulate data loss.
    min(tmp_path.glob("shards-*/part-*")).write_bytes(b"")
    with pytest.raises(ValueError, match="should hold 3 token shards, but has 2"):
        read_token_files(spark, str(tmp_path))


def test_failed_write_can_be_retried_on_hadoop_only_file_system(
    spark, json_file, library, tmp_path, monkeypatch
):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.corpus.link./mounted", tmp_path.as_uri())
    output_dir = "viewfs://corpus/mounted/tokens"
    with monkeypatch.context() as patch, pytest.raises(Exception, match="injected"):
        patch.setattr(token_files, "_manifest_of", crash)
        write_token_files(
            documents(spark, [(1, "never committed")]), output_dir, json_file
        )
    write_token_files(documents(spark, [(2, "some text")]), output_dir, json_file)
    ids = [*library.encode("some text").ids, 0]
    assert_same_rows(read_token_files(spark, output_dir), [(2, 0, len(ids), ids)])


def test_token_file_index_query(spark, small_tables, library):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_table_rows(small_tables, "documents", "doc_id", "text")
    ):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(queries.token_file_index(spark, small_tables), expected)
