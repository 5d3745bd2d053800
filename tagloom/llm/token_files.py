"""Store a tokenized corpus as Huffman-coded binary shards, sorted by ascending ``doc_id``.

All shards share one Huffman code, built from the token frequencies of the whole corpus. Documents
are encoded before sorting, so the only large shuffle is of compressed data. The shard layout is
little-endian:

    header        8 magic bytes; u32 vocabulary size, tokens per block, document count, and the
                  CRC-32 of all remaining bytes
    position      i64 each: the partition (a range of documents), the shard's token offset within
                  that partition, and the shard's token count
    doc_ids       i64 per document
    n_tokens      i64 per document
    has_id        u8 per document; 0 marks a null id
    code lengths  u8 per vocabulary id; these determine the canonical code
    checkpoints   i64 per block: its bit offset in the document's payload
    sizes         i64 per document: its payload size in bytes
    payloads      each document's codes, most significant bit first, padded to whole bytes
    end           one line feed

Spark writes, commits and reads the shards, one per file, so any file system it supports will work.
The ``manifest`` table is written last. It records the shard folder and each partition's start
offset, so output left behind by a lost task or a failed run is never read.
"""

import struct
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagloom.llm.huffman import EncodedSequences, HuffmanCode, code_lengths
from tagloom.llm.pretokens import MemoCache, Pretokenizer
from tagloom.llm.ragged import Ragged, lengths_to_offsets
from tagloom.llm.tasks import (
    Columns,
    make_batched_udf,
    map_tasks,
    to_struct_array,
    sum_over_tasks,
    text_column,
)
from tagloom.llm.vocabularies import BYTE_CHARACTERS, TokenizerFile
from tagloom.sources import files
from tagloom.sources.scratch import IterationCheckpoint, scratch_scope
from tagloom.sources.tables import empty_table

MANIFEST_SCHEMA = (
    "folder string, part bigint, start bigint, n_tokens bigint, n_shards bigint"
)

_MAGIC = b"HUFFIDS2"
_HEADER = "<8sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_PLACE = "<qqq"
_END = "\n"
_INDEX_BYTES_PER_DOCUMENT = 33


class _TokenPacker:
    """Tokenize texts into packed token ids plus an end id, caching the result per pre-token."""

    def __init__(self, tokenizer: TokenizerFile, end_id: int):
        self.model = Tokenizer.from_str(tokenizer.source).model
        self.specials = tokenizer.specials
        self.end_id = end_id
        self.n_ids = max(tokenizer.n_ids, end_id + 1)
        self.id_type = np.min_scalar_type(self.n_ids - 1)
        self.splitter = Pretokenizer(list(self.specials))
        self.memo = MemoCache(self._encode_pretokens)

    def tokenize(self, texts: Ragged) -> pa.Array:
        ids = self.memo.sequences(self.splitter.split(texts))
        terminated_ids = np.insert(ids.values, ids.ends, self.end_id)
        return Ragged(terminated_ids, lengths_to_offsets(ids.lengths + 1)).to_binary()

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        ids = map(self._encode, pretokens.to_numpy(zero_copy_only=False))
        return pa.array(ids, pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _encode(self, pretoken: bytes) -> list[int]:
        if pretoken in self.specials:
            return [self.specials[pretoken]]
        characters = pretoken.decode("latin-1").translate(BYTE_CHARACTERS)
        return [token.id for token in self.model.tokenize(characters)]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int = 0,
    max_code_bits: int = 18,
    tokens_per_block: int = 512,
    shard_bytes: int = 4 * 2**20,
) -> None:
    """Tokenize every row, append ``end_id`` and write the shards to a new, shared ``folder``.

    A null or empty text produces only the end id. Null document ids sort last, and rows with the
    same id are ordered by a hash of their content. Empty input produces a manifest with no shards.
    """
    spark = docs.sparkSession
    if files.list_names(spark, files.join(folder, "manifest")):
        raise FileExistsError(f"{folder} already holds token files")
    packer = _TokenPacker(TokenizerFile.read(tokenizer_path), end_id)
    id_type, vocab_size = packer.id_type, packer.n_ids

    def count_tokens(batches: Iterator[tuple]) -> Iterator[np.ndarray]:
        return (
            np.bincount(ids.values.view(id_type), minlength=vocab_size)
            for (ids,) in batches
        )

    with scratch_scope(spark):
        checkpoint = IterationCheckpoint(spark)
        ids = make_batched_udf(packer.tokenize, "binary")(text_column()).alias("ids")
        tokenized_df = checkpoint.store(
            docs.select(F.col("doc_id").cast("bigint"), ids)
        )
        counts = sum_over_tasks(
            tokenized_df.select("ids"), count_tokens, vocab_size
        ).astype(np.int64)
        code = HuffmanCode(code_lengths(counts, max_code_bits), tokens_per_block)
        encoded_df = checkpoint.store(_encode_documents(tokenized_df, id_type, code))
        shard_folder = files.make_unique_path(folder, "shards")
        _write_shards(_build_shards(encoded_df, code, shard_bytes), shard_folder)
    _manifest_of(spark, shard_folder).write.parquet(files.join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read the shards as ``doc_id, start, n_tokens, ids``; ``start`` is the global token offset.

    ``ids`` is an array, or little-endian 32-bit integers as bytes if ``packed`` is set. A corrupt
    or missing shard raises an error.
    """
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {ids_type}"
    partitions = (
        spark.read.schema(MANIFEST_SCHEMA)
        .parquet(files.join(folder, "manifest"))
        .collect()
    )
    if not partitions:
        return empty_table(spark, schema)
    shards_df = _scan_shards(spark, files.join(folder, partitions[0].folder))
    n_written = sum(row.n_shards for row in partitions)
    if (n_found := shards_df.count()) != n_written:
        raise ValueError(
            f"{folder} should hold {n_written} token shards, but has {n_found}"
        )
    partition_offsets = {row.part: row.start for row in partitions}

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for content in (
            shard.as_py() for batch in batches for shard in batch["content"]
        ):
            doc_ids, ids = decode_shard(content)
            partition_id, offset, _ = struct.unpack_from(_PLACE, content, _HEADER_BYTES)
            values = ids.to_binary() if packed else ids.to_lists()
            yield doc_ids, partition_offsets[
                partition_id
            ] + offset + ids.starts, ids.lengths, values

    return map_tasks(shards_df, read_shards, schema)


def _encode_documents(
    tokenized_df: DataFrame, id_type: np.dtype, code: HuffmanCode
) -> DataFrame:
    def encode(packed: Ragged) -> pa.Array:
        encoded = code.encode(
            Ragged(packed.values.view(id_type), packed.offsets // id_type.itemsize)
        )
        payload = encoded.payloads.to_binary()
        checkpoints = encoded.checkpoints.to_lists()
        return to_struct_array(
            n_tokens=encoded.n_ids, payload=payload, checkpoints=checkpoints
        )

    schema = "n_tokens bigint, payload binary, checkpoints array<bigint>"
    encoded = make_batched_udf(encode, schema, batch_bytes=2**20)("ids").alias("coded")
    tie_break = F.xxhash64("ids").alias("tie_break")
    row_id = F.monotonically_increasing_id().alias("serial")
    return (
        tokenized_df.select("doc_id", tie_break, encoded)
        .select("*", row_id, "coded.*")
        .drop("coded")
    )


def _build_shards(
    encoded_df: DataFrame, code: HuffmanCode, shard_bytes: int
) -> DataFrame:
    """Return each shard's ``content``, in order. Each task sorts and splits one partition."""

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for shard in _split_into_shards(batches, shard_bytes):
            n_tokens = shard["n_tokens"].to_numpy().sum()
            position = struct.pack(_PLACE, shard["part"][0].as_py(), offset, n_tokens)
            yield [[_encode_shard(shard, position, code)]]
            offset += n_tokens

    # The unique serial lets a long run of duplicate rows span partitions, which avoids skew.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "tie_break", "serial"]
    sorted_df = encoded_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    partitioned_df = sorted_df.withColumn("part", F.spark_partition_id())
    return map_tasks(partitioned_df, encode_shards, "content binary")


def _write_shards(shards_df: DataFrame, folder: str) -> None:
    """Write one file per shard.

    Spark has no binary sink, but its text sink writes arbitrary bytes unchanged, plus ``_END``.
    """
    lines_df = shards_df.select(F.col("content").cast("string"))
    lines_df.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=_END
    )


def _scan_shards(spark: SparkSession, folder: str) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="part-*")
    # The first task writes a file even if it has no rows.
    return files_df.where(F.col("length") > 0).select("content")


def _split_into_shards(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        while len(batch):
            row_bytes = (
                Ragged.from_arrow(batch["payload"]).lengths + _INDEX_BYTES_PER_DOCUMENT
            )
            n_rows = np.searchsorted(buffered_bytes + np.cumsum(row_bytes), size) + 1
            buffer.append(batch[:n_rows])
            buffered_bytes = buffered_bytes + row_bytes[:n_rows].sum()
            batch = batch[n_rows:]
            if buffered_bytes >= size:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _manifest_of(spark: SparkSession, shard_folder: str) -> DataFrame:
    """Aggregate the committed shards by partition, collecting only one row per write task."""

    def read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield Ragged.from_arrow(batch["place"]).values.view("<i8").reshape(-1, 3).T

    position = F.substring("content", _HEADER_BYTES + 1, struct.calcsize(_PLACE)).alias(
        "place"
    )
    positions_df = _scan_shards(spark, shard_folder).select(position)
    shards_df = map_tasks(
        positions_df, read_positions, "part bigint, start bigint, n_tokens bigint"
    )
    aggregates = F.sum("n_tokens").alias("n_tokens"), F.count("*").alias("n_shards")
    partitions = shards_df.groupBy("part").agg(*aggregates).toArrow().sort_by("part")
    partitions = partitions.add_column(
        1, "start", pa.array(lengths_to_offsets(partitions["n_tokens"])[:-1])
    )
    folder_name = F.lit(shard_folder.rpartition("/")[2]).alias("folder")
    return spark.createDataFrame(partitions).select(folder_name, "*").coalesce(1)


def _encode_shard(
    documents: pa.RecordBatch, position: bytes, code: HuffmanCode
) -> bytes:
    """Serialize a shard without its trailing ``_END``, which the text sink appends."""
    payloads = Ragged.from_arrow(documents["payload"])
    sections = [
        np.asarray(documents["doc_id"].fill_null(0), "<i8"),
        np.asarray(documents["n_tokens"], "<i8"),
        np.asarray(documents["doc_id"].is_valid(), "u1"),
        code.lengths,
        np.asarray(documents["checkpoints"].flatten(), "<i8"),
        np.asarray(payloads.lengths, "<i8"),
        payloads.values,
    ]
    body = position + b"".join(section.tobytes() for section in sections)
    sizes = len(code.lengths), code.block_ids, len(documents)
    return struct.pack(_HEADER, _MAGIC, *sizes, zlib.crc32(body + _END.encode())) + body


def decode_shard(content: bytes) -> tuple[pa.Array, Ragged]:
    """Decode one self-contained shard into its document ids and token ids."""
    header = content[:_HEADER_BYTES].ljust(_HEADER_BYTES)
    body = content[_HEADER_BYTES:]
    magic, vocab_size, tokens_per_block, n_documents, checksum = struct.unpack(
        _HEADER, header
    )
    if magic != _MAGIC or checksum != zlib.crc32(body):
        raise ValueError("not a token shard, or a damaged one")
    reader = pa.BufferReader(body)
    reader.seek(struct.calcsize(_PLACE))

    def read_section(dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(
            reader.read_buffer(count * np.dtype(dtype).itemsize), dtype
        )

    doc_ids = read_section("<i8", n_documents)
    n_tokens = read_section("<i8", n_documents)
    has_id = read_section("u1", n_documents)
    code = HuffmanCode(read_section("u1", vocab_size), tokens_per_block)
    block_offsets = lengths_to_offsets(code.count_blocks(n_tokens))
    checkpoints = Ragged(read_section("<i8", block_offsets[-1]), block_offsets)
    byte_offsets = lengths_to_offsets(read_section("<i8", n_documents))
    payloads = Ragged(read_section("u1", byte_offsets[-1]), byte_offsets)
    return pa.array(doc_ids, mask=has_id == 0), code.decode(
        EncodedSequences(n_tokens, payloads, checkpoints)
    )
