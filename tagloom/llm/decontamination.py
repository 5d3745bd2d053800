"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a suffix array for one document shard at a time and binary-searches it for every
suffix of every benchmark item. This gives the longest exact match of each suffix, and all locations
of matches that span a full window.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A word outside
the benchmark vocabulary can never match, so it terminates a suffix just like a document boundary.

The benchmark, a table of ``item_id, text``, is broadcast in blocks sized by byte count, and the
corpus is scanned once per block. A single block needs no shuffle. For additional blocks, only the
hits are materialized, then joined to the documents once at the end.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagloom.llm.ragged import (
    Ragged,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tagloom.llm.suffix_array import STOP, Patterns, SuffixArray
from tagloom.llm.tasks import (
    SMALL_BATCH_BYTES,
    Columns,
    make_batched_udf,
    document_key,
    map_texts,
    to_struct_array,
    text_column,
)
from tagloom.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedBatch, split_words
from tagloom.operators.ranking import first_per_group
from tagloom.sources.scratch import IterationCheckpoint, materialize

_OVERLAP_SCHEMA = "n_words bigint, hit_words array<int>, item_ids array<string>"
_HIT_COLUMNS = ("hit_words", "item_ids")
_MATCH_SCHEMA = (
    "item_id string, n_words bigint, doc_id bigint, doc_start bigint, item_start bigint"
)


@dataclass(frozen=True)
class SearchConfig:
    """Window and batch sizes for the contamination search.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    The benchmark is searched in blocks of ``block_bytes``, and the corpus in shards of at most
    ``shard_bytes``. Neither size affects the results.
    """

    window_words: int = 13
    block_bytes: int = 4 * 2**20
    shard_bytes: int = 8 * 2**20

    def shard_bytes_for(self, block: "_Block") -> int:
        """Return a shard size just large enough for indexing cost to dominate search cost."""
        return min(max(32 * len(block.owners), 2 * SMALL_BATCH_BYTES), self.shard_bytes)


def _split_normalized_words(texts: Ragged) -> TokenizedBatch:
    return split_words(texts, ASCII_NON_ALPHANUMERICS, fold_case=True)


class _CorpusShard:
    """A suffix array over a shard of documents, encoded with the benchmark vocabulary."""

    def __init__(self, texts: Ragged, vocabulary: pa.Array):
        words = _split_normalized_words(texts)
        word_ids = (
            pc.index_in(words.spellings.to_binary(), vocabulary)
            .fill_null(-1)
            .to_numpy()
            + 1
        )
        self.n_words = words.positions.lengths
        self.index = SuffixArray(np.insert(word_ids, words.positions.ends, STOP))
        self.docs = Ragged(self.index.ids, lengths_to_offsets(self.n_words + 1))

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its document index and its word offset within that document."""
        doc_indices = self.docs.owners_at(positions)
        return doc_indices, positions - self.docs.starts[doc_indices]

    def by_document(self, doc_indices: np.ndarray, values: pa.Array) -> pa.Array:
        """Group ``values`` into one list per document. They must be sorted by ``doc_indices``."""
        offsets = np.searchsorted(doc_indices, np.arange(len(self.docs) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, values)


class _Block:
    """A block of benchmark items, with all their suffixes as search patterns."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _split_normalized_words(
            Ragged.from_arrow(items["text"].combine_chunks())
        )
        encoded = words.spellings.to_binary().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.item_ids = items["item_id"].combine_chunks()
        self.items = words.by_text(encoded.indices.to_numpy() + 1)
        self.owners = self.items.owners()
        starts = np.arange(len(encoded))
        self.suffixes = Patterns(
            self.items.values, starts, self.items.ends[self.owners] - starts
        )
        window_lengths = np.minimum(self.items.lengths, window_words)[self.owners]
        self.windows = Patterns(self.items.values, starts, window_lengths)

    def overlap(self, texts: Ragged) -> pa.Array:
        """Return, per document, the words covered by matching windows and those windows' item ids."""
        shard = _CorpusShard(texts, self.vocabulary)
        match_lengths, _ = shard.index.longest_matches(self.suffixes)
        matched_indices = np.flatnonzero(match_lengths >= self.windows.lengths)
        windows = self.windows.take(matched_indices)

        # Identical windows share a suffix array interval, so their locations are listed only once.
        matches = [
            *shard.index.intervals(windows),
            windows.lengths,
            self.owners[matched_indices],
        ]
        starts, ends, lengths, items = np.unique(np.stack(matches), axis=1)
        items = Ragged(items, run_offsets(starts, ends, lengths))
        starts = starts[items.starts]
        ends = ends[items.starts]
        lengths = lengths[items.starts]
        positions = shard.index.suffixes[concat_ranges(starts, ends - starts)]
        window_indices = np.arange(len(items)).repeat(ends - starts)

        is_hit = coverage_mask(
            positions, positions + lengths[window_indices], len(shard.docs.values)
        )
        hit_docs, hit_words = shard.locate(np.flatnonzero(is_hit))
        doc_indices, window_indices = _distinct_pairs(
            shard.locate(positions)[0], window_indices
        )
        items = items.take(window_indices)
        doc_indices, items = _distinct_pairs(
            doc_indices.repeat(items.lengths), items.values
        )
        return to_struct_array(
            n_words=shard.n_words,
            hit_words=shard.by_document(hit_docs, pa.array(hit_words, pa.int32())),
            item_ids=shard.by_document(doc_indices, self.item_ids.take(items)),
        )

    def longest(self, texts: Ragged, doc_ids: pa.Array) -> Columns:
        """Return each item's longest matches in the shard, one per starting word in the item.

        Each match is reported at its first occurrence, by document id and then word offset.
        """
        shard = _CorpusShard(texts, self.vocabulary)
        match_lengths, _ = shard.index.longest_matches(self.suffixes)
        max_lengths = np.zeros(len(self.items), np.int64)
        np.maximum.at(max_lengths, self.owners, match_lengths)
        starts = np.flatnonzero(
            (match_lengths == max_lengths[self.owners]) & (match_lengths > 0)
        )
        lows, highs = shard.index.intervals(
            Patterns(self.items.values, starts, match_lengths[starts])
        )

        id_order = pc.array_sort_indices(doc_ids).to_numpy().astype(np.int64)
        doc_indices, word_offsets = shard.locate(shard.index.suffixes)
        sort_keys = np.append(np.argsort(id_order)[doc_indices] << 32 | word_offsets, 0)
        min_keys = np.array(
            [sort_keys[low:high].min() for low, high in zip(lows, highs)], np.int64
        )
        items = self.owners[starts]
        match_doc_ids = doc_ids.take(id_order[min_keys >> 32])
        item_starts = starts - self.items.starts[items]
        return (
            self.item_ids.take(items),
            match_lengths[starts],
            match_doc_ids,
            min_keys % 2**32,
            item_starts,
        )


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(first << 32 | second), 2**32)


def _iter_benchmark_blocks(
    benchmark: DataFrame, search: SearchConfig
) -> Iterator[_Block]:
    items = benchmark.select(F.col("item_id").cast("string"), text_column()).distinct()
    n_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = (n_bytes or 0) // search.block_bytes + 1
    for block in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        yield _Block(items.where(in_block).toArrow(), search.window_words)


def _with_overlap(
    df: DataFrame, text: Column, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    """Add the ``overlap`` struct column to a DataFrame that has a ``document_key``."""
    overlap_udfs = (
        make_batched_udf(block.overlap, _OVERLAP_SCHEMA, search.shard_bytes_for(block))
        for block in _iter_benchmark_blocks(benchmark, search)
    )
    # Mark the UDFs nondeterministic so that a filter on the result does not evaluate them twice.
    overlap_cols = (udf.asNondeterministic()(text) for udf in overlap_udfs)
    overlap_df = df.withColumn("overlap", next(overlap_cols))
    additional_hits = _materialize_hits(df, overlap_cols)
    if additional_hits is None:
        return overlap_df
    overlap = F.col("overlap")
    for field in _HIT_COLUMNS:
        first_block_hits = F.col(f"overlap.{field}")
        overlap = overlap.withField(
            field, F.coalesce(F.array_union(first_block_hits, field), first_block_hits)
        )
    return overlap_df.join(additional_hits, "key", "left").withColumn(
        "overlap", overlap
    )


def _materialize_hits(
    df: DataFrame, overlap_cols: Iterator[Column]
) -> DataFrame | None:
    """Materialize one ``key, hit_words, item_ids`` row per document with a hit in any block."""
    checkpoint = IterationCheckpoint(df.sparkSession)
    hits = None
    union_aggs = [
        F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
        for name in _HIT_COLUMNS
    ]
    for overlap in overlap_cols:
        new_hits = df.select("key", overlap.alias("overlap")).select("key", "overlap.*")
        new_hits = (
            new_hits.where(F.size("hit_words") > 0)
            .select("key", *_HIT_COLUMNS)
            .distinct()
        )
        if hits is not None:
            new_hits = hits.union(new_hits).groupBy("key").agg(*union_aggs)
        hits = checkpoint.store(new_hits)
    return hits


def _is_contaminated(min_percent: float) -> Column:
    n_hit_words = F.size("overlap.hit_words").cast("bigint")
    return (n_hit_words > 0) & (
        100 * n_hit_words >= min_percent * F.col("overlap.n_words")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: float = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return ``doc_id, n_words, hit_words, item_ids, contaminated`` for every row.

    ``hit_words`` holds the zero-based offsets of words covered by any matching window. ``item_ids``
    holds the distinct ids of those windows' items, sorted as strings; an item with a null id still
    produces hits but is not listed. A document is contaminated if it has at least one hit and hits
    cover at least ``min_percent`` of its words. Null and empty texts in either table have no words
    and never match. Very long items are searched without splitting, in near-linear time.
    """
    keyed_docs = docs.select("doc_id", document_key(), text_column())
    return _with_overlap(keyed_docs, F.col("text"), benchmark, search).select(
        "doc_id",
        "overlap.n_words",
        F.sort_array("overlap.hit_words").alias("hit_words"),
        F.sort_array(F.array_distinct(F.array_compact("overlap.item_ids"))).alias(
            "item_ids"
        ),
        _is_contaminated(min_percent).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    min_percent: float = 5,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags and return the rest unchanged."""
    keyed_docs = docs.select(document_key(), F.struct("*").alias("row"))
    keyed_docs = _with_overlap(
        keyed_docs, F.col("row.text").cast("string"), benchmark, search
    )
    return keyed_docs.where(~_is_contaminated(min_percent)).select("row.*")


def longest_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Find the longest exact match of each item that shares at least one word with the corpus.

    Returns ``item_id`` as a string, ``n_words``, and the match location ``doc_id, doc_start,
    item_start``, with zero-based word offsets. Ties are broken by the location columns, in order.
    """
    texts = docs.select(text_column(), F.col("doc_id").cast("bigint"))
    block_matches = [
        materialize(
            _best_match_per_item(
                map_texts(texts, block.longest, _MATCH_SCHEMA, search.shard_bytes)
            )
        )
        for block in _iter_benchmark_blocks(benchmark, search)
    ]
    return _best_match_per_item(reduce(DataFrame.union, block_matches))


def _best_match_per_item(matches: DataFrame) -> DataFrame:
    order = [F.desc("n_words"), F.asc_nulls_last("doc_id"), "doc_start", "item_start"]
    return first_per_group(matches, ["item_id"], order)
