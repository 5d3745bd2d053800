"""Deduplicate long passages across documents using recompression.

Text is split into words on ASCII whitespace. A word is removed if it lies in a window of
consecutive words that also occurs in a document with a smaller id.

1. Assign each window an anchor: a high-level symbol that equal windows are guaranteed to share.
   Adjacent windows with the same anchor are merged into a passage, and each passage is one row.
2. Drop anchors that occur in only one document. This filters out nearly all unique text.
3. Remove any passage whose anchor and symbol sequence both match a passage in an earlier document.
4. Where different passages share an anchor, compare the first occurrence of each window by window,
   again using symbol sequences.

Rows are compared only with the smallest id in their group, so thousands of duplicates need no
pairwise comparisons. Only documents that share an anchor are shuffled, and only once; later joins
reuse that partitioning.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.filters import split_by_bloom_filter
from tagloom.llm.ragged import (
    Ragged,
    coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tagloom.llm.recompression import iter_parsed_windows
from tagloom.llm.tasks import (
    SMALL_BATCH_BYTES,
    Columns,
    make_batched_udf,
    to_keyed_rows,
    map_tasks,
    to_struct_array,
    iter_text_batches,
    text_column,
)
from tagloom.llm.words import WHITE_SPACE, TokenizedBatch, split_words
from tagloom.operators.skew import with_key_totals
from tagloom.sources.scratch import (
    keeps_only_result,
    materialize,
    new_scratch_path,
    scratch_scope,
    write_table,
)
from tagloom.tuning import repartition_without_coalescing

# Trades off the number of passages against chance anchor matches. Does not affect results.
ANCHOR_WORDS = 5

_PASSAGES_SCHEMA = (
    "anchor bigint, digest bigint, doc_id bigint, text_hash bigint, start int, end int"
)
_REMOVAL_SCHEMA = "n_words bigint, n_removed bigint, text binary"


def _split_on_whitespace(texts: Ragged) -> TokenizedBatch:
    return split_words(texts, WHITE_SPACE, fold_case=False)


def _select_keyed_texts(rows: DataFrame) -> DataFrame:
    return rows.select("row.text", "key").select(text_column(), "key")


def _extract_passages(rows: DataFrame, window: int, anchor_words: int) -> DataFrame:
    def iter_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, keys in iter_text_batches(batches, SMALL_BATCH_BYTES):
            word_hashes = _split_on_whitespace(texts).hashes()
            for parse, offset, window_starts in iter_parsed_windows(
                word_hashes, window
            ):
                anchors = parse.anchors(anchor_words)[window_starts]
                doc_indices = word_hashes.owners_at(offset + window_starts)
                run_bounds = run_offsets(anchors, doc_indices)
                starts = window_starts[run_bounds[:-1]]
                ends = window_starts[run_bounds[1:] - 1] + window
                anchors = anchors[run_bounds[:-1]]
                doc_indices = doc_indices[run_bounds[:-1]]
                spans = (
                    np.stack([starts, ends]) + offset - word_hashes.starts[doc_indices]
                )
                yield anchors, parse.digests(starts, ends), *keys.take(
                    doc_indices
                ).flatten(), *spans

    return map_tasks(
        _select_keyed_texts(rows).where(F.isnotnull("key.doc_id")),
        iter_passages,
        _PASSAGES_SCHEMA,
    )


def _explode_windows(rows: DataFrame, passages: DataFrame, window: int) -> DataFrame:
    """Explode passages into one row per window, using the passage schema."""

    def iter_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for texts, keys, *span_columns in iter_text_batches(batches, SMALL_BATCH_BYTES):
            word_hashes, (anchors, starts, ends) = _split_on_whitespace(
                texts
            ).hashes(), map(Ragged.from_arrow, span_columns)
            doc_indices = starts.owners()
            lengths = ends.values - starts.values
            word_indices = concat_ranges(
                word_hashes.starts[doc_indices] + starts.values, lengths
            )
            passage_words = Ragged(
                word_hashes.values[word_indices], lengths_to_offsets(lengths)
            )
            for parse, offset, window_starts in iter_parsed_windows(
                passage_words, window
            ):
                passage_indices = passage_words.owners_at(offset + window_starts)
                digests = parse.digests(window_starts, window_starts + window)
                starts_in_doc = (
                    word_indices[offset + window_starts]
                    - word_hashes.starts[doc_indices[passage_indices]]
                )
                key_columns = keys.take(doc_indices[passage_indices]).flatten()
                yield anchors.values[
                    passage_indices
                ], digests, *key_columns, starts_in_doc, starts_in_doc + window

    doc_spans = materialize(
        _group_spans_by_document(passages, "anchor", "start", "end")
    )
    joined = _select_keyed_texts(rows).join(doc_spans.hint("shuffle_hash"), "key")
    return map_tasks(
        joined.select("text", *doc_spans.columns), iter_windows, _PASSAGES_SCHEMA
    )


def _group_spans_by_document(spans: DataFrame, *fields: str) -> DataFrame:
    """Return ``key`` and one array per field, each no longer than the document's word count."""
    key = F.struct("doc_id", "text_hash").alias("key")
    sorted_spans = F.sort_array(F.collect_list(F.struct(*fields))).alias("spans")
    array_columns = [F.col(f"spans.{field}").alias(f"{field}s") for field in fields]
    distinct_spans = spans.select("doc_id", "text_hash", *fields).distinct()
    return (
        distinct_spans.groupBy("doc_id", "text_hash")
        .agg(sorted_spans)
        .select(key, *array_columns)
    )


def _with_copy_flag(spans: DataFrame) -> DataFrame:
    """Add ``is_copy``, which is true if an earlier document has the same anchor and digest."""
    with_min_id = with_key_totals(spans, ["digest", "anchor"], first=F.min("doc_id"))
    return with_min_id.withColumn("is_copy", F.col("doc_id") > F.col("first"))


@keeps_only_result
def _find_shared_passages(rows: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Return the passages whose anchor occurs in multiple documents.

    ``varies`` is true if the anchor has more than one distinct digest.
    """
    passages = materialize(_extract_passages(rows, window, anchor_words))
    id_aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    digest_aggs = {"least": F.min("digest"), "greatest": F.max("digest")}
    shared = with_key_totals(passages, ["anchor"], **id_aggs, **digest_aggs).where(
        "first < last"
    )
    return shared.select(
        *passages.columns, (F.col("least") < F.col("greatest")).alias("varies")
    )


@keeps_only_result
def _find_repeated_spans(rows: DataFrame, shared: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` and ``ends`` of duplicate word spans for each ``key`` that has any."""
    passages = materialize(_with_copy_flag(shared))
    first_occurrences = passages.where(F.col("varies") & ~F.col("is_copy"))
    windows = _with_copy_flag(
        materialize(_explode_windows(rows, first_occurrences, window))
    )
    duplicates = windows.unionByName(passages.drop("varies")).where("is_copy")
    return _group_spans_by_document(duplicates, "start", "end")


def _cut(texts: Ragged, starts: Ragged, ends: Ragged) -> pa.Array:
    positions = _split_on_whitespace(texts).positions
    doc_offsets = positions.starts[starts.owners()]
    is_removed = coverage_mask(
        doc_offsets + starts.values, doc_offsets + ends.values, len(positions.values)
    )
    # Remove each word with its trailing whitespace. Whitespace before the first word is preserved.
    boundaries = np.insert(positions.values, positions.offsets, texts.offsets)
    keep_mask = np.insert(~is_removed, positions.starts, True)
    output_lengths = Ragged(
        np.diff(boundaries) * keep_mask, lengths_to_offsets(positions.lengths + 1)
    ).sums()
    output_texts = Ragged(
        texts.values[keep_mask.repeat(np.diff(boundaries))],
        lengths_to_offsets(output_lengths),
    )
    n_removed = Ragged(is_removed, positions.offsets).sums()
    return to_struct_array(
        n_words=positions.lengths, n_removed=n_removed, text=output_texts.to_binary()
    )


def _materialize_deduplicated(
    docs: DataFrame,
    window: int,
    anchor_words: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Remove duplicate spans, apply ``finalize`` and materialize the result.

    ``finalize`` receives the input record in ``row`` and the removal result in ``cut``.
    """
    # Marked nondeterministic so that a filter on the result does not evaluate the UDF twice.
    remove_spans_udf = make_batched_udf(
        _cut, _REMOVAL_SCHEMA, SMALL_BATCH_BYTES
    ).asNondeterministic()
    rows = to_keyed_rows(docs)
    output_path = new_scratch_path(docs.sparkSession, "table")
    with scratch_scope(docs.sparkSession):
        shared = _find_shared_passages(rows, window, anchor_words)
        keys = shared.select(F.struct("doc_id", "text_hash").alias("key")).distinct()
        candidates, non_candidates = split_by_bloom_filter(rows, materialize(keys))
        # Persist so that both joins reuse the partitioning. Lost partitions are recomputed.
        candidates = repartition_without_coalescing(candidates, "key").persist(
            StorageLevel.DISK_ONLY
        )
        try:
            candidates.count()
            spans = _find_repeated_spans(candidates, shared, window).hint(
                "shuffle_hash"
            )
            rows = candidates.join(spans, "key", "left").unionByName(
                non_candidates, allowMissingColumns=True
            )
            rows = rows.withColumn(
                "cut",
                remove_spans_udf(F.col("row.text").cast("string"), "starts", "ends"),
            )
            return write_table(finalize(rows), output_path)
        finally:
            candidates.unpersist()


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, n_removed`` and the deduplicated ``text`` for every row.

    Windows are matched against the original input, not the deduplicated text. Repeats within a
    document, or between rows with the same id, are preserved. Rows with a null id are excluded
    from matching and keep their text. Null text becomes an empty string.
    """
    text = F.col("cut.text").cast("string").alias("text")
    columns = "key.doc_id", "cut.n_words", "cut.n_removed", text
    texts = docs.select("doc_id", "text")
    return _materialize_deduplicated(
        texts, window, anchor_words, lambda rows: rows.select(*columns)
    )


def deduplicate_passages(
    docs: DataFrame, window: int = 50, length_column: str | None = None
) -> DataFrame:
    """Return ``docs`` with ``text`` deduplicated as in ``remove_repeated_passages``.

    Rows that lose all their words are dropped, and rows without repeats are unchanged. In modified
    rows, ``length_column`` is set to the new text length.
    """
    is_modified = F.col("cut.n_removed") > 0
    text = F.col("cut.text").cast("string")
    should_keep, row = ~is_modified | (
        F.col("cut.n_removed") < F.col("cut.n_words")
    ), F.col("row")
    for name, value in {"text": text, length_column: F.length(text)}.items():
        if name in docs.columns:
            row = row.withField(
                name, F.when(is_modified, value).otherwise(F.col("row")[name])
            )

    def finalize(rows: DataFrame) -> DataFrame:
        return rows.where(should_keep).select(row.alias("row")).select("row.*")

    return _materialize_deduplicated(docs, window, ANCHOR_WORDS, finalize)
