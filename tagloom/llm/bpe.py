"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``. A pre-token is therefore
encoded by encoding its halves and joining them. Across pre-tokens, the join is plain concatenation.

The join relies on one invariant: a token sequence is the encoding of its bytes if and only if every
adjacent pair is the encoding of that pair's bytes, because the first merge across any boundary
would also happen between those two tokens in isolation. If re-encoding a window around the boundary
leaves the window's outermost tokens unchanged, every adjacent pair comes from a valid encoding, so
nothing outside the window can change.

Documents are encoded within their input partitions, without a shuffle.
"""

from collections.abc import Sequence
from heapq import heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.llm.pretokens import MemoCache, Pretokenizer
from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from tagloom.llm.tasks import (
    SMALL_BATCH_BYTES,
    make_batched_udf,
    to_struct_array,
    text_column,
)
from tagloom.llm.vocabularies import read_ranks

Tokens = tuple[int, ...]

# Subtrees and windows recur, so they are cached. The cache is cleared once it exceeds this size.
_MAX_CACHE_BYTES = 2**20


class TreeCodec:
    """BPE encoder and decoder. A token's index in ``tokens`` is both its id and its merge rank."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = list(tokens)
        self.leaves = pa.array(self.tokens, pa.large_binary())
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.subtrees: dict[bytes, Tokens] = {}
        self.subtree_bytes = 0
        self.splitter = Pretokenizer()
        self.memo = MemoCache(self._encode_pretokens)

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text."""
        return self.memo.sequences(self.splitter.split(texts))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each id sequence to bytes by concatenating pairwise until one root remains.

        Siblings are contiguous in one buffer, so a parent is just its left child's start offset.
        """
        if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < len(
            self.tokens
        ):
            raise ValueError("an id is not in the vocabulary")
        leaves = Ragged.from_arrow(self.leaves.take(ids.values))
        level = Ragged(leaves.starts, ids.offsets)
        while level.lengths.max(initial=0) > 1:
            n_parents = (level.lengths + 1) // 2
            left_children = concat_ranges(level.starts, n_parents, step=2)
            level = Ragged(level.values[left_children], lengths_to_offsets(n_parents))
        return Ragged(
            leaves.values, np.append(level.values, len(leaves.values))[level.offsets]
        )

    def reduce(self, piece: bytes) -> Tokens:
        """Encode non-empty bytes by encoding their halves and joining the results."""
        if len(piece) == 1:
            return (self.ranks[piece],)
        left = piece[: len(piece) // 2]
        right = piece[len(piece) // 2 :]
        return self.join(
            self.subtrees.get(left) or self._remember(left, self.reduce(left)),
            self.subtrees.get(right) or self._remember(right, self.reduce(right)),
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes.

        Re-encodes a window around the boundary, doubling each side until its outer token is stable.
        """
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            piece = b"".join(
                [self.tokens[token] for token in left[-n_left:] + right[:n_right]]
            )
            window = self.subtrees.get(piece) or self._remember(
                piece, self._merge(piece)
            )
            left_is_stable = n_left >= len(left) or window[0] == left[-n_left]
            right_is_stable = n_right >= len(right) or window[-1] == right[n_right - 1]
            if left_is_stable and right_is_stable:
                return left[:-n_left] + window + right[n_right:]
            n_left *= 1 if left_is_stable else 2
            n_right *= 1 if right_is_stable else 2

    def _encode_pretokens(self, pretokens: pa.Array) -> pa.Array:
        """Encode pre-tokens. One in the vocabulary is never split, even if no merges produce it."""
        ranks = self.ranks
        pieces = pretokens.to_numpy(zero_copy_only=False)
        ids = [
            (ranks[piece],) if piece in ranks else self.reduce(piece)
            for piece in pieces
        ]
        return pa.array(ids, pa.list_(pa.int32()))

    def _merge(self, window: bytes) -> Tokens:
        """Encode a window with standard BPE: merge the lowest-rank pair first, leftmost on ties."""
        end_by_start = {start: start + 1 for start in range(len(window))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self.ranks.get(window[start:end])) is not None:
                    heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(window)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heappop(heap)
            if (
                end_by_start.get(start) == boundary
                and end_by_start.get(boundary) == end
            ):
                del end_by_start[boundary], start_by_end[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return tuple(
            self.ranks[window[start:end]] for start, end in end_by_start.items()
        )

    def _remember(self, piece: bytes, ids: Tokens) -> Tokens:
        if self.subtree_bytes > _MAX_CACHE_BYTES:
            self.subtrees, self.subtree_bytes = {}, 0
        self.subtrees[piece] = ids
        self.subtree_bytes += len(piece)
        return ids


def encode_documents(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return ``doc_id, ids`` per row, without special tokens. Null or empty text yields no ids."""
    codec = TreeCodec(read_ranks(ranks_file))

    def encode(texts: Ragged) -> pa.Array:
        return codec.encode(texts).to_lists()

    return docs.select(
        "doc_id", make_batched_udf(encode, "array<int>")(text_column()).alias("ids")
    )


def decode_documents(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode ``doc_id, ids`` rows to ``doc_id, decoded``.

    The output is binary because a sequence may end in the middle of a character. A null list or id
    decodes to no bytes. An out-of-vocabulary id raises an error.
    """
    codec = TreeCodec(read_ranks(ranks_file))

    def decode(ids: Ragged) -> pa.Array:
        return codec.decode(ids).to_binary()

    decoded = make_batched_udf(decode, "binary")(F.array_compact("ids"))
    return encoded.select("doc_id", decoded.alias("decoded"))


def encode_and_decode(docs: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Return ``doc_id, ids, decoded`` in one pass, to verify that a corpus round-trips losslessly."""
    codec = TreeCodec(read_ranks(ranks_file))

    def round_trip(texts: Ragged) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(
            ids=ids.to_lists(), decoded=codec.decode(ids).to_binary()
        )

    schema = "ids array<int>, decoded binary"
    result_col = make_batched_udf(round_trip, schema, SMALL_BATCH_BYTES)(text_column())
    return docs.select("doc_id", result_col.alias("both")).select("doc_id", "both.*")
