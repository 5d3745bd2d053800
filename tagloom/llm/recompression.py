"""Recompression: a locally consistent parse, where equal substrings differ only at their edges.

Rounds alternate between two steps. Run compression replaces each run of a repeated symbol with a
new symbol. Pair compression partitions the symbols into left and right sets and replaces each
left-right pair. A symbol's name is a hash of the symbols it replaces, and its side is a hash of its
name and the round, so all tasks assign the same names without a shared dictionary.

Whether a symbol is created depends on a few neighbours. The words that determine it are its
*context*. A window that contains a symbol's full context yields that symbol wherever it occurs.

A span of words therefore has a canonical symbol sequence, with high-level symbols in the middle and
lower-level ones towards the edges. Two spans are equal if and only if their sequences are equal,
so spans are compared by a digest of the sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import count

import numpy as np

from tagloom.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from tagloom.llm.words import GOLDEN_RATIO_64, combine_hashes, mix64

_FAR_DISTANCE = 2**30
_WINDOWS_PER_BATCH = 2**16
_NAME_BITS, _CONTEXT_BITS = 48, 10
_NO_ANCHOR = np.uint64(2**64 - 1)
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


@dataclass(frozen=True)
class Symbols:
    """Parallel arrays of each symbol's name, size in words, start position and context span."""

    names: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def take(self, indices: np.ndarray) -> "Symbols":
        return Symbols(*(column[indices] for column in vars(self).values()))

    def _wider_context(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each left neighbour's context start and each right neighbour's context end."""
        starts = np.roll(self.context_starts, 1)
        ends = np.roll(self.context_ends, -1)
        starts[0], ends[-1] = -_FAR_DISTANCE, _FAR_DISTANCE - 1
        return starts, ends

    def with_runs_named(self) -> tuple["Symbols", np.ndarray, Ragged]:
        """Compress runs, returning the next level and the indices of new symbols and their children.

        A run's context includes both of its neighbours.
        """
        run_bounds = run_offsets(self.names)
        run_starts = run_bounds[:-1]
        lengths = np.diff(run_bounds)
        names = self.names[run_starts]
        sizes = self.sizes[run_starts]
        new_indices = np.flatnonzero(lengths > 1)
        names[new_indices] = combine_hashes(
            names[new_indices], lengths[new_indices].view(np.uint64)
        )
        sizes[new_indices] *= lengths[new_indices]
        starts, ends = self._wider_context()
        level = Symbols(
            names,
            sizes,
            self.starts[run_starts],
            starts[run_starts],
            ends[run_bounds[1:] - 1],
        )
        return (
            level,
            new_indices,
            Ragged(
                concat_ranges(run_starts[new_indices], lengths[new_indices]),
                lengths_to_offsets(lengths[new_indices]),
            ),
        )

    def with_pairs_named(
        self, seed: np.ndarray
    ) -> tuple["Symbols", np.ndarray, Ragged]:
        """Compress left-right pairs, returning the same tuple as ``with_runs_named``.

        An unpaired symbol's context includes the neighbour it could have paired with.
        """
        is_left = (self.names * (seed | 1)).view(np.int64) < 0
        pair_starts = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        starts, ends = self._wider_context()
        starts = np.where(is_left, self.context_starts, starts)
        ends = np.where(is_left, ends, self.context_ends)
        keep_mask = np.ones(len(is_left), bool)
        keep_mask[pair_starts + 1] = False
        level = replace(self, context_starts=starts, context_ends=ends).take(
            np.flatnonzero(keep_mask)
        )
        new_indices = pair_starts - np.arange(len(pair_starts))
        level.names[new_indices] = combine_hashes(
            self.names[pair_starts], self.names[pair_starts + 1]
        )
        level.sizes[new_indices] += self.sizes[pair_starts + 1]
        children = (pair_starts[:, None] + [0, 1]).ravel()
        return level, new_indices, Ragged(children, np.arange(0, len(children) + 1, 2))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    return np.cumprod(np.full(n, base))


class RecompressionParse:
    """Multi-level parse of word hashes, keeping symbols whose context fits in ``window`` words.

    A symbol sequence has a polynomial hash: the sum of its names, each multiplied by the power for
    its start position. Each symbol is stored with its *delta*, the change in that hash when the
    symbol replaces its children.
    """

    def __init__(self, words: np.ndarray, window: int):
        self.words = words
        self.window = window
        self.levels = []
        positions = np.arange(len(words), dtype=np.int32)
        powers = _powers(GOLDEN_RATIO_64, len(words))
        level = Symbols(
            words, np.ones_like(positions), positions, positions, positions + 1
        )
        self.levels.append((level, words * powers))
        for step in count():
            if step % 2:
                next_level, new_indices, children = level.with_pairs_named(
                    mix64(np.array([step], np.uint64))
                )
            else:
                next_level, new_indices, children = level.with_runs_named()
            fits_window = next_level.context_ends - next_level.context_starts <= window
            if not fits_window.any():
                break
            child_terms = (
                level.names[children.values] * powers[level.starts[children.values]]
            )
            deltas = (
                next_level.names[new_indices] * powers[next_level.starts[new_indices]]
            )
            deltas -= Ragged(child_terms, children.offsets).sums()
            if fits_window[new_indices].any():
                self.levels.append(
                    (
                        next_level.take(new_indices[fits_window[new_indices]]),
                        deltas[fits_window[new_indices]],
                    )
                )
            level = next_level

    def digests(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word span using the highest-level symbols whose context lies within it."""
        hashes = np.zeros(len(starts), np.uint64)
        for symbols, deltas in self.levels:
            lo = symbols.context_starts.searchsorted(starts.astype(np.int32))
            hi = symbols.context_ends.searchsorted(ends.astype(np.int32), "right")
            prefix_sums = np.cumsum(np.append(np.uint64(0), deltas))
            hashes += prefix_sums[np.maximum(lo, hi)] - prefix_sums[lo]
        return (hashes * _powers(_GOLDEN_INVERSE, len(self.words))[starts]).view(
            np.int64
        )

    def anchors(self, anchor_words: int) -> np.ndarray:
        """Return each window's anchor: the best-ranked symbol whose context lies within it.

        There is one window per start word, and equal windows get equal anchors. Larger symbols are
        preferred, up to ``anchor_words``, because fewer unrelated windows contain them. Ties go to
        the shorter context, which more adjacent windows contain. The context words are also hashed
        into the anchor, so small symbols rarely match by chance.
        """
        if not 0 < anchor_words <= 2 ** (64 - _NAME_BITS - _CONTEXT_BITS):
            raise ValueError("anchor_words must be from 1 to 64")
        n_words = len(self.words)
        prefix_sums = np.cumsum(np.insert(self.words, 0, 0))
        # Sparse table for range-min updates: row k holds the best candidate for the 2**k windows
        # from each start, so two entries cover any range.
        sparse_table = np.full((self.window.bit_length(), n_words), _NO_ANCHOR)
        for symbols, _ in self.levels:
            starts = symbols.context_starts
            ends = symbols.context_ends
            size_penalty = (anchor_words - symbols.sizes).clip(min=0)
            rank = size_penalty << _CONTEXT_BITS | (ends - starts).clip(
                max=2**_CONTEXT_BITS - 1
            )
            hashes = combine_hashes(
                symbols.names, prefix_sums[ends] - prefix_sums[starts]
            )
            anchors = rank.astype(np.uint64) << _NAME_BITS | hashes >> (64 - _NAME_BITS)
            range_starts = (ends - self.window).clip(min=0)
            rows = np.frexp(starts + 1 - range_starts)[1].astype(np.int64) - 1
            for block_starts in (range_starts, starts + 1 - (1 << rows)):
                np.minimum.at(
                    sparse_table.ravel(), rows * n_words + block_starts, anchors
                )
        for row in range(len(sparse_table) - 1, 0, -1):
            parent_row = sparse_table[row]
            child_row = sparse_table[row - 1]
            half = 1 << (row - 1)
            np.minimum(child_row, parent_row, out=child_row)
            np.minimum(child_row[half:], parent_row[:-half], out=child_row[half:])
        return sparse_table[0].view(np.int64)


def iter_parsed_windows(
    word_hashes: Ragged, window: int
) -> Iterator[tuple[RecompressionParse, int, np.ndarray]]:
    """Parse word hashes in batches, yielding each parse, its offset and relative window starts."""
    starts = concat_ranges(
        word_hashes.starts, (word_hashes.lengths - window + 1).clip(min=0)
    )
    for batch in Ragged(starts, run_offsets(starts // _WINDOWS_PER_BATCH)):
        yield RecompressionParse(
            word_hashes.values[batch[0] : batch[-1] + window], window
        ), batch[0], batch - batch[0]
