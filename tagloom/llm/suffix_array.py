"""A suffix array over word ids with vectorized multi-pattern search."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tagloom.llm.ragged import run_offsets

# Sentinel that terminates a suffix. It is smaller than all other ids and never occurs in a pattern.
STOP = 0

# Building the substring ids costs about as much as comparing every id this many times.
_NAMING_COST = 32
_LONGEST_STRIDE = 32


@dataclass(frozen=True)
class Patterns:
    """A batch of patterns, where pattern ``i`` is ``ids[starts[i] : starts[i] + lengths[i]]``."""

    ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray) -> "Patterns":
        return Patterns(self.ids, self.starts[rows], self.lengths[rows])


class _SubstringIds:
    """Ids for all power-of-two-length substrings of a text and patterns; equal ones share an id."""

    def __init__(self, text: np.ndarray, pattern_ids: np.ndarray):
        self.pattern_ids = pattern_ids
        self.shift = len(text)
        self.levels = []
        codes = np.concatenate([text, pattern_ids, [STOP]]).astype(np.int64)
        while (width := 2 ** len(self.levels)) <= len(pattern_ids):
            self.levels.append(codes.astype(np.int32))
            next_codes = codes.take(np.arange(width, width + len(codes)), mode="clip")
            codes = pd.factorize(codes << 32 | next_codes)[0]
            if not np.isin(
                codes[self.shift :], codes[: self.shift], kind="table"
            ).any():
                break

    def common(self, patterns: Patterns, suffixes: np.ndarray) -> np.ndarray:
        """Return each pattern's longest common prefix length with its suffix, by binary lifting."""
        lcp = np.zeros(len(suffixes), np.int64)
        for level, codes in reversed(list(enumerate(self.levels))):
            is_match = (
                codes[suffixes + lcp] == codes[self.shift + patterns.starts + lcp]
            )
            lcp += 2**level * (is_match & (lcp + 2**level <= patterns.lengths))
        return lcp


class SuffixArray:
    """The suffixes of ``ids``, which must end with ``STOP``, sorted up to their first ``STOP``."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        self.suffixes = _sort_suffixes(ids)
        self._n_compared, self._names = 0, None

    def longest_matches(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and one position of each pattern's longest prefix found in the text."""
        lower_bound = self._bisect(patterns, past_matches=False)
        before, after = (
            self.suffixes.take(i, mode="clip") for i in (lower_bound - 1, lower_bound)
        )
        lcps = [
            self._common(patterns, side, np.zeros_like(lower_bound))
            for side in (before, after)
        ]
        return np.maximum(*lcps), np.where(lcps[0] >= lcps[1], before, after)

    def intervals(self, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of ``suffixes`` that start with each pattern: all its occurrences."""
        return self._bisect(patterns, past_matches=False), self._bisect(
            patterns, past_matches=True
        )

    def _bisect(self, patterns: Patterns, past_matches: bool) -> np.ndarray:
        """Binary search for each pattern, skipping the prefix it shares with both bounds."""
        n = len(patterns.starts)
        bounds = np.array([[0], [len(self.suffixes)]]).repeat(n, axis=1)
        bound_lcps = np.zeros((2, n), np.int64)
        while len(rows := np.flatnonzero(bounds[0] < bounds[1])):
            active = patterns.take(rows)
            mid = bounds[:, rows].sum(axis=0) // 2
            suffixes = self.suffixes[mid]
            lcp = self._common(active, suffixes, bound_lcps[:, rows].min(axis=0))
            expected = active.ids.take(active.starts + lcp, mode="clip")
            is_smaller = self.ids[suffixes + lcp] < expected
            go_right = np.where(lcp == active.lengths, past_matches, is_smaller)
            side = np.where(go_right, 0, 1)
            bounds[side, rows], bound_lcps[side, rows] = mid + go_right, lcp
        return bounds[0]

    def _common(
        self, patterns: Patterns, suffixes: np.ndarray, known: np.ndarray
    ) -> np.ndarray:
        """Return each pattern's longest common prefix length with its suffix, in doubling strides.

        Direct comparison takes quadratic time over all suffixes of one long match. Once it has cost
        as much as building ``_SubstringIds`` would, long matches are measured with those instead.
        """
        lcp = known.copy()
        rows = np.arange(len(known))
        stride = 1
        budget = _NAMING_COST * (len(self.ids) + len(patterns.ids))
        while len(rows):
            if stride == _LONGEST_STRIDE:
                self._n_compared += stride * len(rows)
                if self._n_compared > budget:
                    lcp[rows] = self._named(patterns).common(
                        patterns.take(rows), suffixes[rows]
                    )
                    break
            offsets = lcp[rows] + np.arange(stride)[:, None]
            actual = self.ids.take(suffixes[rows] + offsets, mode="clip")
            expected = patterns.ids.take(patterns.starts[rows] + offsets, mode="clip")
            is_match = np.logical_and.accumulate(
                (actual == expected) & (offsets < patterns.lengths[rows])
            )
            lcp[rows] += is_match.sum(axis=0)
            rows = rows[is_match[-1]]
            stride = min(2 * stride, _LONGEST_STRIDE)
        return lcp

    def _named(self, patterns: Patterns) -> _SubstringIds:
        if not self._names or self._names.pattern_ids is not patterns.ids:
            self._names = _SubstringIds(self.ids, patterns.ids)
        return self._names


def _sort_suffixes(ids: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied."""
    is_stop = ids == STOP
    stops = np.flatnonzero(is_stop)
    dist_to_stop = np.repeat(stops, np.diff(stops, prepend=-1)) - np.arange(len(ids))

    # The first round compares as many ids as can be packed into one int64 sort key.
    id_bits = max(int(ids.max()).bit_length(), 8)
    depth = 63 // id_bits
    keys = np.zeros(len(ids), np.int64)
    for offset in range(depth):
        keys <<= id_bits
        keys[: max(len(ids) - offset, 0)] |= ids[offset:]

    suffixes = np.concatenate([stops, np.flatnonzero(~is_stop)])
    ranks = np.zeros(len(ids), np.int64)
    slots = np.arange(len(stops), len(ids))
    tied = suffixes[slots]
    keys = keys[tied]
    while len(slots):
        order = np.argsort(keys)
        tied = tied[order]
        groups = run_offsets(keys[order])
        sizes = np.diff(groups)
        suffixes[slots], ranks[tied] = tied, np.repeat(slots[groups[:-1]], sizes)
        still_tied = np.repeat(
            (sizes > 1) & (dist_to_stop[tied[groups[:-1]]] >= depth), sizes
        )
        slots, tied = slots[still_tied], tied[still_tied]
        keys = ranks[tied] * len(ids) + ranks[tied + depth]
        depth = 2 * depth
    return suffixes
