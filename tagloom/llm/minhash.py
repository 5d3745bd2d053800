"""Shingle sets, b-bit MinHash signatures, and pairwise similarities within small groups of either."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tagloom.llm.ragged import Ragged
from tagloom.llm.words import WHITE_SPACE, combine_hashes, mix64, split_words

_SHINGLES_PER_BATCH = 256
_COLUMNS_PER_BATCH = 2**13


def shingle_sets(texts: Ragged, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``shingle_words`` words is padded to a single shingle.
    """
    words = split_words(texts, WHITE_SPACE, fold_case=True).hashes()
    padding = np.where(
        words.lengths > 0, (shingle_words - words.lengths).clip(min=0), 0
    )
    hashes = np.insert(words.values, words.ends.repeat(padding), 0)
    shingles = hashes
    for shift in range(1, shingle_words):
        shingles = combine_hashes(shingles[:-1], hashes[shift:])

    start = 0
    for length in (words.lengths + padding).tolist():
        text_shingles = np.sort(
            shingles[start : start + max(length - shingle_words + 1, 0)]
        )
        yield np.concatenate(
            [
                text_shingles[:1],
                text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
            ]
        )
        start += length


@dataclass(frozen=True)
class MinHasher:
    """Computes b-bit MinHash signatures from the low ``bits`` of each of ``n_hashes`` minima.

    The LSH bands and the estimate cutoff are each tuned for a false negative rate of about
    ``miss_rate`` at a Jaccard similarity of exactly ``threshold``, and far less at higher similarity.
    """

    threshold: float
    n_hashes: int = 256
    bits: int = 2
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.n_hashes % 64:
            raise ValueError("needs a threshold in (0, 1] and a multiple of 64 hashes")

    @property
    def band_rows(self) -> int:
        """The largest, and so most selective, number of rows per band that meets the miss rate."""
        for rows in range(self.n_hashes, 1, -1):
            if (1 - self.threshold**rows) ** (self.n_hashes // rows) <= self.miss_rate:
                return rows
        return 1

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to be verified, from the binomial tail."""
        n, collision_prob = self.n_hashes, 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        tail_prob = 0.0
        for n_equal in range(n + 1):
            tail_prob += (
                math.comb(n, n_equal)
                * match_prob**n_equal
                * (1 - match_prob) ** (n - n_equal)
            )
            if tail_prob > self.miss_rate:
                break
        return ((n_equal - 0.5) / n - collision_prob) / (1 - collision_prob)

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of MinHash values per set, mixed bijectively to make the low bits uniform."""
        seeds = mix64(np.arange(1, self.n_hashes + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        minima = np.full((len(sets), self.n_hashes), 2**32 - 1, np.uint32)
        for row, shingles in zip(minima, sets):
            shingles = shingles.astype(np.uint32)[:, None]
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = shingles[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(row, permuted.min(axis=0), out=row)
        return mix64(minima + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return a row of LSH bucket keys per set, with one hash for each band of minima."""
        rows = self.band_rows
        banded = minima[:, : self.n_hashes // rows * rows].reshape(
            len(minima), -1, rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack each set's minima into a row of bytes as bit planes, least significant first."""
        bit_planes = (
            minima[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[:, None] & 1
        )
        return np.packbits(bit_planes.astype(bool).reshape(len(minima), -1), axis=1)

    def estimates(self, signatures: Ragged) -> np.ndarray:
        """Estimate pairwise Jaccard similarities, correcting for random low-bit collisions."""
        bit_planes = signatures.values.view(np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        n_unequal = np.zeros((len(bit_planes), len(bit_planes)), np.int32)
        for word in bit_planes.transpose(2, 1, 0):
            mismatch_mask = np.bitwise_or.reduce(
                [plane[:, None] ^ plane for plane in word]
            )
            n_unequal += np.bitwise_count(mismatch_mask)
        collision_prob = 2.0**-self.bits
        return (1 - n_unequal / self.n_hashes - collision_prob) / (1 - collision_prob)


def intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute exact pairwise intersection sizes from the elements that occur in several sets."""
    element_ids, _ = pd.factorize(sets.values)
    is_shared = np.bincount(element_ids) > 1
    rows = sets.owners()[is_shared[element_ids]]
    columns = (np.cumsum(is_shared) - 1)[element_ids[is_shared[element_ids]]]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, is_shared.sum(), _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (len(sets), min(_COLUMNS_PER_BATCH, is_shared.sum() - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(sizes, sets.lengths)
    return sizes
