"""Segmentation lattices over a subword vocabulary, and the forward-backward algorithm on them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from tagloom.llm.ragged import Ragged, concat_ranges, run_offsets


@dataclass(frozen=True)
class Lattice:
    """The segmentation lattices of a batch of words.

    A word of ``n`` bytes has ``n + 1`` nodes and one edge per occurrence of a vocabulary piece.
    """

    first_nodes: np.ndarray
    last_nodes: np.ndarray
    words: np.ndarray
    sources: np.ndarray
    targets: np.ndarray
    pieces: np.ndarray

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations.

        ``log_probabilities`` has one row per piece and one column per unigram model.
        """
        return self._forward(log_probabilities[self.pieces])[self.last_nodes]

    def edge_posteriors(self, edge_weights: np.ndarray) -> np.ndarray:
        """Return the probability that a word's segmentation uses each edge, given log weights."""
        log_alpha = self._forward(edge_weights)
        distances = self.last_nodes[self.words] - self.sources
        log_beta = self._sweep(
            self.last_nodes, self.targets, self.sources, distances, edge_weights
        )
        log_totals = log_alpha[self.last_nodes][self.words]
        return np.exp(
            log_alpha[self.sources] + edge_weights + log_beta[self.targets] - log_totals
        )

    def _forward(self, edge_weights: np.ndarray) -> np.ndarray:
        distances = self.targets - self.first_nodes[self.words]
        return self._sweep(
            self.first_nodes, self.sources, self.targets, distances, edge_weights
        )

    def _sweep(
        self,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
        distances: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return each node's log-sum-exp over all paths from its origin, vectorised across words."""
        n_nodes = self.last_nodes.max(initial=0) + 1
        log_sums = np.full((n_nodes, *weights.shape[1:]), -np.inf, weights.dtype)
        log_sums[origins] = 0
        # Edges are ordered by length and the sort is stable, so the heads within a step are distinct.
        order = np.argsort(distances.astype(np.uint16), kind="stable")
        tails = tails[order]
        heads = heads[order]
        weights = weights[order]
        for start, end in pairwise(run_offsets(distances[order], heads - tails)):
            incoming = log_sums[tails[start:end]] + weights[start:end]
            log_sums[heads[start:end]] = np.logaddexp(
                log_sums[heads[start:end]], incoming
            )
        return log_sums


class PieceTrie:
    """A byte trie that matches vocabulary ``pieces`` in words shorter than 65,536 bytes.

    The vocabulary must include every single byte.
    """

    def __init__(self, pieces: Sequence[bytes]):
        children: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = -1
            for byte in piece:
                node = children.setdefault(node * 256 + byte, len(children))
            terminal_nodes.append(node)
        self.n_pieces = len(pieces)
        self.children = pd.Index(list(children))
        self.piece_at = np.full(len(children), -1)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))

    def lattice(self, words: Ragged) -> Lattice:
        """Build the lattice by traversing the trie from every byte of every word at once."""
        word_ids = words.owners()
        starts = np.arange(len(word_ids))
        remaining_bytes = -concat_ranges(-words.lengths, words.lengths)
        nodes = np.full(len(word_ids), -1)
        length = 0
        edges = [np.zeros((3, 0), np.int64)]
        while len(starts):
            nodes = self.children.get_indexer(
                nodes * 256 + words.values[starts + length]
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            pieces = self.piece_at[nodes]
            matches = np.flatnonzero(pieces >= 0)
            edges.append(
                np.stack([starts[matches], starts[matches] + length, pieces[matches]])
            )
            can_extend = remaining_bytes[starts] > length
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        starts, ends, pieces = np.concatenate(edges, axis=1)
        node_shifts = np.arange(len(words))
        word_ids = word_ids[starts]
        first_nodes = words.starts + node_shifts
        last_nodes = words.ends + node_shifts
        return Lattice(
            first_nodes,
            last_nodes,
            word_ids,
            starts + word_ids,
            ends + word_ids,
            pieces,
        )
