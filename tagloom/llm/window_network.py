"""A small neural network that predicts a masked token from its left and right context.

The context embeddings are concatenated in order and fed to a single ReLU hidden layer. The output
is a two-level hierarchical softmax over the cells of a square grid: it predicts the row, then the
column conditioned on the row. Two softmaxes of ``side`` outputs therefore define a normalized
distribution over ``side ** 2`` cells.

Arrays hold one token per column.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tagloom.llm.ragged import lengths_to_offsets


@dataclass(frozen=True)
class Stretch:
    """A span of consecutive tokens with their target ``cells`` and the loss mask ``counted``.

    ``inputs`` holds the token ids, plus ``radius`` context tokens on each side.
    """

    inputs: np.ndarray
    cells: np.ndarray
    counted: np.ndarray

    def cut(self, size: int) -> Iterator["Stretch"]:
        n_context = len(self.inputs) - len(self.cells)
        for start in range(0, len(self.cells), size):
            target_slice = slice(start, start + size)
            input_slice = slice(start, start + size + n_context)
            yield Stretch(
                self.inputs[input_slice],
                self.cells[target_slice],
                self.counted[target_slice],
            )


class WindowNetwork:
    """Context-window model that initially predicts the priors in the square matrix ``cell_counts``."""

    def __init__(self, n_inputs: int, cell_counts: np.ndarray, radius: int, width: int):
        self.n_inputs = n_inputs
        self.side = len(cell_counts)
        self.width = width
        self.shifts = [shift for shift in range(2 * radius + 1) if shift != radius]
        row_counts = cell_counts.sum(axis=1, keepdims=True)
        self.row_priors = np.log(row_counts / row_counts.sum()).astype(np.float32)
        self.column_priors = np.log(cell_counts / row_counts).T.astype(
            np.float32, order="C"
        )
        # In order: input and row embeddings, hidden weights, hidden bias, both output heads.
        self.shapes = [
            (width, n_inputs + self.side),
            (width, len(self.shifts) * width),
            (width, 1),
            (2, self.side, width),
        ]
        self.offsets = lengths_to_offsets(
            [np.prod(shape) for shape in self.shapes]
        ).tolist()

    def initial_weights(self, seed: int) -> np.ndarray:
        """Initialize all parameters and return them as a flat vector."""
        weights = (
            np.random.default_rng(seed)
            .normal(0, 0.1, self.offsets[-1])
            .astype(np.float32)
        )
        _, _, bias, output_weights = self._layers(weights)
        bias[:], output_weights[:] = 0.1, 0
        return weights

    def log_probabilities(self, weights: np.ndarray, span: Stretch) -> np.ndarray:
        """Return the log-probability of each token's target cell given its context."""
        *_, logits, targets = self._forward(weights, span)
        return (logits.take(targets) - np.log(np.exp(logits).sum(axis=1))).sum(axis=0)

    def gradient(self, weights: np.ndarray, span: Stretch) -> np.ndarray:
        """Return the gradient of the negative log-likelihood, summed over the ``counted`` tokens."""
        _, hidden_weights, _, output_weights = self._layers(weights)
        ids, context, hidden, logits, targets = self._forward(weights, span)
        d_logits = np.exp(logits, out=logits)
        d_logits *= span.counted / d_logits.sum(axis=1, keepdims=True)
        d_logits.ravel()[targets] -= span.counted

        d_hidden = output_weights.transpose(0, 2, 1) @ d_logits
        d_hidden *= hidden > 0
        d_shared = d_hidden[0] + d_hidden[1]
        n = len(span.cells)
        d_context = (hidden_weights.T @ d_shared).reshape(-1, self.width, n)
        d_embedded = np.zeros((self.width, len(ids)), weights.dtype)
        d_embedded[:, -n:] = d_hidden[1]
        for shift, d_part in zip(self.shifts, d_context):
            d_embedded[:, shift : shift + n] += d_part

        gradient = np.zeros_like(weights)
        d_embeddings, d_hidden_weights, d_bias, d_output_weights = self._layers(
            gradient
        )
        for d_row, d_part in zip(d_embeddings, d_embedded):
            d_row[:] = np.bincount(ids, d_part, len(d_row))
        d_hidden_weights[:], d_bias[:, 0] = d_shared @ context.T, d_shared.sum(axis=1)
        d_output_weights[:] = d_logits @ hidden.transpose(0, 2, 1)
        return gradient

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        layout = zip(self.offsets, self.offsets[1:], self.shapes)
        return [weights[start:end].reshape(shape) for start, end, shape in layout]

    def _forward(self, weights: np.ndarray, span: Stretch) -> tuple[np.ndarray, ...]:
        embeddings, hidden_weights, bias, output_weights = self._layers(weights)
        n, (rows, columns) = len(span.cells), np.divmod(span.cells, self.side)
        ids = np.concatenate([span.inputs, self.n_inputs + rows])
        embedded = embeddings.take(ids, axis=1)
        context = np.concatenate(
            [embedded[:, shift : shift + n] for shift in self.shifts]
        )
        hidden = np.empty((2, self.width, n), weights.dtype)
        np.add(hidden_weights @ context, bias, out=hidden[0])
        np.add(hidden[0], embedded[:, -n:], out=hidden[1])
        logits = output_weights @ np.maximum(hidden, 0, out=hidden)
        logits[0] += self.row_priors
        logits[1] += self.column_priors.take(rows, axis=1)
        logits -= logits.max(axis=1, keepdims=True)
        targets = np.stack([rows, self.side + columns]) * n + np.arange(n)
        return ids, context, hidden, logits, targets
