"""A small convolutional network that classifies fixed-length byte windows.

It consists of a byte embedding, convolutions with several kernel widths, global max pooling,
and a softmax output layer that gives the class probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

PADDING = b" "

# Windows per batch, small enough to keep the activations in the CPU cache.
_BATCH_SIZE = 64

_LEARNING_RATE = 0.02
_MOMENTUM_DECAY, _VARIANCE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier.

    `embedding` has shape (256, embedding_dim), each of `filters` has shape
    (width, embedding_dim, num_filters), and `output` has shape (total filters, num_classes).
    """

    embedding: np.ndarray
    filters: tuple[np.ndarray, ...]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_classes: int,
        embedding_dim: int,
        widths: Sequence[int],
        num_filters: int,
        rng: np.random.Generator,
    ) -> ByteNetwork:
        """Create a randomly initialized network with `num_filters` filters of each width."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=0.3, size=shape).astype(np.float32)

        filters = tuple(
            init_weights(width, embedding_dim, num_filters) for width in widths
        )
        return cls(
            init_weights(256, embedding_dim),
            filters,
            init_weights(len(widths) * num_filters, num_classes),
            np.zeros(num_classes, np.float32),
        )

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.output, self.bias]

    def predict(self, windows: np.ndarray) -> np.ndarray:
        """Return the class probabilities for each byte window."""
        pooled = [
            np.hstack(
                [
                    self._responses(windows[start : start + _BATCH_SIZE], kernel).max(
                        axis=0
                    )
                    for kernel in self.filters
                ]
            )
            for start in range(0, len(windows), _BATCH_SIZE)
        ]
        return self._softmax(np.vstack(pooled))

    def train(
        self,
        windows: np.ndarray,
        labels: np.ndarray,
        steps: int,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with Adam, randomly truncating about half of the windows to simulate short texts."""
        length = windows.shape[1]
        momenta, variances = (
            [np.zeros_like(weights) for weights in self.weights] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch_indices = rng.integers(len(windows), size=_BATCH_SIZE)
            batch = windows[batch_indices]
            batch[
                np.arange(length)
                >= rng.integers(length // 16 + 1, 2 * length, size=(_BATCH_SIZE, 1))
            ] = ord(PADDING)
            bias_correction = (1 - _VARIANCE_DECAY**step) ** 0.5 / (
                1 - _MOMENTUM_DECAY**step
            )
            learning_rate = _LEARNING_RATE * bias_correction * (1 - step / (steps + 1))
            gradients = self.gradients(batch, labels[batch_indices])
            for weights, gradient, momentum, variance in zip(
                self.weights, gradients, momenta, variances
            ):
                momentum += (1 - _MOMENTUM_DECAY) * (gradient - momentum)
                variance += (1 - _VARIANCE_DECAY) * (gradient**2 - variance)
                weights -= learning_rate * momentum / (np.sqrt(variance) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy with respect to each of `weights`.

        Gradients flow only through the bytes selected by max pooling.
        """
        rows = np.arange(len(windows))
        activations = [self._responses(windows, kernel) for kernel in self.filters]
        pooled = np.hstack([activation.max(axis=0) for activation in activations])
        grad_logits = self._softmax(pooled)
        grad_logits[rows, labels] -= 1
        grad_logits /= len(windows)
        grad_embedding = np.zeros_like(self.embedding)
        grad_filters = []
        grad_pooled = np.hsplit(grad_logits @ self.output.T, len(self.filters))
        for kernel, activation, grad_upstream in zip(
            self.filters, activations, grad_pooled
        ):
            argmax_bytes = windows[
                rows[:, None, None],
                activation.argmax(axis=0)[..., None] + np.arange(len(kernel)),
            ]
            grad_filters.append(
                np.einsum("nfwd,nf->wdf", self.embedding[argmax_bytes], grad_upstream)
            )
            np.add.at(
                grad_embedding,
                argmax_bytes,
                np.einsum("nf,wdf->nfwd", grad_upstream, kernel),
            )
        return [
            grad_embedding,
            *grad_filters,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray, kernel: np.ndarray) -> np.ndarray:
        """Compute the convolution as one matrix product. The result is indexed by (position, window, filter)."""
        width, embedding_dim, num_filters = kernel.shape
        patches = self.embedding.take(
            sliding_window_view(windows.T, width, axis=0), axis=0
        )
        return (
            patches.reshape(-1, width * embedding_dim) @ kernel.reshape(-1, num_filters)
        ).reshape(-1, len(windows), num_filters)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)
