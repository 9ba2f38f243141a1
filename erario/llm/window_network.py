"""A small neural network that predicts the class of a masked token from its left and right context."""

from __future__ import annotations

from dataclasses import dataclass
from math import prod

import numpy as np

_BATCH_SIZE = 2048


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: vocabulary size (``tokens``), context length (``window``) and number of output ``classes``."""

    tokens: int
    classes: int
    window: int
    embedding: int = 16
    hidden: int = 32

    @property
    def layers(self) -> list[tuple[int, int]]:
        input_dim = self.window * self.embedding
        hidden_shapes = [(self.hidden, input_dim), (self.hidden, 1)]
        output_shapes = [(self.classes, self.hidden), (self.classes, 1)]
        return [(self.tokens, self.embedding), *hidden_shapes, *output_shapes]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into per-layer views."""
        end_offsets = np.cumsum([prod(shape) for shape in self.layers])
        return [
            part.reshape(shape)
            for part, shape in zip(np.split(weights, end_offsets), self.layers)
        ]


class WindowNetwork:
    """Concatenated token embeddings, a ReLU hidden layer and a softmax, stored in one flat ``weights`` vector."""

    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = weights.astype(np.float32)
        self._squares = np.zeros_like(self.weights)

    @classmethod
    def untrained(
        cls, shape: NetworkShape, class_counts: np.ndarray, seed: int
    ) -> WindowNetwork:
        """Initialize a network that predicts the smoothed class priors for any input."""
        weights = np.zeros(sum(map(prod, shape.layers)))
        rng = np.random.default_rng(seed)
        embeddings, hidden_weights, _, _, output_bias = shape.split(weights)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / hidden_weights.shape[1]) ** 0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log((class_counts + 1) / (class_counts + 1).sum())
        return cls(shape, weights)

    def log_probabilities(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the log-probability of each label given the corresponding row of ``windows``."""
        layers = self.shape.split(self.weights)
        log_probs = np.empty(len(labels))
        for start in range(0, len(labels), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            _, _, logits = _forward(layers, windows[batch])
            log_probs[batch] = logits[
                labels[batch], np.arange(logits.shape[1])
            ] - np.log(np.exp(logits).sum(axis=0))
        return log_probs

    def learn(self, windows: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """Train for one epoch with AdaGrad. Batches are strided so that each mixes examples across documents."""
        n_batches = -(-len(labels) // _BATCH_SIZE)
        for start in range(n_batches):
            gradient = self.gradient(
                windows[start::n_batches], labels[start::n_batches]
            )
            self._squares += gradient * gradient
            self.weights -= (
                np.float32(rate) * gradient / np.sqrt(self._squares + np.float32(1))
            )

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood by backpropagation."""
        layers = self.shape.split(self.weights)
        gradient = np.zeros_like(self.weights)
        _, hidden_weights, _, output_weights, _ = layers
        (
            grad_embeddings,
            grad_hidden_weights,
            grad_hidden_bias,
            grad_output_weights,
            grad_output_bias,
        ) = self.shape.split(gradient)
        inputs, hidden, logits = _forward(layers, windows)

        errors = np.exp(logits, out=logits)
        errors /= errors.sum(axis=0)
        errors[labels, np.arange(len(labels))] -= 1
        grad_output_weights[:], grad_output_bias[:, 0] = errors @ hidden.T, errors.sum(
            axis=1
        )
        errors = (output_weights.T @ errors) * (hidden > 0)
        grad_hidden_weights[:], grad_hidden_bias[:, 0] = errors @ inputs, errors.sum(
            axis=1
        )
        flat_indices = windows[:, :, None] * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            grad_embeddings.ravel(),
            flat_indices.ravel(),
            (errors.T @ hidden_weights).ravel(),
        )
        return gradient


def _forward(
    layers: list[np.ndarray], windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the inputs (one row per example), then hidden activations and max-shifted logits (one column per example)."""
    embeddings, hidden_weights, hidden_bias, output_weights, output_bias = layers
    inputs = embeddings.take(windows, axis=0).reshape(len(windows), -1)
    hidden = hidden_weights @ inputs.T
    hidden += hidden_bias
    logits = output_weights @ np.maximum(hidden, 0, out=hidden)
    logits += output_bias
    logits -= logits.max(axis=0)
    return inputs, hidden, logits
