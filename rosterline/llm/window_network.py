"""A small neural network that predicts a masked token's class from the tokens on both sides of it."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class WindowNetwork:
    """The network architecture. Its parameters are one flat vector, which makes replicas easy to average.

    The context embeddings are concatenated, so each position has its own weights, and pass
    through one ReLU layer to a softmax.

    Attributes:
        symbols: the input vocabulary size.
        radius: the number of context tokens on each side.
    """

    symbols: int
    classes: int
    radius: int
    embedding: int = 16
    hidden: int = 32

    def initial_parameters(self, class_priors: np.ndarray) -> np.ndarray:
        """Return initial parameters that predict the class priors for any context."""
        rng = np.random.default_rng(0)
        parameters = np.zeros(
            sum(rows * columns for rows, columns in self._shapes()), np.float32
        )
        embeddings, hidden_weights, _, _, output_bias = self._layers(parameters)
        embeddings[:] = rng.normal(0, 0.3, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        output_bias[:, 0] = np.log(class_priors)
        return parameters

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each target class, given its context row of ``2 * radius`` symbols."""
        logits = self._forward(parameters, contexts)[2]
        return logits[targets, np.arange(len(targets))] - np.log(
            np.exp(logits).sum(axis=0)
        )

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the mean negative log-likelihood."""
        _, hidden_weights, _, output_weights, _ = self._layers(parameters)
        inputs, hidden, logits = self._forward(parameters, contexts)
        d_logits = np.exp(logits, out=logits)
        d_logits /= d_logits.sum(axis=0)
        d_logits[targets, np.arange(len(targets))] -= 1
        d_hidden = output_weights.T @ d_logits
        d_hidden *= hidden > 0
        d_inputs = (hidden_weights.T @ d_hidden).reshape(
            2 * self.radius, self.embedding, -1
        )
        symbols = contexts.T.ravel()
        d_embeddings = [
            np.bincount(symbols, component.ravel(), self.symbols)
            for component in d_inputs.swapaxes(0, 1)
        ]
        grads = (
            np.transpose(d_embeddings),
            d_hidden @ inputs,
            d_hidden.sum(1),
            d_logits @ hidden.T,
            d_logits.sum(1),
        )
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=parameters.dtype
        ) / len(targets)

    def _forward(
        self, parameters: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return inputs (a row per example), activations and logits (a column per example, for fast class sums)."""
        embeddings, hidden_weights, hidden_bias, output_weights, output_bias = (
            self._layers(parameters)
        )
        inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = hidden_weights @ inputs.T
        hidden += hidden_bias
        logits = output_weights @ np.maximum(hidden, 0, out=hidden)
        logits += output_bias
        logits -= logits.max(axis=0)
        return inputs, hidden, logits

    def _shapes(self) -> list[tuple[int, int]]:
        hidden_shape = (self.hidden, 2 * self.radius * self.embedding)
        output_shape = (self.classes, self.hidden)
        return [
            (self.symbols, self.embedding),
            hidden_shape,
            (self.hidden, 1),
            output_shape,
            (self.classes, 1),
        ]

    def _layers(self, parameters: np.ndarray) -> list[np.ndarray]:
        shapes = self._shapes()
        parts = np.split(
            parameters, np.cumsum([rows * columns for rows, columns in shapes[:-1]])
        )
        return [part.reshape(shape) for part, shape in zip(parts, shapes)]
