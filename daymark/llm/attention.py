"""A one-layer causal self-attention language model in numpy, small enough to train on a whole corpus.

Each position attends to itself and earlier positions in its window, with a learned bias per position pair.
A residual connection adds the result to its embedding. A two-level hierarchical softmax then predicts the next
token's class and the token within that class, which costs 2 * sqrt(V) instead of V for a vocabulary of size V.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from daymark.llm.batches import segment_ids

# Bound the logits so that exp() fits in float32 without subtracting the maximum first.
_MAX_LOGIT = 80.0
_MAX_AFFINITY = 25.0
_CACHE_BLOCK_ROWS = 1024


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions. The vocabulary has ``branching ** 2`` tokens plus a padding token.

    Each window advances by ``stride`` and predicts only that many tokens, so every token is predicted once,
    with more than ``window - stride`` tokens of context.
    """

    width: int = 16
    window: int = 32
    stride: int = 24
    branching: int = 32

    def __post_init__(self) -> None:
        if not (
            1 <= self.stride <= self.window
            and self.width % 2 == 0
            and 3 <= self.branching <= 255
        ):
            raise ValueError(f"These sizes do not fit together: {self}")

    @property
    def padding(self) -> int:
        return self.branching**2

    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Return each weight array's shape. With one head, only the product of the query and key matrices is needed."""
        return {
            "embedding": (self.padding + 1, self.width),
            "query_key": (self.width, self.width),
            "position": (self.stride, self.window),
            "value": (self.width, self.width),
            "classes": (self.width, self.branching),
            "members": (self.branching, self.width, self.branching),
        }

    def named(self, flat_weights: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat array into named views, one per weight array."""
        views, end = {}, 0
        for name, shape in self.shapes().items():
            start, end = end, end + math.prod(shape)
            views[name] = flat_weights[start:end].reshape(shape)
        return views

    def bounded(self, flat_weights: np.ndarray) -> np.ndarray:
        """Clip the weights so that every logit stays in a numerically safe range."""
        return np.clip(flat_weights, -_MAX_LOGIT / self.width, _MAX_LOGIT / self.width)

    def initial_weights(self, unigram_probs: np.ndarray, seed: int) -> np.ndarray:
        """Return small random weights, with output biases initialized to the unigram distribution."""
        num_weights = sum(map(math.prod, self.shapes().values()))
        flat_weights = (
            np.random.default_rng(seed).normal(0, 0.1, num_weights).astype(np.float32)
        )
        weights = self.named(flat_weights)
        probs_by_class = unigram_probs.reshape(self.branching, self.branching).T
        weights["classes"][0] = np.log(probs_by_class.sum(axis=1) * self.branching)
        weights["members"][:, 0] = np.log(
            probs_by_class / probs_by_class.mean(axis=1, keepdims=True)
        )
        weights["position"][:] = -np.log1p(np.abs(self.distances - 1))
        return self.bounded(flat_weights)

    @cached_property
    def distances(self) -> np.ndarray:
        """Query position minus key position for every pair in a window; negative for future keys."""
        return np.arange(self.window - self.stride, self.window)[:, None] - np.arange(
            self.window
        )

    def windows(self, tokens: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return sliding windows over all texts, each followed by its next token. No window spans two texts."""
        lengths = np.diff(text_offsets)
        left_padding = self.window - self.stride + 1
        window_counts = -(-lengths // self.stride)
        pad_indices = np.concatenate(
            [
                np.repeat(text_offsets[:-1], left_padding),
                np.repeat(text_offsets[1:], window_counts * self.stride - lengths),
            ]
        )
        padded = np.insert(tokens, pad_indices, self.padding)
        starts = (
            np.arange(window_counts.sum()) * self.stride
            + segment_ids(window_counts) * left_padding
        )
        return sliding_window_view(padded, self.window + 1)[starts]


def _row_sums(matrix: np.ndarray) -> np.ndarray:
    return matrix @ np.ones(matrix.shape[-1], matrix.dtype)


def _contiguous_transpose(matrices: np.ndarray) -> np.ndarray:
    """Return the transpose as a contiguous copy, which makes small matmuls about twice as fast as a view."""
    return np.ascontiguousarray(matrices.mT)


class ForwardPass:
    """A forward pass of the model over a batch of windows."""

    def __init__(
        self, config: ModelConfig, flat_weights: np.ndarray, windows: np.ndarray
    ) -> None:
        self._sizes = config
        self._flat = flat_weights
        self._weights = config.named(flat_weights)
        self._inputs = windows[:, :-1].astype(np.intp)
        self._predict(self._attend(), windows[:, -config.stride :].ravel())

    def _by_window(self, rows: np.ndarray) -> np.ndarray:
        return rows.reshape(len(self._inputs), self._sizes.stride, -1)

    def _attend(self) -> np.ndarray:
        """Return each query position's embedding plus its causal self-attention output."""
        config, weights = self._sizes, self._weights
        self._seen = weights["embedding"].take(self._inputs, axis=0)
        self._keys = _contiguous_transpose(self._seen)
        self._own = self._seen[:, -config.stride :].reshape(-1, config.width)
        self._queries = self._by_window(self._own @ weights["query_key"])
        scores = self._queries @ self._keys
        scores.clip(-_MAX_AFFINITY, _MAX_AFFINITY, out=scores)
        scores += np.where(config.distances < 0, -np.inf, weights["position"])
        self._attention = np.exp(scores, out=scores)
        self._scale = (
            1 / _row_sums(self._attention.reshape(-1, config.window))
        ).repeat(config.width)
        self._attended = (self._attention @ self._seen).reshape(-1, config.width)
        self._attended *= self._scale.reshape(-1, config.width)
        residual = self._attended @ weights["value"]
        residual += self._own
        return residual

    def _predict(self, residual: np.ndarray, targets: np.ndarray) -> None:
        """Compute the hierarchical softmax, sorting rows by target class so that each class needs one matmul."""
        branching = self._sizes.branching
        weights = self._weights
        self._is_real, member_ids = targets != self._sizes.padding, targets // branching
        class_ids = np.where(
            self._is_real, targets - member_ids * branching, branching
        ).astype(np.uint8)
        class_offsets = [
            0,
            *np.bincount(class_ids, minlength=branching)[:branching].cumsum().tolist(),
        ]
        self._spans, num_targets = (
            list(map(slice, class_offsets, class_offsets[1:])),
            class_offsets[-1],
        )
        self._order = class_ids.argsort(kind="stable")[:num_targets]
        self._hidden = hidden = residual.take(self._order, axis=0)
        np.tanh(hidden, out=hidden)[:, 0] = 1
        class_logits, member_logits = logits = np.empty(
            (2, num_targets, branching), hidden.dtype
        )
        self._runs = [
            slice(start, start + _CACHE_BLOCK_ROWS)
            for start in range(0, num_targets, _CACHE_BLOCK_ROWS)
        ]
        for block in self._runs:
            hidden[block].dot(weights["classes"], class_logits[block])
        for class_slice, member_weights in zip(self._spans, weights["members"]):
            hidden[class_slice].dot(member_weights, member_logits[class_slice])
        self._chosen = np.arange(0, logits.size, branching).reshape(2, num_targets)
        self._chosen += (class_ids.take(self._order), member_ids.take(self._order))
        self._odds = np.exp(logits, out=logits)
        self._totals = _row_sums(self._odds)

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target token, in text order and excluding padding."""
        class_log_probs, member_log_probs = np.log(
            self._odds.take(self._chosen)
        ) - np.log(self._totals)
        log_probs = np.zeros(len(self._own))
        log_probs[self._order] = class_log_probs + member_log_probs
        return log_probs[self._is_real]

    def gradient(self) -> np.ndarray:
        """Return the flat gradient of the summed negative log-likelihood. Overwrites the cached activations."""
        flat_grads = np.zeros_like(self._flat)
        grads = self._sizes.named(flat_grads)
        self._back_through_attention(self._back_through_outputs(grads), grads)
        return flat_grads

    def _back_through_outputs(self, grads: dict[str, np.ndarray]) -> np.ndarray:
        weights, hidden = self._weights, self._hidden
        self._odds *= (1 / self._totals)[..., None]
        self._odds.put(self._chosen, self._odds.take(self._chosen) - 1)
        grad_class_logits, grad_member_logits = self._odds
        # The extra row stays zero and serves as the gradient for every padding position.
        grad_hidden = np.zeros((len(hidden) + 1, self._sizes.width), hidden.dtype)
        for class_slice, member_weights_t, grad_member_weights in zip(
            self._spans, _contiguous_transpose(weights["members"]), grads["members"]
        ):
            grad_logits = grad_member_logits[class_slice]
            hidden[class_slice].T.dot(grad_logits, grad_member_weights)
            grad_logits.dot(member_weights_t, grad_hidden[class_slice])
        for block in self._runs:
            grads["classes"] += hidden[block].T @ grad_class_logits[block]
            grad_hidden[:-1][block] += grad_class_logits[block] @ _contiguous_transpose(
                weights["classes"]
            )
        grad_hidden[:-1] *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)
        inverse_order = np.full(len(self._own), len(hidden))
        inverse_order[self._order] = np.arange(len(hidden))
        return grad_hidden.take(inverse_order, axis=0)

    def _back_through_attention(
        self, grad_residual: np.ndarray, grads: dict[str, np.ndarray]
    ) -> None:
        config, weights = self._sizes, self._weights
        grads["value"][:] = self._attended.T @ grad_residual
        grad_attended = grad_residual @ _contiguous_transpose(weights["value"])
        grad_attended *= self._scale.reshape(-1, config.width)
        grad_scores = self._by_window(grad_attended) @ self._keys
        grad_scores -= self._by_window(_row_sums(grad_attended * self._attended))
        grad_scores *= self._attention
        grads["position"][:] = grad_scores.sum(axis=0)
        grad_queries = (grad_scores @ self._seen).reshape(-1, config.width)
        grads["query_key"][:] = self._own.T @ grad_queries
        grad_residual += grad_queries @ _contiguous_transpose(weights["query_key"])
        grad_inputs = self._attention.mT @ self._by_window(grad_attended)
        grad_inputs += grad_scores.mT @ self._queries
        grad_inputs[:, -config.stride :] += self._by_window(grad_residual)
        # View the gradients as complex numbers to scatter-add two floats at a time into the embedding gradient.
        complex_dtype = np.result_type(grad_inputs, np.complex64)
        grad_embedding = grads["embedding"].view(complex_dtype)
        flat_indices = (
            np.arange(grad_embedding.size)
            .reshape(grad_embedding.shape)
            .take(self._inputs, axis=0)
        )
        np.add.at(
            grad_embedding.ravel(),
            flat_indices.ravel(),
            grad_inputs.view(complex_dtype).ravel(),
        )


class Adam:
    """Adam optimizer: gradient descent with momentum and per-weight adaptive learning rates (Kingma and Ba)."""

    def __init__(self, config: ModelConfig, weights: np.ndarray, rate: float) -> None:
        self.weights = weights
        self._sizes = config
        self._rate = rate
        self._steps = 0
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)

    def learn(self, windows: np.ndarray) -> None:
        """Run one optimizer step on a batch of windows."""
        # The epsilon keeps the moment estimates of unused weights from decaying into slow subnormal floats.
        gradient = ForwardPass(self._sizes, self.weights, windows).gradient() + 1e-12
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (np.square(gradient) - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self.weights = self._sizes.bounded(
            self.weights - step_size * self._mean / (np.sqrt(self._square) + 1e-4)
        )
