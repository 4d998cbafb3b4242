"""A small character-level CNN that classifies a candidate secret using its surrounding context.

Characters are embedded and convolved, and the activations are pooled separately over three
segments: left context, candidate and right context. A hidden layer maps the result to one logit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reachbook.llm.batches import lengths_to_offsets
from reachbook.llm.logistic import sigmoid

# (left context, candidate, right context)
Snippet = tuple[str, str, str]
Weights = dict[str, np.ndarray]

_WIDTH = 5
_EMBEDDING = 12
_FILTERS = 32
_HIDDEN = 32
# Each segment starts with its own non-ASCII marker. The first marker is repeated as padding so
# that no convolution window covers characters from two snippets.
_SEGMENT_PREFIXES = (b"\x80" * (_WIDTH - 1), b"\x81", b"\x82")
_VOCAB_SIZE = 128 + len(_SEGMENT_PREFIXES)
_POOLED_DIM = len(_SEGMENT_PREFIXES) * (2 * _FILTERS + 1)


def init_weights(rng: np.random.Generator) -> Weights:
    """Return random weights, using He initialization for the convolutional and dense layers."""

    def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, np.sqrt(2 / fan_in), (fan_in, fan_out))

    weights = {
        "embedding": rng.normal(0, 0.3, (_VOCAB_SIZE, _EMBEDDING)),
        "filters": he_normal(_WIDTH * _EMBEDDING, _FILTERS),
        "filter_bias": np.zeros(_FILTERS),
        "hidden": he_normal(_POOLED_DIM, _HIDDEN),
        "hidden_bias": np.zeros(_HIDDEN),
        "output": he_normal(_HIDDEN, 1)[:, 0],
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def forward(
    weights: Weights, snippets: Sequence[Snippet]
) -> tuple[np.ndarray, Callable[[np.ndarray], Weights]]:
    """Return each snippet's logit and a function mapping logit gradients to weight gradients."""
    segments = [
        prefix + part.encode("ascii", "replace")
        for snippet in snippets
        for prefix, part in zip(_SEGMENT_PREFIXES, snippet)
    ]
    sizes = np.array([len(segment) for segment in segments])
    starts = lengths_to_offsets(sizes)[:-1]
    scale = sizes[:, None].astype(weights["filters"].dtype)
    windows = sliding_window_view(
        np.frombuffer(b"".join([*segments, _SEGMENT_PREFIXES[0]]), np.uint8), _WIDTH
    )
    embedded = weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
    conv = np.maximum(embedded @ weights["filters"] + weights["filter_bias"], 0)
    maxima = np.maximum.reduceat(conv, starts)
    means = np.add.reduceat(conv, starts) / scale
    pooled = np.hstack([maxima, means, np.log10(scale)]).reshape(
        len(snippets), _POOLED_DIM
    )
    hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)

    def backward(grad_logits: np.ndarray) -> Weights:
        grad_hidden = np.outer(grad_logits, weights["output"]) * (hidden > 0)
        grad_pooled = (grad_hidden @ weights["hidden"].T).reshape(len(segments), -1)
        is_max = (conv == np.repeat(maxima, sizes, axis=0)).astype(scale.dtype)
        grad_maxima = grad_pooled[:, :_FILTERS] / np.add.reduceat(is_max, starts)
        grad_conv = np.repeat(grad_maxima, sizes, axis=0) * is_max
        grad_conv += np.repeat(grad_pooled[:, _FILTERS:-1] / scale, sizes, axis=0)
        grad_conv *= conv > 0
        grad_embedded = (grad_conv @ weights["filters"].T).reshape(-1, _EMBEDDING)
        chars = windows.ravel()
        return {
            "embedding": np.stack(
                [np.bincount(chars, g, _VOCAB_SIZE) for g in grad_embedded.T], 1
            ),
            "filters": embedded.T @ grad_conv,
            "filter_bias": grad_conv.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": hidden.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    return hidden @ weights["output"] + weights["output_bias"], backward


def train(
    snippets: Sequence[Snippet],
    labels: np.ndarray,
    steps: int = 600,
    batch_size: int = 48,
) -> Weights:
    """Minimize the log loss with Adam. Training is deterministic for a given list of examples."""
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(snippets), size=batch_size)
        logits, backward = forward(weights, [snippets[i] for i in batch_indices])
        grad_logits = ((sigmoid(logits) - labels[batch_indices]) / batch_size).astype(
            np.float32
        )
        lr = 0.01 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for name, grad in backward(grad_logits).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] -= (
                lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
