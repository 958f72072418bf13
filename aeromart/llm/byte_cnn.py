"""A small byte-level CNN with multiple filter widths, max pooling and a softmax output."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Padding token for positions outside a text, in addition to the 256 byte values.
PAD = 256
WINDOW = 128
FILTER_WIDTHS = (2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WIDEST = max(FILTER_WIDTHS)


class NetworkWeights(NamedTuple):
    """Network parameters. All filters share one matrix, with narrower filters zero-padded."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def extract_windows(
    data: np.ndarray, starts: np.ndarray, text_starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Extract one token window per start offset, with context for the filters at both ends."""
    positions = starts[:, None] + np.arange(-1, WINDOW + WIDEST - 2)
    in_bounds = (positions >= text_starts[:, None]) & (positions < text_ends[:, None])
    return np.where(in_bounds, data.take(positions, mode="clip"), np.int64(PAD))


def predict_proba(network: NetworkWeights, windows: np.ndarray) -> np.ndarray:
    """Predict class probabilities for each window."""
    _, feature_maps = _convolve(network, windows)
    return _classify(network, feature_maps.max(axis=0))[1]


def compute_gradients(
    network: NetworkWeights, windows: np.ndarray, labels: np.ndarray
) -> NetworkWeights:
    """Compute gradients of the mean cross-entropy loss. Only max-pooled positions contribute."""
    patches, feature_maps = _convolve(network, windows)
    max_positions = feature_maps.argmax(axis=0)
    rows = np.arange(len(windows))[:, None]
    features, grad_logits = _classify(network, feature_maps.max(axis=0))
    grad_logits[rows[:, 0], labels] -= 1
    grad_logits /= len(windows)
    grad_pooled = (grad_logits @ network.output.T) * (features > 0)
    tokens = windows[rows[:, :, None], max_positions[:, :, None] + np.arange(WIDEST)]
    flat_indices = tokens[..., None] * EMBEDDING_SIZE + np.arange(EMBEDDING_SIZE)
    grad_patches = grad_pooled[:, :, None] * network.filters.T
    grad_embedding = np.bincount(
        flat_indices.ravel(), grad_patches.ravel(), network.embedding.size
    )
    return NetworkWeights(
        grad_embedding.reshape(network.embedding.shape),
        np.einsum("wfp,wf->pf", patches[max_positions, rows], grad_pooled)
        * _filter_mask(),
        grad_pooled.sum(axis=0),
        features.T @ grad_logits,
        grad_logits.sum(axis=0),
    )


def init_network(num_classes: int, rng: np.random.Generator) -> NetworkWeights:
    """Initialize random weights, scaled to keep convolution outputs near unit magnitude."""
    mask = _filter_mask()
    weights = (
        rng.normal(0, 0.5, (PAD + 1, EMBEDDING_SIZE)),
        rng.normal(size=mask.shape) * mask / np.sqrt(mask.sum(axis=0)),
        np.zeros(mask.shape[1]),
        rng.normal(0, 0.05, (mask.shape[1], num_classes)),
        np.zeros(num_classes),
    )
    return NetworkWeights(*[array.astype(np.float32) for array in weights])


def train(
    data: np.ndarray,
    offsets: np.ndarray,
    labels: Sequence[int],
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> NetworkWeights:
    """Train with Adam on random text windows, truncating about half to simulate short texts."""
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels)
    network = init_network(labels.max() + 1, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1):
        text_indices = rng.integers(len(labels), size=batch_size)
        short_lengths = np.exp(
            rng.uniform(np.log(4), np.log(WINDOW), batch_size)
        ).astype(np.int64)
        lengths = np.where(rng.random(batch_size) < 0.5, short_lengths, WINDOW)
        text_starts = offsets[text_indices]
        text_ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, text_ends - lengths), endpoint=True
        )
        windows = extract_windows(
            data, starts, starts, np.minimum(text_ends, starts + lengths)
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        grads = compute_gradients(network, windows, labels[text_indices])
        for weights, grad, (first_moment, second_moment) in zip(
            network, grads, moments, strict=True
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _filter_mask() -> np.ndarray:
    widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
    return np.arange(WIDEST * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE


def _convolve(
    network: NetworkWeights, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedded input patches and the feature maps, indexed by (position, window)."""
    embedded = network.embedding.take(windows, axis=0).reshape(len(windows), -1)
    patches = sliding_window_view(embedded, len(network.filters), axis=1)[
        :, ::EMBEDDING_SIZE
    ]
    patches = patches.transpose(1, 0, 2)
    return patches, patches @ network.filters


def _classify(
    network: NetworkWeights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + network.filter_bias, 0)
    logits = features @ network.output + network.output_bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
