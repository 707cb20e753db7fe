"""A convolutional classifier of byte windows: embedding, filters of several widths, max pooling and softmax.

The design follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014), on bytes instead of words.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from brackish.llm.adam import Adam, Parameters
from brackish.llm.arrays import lengths_to_row_indices, concat_ranges

FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WINDOW_BYTES = 64
WINDOWS_PER_BATCH = 96
LEARNING_RATE = 0.02

_PADDING = 256
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that every byte n-gram of the maximum filter width is fully contained in one window.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# All filters are applied in one matrix multiplication; narrower filters are zero-padded to the maximum width.
_FILTER_MASK = np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None] < np.repeat(
    FILTER_WIDTHS, FILTERS_PER_WIDTH
)


def init_parameters(n_classes: int, rng: np.random.Generator) -> Parameters:
    """Initialize the network with random weights and zero biases."""
    n_inputs, n_filters = _FILTER_MASK.shape
    parameters = {
        "embedding": rng.normal(0, 0.3, (_PADDING + 1, EMBEDDING_SIZE)),
        "filters": rng.normal(0, n_inputs**-0.5, _FILTER_MASK.shape) * _FILTER_MASK,
        "filter_bias": np.zeros(n_filters),
        "output": rng.normal(0, n_filters**-0.5, (n_filters, n_classes)),
        "output_bias": np.zeros(n_classes),
    }
    return {name: value.astype(np.float32) for name, value in parameters.items()}


def extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return one column of bytes per start offset, padded from the corresponding end offset onward."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING)
    )


def _convolve(
    parameters: Parameters, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte n-grams, their concatenated embeddings and the feature maps, ordered by position and window."""
    ngrams = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=0)
    inputs = parameters["embedding"].take(ngrams, axis=0).reshape(-1, len(_FILTER_MASK))
    return (
        ngrams,
        inputs,
        (inputs @ parameters["filters"]).reshape(_STRIDE, windows.shape[1], -1),
    )


def _classify(
    parameters: Parameters, feature_maps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pooled = np.maximum(feature_maps.max(axis=0) + parameters["filter_bias"], 0)
    logits = pooled @ parameters["output"] + parameters["output_bias"]
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def window_probabilities(parameters: Parameters, windows: np.ndarray) -> np.ndarray:
    """Return the class probabilities for each window."""
    return _classify(parameters, _convolve(parameters, windows)[2])[1]


def gradients(
    parameters: Parameters, windows: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradients of the mean cross-entropy loss over a batch of labeled windows."""
    ngrams, inputs, feature_maps = _convolve(parameters, windows)
    pooled, grad_logits = _classify(parameters, feature_maps)
    grad_logits[np.arange(len(labels)), labels] -= 1
    grad_logits /= len(labels)
    grad_pooled = grad_logits @ parameters["output"].T * (pooled > 0)
    grad_features = np.zeros_like(feature_maps)
    np.put_along_axis(
        grad_features, feature_maps.argmax(axis=0)[None], grad_pooled[None], axis=0
    )
    grad_features = grad_features.reshape(len(inputs), -1)
    grad_input = (grad_features @ parameters["filters"].T).reshape(-1, EMBEDDING_SIZE)
    byte_ids = ngrams.ravel()
    return {
        "embedding": np.stack(
            [np.bincount(byte_ids, column, _PADDING + 1) for column in grad_input.T],
            axis=1,
        ),
        "filters": inputs.T @ grad_features * _FILTER_MASK,
        "filter_bias": grad_pooled.sum(axis=0),
        "output": pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(axis=0),
    }


def train(
    data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, n_steps: int, seed: int
) -> Parameters:
    """Train a network on non-empty texts. About a quarter of the windows are truncated so it also learns short texts."""
    rng = np.random.default_rng(seed)
    parameters = init_parameters(labels.max() + 1, rng)
    optimiser = Adam(parameters)
    for step in range(n_steps):
        text_indices = rng.integers(len(labels), size=WINDOWS_PER_BATCH)
        text_starts = offsets[text_indices]
        ends = offsets[text_indices + 1]
        starts = rng.integers(
            text_starts, np.maximum(text_starts, ends - WINDOW_BYTES) + 1
        )
        ends = np.minimum(
            ends,
            starts
            + rng.integers(_MAX_FILTER_WIDTH, 4 * WINDOW_BYTES, len(text_indices)),
        )
        grads = gradients(
            parameters, extract_windows(data, starts, ends), labels[text_indices]
        )
        optimiser.step(grads, LEARNING_RATE * (1 - step / n_steps))
    return parameters


def text_probabilities(
    parameters: Parameters, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's class probabilities: the mean over its windows, weighted by the bytes each one contributes."""
    lengths = np.diff(offsets)
    n_windows = -(-lengths // _STRIDE)
    text_indices = lengths_to_row_indices(n_windows)
    starts = offsets[text_indices] + concat_ranges(0, n_windows) * _STRIDE
    ends = offsets[text_indices + 1]
    weights = np.minimum(ends - starts, _STRIDE) / lengths[text_indices]
    totals = np.zeros((len(lengths), len(parameters["output_bias"])))
    for i in range(0, len(text_indices), WINDOWS_PER_BATCH):
        batch = slice(i, i + WINDOWS_PER_BATCH)
        probs = window_probabilities(
            parameters, extract_windows(data, starts[batch], ends[batch])
        )
        np.add.at(totals, text_indices[batch], probs * weights[batch, None])
    return totals
