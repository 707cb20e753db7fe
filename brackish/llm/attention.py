"""A small causal self-attention language model over subword token ids, with forward and backward passes in numpy.

One masked attention layer with learned relative position biases and a residual connection predicts the next token.
A full-vocabulary softmax would cost a thousand times as much as the rest of the model, so a two-level hierarchical
softmax predicts a class, then a slot within it (Goodman, "Classes for Fast Maximum Entropy Training", 2001). Frequent
tokens get their own slot. Rare tokens share the slots of the last class in proportion to their counts, so token
probabilities still sum to one.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from brackish.llm.adam import Parameters
from brackish.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
)

WINDOWS_PER_BATCH = 640
# Activations lie in [-1, 1], so clipping the weights keeps logits below this and `exp` needs no max subtraction.
_MAX_LOGIT = 80


@dataclass(frozen=True)
class Architecture:
    """Model hyperparameters. The defaults are small enough to train on every token of a corpus using only CPUs.

    Each window holds `window` tokens, of which the last `stride` are scored. The hierarchical softmax has `branching`
    classes with `branching` slots each.
    """

    width: int = 16
    key_width: int = 4
    window: int = 16
    stride: int = 12
    branching: int = 24

    @property
    def n_slots(self) -> int:
        """The number of slots, which is also the index of the padding slot used before and after a text."""
        return self.branching**2

    def distances(self) -> np.ndarray:
        """Return the distance from each scored position back to each window position; future positions are negative."""
        return np.arange(self.window - self.stride, self.window)[:, None] - np.arange(
            self.window
        )


class Windows(NamedTuple):
    """A batch of windows: text indices, input slots, and next-token target slots for the last `stride` positions."""

    texts: np.ndarray
    inputs: np.ndarray
    targets: np.ndarray


class _AttentionOutput(NamedTuple):
    queries: np.ndarray
    keys: np.ndarray
    values: np.ndarray
    weights: np.ndarray
    hidden: np.ndarray


class _PredictionOutput(NamedTuple):
    """Scored positions sorted by target class, each with its unnormalized class and slot probabilities concatenated."""

    places: np.ndarray
    classes: list[slice]
    hidden: np.ndarray
    output: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    chosen: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A causal language model. `slots` maps token ids to slots; `log_shares` holds log P(token | slot)."""

    architecture: Architecture
    slots: np.ndarray
    log_shares: np.ndarray
    parameters: Parameters

    def windows(
        self, ids: np.ndarray, offsets: np.ndarray, batch_size: int = WINDOWS_PER_BATCH
    ) -> Iterator[Windows]:
        """Yield shuffled batches of overlapping windows in which every token is a target exactly once."""
        arch = self.architecture
        lengths = np.diff(offsets)
        n_windows = -(-lengths // arch.stride)
        left_pad = arch.window - arch.stride + 1
        text_starts = lengths_to_offsets(left_pad + n_windows * arch.stride)
        padded = np.full(
            text_starts[-1] + arch.window + 1, arch.n_slots, self.slots.dtype
        )
        padded[concat_ranges(text_starts[:-1] + left_pad, lengths)] = self.slots[ids]
        spans = np.lib.stride_tricks.sliding_window_view(padded, arch.window + 1)
        text_indices = lengths_to_row_indices(n_windows)
        starts = text_starts[text_indices] + concat_ranges(0, n_windows) * arch.stride
        order = np.random.default_rng(0).permutation(len(text_indices))
        for i in range(0, len(order), batch_size):
            batch = order[i : i + batch_size]
            batch_spans = spans[starts[batch]]
            yield Windows(
                text_indices[batch],
                batch_spans[:, :-1].astype(np.intp),
                batch_spans[:, left_pad:].ravel(),
            )

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text."""
        totals = row_sums(self.log_shares[ids], offsets)
        tables = self._tables()
        for windows in self.windows(ids, offsets):
            prediction = self._predict(
                self._attend(tables, windows.inputs).hidden, windows.targets
            )
            level_log_probs = np.log(prediction.odds.take(prediction.chosen)) - np.log(
                prediction.totals
            )
            text_indices = windows.texts[prediction.places // self.architecture.stride]
            totals += np.bincount(
                text_indices, level_log_probs[::2] + level_log_probs[1::2], len(totals)
            )
        return totals

    def _tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the query, key and value lookup tables, indexed by slot."""
        params = self.parameters
        embedding = params["embedding"]
        return (
            np.tanh(embedding @ params["query"]),
            np.tanh(embedding @ params["key"]),
            embedding @ params["value"],
        )

    def _attend(
        self, tables: tuple[np.ndarray, ...], inputs: np.ndarray
    ) -> _AttentionOutput:
        arch = self.architecture
        query_slots = inputs[:, -self.architecture.stride :]
        queries, keys, values = (
            table.take(idx, axis=0)
            for table, idx in zip(tables, (query_slots, inputs, inputs))
        )
        distances = arch.distances()
        weights = queries @ keys.transpose(0, 2, 1)
        np.exp(weights, out=weights)
        weights *= np.exp(self.parameters["distance_bias"])[distances] * (
            distances >= 0
        )
        weights *= (1 / _last_axis_sums(weights))[..., None]
        hidden = weights @ values
        hidden += self.parameters["embedding"].take(query_slots, axis=0)
        hidden = _tanh_in_place(hidden).reshape(-1, arch.width)
        # Fix the first feature at 1 so that its output weights act as biases.
        hidden[:, 0] = 1
        return _AttentionOutput(queries, keys, values, weights, hidden)

    def _predict(self, hidden: np.ndarray, targets: np.ndarray) -> _PredictionOutput:
        branching = self.architecture.branching
        w_slot = self.parameters["slot_output"]
        target_classes = (targets // branching).astype(np.min_scalar_type(branching))
        bounds = lengths_to_offsets(
            np.bincount(target_classes, minlength=branching)[:branching]
        ).tolist()
        positions = np.argsort(target_classes, kind="stable")[: bounds[-1]]
        class_slices = list(map(slice, bounds[:-1], bounds[1:]))
        hidden = hidden.take(positions, axis=0)
        w_out = np.concatenate(
            [np.broadcast_to(self.parameters["class_output"], w_slot.shape), w_slot],
            axis=2,
        )
        scores = np.empty((len(positions), 2 * branching), hidden.dtype)
        for class_slice, weights in zip(class_slices, w_out):
            np.dot(hidden[class_slice], weights, out=scores[class_slice])
        np.exp(scores, out=scores)
        target_idx = np.arange(0, scores.size, branching)
        target_idx[::2] += target_classes[positions]
        target_idx[1::2] += targets[positions] % branching
        return _PredictionOutput(
            positions,
            class_slices,
            hidden,
            w_out,
            scores,
            _last_axis_sums(scores.reshape(-1, branching)),
            target_idx,
        )

    def gradients(self, windows: Windows) -> Parameters:
        """Compute the gradients of the negative log-likelihood, summed over the targets."""
        arch = self.architecture
        params = self.parameters
        tables = self._tables()
        attn = self._attend(tables, windows.inputs)
        grad_output, grad_hidden = self._output_gradients(attn.hidden, windows.targets)

        tanh_derivative = np.square(attn.hidden, out=attn.hidden)
        grad_hidden *= np.subtract(1, tanh_derivative, out=tanh_derivative)
        grad_context = grad_hidden.reshape(-1, arch.stride, arch.width)
        grad_score = grad_context @ attn.values.transpose(0, 2, 1)
        grad_score -= _last_axis_sums(grad_score * attn.weights)[..., None]
        grad_score *= attn.weights
        query_slots = windows.inputs[:, -arch.stride :]
        key_slots = windows.inputs
        grad_embedding, grad_query = _sums_by_slot(
            query_slots, arch.n_slots + 1, grad_context, grad_score @ attn.keys
        )
        grad_key, grad_value = _sums_by_slot(
            key_slots,
            arch.n_slots + 1,
            grad_score.transpose(0, 2, 1) @ attn.queries,
            attn.weights.transpose(0, 2, 1) @ grad_context,
        )

        queries, keys, _ = tables
        table_grads = {
            "query": grad_query * (1 - queries**2),
            "key": grad_key * (1 - keys**2),
            "value": grad_value,
        }
        distances = np.maximum(arch.distances(), 0).ravel()
        return {
            name: params["embedding"].T @ grad for name, grad in table_grads.items()
        } | {
            "embedding": grad_embedding
            + sum(grad @ params[name].T for name, grad in table_grads.items()),
            "distance_bias": np.bincount(
                distances, grad_score.sum(axis=0).ravel(), arch.window
            ),
            "class_output": grad_output[:, :, : arch.branching].sum(axis=0),
            "slot_output": grad_output[:, :, arch.branching :],
        }

    def _output_gradients(
        self, hidden: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prediction = self._predict(hidden, targets)
        grad_logits = prediction.odds
        grad_logits.reshape(-1, self.architecture.branching)[:] *= (
            1 / prediction.totals
        )[:, None]
        grad_logits.ravel()[prediction.chosen] -= 1
        grad_output = np.empty_like(prediction.output)
        grad_hidden = np.zeros(
            (len(grad_logits) + 1, hidden.shape[1]), grad_logits.dtype
        )
        for class_slice, weights, grad in zip(
            prediction.classes, prediction.output, grad_output
        ):
            np.dot(prediction.hidden[class_slice].T, grad_logits[class_slice], out=grad)
            np.dot(grad_logits[class_slice], weights.T, out=grad_hidden[class_slice])
        row_indices = np.full(len(hidden), len(grad_logits))
        row_indices[prediction.places] = np.arange(len(grad_logits))
        return grad_output, grad_hidden.take(row_indices, axis=0)

    def bound_logits(self) -> None:
        """Clip the weights in place so that exponentiating a logit cannot overflow."""
        limit = _MAX_LOGIT / self.architecture.width
        for name in ("class_output", "slot_output", "distance_bias"):
            np.clip(self.parameters[name], -limit, limit, out=self.parameters[name])


def init_model(
    architecture: Architecture, token_counts: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Initialize a model to predict the add-one smoothed unigram distribution, regardless of context."""
    width = architecture.width
    branching = architecture.branching
    n_slots = architecture.n_slots
    ranks = np.argsort(np.argsort(-token_counts, kind="stable"))
    slots = np.where(ranks < n_slots, ranks, n_slots - branching + ranks % branching)
    slot_counts = np.bincount(slots, token_counts + 1, n_slots)
    counts_by_class = np.maximum(slot_counts, 1e-3).reshape(branching, branching)

    rng = np.random.default_rng(seed)
    parameters = {
        "embedding": rng.normal(0, 0.3, (n_slots + 1, width)),
        "query": rng.normal(0, width**-0.5, (width, architecture.key_width)),
        "key": rng.normal(0, width**-0.5, (width, architecture.key_width)),
        "value": rng.normal(0, width**-0.5, (width, width)),
        "distance_bias": -np.log1p(np.arange(architecture.window)),
        "class_output": np.zeros((width, branching)),
        "slot_output": np.zeros((branching, width, branching)),
    }
    for name, counts in (
        ("class_output", counts_by_class.sum(axis=1)),
        ("slot_output", counts_by_class),
    ):
        parameters[name][..., 0, :] = np.log(counts) - np.log(counts).mean(
            axis=-1, keepdims=True
        )
    return AttentionModel(
        architecture,
        slots.astype(np.min_scalar_type(n_slots)),
        np.log((token_counts + 1) / slot_counts[slots]),
        {name: value.astype(np.float32) for name, value in parameters.items()},
    )


def _tanh_in_place(values: np.ndarray) -> np.ndarray:
    """Compute tanh in place as 1 - 2 / (exp(2x) + 1), which is faster than `np.tanh`. Overflow correctly yields 1."""
    values *= 2
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.subtract(1, np.divide(2, values, out=values), out=values)


def _last_axis_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a dot product with ones, which is several times faster than `sum` on short axes."""
    return (
        values.reshape(-1, values.shape[-1]) @ np.ones(values.shape[-1], values.dtype)
    ).reshape(values.shape[:-1])


def _sums_by_slot(
    slots: np.ndarray, n_slots: int, *arrays: np.ndarray
) -> Iterator[np.ndarray]:
    """For each array of per-position vectors, yield the vector sums grouped by slot."""
    slots = slots.astype(np.min_scalar_type(n_slots)).ravel()
    order = np.argsort(slots, kind="stable")
    counts = np.bincount(slots, minlength=n_slots)
    used_slots = np.flatnonzero(counts)
    starts = lengths_to_offsets(counts)[used_slots]
    for vectors in arrays:
        sums = np.zeros((n_slots, vectors.shape[-1]), vectors.dtype)
        # Viewing feature pairs as complex numbers lets numpy add two features per loop iteration.
        pair_dtype = (
            vectors.dtype
            if vectors.shape[-1] % 2
            else np.result_type(vectors, np.complex64)
        )
        sorted_vectors = vectors.reshape(len(slots), -1).take(order, axis=0)
        sums[used_slots] = np.add.reduceat(
            sorted_vectors.view(pair_dtype), starts
        ).view(vectors.dtype)
        yield sums
