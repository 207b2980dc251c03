"""A single-layer causal self-attention network in NumPy for next-token prediction.

The output layer is a two-level hierarchical softmax (Goodman, 2001). The same hidden state predicts
a class and a token within that class, so an exact probability needs logits for only a few tokens.

Texts are split into overlapping windows. Each window predicts its last ``stride`` tokens and starts
with the context needed for the first of them, so every token is predicted exactly once. The mask is
a causal band, as in sliding-window attention (Beltagy et al., 2020): each position attends to itself
and the positions just before it, excluding padding. Only scores inside the band are computed.

The network is sized to train on and then score every token of a corpus on CPUs. With one head, the
key and value projections fold into the query and output matrices, so they are not stored. The
trailing axes of all arrays are *position* and *window*, which keeps NumPy's inner loops long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbpulse.llm.arrays import lengths_to_offsets, concat_ranges

# Reserved input symbols for padding and beginning of sequence. Token symbols follow them.
PADDING, BEGINNING, FIRST_SYMBOL = range(3)
NO_TARGET = -1
# Small datasets use smaller batches so that an epoch still has roughly this many steps.
_MIN_STEPS = 100
# Sized so that a batch of logits fits in the CPU cache.
_LOGITS_PER_BATCH = 53_248
_LOG_2 = np.float32(np.log(2))
# The float32 bit layout, and bounds that keep powers of two and their sums within float32 range.
_ZERO_EXPONENT, _EXPONENT_UNIT = 127, 2**23
_MAX_SCORE, _MAX_LOGIT, _MIN_BIAS = 30, 110, -22


@dataclass(frozen=True)
class NetworkConfig:
    """Vocabulary size (``symbols``), number of softmax ``classes``, and internal dimensions."""

    symbols: int = 2048
    classes: int = 32
    width: int = 8
    context: int = 8
    stride: int = 32
    batch_windows: int = 256

    @property
    def overlap(self) -> int:
        return self.context - 1

    @cached_property
    def class_bounds(self) -> np.ndarray:
        """Class start offsets plus the end. Class sizes increase, so put frequent tokens first."""
        class_ids = np.arange(self.classes + 1)
        n_extra_tokens = self.symbols - FIRST_SYMBOL - self.classes
        return class_ids + n_extra_tokens * class_ids**2 // self.classes**2

    @cached_property
    def token_classes(self) -> np.ndarray:
        """The class id of each token. ``NO_TARGET`` maps to a sentinel class that sorts last."""
        sizes = np.append(np.diff(self.class_bounds), 1)
        return np.repeat(
            np.arange(self.classes + 1, dtype=np.min_scalar_type(self.classes)), sizes
        )

    @property
    def matrices(self) -> dict[str, tuple[int, int]]:
        return {
            "embedding": (self.width, self.symbols),
            "query": (self.width, self.width),
            "distance_bias": (self.context, 1),
            # Projects [embedding, attention output, 1] to class logits followed by token logits.
            "output": (self.classes + self.symbols - FIRST_SYMBOL, 2 * self.width + 1),
        }


class TokenizedTexts(NamedTuple):
    """Concatenated input symbols and target ids for a batch of texts."""

    symbols: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray


class AttentionNetwork:
    """Attention model with one flat weight vector that is easy to update, serialize and average."""

    def __init__(
        self, config: NetworkConfig, weights: np.ndarray | None = None
    ) -> None:
        n_weights = sum(rows * columns for rows, columns in config.matrices.values())
        initial_weights = (
            np.random.default_rng(0).normal(0, 0.1, n_weights)
            if weights is None
            else weights
        )
        self.shape = config
        self.weights = np.array(initial_weights, np.float32)
        self._limit_weights()

    @classmethod
    def from_counts(cls, config: NetworkConfig, counts: np.ndarray) -> AttentionNetwork:
        """Initialize random weights, with output biases derived from positive token counts."""
        network = cls(config)
        class_starts = config.class_bounds[:-1]
        class_totals = np.add.reduceat(counts, class_starts)
        class_max = np.maximum.reduceat(counts, class_starts)[config.token_classes[:-1]]
        relative_counts = np.concatenate(
            [class_totals / class_totals.max(), counts / class_max]
        )
        network._matrices(network.weights)["output"][:, -1] = np.log2(relative_counts)
        network._limit_weights()
        return network

    def chances(self, texts: TokenizedTexts) -> np.ndarray:
        """Return the probability of each token given the preceding tokens."""
        inputs, targets = self.windows(texts)
        probs = np.empty(targets.shape)
        output_weights = self._output_bits()
        for batch in _batch_slices(len(inputs), self.shape.batch_windows):
            features = self._forward(inputs[batch].T)[-1]
            flat_targets = targets[batch].T.ravel()
            order, inverse_order = self._by_class(flat_targets)
            features = features.take(order, axis=1, mode="wrap")
            sorted_probs = np.ones(len(flat_targets))
            for rows, positions, target_indices in self._choices(
                flat_targets.take(order)
            ):
                exp_logits = _from_bits(output_weights[rows] @ features[:, positions])
                sorted_probs[positions] *= exp_logits.take(
                    target_indices
                ) / _column_sums(exp_logits)
            probs[batch] = (
                sorted_probs.take(inverse_order).reshape(self.shape.stride, -1).T
            )
        return probs[targets != NO_TARGET]

    def learn(self, texts: TokenizedTexts, rate: float) -> None:
        """Train for one epoch with Adam, shuffling the windows with a fixed seed."""
        inputs, targets = self.windows(texts)
        order = np.random.default_rng(0).permutation(len(inputs))
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        batch_size = min(self.shape.batch_windows, len(order) // _MIN_STEPS + 1)
        for step, batch in enumerate(_batch_slices(len(order), batch_size), 1):
            gradient = self.gradient(inputs[order[batch]].T, targets[order[batch]].T)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            bias_corrected_rate = rate * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
            self.weights -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-3)
            )
            self._limit_weights()

    def windows(self, texts: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return inputs and targets with one row per window. Windows never cross text boundaries."""
        stride = self.shape.stride
        context = self.shape.context
        counts = -(-texts.lengths // stride)
        targets = np.full(counts.sum() * stride, NO_TARGET, np.int32)
        target_starts = lengths_to_offsets(counts)[:-1] * stride
        # Left-pad each text by ``context`` so that each token is the last input for the next target.
        inputs = np.full(
            len(targets) + (len(counts) + 1) * context + stride, PADDING, np.int32
        )
        input_starts = target_starts + np.arange(len(counts)) * context
        inputs[input_starts + context - 1] = BEGINNING
        text_spans = zip(
            lengths_to_offsets(texts.lengths),
            texts.lengths,
            target_starts,
            input_starts + context,
        )
        for start, length, target_start, input_start in text_spans:
            targets[target_start:][:length] = texts.targets[start:][:length]
            inputs[input_start:][:length] = texts.symbols[start:][:length]
        starts = np.repeat(input_starts, counts) + stride * concat_ranges(
            np.zeros_like(counts), counts
        )
        input_windows = sliding_window_view(inputs, self.shape.overlap + stride)
        return input_windows[starts], targets.reshape(-1, stride)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the gradient of the summed cross-entropy in bits. Expects one column per window."""
        width = self.shape.width
        params = self._matrices(self.weights)
        grads = self._matrices(gradient := np.zeros_like(self.weights))
        band, queries, attention, features = self._forward(inputs)

        order, inverse_order = self._by_class(flat_targets := targets.ravel())
        sorted_features = features.take(order, axis=1, mode="wrap")
        output_weights = self._output_bits()
        d_sorted_features = np.zeros_like(sorted_features[:-1])
        for rows, positions, target_indices in self._choices(flat_targets.take(order)):
            exp_logits = _from_bits(
                output_weights[rows] @ sorted_features[:, positions]
            )
            d_logits = np.multiply(
                exp_logits, 1 / _column_sums(exp_logits), out=exp_logits
            )
            d_logits.ravel()[target_indices] -= 1
            grads["output"][rows] += d_logits @ sorted_features[:, positions].T
            d_sorted_features[:, positions] += params["output"][rows, :-1].T @ d_logits
        d_features = d_sorted_features.take(inverse_order, axis=1, mode="wrap")
        d_skip = d_features[:width]
        d_attended = d_features[width:]

        d_scores = np.einsum("fp,fkp->kp", d_attended, band)
        d_scores -= np.einsum("kp,kp->p", d_scores, attention)
        d_scores *= attention * _LOG_2
        grads["distance_bias"][:, 0] = d_scores.sum(axis=1)
        d_queries = np.einsum("kp,fkp->fp", d_scores, band)
        grads["query"][:] = d_queries @ features[:width].T

        d_embeddings = _weighted_sums_by_input(attention, d_attended, inputs.shape[1])
        d_embeddings += _weighted_sums_by_input(d_scores, queries, inputs.shape[1])
        d_embeddings[:, -targets.size :] += d_skip + params["query"].T @ d_queries
        symbols = inputs.ravel().astype(np.intp)
        # ``np.add.at`` is equally fast here, but 40x slower after the weights have been pickled.
        grads["embedding"][:] = [
            np.bincount(symbols, row, self.shape.symbols) for row in d_embeddings
        ]
        return gradient

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the activations for a batch. The last element is the input to the output layer."""
        width = self.shape.width
        params = self._matrices(self.weights)
        symbols = inputs.ravel()
        n_windows = inputs.shape[1]
        context = self.shape.context
        n_positions = self.shape.stride * n_windows
        embeddings = params["embedding"].take(symbols, axis=1, mode="wrap")
        band = _sliding_windows(embeddings, context, n_windows, n_positions)
        features = np.empty((2 * width + 1, band.shape[-1]), np.float32)
        features[:width], features[-1] = band[:, -1], 1
        queries = params["query"] @ features[:width]
        scores = np.einsum("fp,fkp->kp", queries, band)
        scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
        scores += params["distance_bias"] + _ZERO_EXPONENT
        attention = _from_bits(np.multiply(scores, _EXPONENT_UNIT, out=scores))
        attention *= _sliding_windows(
            (symbols != PADDING).astype(np.float32), context, n_windows, n_positions
        )
        # The epsilon avoids division by zero at fully masked positions past the end of a text.
        attention *= 1 / (_column_sums(attention) + 1e-20)
        np.einsum("kp,fkp->fp", attention, band, out=features[width:-1])
        return band, queries, attention, features

    def _by_class(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the permutation that sorts targets by class, and its inverse."""
        order = np.argsort(self.shape.token_classes.take(targets), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return order, inverse_order

    def _choices(
        self, targets: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (output rows, positions, flat target indices) for each softmax batch.

        Targets must be sorted by class. Each appears twice: once in the softmax over classes and
        once in the softmax over the tokens of its class.
        """
        n_classes = self.shape.classes
        bounds = self.shape.class_bounds.tolist()
        classes = self.shape.token_classes.take(targets)
        starts = np.searchsorted(
            classes, np.arange(n_classes + 1, dtype=classes.dtype)
        ).tolist()
        softmax_groups = [(0, n_classes, 0, classes[: starts[-1]])] + [
            (
                n_classes + token_start,
                token_end - token_start,
                start,
                targets[start:stop] - token_start,
            )
            for token_start, token_end, start, stop in zip(
                bounds, bounds[1:], starts, starts[1:]
            )
        ]
        for row, size, start, labels in softmax_groups:
            for batch in _batch_slices(len(labels), _LOGITS_PER_BATCH // size + 1):
                target_indices = _flat_target_indices(labels[batch])
                offset = start + batch.start
                yield slice(row, row + size), slice(
                    offset, offset + len(target_indices)
                ), target_indices

    def _output_bits(self) -> np.ndarray:
        """Return the output matrix, scaled and shifted to produce inputs for ``_from_bits``."""
        output_weights = self._matrices(self.weights)["output"] * _EXPONENT_UNIT
        output_weights[:, -1] += _ZERO_EXPONENT * _EXPONENT_UNIT
        return output_weights

    def _limit_weights(self) -> None:
        """Clip the weights to bound every logit, so the logits themselves need no clipping."""
        limit = (_MAX_LOGIT / (2 * self.shape.width + 1)) ** 0.5
        params = self._matrices(self.weights)
        biases = params["output"][:, -1].clip(_MIN_BIAS, limit)
        for name, bound in (
            ("embedding", limit),
            ("output", limit),
            ("distance_bias", _MAX_SCORE),
        ):
            params[name].clip(-bound, bound, out=params[name])
        params["output"][:, -1] = biases

    def _matrices(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        matrices, start = {}, 0
        for name, (rows, columns) in self.shape.matrices.items():
            matrices[name] = vector[start : start + rows * columns].reshape(
                rows, columns
            )
            start += rows * columns
        return matrices


def _from_bits(bits: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** x`` for ``bits = (x + _ZERO_EXPONENT) * _EXPONENT_UNIT`` (Schraudolph, 1999).

    This interpolates linearly between integer ``x`` at a tenth of the cost of the exact power. All
    callers normalize by the sum of the same values, so probabilities still sum to 1.
    """
    return bits.astype(np.int32).view(np.float32)


def _sliding_windows(
    values: np.ndarray, count: int, step: int, length: int
) -> np.ndarray:
    """Return a strided view of ``count`` windows over the last axis, spaced ``step`` apart."""
    shape, (*outer_strides, item_stride) = (
        *values.shape[:-1],
        count,
        length,
    ), values.strides
    return np.ndarray(
        shape,
        values.dtype,
        values,
        strides=(*outer_strides, step * item_stride, item_stride),
    )


def _weighted_sums_by_input(
    weights: np.ndarray, vectors: np.ndarray, step: int
) -> np.ndarray:
    """For each input, compute the weighted sum of the vectors at all positions that attend to it.

    Transposing the attention band allows a single product instead of one pass per key.
    """
    context = len(weights)
    pad_width = (len(weights) - 1) * step
    length = weights.shape[1] + pad_width
    padded = np.zeros((context + len(vectors), length + pad_width), np.float32)
    padded[:context, pad_width:length], padded[context:, pad_width:length] = (
        weights[::-1],
        vectors,
    )
    transposed_band = _sliding_windows(padded, context, step, length)
    return np.einsum(
        "kkp,fkp->fp", transposed_band[:context], transposed_band[context:]
    )


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Sum each column using a matrix product, which is faster than ``sum``."""
    return np.ones(len(matrix), matrix.dtype) @ matrix


def _batch_slices(count: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def _flat_target_indices(targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a flattened (class, position) array."""
    return targets.ravel().astype(np.intp) * targets.size + np.arange(targets.size)
