"""Whole-array steps that the text operators share inside their tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sums of consecutive groups of values, or of rows, in 64 bits. Empty groups give 0."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros((len(lengths), *values.shape[1:]), kind)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0], dtype=kind
    )
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def slice_by_size(lengths: Sequence[int] | np.ndarray, size: int) -> Iterator[slice]:
    """Cut pieces into runs of at most ``size`` in total. A larger piece is a run of its own."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Consecutive values as lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values after which every bit depends on all others."""
    values = (values ^ (values >> _HALF_BITS)) * np.uint64(_HASH_BASE)
    return values ^ (values >> _HALF_BITS)


class SpanHashes:
    """Karp-Rabin hashes of the spans of a sequence of unsigned integers, in constant time each."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = _base_powers(1 << len(values).bit_length())
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )

    def rolling(self, width: int) -> np.ndarray:
        """The hash of every span of one width, by its start."""
        count = max(len(self._sums) - width, 0)
        return self.of(slice(count), slice(width, width + count))


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` hashes, the place of the smallest; the first of equals.

    Hashes compare by their upper halves. The choice depends on the window's content alone.
    """
    keys = (hashes & ~_LOW_HALF_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return (keys & _LOW_HALF_MASK).view(np.int64)


@lru_cache(maxsize=2)
def _base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, _INVERSE_HASH_BASE)
    )
