"""NumPy helpers for batches of concatenated texts."""

from __future__ import annotations

import numpy as np

# The multipliers of the SplitMix64 finaliser, and the 64-bit golden ratio as the base of the polynomial hash.
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class SpanHashes:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        self._sums = np.cumulative_sum(
            values * _powers(_HASH_BASE, len(values)), include_initial=True
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(values))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the ``SpanHashes`` hash of every sliding window by doubling. Requires at least ``width`` values."""
    sums, span = values, 1
    for bit in f"{width:b}"[1:]:
        sums = sums[:-span] + sums[span:] * (_HASH_BASE**span % 2**64)
        span = 2 * span
        if bit == "1":
            sums = values[:-span] + sums[1:] * _HASH_BASE
            span = span + 1
    return mix64(sums)


def offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offsets of concatenated segments with the given lengths, followed by the total length."""
    return np.cumulative_sum(np.asarray(lengths, np.int64), include_initial=True)


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all values in the ranges ``start .. start + count - 1``, and the index of each value's range."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) + (starts - offsets(counts)[:-1])[range_ids],
        range_ids,
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indexes of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
