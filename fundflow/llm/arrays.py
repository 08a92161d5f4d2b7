"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

import numpy as np


def running_sum(values: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``values``, with a leading zero."""
    sums = np.cumsum(values)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


def range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the sum of each ``values[start:end]``. Unsigned sums wrap on overflow, as intended for hashing."""
    prefix_sums = running_sum(values)
    return prefix_sums[ends] - prefix_sums[starts]


def expand_lengths(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its offset within that sequence, given the sequence ``lengths``."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_ids,
        np.arange(len(sequence_ids)) - running_sum(lengths)[sequence_ids],
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given the mask from :func:`run_starts`."""
    start_indices = np.flatnonzero(is_run_start)
    return start_indices, np.diff(start_indices, append=len(is_run_start))


def in_repeated_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return whether each element is in a run of two or more, given the mask from :func:`run_starts`."""
    is_singleton = is_run_start.copy()
    is_singleton[:-1] &= is_run_start[1:]
    return ~is_singleton


def sliding_64bit_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a strided view whose element ``i`` is ``data[i:i + 8]`` read as a 64-bit number."""
    return np.ndarray((len(data) - 7,), dtype, data, strides=(1,))


def mix_hash(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash unsigned 64-bit ``values`` with ``salt``, using the SplitMix64 constants."""
    mixed = values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * np.uint64(
        0x9E3779B97F4A7C15
    )
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


def to_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each unsigned 64-bit value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def from_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into unsigned 64-bit values. Inverse of :func:`to_bits`."""
    return np.packbits(bits, bitorder="little").view("<u8")
