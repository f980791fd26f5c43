"""Hashing and grouping helpers for NumPy arrays. A *matrix* holds one array per table column."""

from collections.abc import Iterable

import numpy as np

# Increment and multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit integers."""
    mixed = values.view(np.uint64) + _INCREMENT
    mixed ^= mixed >> np.uint64(30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> np.uint64(27)
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> np.uint64(31)
    return mixed


def row_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Hash each row of equal-length 64-bit columns. The result depends on column order."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def sum_by_key(matrix: np.ndarray, num_key_columns: int) -> np.ndarray:
    """Group by the leading key columns and sum the rest. Results are ordered by key hash."""
    hashes = row_hashes(matrix[:num_key_columns])
    order = np.argsort(hashes)
    starts = run_starts(hashes[order])
    summed = np.empty((len(matrix), len(starts)), matrix.dtype)
    summed[:num_key_columns] = matrix[:num_key_columns].take(order[starts], axis=1)
    for column in range(num_key_columns, len(matrix)):
        summed[column] = np.add.reduceat(matrix[column][order], starts)
    return summed


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def positions_by_label(labels: np.ndarray) -> Iterable[tuple[int, np.ndarray]]:
    """Pair each distinct label (a small non-negative integer) with its sorted indices."""
    labels = downcast_unsigned(labels)
    order = np.argsort(labels, kind="stable")
    starts = run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )
