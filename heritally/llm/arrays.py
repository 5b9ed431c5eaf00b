"""NumPy utilities for hashing and for ragged arrays, which are stored as flat values plus row lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on all input bits."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def rolling_hashes(hashes: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(n, ngram_hashes)`` for n from 1 to ``max_n``, with one hash per complete n-gram."""
    ngram_hashes = hashes
    yield 1, ngram_hashes
    for n in range(2, max_n + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN_RATIO_64 + hashes[n - 1 :]
        yield n, ngram_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values of each row delimited by ``offsets``. Empty rows sum to 0."""
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]),
        np.float64 if values.dtype.kind == "f" else np.int64,
    )
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], dtype=sums.dtype
    )
    return sums


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    return np.append(np.flatnonzero(changes(values)), len(values))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > ends[:-1]
    return starts[is_new_interval], ends[np.roll(is_new_interval, -1)]


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can represent them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)), copy=False)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from row ``offsets`` and flat ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Flatten an Arrow list array into parent row indices and elements. Null rows contribute no elements."""
    return (
        np.repeat(
            np.arange(len(list_array)),
            list_array.value_lengths().fill_null(0).to_numpy(),
        ),
        list_array.flatten(),
    )
