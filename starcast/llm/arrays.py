"""NumPy helpers for vectorized row processing inside a task.

Variable-length rows are concatenated into one flat array. Their *offsets* give the start index of each
row, with the total length as the last entry.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 2**19
# Two odd multipliers for polynomial hashes. Together they give a 128-bit fingerprint.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xD1342543DE82EF95


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def rehash(hashes: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """Derive independent hashes for each seed."""
    return mix64(hashes + np.atleast_1d(seed + 1).astype(np.uint64) * np.uint64(BASE))


def hash_to_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to ``num_buckets`` buckets using their upper 32 bits."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).view(np.int64)


def sequence_hashes(
    tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = BASE
) -> np.ndarray:
    """Compute a rolling hash of each ``tokens[start:end]``, in constant time per range."""
    powers = np.cumprod(np.full(len(tokens), base, np.uint64))
    inverse_powers = np.cumprod(np.full(len(tokens), pow(base, -1, 2**64), np.uint64))
    prefix_sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * powers, out=prefix_sums[1:])
    return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def element_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_row_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Find the row index of each position by binary search. Intended for a small number of positions."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate every ``range(start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def sliding_windows(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each window that fits within a row, and the window count per row."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return concat_ranges(offsets[:-1], counts), counts


def find_true_runs(
    mask: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of True, splitting runs at ``boundaries``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[boundaries] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def group_start_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that start a group, i.e. differ from the previous element in any key."""
    is_start = np.ones(len(sorted_keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return is_start


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list. Nulls count as empty lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), pc.list_value_length(lists).fill_null(0).to_numpy().astype(
        np.int64
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` bytes in the ``body`` column. Rows are never split.

    Python workers are reused across tasks, so unused memory pool allocations are released after the last slice.
    """
    for batch in batches:
        lengths = pc.binary_length(batch["body"]).fill_null(0).to_numpy()
        slice_starts = np.flatnonzero(
            group_start_mask(lengths_to_offsets(lengths)[:-1] // target_bytes)
        )
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
