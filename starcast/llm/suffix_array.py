"""In-memory suffix array construction within a single task, using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starcast.llm.arrays import group_start_mask, lengths_to_offsets, concat_ranges
from starcast.llm.words import sliding_uint64


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are bucketed by first byte. S-type suffixes, which are smaller than their successor (the suffix
    one byte later), go at the end of their bucket and are the only ones sorted directly. L-type suffixes are
    induced: a left-to-right scan puts each in the first free slot of its bucket on reaching its successor.
    """
    suffixes = np.empty(len(data), np.int64)
    if not len(data):
        return suffixes
    is_s_type = _is_s_type(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    bucket_heads = bucket_offsets[:-1].copy()

    def induce_l_type(successors: np.ndarray) -> None:
        predecessors = successors[successors > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads[:] += counts

    # Reverse the order so that the shorter suffix sorts first when two tie only because of zero padding.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[np.argsort(data[s_suffixes], kind="stable")]
    s_offsets = lengths_to_offsets(np.bincount(data[s_suffixes], minlength=256))
    prefixes = sliding_window_view(
        np.concatenate([data, np.zeros(depth, np.uint8)]), depth
    )

    induce_l_type(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < bucket_heads[byte]:
            induced = suffixes[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce_l_type(induced)
        s_bucket = s_suffixes[s_offsets[byte] : s_offsets[byte + 1]]
        s_bucket = s_bucket[
            np.argsort(prefixes[s_bucket].view(f"S{depth}").ravel(), kind="stable")
        ]
        suffixes[cursor : bucket_offsets[byte + 1]] = s_bucket
        induce_l_type(s_bucket)
    return suffixes


def compute_lcp_array(data: np.ndarray, suffixes: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each pair of adjacent suffixes, capped at ``limit`` bytes."""
    chunks = sliding_uint64(data)
    left, right = suffixes[:-1], suffixes[1:]
    max_lcp = np.minimum(len(data) - np.maximum(left, right), limit)
    lcp = max_lcp.copy()
    active_pairs = np.arange(len(left))
    for offset in range(0, limit, 8):
        active_pairs = active_pairs[max_lcp[active_pairs] > offset]
        diff_bits = (
            chunks[left[active_pairs] + offset] ^ chunks[right[active_pairs] + offset]
        )
        is_mismatch = diff_bits != 0
        equal_bytes = np.argmax(
            diff_bits[is_mismatch].astype("<u8").view(np.uint8).reshape(-1, 8) != 0,
            axis=1,
        )
        lcp[active_pairs[is_mismatch]] = offset + equal_bytes
        active_pairs = active_pairs[~is_mismatch]
    return np.minimum(lcp, max_lcp)


def _is_s_type(data: np.ndarray) -> np.ndarray:
    """Mark the S-type suffixes, whose next differing byte is larger. The end of the data sorts before any byte."""
    run_starts = np.flatnonzero(group_start_mask(data))
    return np.repeat(
        np.append(data[run_starts[:-1]] < data[run_starts[1:]], False),
        np.diff(run_starts, append=len(data)),
    )
