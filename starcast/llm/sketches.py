"""Shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise

import numpy as np

from starcast.llm.arrays import (
    hash_to_buckets,
    group_start_mask,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    rehash,
    sequence_hashes,
)
from starcast.llm.words import Texts, Words

_EMPTY_BIN = np.iinfo(np.uint64).max
_MATRIX_COLUMNS = 2048


def compute_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes in one flat array, plus per-text offsets.

    ASCII letters are lower-cased. A non-empty text with fewer than ``width`` words yields one shingle of all its words.
    """
    words = Words.between_spaces(texts.ascii_lower())
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = sequence_hashes(
        words.hashes(),
        starts,
        starts + np.repeat(np.minimum(words.counts, width), counts),
    )
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = group_start_mask(shingles, element_row_indices(counts))
    return shingles[is_distinct], lengths_to_offsets(is_distinct)[offsets]


def compute_similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute ``size`` coordinates per set. Two sets agree on each with probability equal to their Jaccard similarity.

    Each round hashes every element into one bin. A bin keeps the minimum hash from the first round
    that fills it, and a set is skipped once all its bins are filled. After ``size`` rounds, each
    remaining empty bin is filled by a dedicated round that assigns all elements to it.
    """
    counts = np.diff(offsets)
    sketches = np.full((len(counts), size), _EMPTY_BIN)
    unfilled_rows = np.flatnonzero(counts)
    for round_idx in range(size):
        if not len(unfilled_rows):
            break
        hashes = rehash(
            elements[concat_ranges(offsets[unfilled_rows], counts[unfilled_rows])],
            round_idx,
        )
        bins = np.repeat(unfilled_rows * size, counts[unfilled_rows]) + hash_to_buckets(
            hashes, size
        )
        np.minimum.at(
            sketches.reshape(-1),
            bins,
            hashes & np.uint64(2**32 - 1) | np.uint64(round_idx << 32),
        )
        unfilled_rows = unfilled_rows[sketches[unfilled_rows].max(axis=1) == _EMPTY_BIN]

    row_idx, bins = np.nonzero(sketches[unfilled_rows] == _EMPTY_BIN)
    row_idx = unfilled_rows[row_idx]
    hashes = rehash(
        elements[concat_ranges(offsets[row_idx], counts[row_idx])],
        np.repeat(size + bins, counts[row_idx]),
    )
    sketches[row_idx, bins] = np.minimum.reduceat(
        hashes, lengths_to_offsets(counts[row_idx])[:-1]
    )
    return sketches


def compute_band_keys(sketches: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per band of each sketch. Keys include the band index, so only corresponding bands match."""
    bands = sketches.reshape(len(sketches), -1, band_width)
    keys = np.zeros(bands.shape[:2], np.uint64)
    for coordinate in range(band_width):
        keys = rehash(keys ^ bands[:, :, coordinate], np.arange(bands.shape[1]))
    return keys


def compute_intersection_sizes(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes for a block of sets. Diagonal values are not meaningful."""
    order = np.argsort(elements)
    is_first = group_start_mask(elements[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    row_idx = element_row_indices(counts)[order[is_shared]]
    col_idx = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(counts), len(counts)), np.int64)
    chunk_starts = np.flatnonzero(group_start_mask(col_idx // _MATRIX_COLUMNS))
    for start, end in pairwise([*chunk_starts, len(col_idx)]):
        incidence = np.zeros(
            (len(counts), col_idx[end - 1] - col_idx[start] + 1), np.float32
        )
        incidence[row_idx[start:end], col_idx[start:end] - col_idx[start]] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
