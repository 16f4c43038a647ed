"""Pairwise dot products between the movies of two chunks, computed and aggregated within one task.

Movie pairs are generated by users who rated both, so the cost is the sum of squared rating counts per user.
Heavy users account for most of it, which prefix filtering avoids. Each movie *reserves* its heaviest users,
at most ``min_common - 1`` of them. Any two neighbours then share a user who is not reserved by both, and who
generates the candidate pair. A user can therefore skip pairs in which both movies reserve them; those
products are added back from the reserved entries, only for candidates with enough common users.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise, product

import numpy as np
import pyarrow as pa

from starcast.kernels.columns import as_bytes, from_bytes

CHUNK_SCHEMA = "chunk INT, cells BINARY"
# Movies ``a`` and ``b`` have ``n`` common users, dot product ``dot`` and product of L2 norms ``norms``.
# ``is_part`` marks a partial aggregate, emitted when either movie is split across chunks.
PAIR_SCHEMA = "a BIGINT, b BIGINT, n BIGINT, dot DOUBLE, norms DOUBLE, is_part BOOLEAN"

# Approximate number of products per batch, small enough to fit in the CPU cache.
_PRODUCTS_PER_BATCH = 2**16
# Pairs that can't reach the top k are pruned after this many new pairs have been buffered.
_MAX_BUFFERED_PAIRS = 2**20
# Cosine similarities closer than this may tie after rounding.
_TIE_TOLERANCE = 2e-9

_Chunk = dict[str, np.ndarray]
# Parallel arrays: the chunk-local indices of both movies, their common user count and their dot product.
_Pairs = tuple[np.ndarray, ...]


def pack_chunk(
    entries: pa.Table, min_common: int, heavy_user_threshold: int
) -> pa.Table:
    """Serialize a chunk's matrix entries into one row, sorted by user. ``norm`` is set only for split movies."""
    movie_ids, movie_idx = np.unique(
        entries["movie_id"].to_numpy(), return_inverse=True
    )
    values = entries["value"].to_numpy()
    has_norm = entries["norm"].is_valid().to_numpy()
    norms = np.sqrt(np.bincount(movie_idx, values**2))
    is_split = np.zeros(len(movie_ids), bool)
    norms[movie_idx[has_norm]], is_split[movie_idx[has_norm]] = (
        entries["norm"].drop_null().to_numpy(),
        True,
    )
    is_eligible = ((is_split | (np.bincount(movie_idx) >= min_common)) & (norms > 0))[
        movie_idx
    ]
    movie_idx = movie_idx[is_eligible]
    values = values[is_eligible]
    user_ids, user_idx, counts = np.unique(
        entries["user_id"].to_numpy()[is_eligible],
        return_inverse=True,
        return_counts=True,
    )

    reserved_idx = np.flatnonzero(
        (counts[user_idx] > heavy_user_threshold) & ~is_split[movie_idx]
    )
    reserved_idx = reserved_idx[
        np.lexsort(
            (
                user_idx[reserved_idx],
                -counts[user_idx[reserved_idx]],
                movie_idx[reserved_idx],
            )
        )
    ]
    rank = np.arange(len(reserved_idx)) - np.searchsorted(
        movie_idx[reserved_idx], movie_idx[reserved_idx]
    )
    reserved_idx = reserved_idx[rank < min_common - 1]
    rank = rank[rank < min_common - 1]
    shape = (rank.max(initial=-1) + 1, len(movie_ids))
    is_reserved = np.zeros(len(movie_idx), bool)
    reserve_users = np.zeros(shape, np.int64)
    reserve_values = np.full(shape, np.nan)
    (
        reserve_users[rank, movie_idx[reserved_idx]],
        reserve_values[rank, movie_idx[reserved_idx]],
    ) = (user_ids[user_idx[reserved_idx]], values[reserved_idx])
    is_reserved[reserved_idx] = True

    order, _ = _sort_with_indices(2 * user_idx + is_reserved)
    packed = as_bytes(
        ids=movie_ids,
        norms=norms,
        is_split=is_split,
        needed=np.where(
            is_split,
            0,
            min_common - np.bincount(movie_idx[reserved_idx], minlength=len(movie_ids)),
        ).astype(np.int32),
        reserve_users=reserve_users,
        reserve_values=reserve_values,
        users=user_ids,
        counts=counts.astype(np.int32),
        free=np.bincount(user_idx[~is_reserved], minlength=len(user_ids)).astype(
            np.int32
        ),
        movie=movie_idx[order].astype(np.int32),
        values=values[order],
        reserved=is_reserved[order],
    )
    return pa.table({"chunk": entries["chunk"][:1], "cells": [packed]}).slice(
        0, int(is_eligible.any())
    )


def find_top_k_pairs(
    chunk_pairs: Iterable[pa.RecordBatch], k: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    """Yield all movie pairs that could be in either movie's top ``k`` by cosine similarity.

    Each input row holds two ``CHUNK_SCHEMA`` records. The output follows ``PAIR_SCHEMA``.
    """
    for batch in chunk_pairs:
        for left_id, left, right_id, right in zip(*batch.columns):
            yield from _find_chunk_top_k_pairs(
                from_bytes(left), from_bytes(right), left_id == right_id, k, min_common
            )


def _find_chunk_top_k_pairs(
    left: _Chunk, right: _Chunk, is_self_join: bool, k: int, min_common: int
) -> Iterator[pa.RecordBatch]:
    def to_record_batch(pairs: _Pairs, is_partial: bool) -> pa.RecordBatch:
        a, b, n, dot = pairs
        stats = {
            "n": n,
            "dot": dot,
            "norms": left["norms"][a] * right["norms"][b],
            "is_part": np.full(len(a), is_partial),
        }
        return pa.record_batch({"a": left["ids"][a], "b": right["ids"][b], **stats})

    def prune_to_top_k(buffer: list[_Pairs]) -> _Pairs:
        a, b, _, dot = pairs = tuple(map(np.concatenate, zip(*buffer)))
        cosine = dot / (left["norms"][a] * right["norms"][b])
        movie_idx = np.append(a, b if is_self_join else b + len(left["ids"]))
        return _filter_columns(
            pairs,
            _top_k_mask(movie_idx, np.tile(cosine, 2), k).reshape(2, -1).any(axis=0),
        )

    buffer, num_added, num_retained = [], 0, 0
    for pairs in _inner_products(left, right):
        a, b, n, dot = pairs = (
            _filter_columns(pairs, pairs[0] < pairs[1]) if is_self_join else pairs
        )
        is_partial = left["is_split"][a] | right["is_split"][b]
        if is_partial.any():
            yield to_record_batch(_filter_columns(pairs, is_partial), True)
        buffer.append(
            _filter_columns(pairs, ~is_partial & (n >= min_common) & (dot > 0))
        )
        num_added += len(buffer[-1][0])
        if num_added > _MAX_BUFFERED_PAIRS + num_retained:
            buffer, num_added = [prune_to_top_k(buffer)], 0
            num_retained = len(buffer[0][0])
    if buffer:
        yield to_record_batch(prune_to_top_k(buffer), False)


def _inner_products(left: _Chunk, right: _Chunk) -> Iterator[_Pairs]:
    """Yield complete counts and dot products for pairs that may have enough common users, batched by ``left`` movie."""
    match_idx = np.searchsorted(right["users"], left["users"]).clip(
        max=len(right["users"]) - 1
    )
    common_users = np.flatnonzero(right["users"][match_idx] == left["users"])
    entry_idx = _concat_ranges(
        _start_offsets(left["counts"])[common_users], left["counts"][common_users]
    )
    order, movie_idx = _sort_with_indices(left["movie"][entry_idx].astype(np.int64))
    entry_idx = entry_idx[order]
    user_idx = np.repeat(match_idx[common_users], left["counts"][common_users])[order]
    # A user's reserved entries are sorted last, so the unreserved ones are a prefix of the same range.
    starts = _start_offsets(right["counts"])[user_idx]
    sizes = np.where(
        left["reserved"][entry_idx], right["free"][user_idx], right["counts"][user_idx]
    )

    movie_starts = _group_start_indices(movie_idx)
    bits = len(right["ids"]).bit_length()
    min_needed = min(left["needed"].min(), right["needed"].min())
    for low, high in pairwise(
        [
            *movie_starts[
                _group_start_indices(
                    _start_offsets(sizes)[movie_starts] // _PRODUCTS_PER_BATCH
                )
            ],
            len(entry_idx),
        ]
    ):
        left_idx = np.repeat(np.arange(low, high), sizes[low:high])
        right_idx = _concat_ranges(starts[low:high], sizes[low:high])
        order, pair_keys = _sort_with_indices(
            movie_idx[left_idx] << bits | right["movie"][right_idx]
        )
        pair_starts = _group_start_indices(pair_keys)
        n = np.diff(pair_starts, append=len(pair_keys))
        pair_starts, n = _filter_columns((pair_starts, n), n >= min_needed)
        a = pair_keys[pair_starts] >> bits
        b = pair_keys[pair_starts] & 2**bits - 1
        a, b, pair_starts, n = _filter_columns(
            (a, b, pair_starts, n),
            n >= np.minimum(left["needed"][a], right["needed"][b]),
        )
        term_idx = order[_concat_ranges(pair_starts, n)]
        dot = np.add.reduceat(
            left["values"][entry_idx[left_idx[term_idx]]]
            * right["values"][right_idx[term_idx]],
            _start_offsets(n),
        )
        for i, j in product(
            range(len(left["reserve_users"])), range(len(right["reserve_users"]))
        ):
            reserved_products = (
                left["reserve_values"][i, a] * right["reserve_values"][j, b]
            )
            in_both = (
                left["reserve_users"][i, a] == right["reserve_users"][j, b]
            ) & ~np.isnan(reserved_products)
            n = n + in_both
            dot = dot + np.where(in_both, reserved_products, 0)
        yield a, b, n, dot


def _top_k_mask(movie_idx: np.ndarray, cosine: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest cosines per movie, including possible ties with the k-th."""
    counts = np.bincount(movie_idx)
    cutoff_idx = (_start_offsets(counts) + np.minimum(counts, k) - 1)[movie_idx]
    return (
        cosine >= cosine[np.lexsort((-cosine, movie_idx))][cutoff_idx] - _TIE_TOLERANCE
    )


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the argsort and sorted values of small non-negative keys.

    Each index is packed into the low bits of its key, so a plain sort yields both.
    """
    bits = len(keys).bit_length()
    packed = keys << bits | np.arange(len(keys))
    packed.sort()
    return packed & 2**bits - 1, packed >> bits


def _filter_columns(
    columns: tuple[np.ndarray, ...], mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    indices = np.flatnonzero(mask)
    return tuple(column[indices] for column in columns)


def _group_start_indices(sorted_keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_keys, prepend=-1) > 0)


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes, dtype=np.int64) - sizes


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    shifts = np.repeat(starts - _start_offsets(sizes), sizes)
    return shifts + np.arange(len(shifts))
