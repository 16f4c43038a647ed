"""Remove long byte strings that occur more than once, using partitioned suffix arrays.

The suffix array of a whole corpus does not fit on one machine, so equal strings are co-located first:

1. *Anchor.* A window's anchor (minimizer) is the smallest hash of its short substrings, so equal windows
   have equal anchors. Consecutive windows usually share an anchor and form one *fragment*.
2. *Route.* Fragments are bucketed by anchor. Fragments whose anchor occurs only once cannot
   contain a duplicate and are filtered out.
3. *Sort.* Each bucket builds a suffix array over its distinct fragments. A window that matches an
   adjacent entry over its full length is a duplicate.
4. *Merge.* Hot anchors are salted across several buckets. Each of these emits a 128-bit digest per
   distinct window, and a window whose digest appears more than once is also a duplicate.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.arrays import (
    BASE,
    interval_mask,
    slice_batches,
    mix64,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    find_row_indices,
    find_true_runs,
    sliding_windows,
)
from starcast.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    compute_split_size,
    stored,
    with_group_aggregates,
)
from starcast.llm.spans import TOTAL_SPAN_LENGTH, SPANS_TYPE, merge_spans, with_spans
from starcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from starcast.llm.words import Texts, sliding_uint64
from starcast.session import get_shuffle_partitions

# Bytes hashed per anchor, enough that unrelated texts rarely share one. Must be a multiple of 8.
ANCHOR_BYTES = 32
# Target total size of the fragments in one bucket, from which one suffix array is built.
BUCKET_BYTES = 2**20

# Delimits fragments. This byte never occurs in UTF-8, so a run of equal bytes cannot extend past a fragment.
_SEPARATOR = b"\xff"
_FRAGMENTS_SCHEMA = "doc_id BIGINT, checksum INT, start INT, stop INT, anchor BIGINT"
_MATCHES_SCHEMA = "doc_id BIGINT, checksum INT, start INT, stop INT, digest BINARY"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, anchor_limit: int = 4096
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that also occurs at another position in any document.

    All occurrences are removed, including overlapping ones. Matches are computed on the original input and
    never cross document boundaries. An anchor with more than ``anchor_limit`` fragments, or too many for
    its partition, is salted across several tasks, which does not affect the result.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the merged byte ranges
    removed, zero-based and half-open) and ``kept_bytes``. The last is binary because a span can start
    or end inside a multi-byte character.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep all their text.
    Rows that share an id are separate documents, so all the text of a duplicate row counts as repeated. A long
    text is read in full by one task, which needs about 33 times its size in memory. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    texts_df = select_keyed_texts(docs)
    non_null_id_df = texts_df.where("doc_id IS NOT NULL")
    fragments = stored(
        non_null_id_df.mapInArrow(
            lambda batches: _split_into_fragments(batches, min_bytes), _FRAGMENTS_SCHEMA
        )
    )
    candidates_df = with_group_aggregates(fragments.frame, ["anchor"], "n > 1")
    bucketed_df = _assign_buckets(
        candidates_df,
        non_null_id_df,
        compute_split_size(fragments, fragments.size.rows, anchor_limit),
    )
    matches_df = stored(
        bucketed_df.groupBy("bucket").applyInArrow(
            lambda rows: _find_repeated_ranges(rows, min_bytes), _MATCHES_SCHEMA
        )
    ).frame

    # Each bucket emits a digest at most once, so these window partitions are small.
    digest_counts_df = matches_df.where("digest IS NOT NULL").selectExpr(
        "*", "count(*) OVER (PARTITION BY digest) AS n"
    )
    spans_df = matches_df.where("digest IS NULL").unionByName(
        digest_counts_df.where("n > 1").drop("n")
    )
    deduped_df = with_spans(texts_df, spans_df).mapInArrow(
        _remove_spans,
        f"doc_id BIGINT, n_bytes BIGINT, spans {SPANS_TYPE}, kept_bytes BINARY",
    )
    return deduped_df.selectExpr(
        "doc_id", "n_bytes", f"{TOTAL_SPAN_LENGTH} AS n_removed", "spans", "kept_bytes"
    )


def _assign_buckets(
    candidates_df: DataFrame, texts_df: DataFrame, anchor_limit: int
) -> DataFrame:
    """Add each fragment's bytes and bucket id. ``dealt`` flags fragments whose anchor is salted across buckets."""
    salt_expr = f"pmod(xxhash64(doc_id, start), ceil(n / {anchor_limit}))"
    routed = stored(
        candidates_df.selectExpr(
            *ROW_KEY,
            "start",
            "stop",
            f"hash(anchor, {salt_expr}) AS route",
            f"n > {anchor_limit} AS dealt",
        ),
        length="coalesce(sum(stop - start), 0)",
    )
    n_buckets = max(
        math.ceil(routed.totals["length"] / BUCKET_BYTES),
        2 * get_shuffle_partitions(texts_df.sparkSession),
    )
    fragment_lists_df = routed.frame.groupBy(*ROW_KEY).agg(
        *named_columns(wanted="collect_set(struct(start, stop, route, dealt))")
    )
    exploded_df = texts_df.join(
        fragment_lists_df.hint("merge"), list(ROW_KEY)
    ).selectExpr(*ROW_KEY, "body", "inline(wanted)")
    fragment_expr = "substring(body, start + 1, stop - start) AS fragment"
    return exploded_df.selectExpr(
        f"pmod(route, {n_buckets}) AS bucket", *ROW_KEY, "start", "dealt", fragment_expr
    )


def _split_into_fragments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into fragments, one per anchor occurrence, even in periodic text."""
    anchor_length = min(ANCHOR_BYTES, width // 8 * 8)
    hashes_per_window = width - anchor_length + 1
    for batch in slice_batches(batches, 2**17):
        texts = Texts.of(batch["body"])
        if len(texts.data) < width:
            continue
        hashes = _hash_substrings(texts.data, anchor_length)
        anchors = _sliding_minimum(hashes, hashes_per_window)
        fits_window = np.diff(texts.offsets) >= width
        is_valid_start = interval_mask(
            len(anchors),
            texts.offsets[:-1][fits_window],
            texts.offsets[1:][fits_window] - width + 1,
        )
        anchor_changed = anchors[1:] != anchors[:-1]
        # Also split where the anchor leaves the window and an equal hash replaces it. One split per window width is enough.
        repeat_splits = np.flatnonzero(
            ~anchor_changed & (hashes[: len(anchor_changed)] == anchors[:-1])
        )
        repeat_splits = _downsample_positions(
            repeat_splits,
            find_true_runs(is_valid_start, np.flatnonzero(anchor_changed) + 1)[0],
            width,
        )
        starts, stops = find_true_runs(
            is_valid_start,
            np.concatenate([np.flatnonzero(anchor_changed), repeat_splits]) + 1,
        )
        row_idx = find_row_indices(texts.offsets, starts)
        yield pa.record_batch(
            {
                **{key: batch[key].take(row_idx) for key in ROW_KEY},
                "start": (starts - texts.offsets[row_idx]).astype(np.int32),
                "stop": (stops - texts.offsets[row_idx] + width - 1).astype(np.int32),
                "anchor": anchors[starts].view(np.int64),
            }
        )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    chunk_hashes = mix64(sliding_uint64(data).copy())
    count = len(data) - length + 1
    hashes = chunk_hashes[:count]
    for offset in range(8, length, 8):
        hashes = hashes * np.uint64(BASE) + chunk_hashes[offset : offset + count]
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _downsample_positions(
    positions: np.ndarray, run_starts: np.ndarray, spacing: int
) -> np.ndarray:
    """Keep the first position in each interval of length ``spacing`` within each run."""
    interval_keys = (
        np.searchsorted(run_starts, positions, "right") << 32 | positions // spacing
    )
    return positions[np.unique(interval_keys, return_index=True)[1]]


def _find_repeated_ranges(rows: pa.Table, width: int) -> pa.Table:
    """Return the duplicate byte ranges in one bucket's fragments, plus window digests for cross-bucket matching."""
    encoded = rows["fragment"].combine_chunks().dictionary_encode()
    fragment_ids = encoded.indices.to_numpy()
    distinct_fragments = Texts.of(
        pc.binary_join_element_wise(encoded.dictionary, b"", _SEPARATOR)
    )
    starts, counts = sliding_windows(
        distinct_fragments.offsets, width + len(_SEPARATOR)
    )
    occurrences = np.zeros(len(distinct_fragments.data), np.int32)
    occurrences[starts] = np.repeat(np.bincount(fragment_ids), counts)

    suffixes = build_suffix_array(distinct_fragments.data, width)
    suffixes = suffixes[occurrences[suffixes] > 0]
    is_group_start = np.append(
        True, compute_lcp_array(distinct_fragments.data, suffixes, width) < width
    )
    group_ids = np.cumsum(is_group_start) - 1
    is_duplicate = np.zeros(len(distinct_fragments.data), bool)
    is_duplicate[suffixes] = (
        np.bincount(group_ids, occurrences[suffixes])[group_ids] > 1
    )

    def build_match_table(
        row_idx: np.ndarray,
        first_start: np.ndarray,
        last_start: np.ndarray,
        digests: pa.Array,
    ) -> pa.Table:
        shift = (
            rows["start"].to_numpy()[row_idx]
            - distinct_fragments.offsets[fragment_ids[row_idx]]
        )
        start = (first_start + shift).astype(np.int32)
        stop = (last_start + shift + width).astype(np.int32)
        key_cols = {key: rows[key].take(row_idx) for key in ROW_KEY}
        return pa.table({**key_cols, "start": start, "stop": stop, "digest": digests})

    run_starts, run_stops = find_true_runs(is_duplicate, distinct_fragments.offsets)
    run_offsets = np.searchsorted(run_starts, distinct_fragments.offsets)
    run_idx = concat_ranges(
        run_offsets[fragment_ids], np.diff(run_offsets)[fragment_ids]
    )
    local_matches = build_match_table(
        element_row_indices(np.diff(run_offsets)[fragment_ids]),
        run_starts[run_idx],
        run_stops[run_idx] - 1,
        pa.nulls(len(run_idx), pa.binary()),
    )

    representatives = suffixes[is_group_start]
    row_idx = np.unique(fragment_ids, return_index=True)[1][
        element_row_indices(np.diff(distinct_fragments.offsets))[representatives]
    ]
    is_salted = rows["dealt"].to_numpy()[row_idx]
    digests = [
        hashlib.blake2b(
            distinct_fragments.data[pos : pos + width], digest_size=16
        ).digest()
        for pos in representatives[is_salted]
    ]
    return pa.concat_tables(
        [
            local_matches,
            build_match_table(
                row_idx[is_salted],
                *[representatives[is_salted]] * 2,
                pa.array(digests, pa.binary()),
            ),
        ]
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 2**17):
        texts = Texts.of(batch["body"])
        is_removed, spans = merge_spans(batch["spans"], texts.offsets)
        kept_bytes = Texts(
            texts.data[~is_removed], lengths_to_offsets(~is_removed)[texts.offsets]
        ).to_arrow()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": spans,
                "kept_bytes": kept_bytes,
            }
        )
