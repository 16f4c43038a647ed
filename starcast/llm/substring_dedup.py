"""Exact substring deduplication against earlier documents, using fixed-size blocks as anchors.

Documents are split into blocks of half the minimum match length, so every duplicate passage contains
a complete block of the document in which it first occurs.

1. *Index.* Hash-partition the blocks into shards, keeping the earliest occurrence of each block.
2. *Probe.* Look up every block-sized sliding window in its shard.
3. *Extend.* Compare the words around each hit, one by one, with those around the indexed block
   to find the maximal exact matches.
4. *Resolve.* A block can occur in several contexts, but the index stores only the earliest. Windows
   that extension did not match are therefore grouped by 128-bit fingerprint. Each group always
   includes the window's first occurrence, since its own block produces such a hit too.

This avoids comparing a block with all its other occurrences, however frequent it is.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from starcast.functions.sql import named_columns
from starcast.llm.arrays import (
    BASE,
    SECOND_BASE,
    hash_to_buckets,
    interval_mask,
    group_start_mask,
    flatten_lists,
    slice_batches,
    lengths_to_offsets,
    element_row_indices,
    concat_ranges,
    rehash,
    find_row_indices,
    find_true_runs,
    sequence_hashes,
    sliding_windows,
)
from starcast.llm.corpus import (
    ROW_KEY,
    select_keyed_texts,
    stored,
    with_group_aggregates,
)
from starcast.llm.spans import TOTAL_SPAN_LENGTH, SPANS_TYPE, merge_spans, with_spans
from starcast.llm.words import Texts, Words
from starcast.operators.lookup import Dimension, lookup
from starcast.session import get_shuffle_partitions

# There is one probe per word in the corpus, so probes are shuffled in compressed packs (about six
# bytes per probe) instead of one per row. A task buffers this many records before packing them.
RECORDS_PER_FLUSH = 2**20
# To limit skew, a shard with more than this multiple of the average load is served by several tasks.
HOT_SHARD_FACTOR = 1.5
# Hits with the same alignment are extended together, in segments of at most this many words.
SEED_LENGTH_WORDS = 256

_PROBE_DTYPE = np.dtype(
    [("check", "<u4"), ("doc_id", "<i8"), ("checksum", "<i4"), ("word", "<i4")]
)
_BLOCK_DTYPE = np.dtype([*_PROBE_DTYPE.descr, ("from_byte", "<i4"), ("to_byte", "<i4")])
_PACKED_SCHEMA = "route INT, records INT, pack BINARY"
_HITS_SCHEMA = (
    "doc_id BIGINT, checksum INT, word INT, "
    "ref_doc_id BIGINT, ref_checksum INT, ref_word INT, ref_from_byte INT, ref_to_byte INT"
)
_MATCHES_SCHEMA = (
    "doc_id BIGINT, checksum INT, start INT, stop INT, high BIGINT, low BIGINT"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 13, shard_bytes: int = 32 * 2**20
) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Matches are computed on the
    original input, and repeats within a single document are kept. Each index shard covers ``shard_bytes``
    of text and needs about three times that much task memory; set it as high as the executors allow.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (the removed word
    ranges, zero-based and half-open) and ``kept_text`` (the remaining words joined by single spaces).

    Null text is treated as empty. Rows with a null id are excluded from matching and keep all their words.
    Rows that share an id are processed independently, and none counts as earlier than another. A long
    text is read in full by one task, and its windows are distributed across all shards. Other columns are
    ignored, and empty input produces an empty result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts_df = select_keyed_texts(docs)
    texts_dim = Dimension.measure(texts_df.where("doc_id IS NOT NULL"), *ROW_KEY)
    layout = _IndexLayout(
        min_words,
        max(
            get_shuffle_partitions(docs.sparkSession),
            math.ceil(texts_dim.bytes / shard_bytes),
        ),
    )

    seeds_df = _attach_reference_words(
        _find_seed_hits(texts_dim.frame, layout), texts_dim, layout
    )
    seeded_df = texts_dim.frame.join(seeds_df.hint("merge"), list(ROW_KEY))
    matches_df = stored(
        seeded_df.mapInArrow(
            lambda batches: _extend_seeds(batches, layout), _MATCHES_SCHEMA
        )
    ).frame
    unresolved_df = with_group_aggregates(
        matches_df.where("high IS NOT NULL"),
        ("high", "low"),
        "n > 1",
        first_id="min(doc_id)",
    )
    resolved_df = unresolved_df.where("doc_id > first_id").select(*matches_df.columns)

    annotated_df = with_spans(
        texts_df, matches_df.where("high IS NULL").unionByName(resolved_df)
    )
    deduped_df = annotated_df.mapInArrow(
        _remove_spans, f"doc_id BIGINT, n_words BIGINT, spans {SPANS_TYPE}, kept BINARY"
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_words",
        f"{TOTAL_SPAN_LENGTH} AS n_removed",
        "spans",
        "string(kept) AS kept_text",
    )


@dataclass(frozen=True)
class _IndexLayout:
    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    @property
    def margin(self) -> int:
        """Maximum number of words by which a window can extend past a block it contains."""
        return self.window - self.block


def _find_seed_hits(texts_df: DataFrame, layout: _IndexLayout) -> DataFrame:
    """Return the windows that match an indexed block, with that block's location. Each task serves one shard."""
    index_df = stored(
        texts_df.mapInArrow(
            lambda batches: _build_index_batches(batches, layout),
            f"{_PACKED_SCHEMA}, blocks BIGINT",
        )
    ).frame
    shard_load = np.zeros(layout.shards)
    for shard, n_blocks in index_df.groupBy("route").sum("blocks").collect():
        shard_load[shard] = n_blocks
    tasks_per_shard = np.maximum(
        np.ceil(shard_load / max(HOT_SHARD_FACTOR * shard_load.mean(), 1)), 1
    ).astype(np.int64)

    replicas_df = index_df.mapInArrow(
        lambda batches: _replicate_index_to_tasks(batches, tasks_per_shard),
        _PACKED_SCHEMA,
    )
    probes_df = texts_df.mapInArrow(
        lambda batches: _build_probe_batches(batches, layout, tasks_per_shard),
        _PACKED_SCHEMA,
    )
    combined_df = replicas_df.selectExpr("*", "false AS probing").unionByName(
        probes_df.selectExpr("*", "true AS probing")
    )
    index_first_df = combined_df.repartitionById(
        int(tasks_per_shard.sum()), "route"
    ).sortWithinPartitions("probing")
    return index_first_df.mapInArrow(
        lambda batches: _match_probes(batches, layout), _HITS_SCHEMA
    )


def _attach_reference_words(
    hits_df: DataFrame, texts_dim: Dimension, layout: _IndexLayout
) -> DataFrame:
    """Collect each document's seeds: a range of hits, the surrounding reference words and their aligned start position."""
    alignment_cols = named_columns(
        shift="word - ref_word", stretch=f"word DIV {SEED_LENGTH_WORDS}"
    )
    seeds_df = hits_df.groupBy(
        *ROW_KEY, "ref_doc_id", "ref_checksum", *alignment_cols
    ).agg(
        *named_columns(
            first_hit="min(word)",
            last_hit="max(word)",
            from_byte="min(ref_from_byte)",
            to_byte="max(ref_to_byte)",
        )
    )
    ref_dim = replace(
        texts_dim, frame=texts_dim.frame.toDF("ref_doc_id", "ref_checksum", "body")
    )
    enriched_df = lookup(
        stored(seeds_df).frame,
        ref_dim.keyed_by("ref_doc_id", "ref_checksum"),
        how="inner",
    ).selectExpr(
        *ROW_KEY,
        "first_hit",
        "last_hit",
        "ref_doc_id < doc_id AS earlier",
        f"greatest(first_hit - {layout.margin}, shift) AS opposite",
        "substring(body, from_byte + 1, to_byte - from_byte) AS words",
    )
    agg_cols = named_columns(
        seeds="collect_list(struct(first_hit, last_hit, earlier, opposite, words))"
    )
    return stored(enriched_df).frame.groupBy(*ROW_KEY).agg(*agg_cols)


def _build_index_batches(
    batches: Iterable[pa.RecordBatch], layout: _IndexLayout
) -> Iterator[pa.RecordBatch]:
    def extract_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(batch["body"])
        words = Words.between_spaces(texts)
        counts = words.counts // layout.block
        doc_starts = np.repeat(words.offsets[:-1], counts)
        doc_ends = np.repeat(words.offsets[1:], counts)
        starts = doc_starts + layout.block * concat_ranges(
            np.zeros_like(counts), counts
        )
        blocks, shards = _build_block_records(
            _BLOCK_DTYPE, batch, words, starts, counts, layout
        )
        byte_offsets = np.repeat(texts.offsets[:-1], counts)
        blocks["from_byte"] = (
            words.starts[np.maximum(starts - layout.margin, doc_starts)] - byte_offsets
        )
        blocks["to_byte"] = (
            words.ends[np.minimum(starts + layout.window, doc_ends) - 1] - byte_offsets
        )
        return blocks, shards

    for blocks, shards in _coalesce_chunks(map(extract_blocks, slice_batches(batches))):
        earliest_idx = _select_earliest_blocks(blocks, shards << 32 | blocks["check"])
        shard_load = np.bincount(shards)
        yield _pack_records(
            blocks.take(earliest_idx), shards[earliest_idx]
        ).append_column("blocks", pa.array(shard_load[shard_load > 0]))


def _build_probe_batches(
    batches: Iterable[pa.RecordBatch], layout: _IndexLayout, tasks_per_shard: np.ndarray
) -> Iterator[pa.RecordBatch]:
    route_offsets = lengths_to_offsets(tasks_per_shard)

    def extract_probes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(Texts.of(batch["body"]))
        probes, shards = _build_block_records(
            _PROBE_DTYPE,
            batch,
            words,
            *sliding_windows(words.offsets, layout.block),
            layout,
        )
        routes = route_offsets[shards]
        hot_idx = np.flatnonzero(tasks_per_shard[shards] > 1)
        salt = hash_to_buckets(
            rehash(probes["doc_id"][hot_idx].view(np.uint64), probes["word"][hot_idx]),
            2**31,
        )
        routes[hot_idx] += salt % tasks_per_shard[shards[hot_idx]]
        return probes, routes.astype(np.min_scalar_type(route_offsets[-1]))

    for probes, routes in _coalesce_chunks(map(extract_probes, slice_batches(batches))):
        yield _pack_records(probes, routes)


def _replicate_index_to_tasks(
    batches: Iterable[pa.RecordBatch], tasks_per_shard: np.ndarray
) -> Iterator[pa.RecordBatch]:
    route_offsets = lengths_to_offsets(tasks_per_shard).astype(np.int32)
    for batch in batches:
        shards = batch["route"].to_numpy()
        for replica in range(tasks_per_shard[shards].max(initial=0)):
            routed_batch = batch.drop_columns("blocks").set_column(
                0, "route", pa.array(route_offsets[shards] + replica)
            )
            yield routed_batch.filter(tasks_per_shard[shards] > replica)


def _build_block_records(
    dtype: np.dtype,
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    counts: np.ndarray,
    layout: _IndexLayout,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a record and a shard id for the block at each start. ``counts`` is the number of blocks per document."""
    hashes = sequence_hashes(words.hashes(), starts, starts + layout.block)
    records = np.empty(len(starts), dtype)
    records["check"] = hashes
    records["word"] = starts - np.repeat(words.offsets[:-1], counts)
    for key in ROW_KEY:
        records[key] = np.repeat(batch[key].to_numpy(), counts)
    return records, hash_to_buckets(hashes, layout.shards)


def _select_earliest_blocks(blocks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of the earliest block for each key, sorted by key."""
    order = np.lexsort((blocks["word"], blocks["checksum"], blocks["doc_id"], keys))
    return order[group_start_mask(keys[order])]


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[list[np.ndarray]]:
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk[0])
        if count >= RECORDS_PER_FLUSH:
            merged, buffer, count = (
                [np.concatenate(column) for column in zip(*buffer)],
                [],
                0,
            )
            yield merged
    if count:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _pack_records(records: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
    """Compress records into one row per route. Transposing them into byte planes makes ids highly compressible."""
    order = np.argsort(routes, kind="stable")
    group_starts = np.flatnonzero(group_start_mask(routes[order]))
    groups = np.split(
        records.take(order).view(np.uint8).reshape(len(records), -1), group_starts[1:]
    )
    codec = pa.Codec("zstd", 1)
    return pa.record_batch(
        {
            "route": routes[order[group_starts]].astype(np.int32),
            "records": pa.array(map(len, groups), pa.int32()),
            "pack": pa.array(
                [codec.compress(group.T.tobytes(), asbytes=True) for group in groups],
                pa.binary(),
            ),
        }
    )


def _unpack_records(batch: pa.RecordBatch, dtype: np.dtype) -> Iterator[np.ndarray]:
    for count, payload in zip(batch["records"].to_pylist(), batch["pack"]):
        byte_planes = np.frombuffer(
            pa.decompress(payload.as_buffer(), count * dtype.itemsize, "zstd"), np.uint8
        )
        yield byte_planes.reshape(dtype.itemsize, count).T.ravel().view(dtype)


def _match_probes(
    batches: Iterable[pa.RecordBatch], layout: _IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Load one shard's index, then stream its probes and look them up in the index."""
    index = np.empty(0, _BLOCK_DTYPE)
    prefix_bitmap = np.zeros(2**24, bool)
    for batch in batches:
        if index_chunks := list(
            _unpack_records(batch.filter(pc.invert(batch["probing"])), _BLOCK_DTYPE)
        ):
            index = np.concatenate([index, *index_chunks])
            index = index.take(_select_earliest_blocks(index, index["check"]))
            prefix_bitmap[index["check"] >> 8] = True
        candidates = [
            probes.compress(prefix_bitmap[probes["check"] >> 8])
            for probes in _unpack_records(batch.slice(len(index_chunks)), _PROBE_DTYPE)
        ]
        if not candidates:
            continue
        probes = np.concatenate(candidates)
        blocks = index.take(
            np.searchsorted(index["check"], probes["check"]), mode="clip"
        )
        # Within the earliest document, only other block-aligned occurrences matter, as they may have a different context.
        is_other_position = (blocks["word"] != probes["word"]) | (
            blocks["checksum"] != probes["checksum"]
        )
        is_same_doc_block = (
            (blocks["doc_id"] == probes["doc_id"])
            & is_other_position
            & (probes["word"] % layout.block == 0)
        )
        is_hit = (blocks["check"] == probes["check"]) & (
            (blocks["doc_id"] < probes["doc_id"]) | is_same_doc_block
        )
        probe_cols = {name: probes[name][is_hit] for name in _PROBE_DTYPE.names[1:]}
        yield pa.record_batch(
            probe_cols
            | {f"ref_{name}": blocks[name][is_hit] for name in _BLOCK_DTYPE.names[1:]}
        )


def _extend_seeds(
    batches: Iterable[pa.RecordBatch], layout: _IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Compare documents with their seeds. Yield confirmed duplicate spans, and unresolved windows with their fingerprints."""
    for batch in slice_batches(batches):
        words = Words.between_spaces(Texts.of(batch["body"]))
        seeds, seed_counts = flatten_lists(batch["seeds"])
        ref_words = Words.between_spaces(Texts.of(seeds.field("words")))
        row_idx = np.repeat(element_row_indices(seed_counts), ref_words.counts)
        aligned_idx = words.offsets[row_idx] + concat_ranges(
            seeds.field("opposite").to_numpy(), ref_words.counts
        )
        in_bounds = (aligned_idx >= words.offsets[row_idx]) & (
            aligned_idx < words.offsets[row_idx + 1]
        )
        is_equal = pc.equal(
            words.to_arrow().take(np.where(in_bounds, aligned_idx, 0)),
            ref_words.to_arrow(),
        )

        is_match = _find_window_starts(
            in_bounds & np.asarray(is_equal), ref_words.offsets, layout.window
        )
        is_earlier = np.repeat(np.asarray(seeds.field("earlier")), ref_words.counts)
        is_duplicate = (
            np.bincount(aligned_idx[is_match & is_earlier], minlength=len(words)) > 0
        )
        candidate_starts = _get_candidate_windows(
            seeds, element_row_indices(seed_counts), words, layout
        )
        is_unresolved = np.bincount(
            candidate_starts, minlength=len(words)
        ) > np.bincount(aligned_idx[is_match], minlength=len(words))

        starts, stops = find_true_runs(is_duplicate, words.offsets)
        null_fingerprints = [pa.nulls(len(starts), pa.int64())] * 2
        yield _build_match_batch(
            batch, words, starts, stops + layout.window - 1, *null_fingerprints
        )
        starts, hashes = np.flatnonzero(is_unresolved & ~is_duplicate), words.hashes()
        stops = starts + layout.window
        fingerprint_halves = (
            sequence_hashes(hashes, starts, stops, base).view(np.int64)
            for base in (BASE, SECOND_BASE)
        )
        yield _build_match_batch(batch, words, starts, stops, *fingerprint_halves)


def _get_candidate_windows(
    seeds: pa.StructArray, row_idx: np.ndarray, words: Words, layout: _IndexLayout
) -> np.ndarray:
    """For each seed, return the start positions of the document windows that could contain one of its hits."""
    first_start = np.maximum(seeds.field("first_hit").to_numpy() - layout.margin, 0)
    last_start = np.minimum(
        seeds.field("last_hit").to_numpy(), words.counts[row_idx] - layout.window
    )
    return concat_ranges(
        words.offsets[row_idx] + first_start,
        np.maximum(last_start - first_start + 1, 0),
    )


def _find_window_starts(
    mask: np.ndarray, boundaries: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask marking the start of every window that fits within a single true run of ``mask``."""
    starts, stops = find_true_runs(mask, boundaries)
    fits_window = stops - starts >= width
    return interval_mask(len(mask), starts[fits_window], stops[fits_window] - width + 1)


def _build_match_batch(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    stops: np.ndarray,
    high,
    low,
) -> pa.RecordBatch:
    row_idx = find_row_indices(words.offsets, starts)
    start, stop = (
        (bound - words.offsets[row_idx]).astype(np.int32) for bound in (starts, stops)
    )
    key_cols = {key: batch[key].take(row_idx) for key in ROW_KEY}
    return pa.record_batch(
        {**key_cols, "start": start, "stop": stop, "high": high, "low": low}
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = Words.between_spaces(Texts.of(batch["body"]))
        is_removed, spans = merge_spans(batch["spans"], words.offsets)
        kept_words = pa.ListArray.from_arrays(
            lengths_to_offsets(~is_removed)[words.offsets],
            words.to_arrow().filter(~is_removed),
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "spans": spans,
                "kept": pc.binary_join(kept_words, b" "),
            }
        )
