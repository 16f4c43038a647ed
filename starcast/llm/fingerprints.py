"""Compute Rabin-Karp fingerprints of the phrases in a text block, and resolve them back to text.

A *pointer* is the position of a phrase's first word in its block, and a *shard* is a range of fingerprints. Each block
emits one row per shard, with four bytes per phrase, and the shard returns a bitmap with one bit per phrase. Pointers
are never shuffled: a block always lists its phrases in the same order, so a bit's position identifies its pointer.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.arrays import (
    hash_to_buckets,
    group_start_mask,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    find_true_runs,
    sequence_hashes,
    sliding_windows,
)
from starcast.llm.words import Texts, Words

BLOCK_SCHEMA = "words BIGINT, packed BINARY"
COUNT_SCHEMA = "block BIGINT, shard INT, entries BINARY"
MARK_SCHEMA = "block BIGINT, shard INT, marks BINARY, marked BIGINT"
# A row with a null shard holds the pruned block used to count longer phrases, in ``BLOCK_SCHEMA`` format.
CANDIDATE_SCHEMA = f"shard INT, {BLOCK_SCHEMA}"
PHRASE_SCHEMA = "lang STRING, phrase STRING, n_words INT, count BIGINT"

# Word delimiters, and delimiters that also end a segment. Phrases never cross segment boundaries.
BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"
# Phrase lengths counted in the first pass: unigrams and bigrams.
SHORT_PHRASE_LENGTHS = range(1, 3)

_BYTE_KINDS = np.array(
    [1 if byte in BLANKS else 2 if byte in STOPS else 0 for byte in range(256)],
    np.uint8,
)
# An entry packs a fingerprint's low bits above a saturating count, whose maximum means "at least this many".
_KEY_BITS, _COUNT_BITS = 24, 8
_SATURATED_COUNT = 2**_COUNT_BITS - 1


@dataclass(frozen=True)
class Block:
    """Documents as dictionary-encoded ``words``, with segment offsets in ``pieces``.

    Each word id indexes ``spellings`` for its text and ``lang_of`` for its language's index in ``langs``.
    """

    langs: pa.Array
    lang_of: np.ndarray
    spellings: pa.Array
    words: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of_texts(cls, bodies: pa.Array, langs: pa.Array) -> "Block":
        """Build a block from texts and their languages, lowercasing ASCII letters."""
        texts = Texts.of(bodies).ascii_lower()
        langs = langs.dictionary_encode()
        byte_kinds = _BYTE_KINDS[texts.data]
        starts, ends = find_true_runs(byte_kinds == 0, texts.offsets)
        words = Words(texts.data, starts, ends, np.searchsorted(starts, texts.offsets))
        is_segment_start = np.zeros(len(words) + 1, bool)
        is_segment_start[words.offsets] = is_segment_start[
            np.searchsorted(starts, np.flatnonzero(byte_kinds == 2))
        ] = True

        encoded_words = words.to_arrow().dictionary_encode()
        lang_ids = np.repeat(langs.indices.to_numpy().astype(np.int64), words.counts)
        encoded_keys = pa.array(
            lang_ids << 32 | encoded_words.indices.to_numpy()
        ).dictionary_encode()
        vocab_keys = encoded_keys.dictionary.to_numpy()
        spellings = encoded_words.dictionary.take(vocab_keys & 2**32 - 1)
        return cls(
            langs.dictionary,
            vocab_keys >> 32,
            spellings,
            encoded_keys.indices.to_numpy(),
            np.flatnonzero(is_segment_start),
        )

    @classmethod
    def of_row(cls, row: pa.Table | pa.RecordBatch) -> "Block":
        """Deserialize a block written by ``to_row``."""
        langs, lang_of, spellings, words, lengths = _deserialize_arrays(
            row["packed"][0]
        )
        return cls(
            langs,
            lang_of.to_numpy(),
            spellings,
            words.to_numpy(),
            lengths_to_offsets(lengths.to_numpy()),
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the block as one ``BLOCK_SCHEMA`` row."""
        lang_of, words, lengths = (
            array.astype(np.int32)
            for array in (self.lang_of, self.words, np.diff(self.pieces))
        )
        packed = _serialize_arrays(self.langs, lang_of, self.spellings, words, lengths)
        return pa.record_batch({"words": [len(words)], "packed": [packed]})

    def fingerprints(self, starts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Fingerprint the phrases at ``starts``. Fingerprints include the language and are consistent across blocks."""
        lang_hashes, word_hashes = (
            Words.whole(Texts.of(values)).hashes()
            for values in (self.langs, self.spellings)
        )
        return sequence_hashes(
            mix64(mix64(lang_hashes)[self.lang_of] + word_hashes).take(self.words),
            starts,
            starts + n_words,
        )

    def chains_of(self, pairs: np.ndarray) -> "Block":
        """Prune the block to runs of three or more words whose bigrams all start at ``pairs``, one segment per run."""
        is_selected = np.zeros(len(self.words), bool)
        is_selected[pairs] = True
        run_starts, run_ends = find_true_runs(is_selected, self.pieces)
        run_lengths = run_ends - run_starts + 1
        run_starts = run_starts[run_lengths > 2]
        run_lengths = run_lengths[run_lengths > 2]
        encoded_words = pa.array(
            self.words[concat_ranges(run_starts, run_lengths)]
        ).dictionary_encode()
        used_ids = encoded_words.dictionary.to_numpy()
        word_ids = encoded_words.indices.to_numpy()
        return Block(
            self.langs,
            self.lang_of[used_ids],
            self.spellings.take(used_ids),
            word_ids,
            lengths_to_offsets(run_lengths),
        )


@dataclass(frozen=True)
class Tally:
    """A block's phrases sorted by ``fingerprints``, each with its length and count.

    ``firsts`` holds each phrase's start offset in ``pointers``. A unigram has only one pointer, regardless of its count.
    """

    fingerprints: np.ndarray
    n_words: np.ndarray
    counts: np.ndarray
    firsts: np.ndarray
    pointers: np.ndarray

    @classmethod
    def of(cls, block: Block, lengths: range) -> "Tally":
        """Count phrases of the given lengths. Matching fingerprints are verified word by word to rule out collisions."""
        word_positions = np.empty(len(block.spellings), np.int32)
        word_positions[block.words] = np.arange(len(block.words), dtype=np.int32)
        starts_by_length = [
            sliding_windows(block.pieces, n)[0] if n > 1 else word_positions
            for n in lengths
        ]
        starts = np.concatenate(starts_by_length, dtype=np.int32)
        n_words = np.repeat(
            np.array(lengths, np.min_scalar_type(lengths[-1])),
            list(map(len, starts_by_length)),
        )
        fingerprints = block.fingerprints(starts, n_words)
        order = _argsort_by_hash(fingerprints)
        starts, n_words = starts[order], n_words[order]
        word_columns = (
            block.words.take(starts + np.minimum(n_words - 1, offset))
            for offset in range(lengths[-1])
        )
        group_starts = np.flatnonzero(group_start_mask(n_words, *word_columns))
        counts, n_words = (
            np.diff(group_starts, append=len(starts)),
            n_words[group_starts],
        )
        unigram_indices = np.flatnonzero(n_words == 1)
        counts[unigram_indices] = np.bincount(block.words)[
            block.words[starts[group_starts[unigram_indices]]]
        ]
        return cls(
            fingerprints[order[group_starts]], n_words, counts, group_starts, starts
        )

    def to_rows(self, block: pa.Scalar, num_shards: int) -> pa.RecordBatch:
        """Return one ``COUNT_SCHEMA`` row per non-empty shard."""
        shard_ids, offsets = _partition_by_shard(self.fingerprints, num_shards)
        entries = self.fingerprints.astype(np.uint32) << _COUNT_BITS | np.minimum(
            self.counts, _SATURATED_COUNT
        ).astype(np.uint32)
        shard_entries = _to_binary_array(entries, offsets * entries.itemsize)
        return pa.record_batch(
            {
                "block": pa.repeat(block, len(shard_ids)),
                "shard": shard_ids,
                "entries": shard_entries,
            }
        )

    def marked(self, answers: pa.Table, num_shards: int) -> np.ndarray:
        """Return the indices of the phrases marked in the shards' ``MARK_SCHEMA`` rows, in ascending order."""
        answers = answers.sort_by("shard")
        bitmaps, offsets = _from_binary_array(answers["marks"])
        set_bits = np.flatnonzero(np.unpackbits(bitmaps))
        shard_starts = np.searchsorted(
            hash_to_buckets(self.fingerprints, num_shards), answers["shard"].to_numpy()
        )
        return (
            set_bits
            + (shard_starts - 8 * offsets[:-1])[find_row_indices(8 * offsets, set_bits)]
        )


def count_phrase_fingerprints(
    blocks: Iterable[pa.RecordBatch], lengths: range, num_shards: int
) -> Iterable[pa.RecordBatch]:
    """Yield ``COUNT_SCHEMA`` rows for all phrases of the given lengths."""
    for batch in blocks:
        for row_index, block_id in enumerate(batch["block"]):
            yield Tally.of(Block.of_row(batch.slice(row_index, 1)), lengths).to_rows(
                block_id, num_shards
            )


def mark_frequent(shard_counts: pa.Table, min_count: int) -> pa.Table:
    """Sum a shard's counts by fingerprint and return ``MARK_SCHEMA`` rows marking those that may reach ``min_count``.

    A collision can only increase a sum, and a saturated count is assumed to meet the threshold. Both can
    cause false positives, but never false negatives.
    """
    data, offsets = _from_binary_array(shard_counts["entries"])
    entries = data.view(np.uint32)
    sorted_entries = np.sort(entries)
    offsets = offsets // entries.itemsize
    keys = sorted_entries >> _COUNT_BITS
    counts = (sorted_entries & _SATURATED_COUNT).astype(np.int64)
    counts[counts == _SATURATED_COUNT] = min_count
    group_starts = np.flatnonzero(group_start_mask(keys))
    is_frequent = np.zeros(2**_KEY_BITS, bool)
    is_frequent[
        keys[group_starts[np.add.reduceat(counts, group_starts) >= min_count]]
    ] = True

    frequent_indices = np.flatnonzero(is_frequent[entries >> _COUNT_BITS])
    marked_counts = np.diff(np.searchsorted(frequent_indices, offsets))
    byte_offsets = lengths_to_offsets((np.diff(offsets) + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[
        frequent_indices + np.repeat((8 * byte_offsets - offsets)[:-1], marked_counts)
    ] = True
    mark_columns = {
        "marks": _to_binary_array(np.packbits(bits), byte_offsets),
        "marked": marked_counts,
    }
    return pa.table(
        {"block": shard_counts["block"], "shard": shard_counts["shard"], **mark_columns}
    ).filter(marked_counts > 0)


def extract_candidate_phrases(
    row: pa.Table,
    answers: pa.Table,
    lengths: range,
    num_shards: int,
    num_text_shards: int,
) -> pa.Table:
    """Resolve the phrases marked in ``answers`` to newline-delimited text, as ``CANDIDATE_SCHEMA`` rows.

    ``answers`` holds ``MARK_SCHEMA`` rows from ``num_shards`` shards; the output is partitioned into ``num_text_shards``.
    The unigram and bigram pass also emits the empty phrase, which carries each language's total word count, and the
    block pruned to runs of marked bigrams, since a longer phrase can only be frequent within such a run.
    """
    block = Block.of_row(row)

    def build_candidate_row(
        shard_id: int, lang_ids: np.ndarray, phrases: pa.Array, counts: np.ndarray
    ) -> dict:
        encoded_langs = pa.array(lang_ids).dictionary_encode()
        lines = pc.binary_join(
            pa.ListArray.from_arrays([0, len(phrases)], phrases), b"\n"
        )
        packed = _serialize_arrays(
            block.langs.take(encoded_langs.dictionary),
            encoded_langs.indices,
            lines,
            counts.astype(np.int32),
        )
        return {"shard": shard_id, "packed": packed}

    tally = Tally.of(block, lengths)
    marked_indices = tally.marked(answers, num_shards)
    pointer_offsets = tally.firsts[marked_indices]
    n_words = tally.n_words[marked_indices]
    counts = tally.counts[marked_indices]
    pointers = tally.pointers[pointer_offsets]
    words = block.spellings.take(block.words[concat_ranges(pointers, n_words)])
    phrases = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(n_words), words), b" "
    )
    shard_ids, offsets = _partition_by_shard(
        tally.fingerprints[marked_indices], num_text_shards
    )
    lang_ids = block.lang_of[block.words[pointers]]
    shard_ranges = zip(shard_ids.tolist(), pairwise(offsets.tolist()))
    rows = [
        build_candidate_row(
            shard_id, lang_ids[start:end], phrases[start:end], counts[start:end]
        )
        for shard_id, (start, end) in shard_ranges
    ]
    if lengths == SHORT_PHRASE_LENGTHS:
        word_totals = np.bincount(
            block.lang_of.take(block.words), minlength=len(block.langs)
        )
        rows.append(
            build_candidate_row(
                0,
                np.arange(len(word_totals)),
                pa.repeat(b"", len(word_totals)),
                word_totals,
            )
        )
        pruned_block = block.chains_of(
            tally.pointers[
                concat_ranges(pointer_offsets[n_words == 2], counts[n_words == 2])
            ]
        )
        rows += pruned_block.to_row().to_pylist() if len(pruned_block.words) else []
    return pa.Table.from_pylist(
        rows,
        pa.schema({"shard": pa.int32(), "words": pa.int64(), "packed": pa.binary()}),
    )


def recount_by_text(candidates: pa.Table, min_count: int) -> pa.Table:
    """Recount a shard's candidates by text to resolve collisions, and return the frequent ones as ``PHRASE_SCHEMA`` rows."""
    partial_counts = pa.concat_tables(
        pa.table(
            {
                "lang": langs.take(lang_ids),
                "phrase": pc.split_pattern(lines, b"\n").flatten(),
                "count": counts,
            }
        )
        for langs, lang_ids, lines, counts in map(
            _deserialize_arrays, candidates["packed"]
        )
    )
    totals = partial_counts.group_by(["lang", "phrase"], False).aggregate(
        [("count", "sum")]
    )
    has_words = pc.binary_length(totals["phrase"]).to_numpy() > 0
    is_frequent = totals["count_sum"].to_numpy() >= np.where(has_words, min_count, 1)
    frequent = totals.filter(is_frequent)
    phrases = frequent["phrase"].cast(pa.string())
    lengths = (
        pc.count_substring(phrases, " ").to_numpy() + has_words[is_frequent]
    ).astype(np.int32)
    return pa.table(
        {
            "lang": frequent["lang"],
            "phrase": phrases,
            "n_words": lengths,
            "count": frequent["count_sum"],
        }
    )


def _argsort_by_hash(hashes: np.ndarray) -> np.ndarray:
    """Argsort hashes by their high bits. Packing the indices into the low bits lets a plain sort do this."""
    index_bits = len(hashes).bit_length()
    keys = hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= 2**index_bits - 1
    return keys.view(np.int64)


def _partition_by_shard(
    fingerprints: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty shards and their offsets into the sorted ``fingerprints``."""
    offsets = np.searchsorted(
        hash_to_buckets(fingerprints, num_shards), np.arange(num_shards + 1)
    )
    shard_ids = np.flatnonzero(np.diff(offsets))
    return shard_ids.astype(np.int32), np.append(offsets[shard_ids], len(fingerprints))


def _serialize_arrays(*arrays: pa.Array | np.ndarray) -> bytes:
    """Serialize arrays of any lengths into one compressed value, which Spark moves without per-element conversion."""
    row = pa.record_batch(
        {
            str(i): pa.ListArray.from_arrays([0, len(array)], array)
            for i, array in enumerate(arrays)
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, row.schema, options=options) as stream:
        stream.write_batch(row)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(packed: pa.Scalar) -> list[pa.Array]:
    stream = pa.ipc.open_stream(
        packed.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.flatten() for column in stream.read_next_batch().columns]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8), lengths_to_offsets(
        pc.binary_length(column).to_numpy()
    )
