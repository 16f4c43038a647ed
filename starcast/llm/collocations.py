"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Nearly all phrases in a corpus are rare, so they are counted by fingerprint and never materialized as text:

1. The corpus is split into blocks. Each block pre-aggregates its phrases, emits each fingerprint once with its
   count, and keeps a pointer to one occurrence. Even the most common phrase costs only four bytes per block.
2. Shards sum the counts and report the frequent fingerprints back to the blocks. Unigrams and bigrams are
   counted first; a phrase can only be frequent if its bigrams are, so only that text is scanned again.
3. The blocks resolve those pointers to phrase text, and the shards re-aggregate the counts by text.

Counts are exact despite fingerprint collisions, because occurrences are compared by their words within a block
and by their text across blocks. No phrase list is broadcast or collected.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import array, named_columns, struct
from starcast.llm.arrays import slice_batches
from starcast.llm.corpus import TEXT, attach, stored
from starcast.llm.fingerprints import (
    BLOCK_SCHEMA,
    MARK_SCHEMA,
    PHRASE_SCHEMA,
    SHORT_PHRASE_LENGTHS,
    CANDIDATE_SCHEMA,
    COUNT_SCHEMA,
    Block,
    mark_frequent,
    recount_by_text,
    extract_candidate_phrases,
    count_phrase_fingerprints,
)
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew
from starcast.session import get_shuffle_partitions
from starcast.sources.scratch import checkpoint_with_aggregates

# A task needs memory of about 20x a block's text size, and about 60 bytes per fingerprint in a shard.
BLOCK_BYTES = 2**23
SHARD_ENTRIES = 4_000_000
# A phrase stored as text uses about as much memory as this many fingerprints.
SPELLED_WEIGHT = 2
# Top phrases are selected in rounds over hash buckets. Each bucket reads this many times the rows it keeps.
HEAT_SIZE = 16

_RANK_ORDER = "score DESC, a DESC, phrase"


@dataclass(frozen=True)
class PhraseCounts:
    """Frequent ``phrases`` (``lang``, ``phrase``, ``n_words``, ``count``) and total ``words`` (``lang``, ``n``)."""

    phrases: Dimension
    words: Dimension


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
    shard_entries: int = SHARD_ENTRIES,
) -> PhraseCounts:
    """Count, per ``lang``, every n-gram of up to ``max_words`` words that occurs at least ``min_count`` times.

    ASCII letters are lowercased. Words are split on spaces and tabs, and phrases never span a line break or
    any of ``.,;:!?``. Overlapping occurrences are all counted. A phrase is its words joined by single spaces.

    Null text is treated as empty, a null language as 'und', and invalid UTF-8 bytes as replacement
    characters. A text longer than ``block_bytes`` gets its own block. Ids are not used, so duplicate rows
    are all counted. Other columns are ignored, and empty input yields no phrases.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError(
            "A phrase must occur at least once, and be allowed at least two words"
        )
    texts = docs.select(
        *named_columns(
            lang="make_valid_utf8(coalesce(string(lang), 'und'))",
            body=f"make_valid_utf8({TEXT})",
        )
    )

    def get_shard_count(n_entries: int) -> int:
        return max(
            math.ceil(n_entries / shard_entries),
            get_shuffle_partitions(docs.sparkSession),
        )

    def find_candidates(
        blocks: DataFrame, word_count: int, lengths: range
    ) -> tuple[DataFrame, int]:
        n_shards = get_shard_count(word_count * len(lengths))
        partial_counts = blocks.mapInArrow(
            lambda batches: count_phrase_fingerprints(batches, lengths, n_shards),
            COUNT_SCHEMA,
        )
        by_shard = partial_counts.repartitionById(n_shards, "shard").groupBy("shard")
        marks_df = by_shard.applyInArrow(
            lambda shard: mark_frequent(shard, min_count), MARK_SCHEMA
        )
        marks = stored(marks_df, marked="coalesce(sum(marked), 0)")
        n_text_shards = get_shard_count(SPELLED_WEIGHT * marks.totals["marked"])
        cogrouped = blocks.groupBy("block").cogroup(marks.frame.groupBy("block"))
        return (
            cogrouped.applyInArrow(
                lambda row, block_marks: extract_candidate_phrases(
                    row, block_marks, lengths, n_shards, n_text_shards
                ),
                CANDIDATE_SCHEMA,
            ),
            n_text_shards,
        )

    def recount_candidates(candidates: DataFrame, n_shards: int) -> DataFrame:
        by_shard = (
            candidates.where("shard IS NOT NULL")
            .repartitionById(n_shards, "shard")
            .groupBy("shard")
        )
        return by_shard.applyInArrow(
            lambda rows: recount_by_text(rows, min_count), PHRASE_SCHEMA
        )

    corpus_blocks, n_words = _assign_block_ids(
        texts.mapInArrow(
            lambda batches: _pack_blocks(batches, block_bytes), BLOCK_SCHEMA
        )
    )
    short_candidates, n_short_shards = find_candidates(
        corpus_blocks, n_words, SHORT_PHRASE_LENGTHS
    )
    short_candidates, n_remaining_words = _assign_block_ids(short_candidates)
    exact_counts = recount_candidates(short_candidates, n_short_shards)
    if long_lengths := range(3, max_words + 1):
        exact_counts = exact_counts.union(
            recount_candidates(
                *find_candidates(
                    short_candidates.where("shard IS NULL"),
                    n_remaining_words,
                    long_lengths,
                )
            )
        )
    counts = stored(exact_counts, "lang", "phrase")
    word_totals = stored(
        counts.frame.where("n_words = 0").selectExpr("lang", "count AS n"), "lang"
    )
    return PhraseCounts(counts.where("n_words > 0"), word_totals)


def score_collocations(counts: PhraseCounts, absorbed_at: float = 1.0) -> DataFrame:
    """Score multi-word phrases, returning ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase occurs ``a`` times in ``n`` words. For each two-way split, whose parts occur ``l`` and ``r`` times, the
    score is the exact floor of ``1000 * a * n / (l * r)``. The lowest-scoring split is used; ties go to the first.
    A phrase is dropped if a longer frequent phrase containing it has at least ``absorbed_at`` times its count.
    """
    threshold = Fraction(absorbed_at).limit_denominator(1000)
    # A longer phrase is never more frequent than the one-word extension it contains, so checking those is enough.
    subphrases_expr = array(
        [
            struct(part="phrase", own="count", longer="0L"),
            struct(
                part="substring_index(phrase, ' ', n_words - 1)",
                own="0L",
                longer="count",
            ),
            struct(
                part="substring_index(phrase, ' ', 1 - n_words)",
                own="0L",
                longer="count",
            ),
        ]
    )
    subphrases = counts.phrases.frame.where("n_words > 1").selectExpr(
        "lang", f"inline({subphrases_expr})"
    )
    by_phrase = subphrases.where("contains(part, ' ')").groupBy("lang", "part")
    extension_counts = by_phrase.agg(*named_columns(a="max(own)", longer="max(longer)"))
    unabsorbed = extension_counts.where(
        f"{threshold.denominator} * longer < {threshold.numerator} * a"
    )

    parts_expr = array(
        struct(is_first=is_first, phrase=f"substring_index(whole, ' ', {word_count})")
        for is_first, word_count in ((True, "cut"), (False, "cut - n_words"))
    )
    with_lengths = unabsorbed.selectExpr(
        "lang", "part AS whole", "a", "regexp_count(part, ' ') + 1 AS n_words"
    )
    splits = stored(with_lengths).frame.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    )
    parts = splits.selectExpr("lang", "whole", "a", "cut", f"inline({parts_expr})")
    part_counts = attach(
        parts,
        counts.phrases.select("count"),
        "inner",
        Skew.probe(parts, counts.phrases.keys),
    )
    count_aggs = named_columns(
        l="max(IF(is_first, count, 0))", r="max(IF(is_first, 0, count))"
    )
    split_counts = lookup(
        stored(part_counts.groupBy("lang", "whole", "a", "cut").agg(*count_aggs)).frame,
        counts.words,
    )

    score_expr = "(CAST(a AS DECIMAL(19)) * n * 1000) DIV (CAST(l AS DECIMAL(19)) * r)"
    min_score_agg = named_columns(
        lowest=f"min({struct(score=score_expr, cut='cut', l='l', r='r')})"
    )
    scored = split_counts.groupBy("lang", "whole", "a", "n").agg(*min_score_agg)
    return scored.selectExpr(
        "lang", "whole AS phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score"
    )


def mine_collocations(
    docs: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    absorbed_at: float = 1.0,
) -> DataFrame:
    """Return the ``top`` phrases per language from ``score_collocations``, with a 1-based ``rank``.

    Ties are broken by descending frequency, then by byte order. See ``count_phrases`` for how null, empty,
    long and duplicate texts are handled. The result is empty if no phrase is frequent.
    """
    if top < 1:
        raise ValueError("At least one phrase must be wanted")
    scored = stored(
        score_collocations(count_phrases(docs, min_count, max_words), absorbed_at)
    )
    candidates = scored.frame
    max_rows = scored.size.rows
    while (n_buckets := math.ceil(max_rows / (HEAT_SIZE * top))) > 1:
        bucket_rank_expr = f"row_number() OVER (PARTITION BY lang, pmod(xxhash64(phrase, {n_buckets}), {n_buckets}) ORDER BY {_RANK_ORDER})"
        candidates = (
            candidates.selectExpr("*", f"{bucket_rank_expr} AS place")
            .where(f"place <= {top}")
            .drop("place")
        )
        max_rows = n_buckets * top
    rank_expr = (
        f"bigint(row_number() OVER (PARTITION BY lang ORDER BY {_RANK_ORDER})) AS rank"
    )
    return candidates.selectExpr("lang", rank_expr, "* EXCEPT (lang)").where(
        f"rank <= {top}"
    )


def _assign_block_ids(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add a unique ``block`` id to each row, checkpoint the result, and return it with the total word count."""
    with_ids = rows.selectExpr("*", "monotonically_increasing_id() AS block")
    blocks, metrics = checkpoint_with_aggregates(
        with_ids, words="coalesce(sum(words), 0)"
    )
    return blocks, metrics["words"]


def _pack_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for pieces in _group_slices_by_size(
        slice_batches(batches, max(block_bytes // 8, 1)), block_bytes
    ):
        texts = pa.concat_batches(pieces)
        yield Block.of_texts(texts["body"], texts["lang"]).to_row()


def _group_slices_by_size(
    pieces: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    buffer, buffer_bytes = [], 0
    for piece in pieces:
        if buffer and buffer_bytes + piece.nbytes > max_bytes:
            yield buffer
            buffer, buffer_bytes = [], 0
        buffer.append(piece)
        buffer_bytes += piece.nbytes
    if buffer:
        yield buffer
