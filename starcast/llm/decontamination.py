"""Detect benchmark items in a corpus, even if their numbers, names and units were changed.

Items and documents are tokenized both verbatim and as templates, then split into sliding windows. Equal
windows are matched with a hash join, and neighboring matches form an *alignment* of a document with an item.
A template alignment counts only if its placeholders are bound consistently: each name in the item must
always map to the same name, distinct names must stay distinct, and each unit must always map to the
same unit. Numbers are unconstrained, since equal numbers in a question are often a coincidence.

Many items and documents share *stock phrases*, such as "which of the following is the best way to".
A shared phrase too short to be a leak by itself does not generate candidate (document, item) pairs; it
is only looked up for pairs that already matched on another window. This causes no false negatives.

A passage long enough to be a leak, such as a benchmark's instruction, may appear in all its items. Items with
the same common windows form a *family*, which is joined to documents through one representative. A member is
evaluated individually only if a document matches one of its item-specific windows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.sql import double, named_columns
from starcast.llm.arrays import (
    hash_to_buckets,
    slice_batches,
    lengths_to_offsets,
    concat_ranges,
    find_row_indices,
    sequence_hashes,
    sliding_windows,
)
from starcast.llm.corpus import (
    ROW_KEY,
    TEXT,
    attach,
    stored,
    with_group_aggregates,
    with_row_key,
    exclude_rows,
)
from starcast.llm.templates import NAME, UNIT, WORD, Tokens, tokenize_variants
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import NO_SKEW

# Document windows are prefiltered with a Bloom filter before the join. It uses this many bits per item
# window, up to a fixed cap. Beyond the cap, false positives increase, but there are never false negatives.
FILTER_BITS_PER_WINDOW = 128
MAX_FILTER_BITS = 2**29
# A window is common if it occurs at least this many times across the items.
MIN_FAMILY_SIZE = 8

_WINDOW_SCHEMA = "fingerprint BIGINT, is_template BOOLEAN, whole BOOLEAN"
_POSITION_SCHEMA = "token INT, first_word INT, stop_word INT, n_words INT"
_SLOT_SCHEMA = "kinds ARRAY<TINYINT>, fillers ARRAY<BIGINT>"
_ITEM_KEY = ("item_id", "version")
_UTF8_TEXT = f"make_valid_utf8({TEXT})"


@dataclass(frozen=True)
class LeakRule:
    """A document leaks an item if its matches cover ``min_words`` of the item's words, or ``min_share`` of them.

    Matches consist of windows of ``window`` tokens. If more than half of the tokens are placeholders, the window
    is extended until it contains ``literals`` literal words. An item with too few tokens or too few literal
    words for a window is matched in full. A template with too few of both, like "who wrote <name>", doesn't
    identify a question, so such an item must match verbatim. An item shorter than ``min_inline`` words,
    like "True" or "None of the above", is treated as ordinary text unless it also fills an entire line.
    """

    window: int = 8
    min_words: int = 13
    min_share: float = 0.7
    min_inline: int = 5

    @property
    def literals(self) -> int:
        """Minimum number of literal words in a window."""
        return (self.window + 1) // 2


@dataclass(frozen=True)
class _WindowFilter:
    """Prefilter for the document windows that could match an item window.

    ``bloom`` is a Bloom filter of fingerprints, ``longest`` is the maximum token count of a template window, and
    ``whole_lengths`` lists the (is_template, token count) pairs of the items that are matched in full.
    """

    bloom: np.ndarray
    longest: int
    whole_lengths: list[tuple[bool, int]]


def find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return all matching windows for each document and item (or family) that share more than a stock phrase."""
    item_windows = _build_item_windows(benchmark, rule)
    # Broadcast pickles classes by reference rather than by value, so send only the fields.
    filter_broadcast = docs.sparkSession.sparkContext.broadcast(
        vars(_build_window_filter(item_windows))
    )
    candidate_windows = _extract_windows(
        with_row_key(docs, body=_UTF8_TEXT), rule, filter_broadcast
    )
    keys = (*ROW_KEY, "fingerprint")
    doc_windows = stored(
        candidate_windows.selectExpr(
            *keys, "token AS their_token", "fillers AS their_fillers"
        ),
        *keys,
    )
    matches = lookup(doc_windows.frame, item_windows.where("NOT stock"), how="inner")
    if not item_windows.totals["stock"]:
        return matches
    matches = stored(matches).frame
    candidate_pairs = stored(matches.select(*ROW_KEY, *_ITEM_KEY).distinct()).frame
    stock_windows = lookup(
        candidate_pairs, item_windows.where("stock").keyed_by(*_ITEM_KEY), how="inner"
    )
    return matches.unionByName(
        attach(
            stock_windows,
            replace(doc_windows, frame=doc_windows.frame.distinct()),
            "inner",
        )
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it leaks.

    Each row has the document's row key, ``item_id``, the item's ``matched_words``, and ``reparameterised``,
    which is true if the verbatim matches alone would not reach the threshold. Items with identical text
    are collapsed into one row with their lowest id and their count ``n_items``. The same applies to family
    members for which the document contains only the common passage.
    """
    matches = find_matching_windows(docs, benchmark, rule)
    pair_cols = [*ROW_KEY, *_ITEM_KEY, "family", "n_items", "n_words"]
    bindings_expr = f"filter(arrays_zip(kinds, fillers, their_fillers), slot -> slot.kinds IN ({NAME}, {UNIT}))"
    alignments = matches.groupBy(
        *pair_cols, "is_template", *named_columns(shift="their_token - token")
    ).agg(
        *named_columns(
            words=_array_union_agg("sequence(first_word, stop_word - 1)"),
            bindings=_array_union_agg(bindings_expr),
        )
    )
    doc_names_expr = f"filter(bindings, slot -> slot.kinds = {NAME}).their_fillers"
    consistent = alignments.where(
        f"{_all_distinct('bindings.fillers')} AND {_all_distinct(doc_names_expr)}"
    )
    verbatim_expr = _array_union_agg("IF(is_template, NULL, words)")
    coverage = consistent.groupBy(*pair_cols).agg(
        *named_columns(
            matched=f"size({_array_union_agg('words')})",
            verbatim=f"size({verbatim_expr})",
        )
    )

    reported_members_expr = f"sum(IF(version = family, 0, n_items)) OVER (PARTITION BY {', '.join(ROW_KEY)}, family)"
    metric_cols = named_columns(
        matched_words="bigint(matched)",
        reparameterised=f"verbatim < {_leak_threshold_expr(rule)}",
        n_items=f"n_items - IF(version = family, {reported_members_expr}, 0)",
    )
    return (
        coverage.where(f"matched >= {_leak_threshold_expr(rule)}")
        .select(*ROW_KEY, "item_id", *metric_cols)
        .where("n_items > 0")
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Flag each document that leaks a benchmark item, ignoring case and punctuation.

    A changed name must still be capitalized in both texts, since nothing else distinguishes it from other words.

    Returns one row per input row: ``doc_id``, ``contaminated``, the number of leaked items ``n_items``,
    and the ``item_id``, ``matched_words`` and ``reparameterised`` of the best match, with ties going to the
    lowest item id. For clean documents, those three columns are null, 0 and false.

    Null text is treated as empty, and text without words never matches. A long text is processed whole, using about
    30x its size in memory, and only candidate windows leave its task. Duplicate documents get the same
    result, duplicate item rows count once, and a null id is treated like any other id. Other columns are
    ignored. An empty corpus gives an empty result; with an empty benchmark, all documents are clean.
    """
    best_match_expr = "min_by(struct(item_id, matched_words, reparameterised), struct(-matched_words, item_id, reparameterised))"
    leaks = (
        find_leaks(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(*named_columns(n_items="sum(n_items)", best=best_match_expr))
    )
    joined = lookup(
        with_row_key(docs),
        stored(leaks.select(*ROW_KEY, "n_items", "best.*"), *ROW_KEY),
        skew=NO_SKEW,
    )
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "item_id",
        "coalesce(matched_words, 0) AS matched_words",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the documents that ``flag_contamination`` considers clean, preserving all their columns."""
    return exclude_rows(
        docs, find_leaks(docs, benchmark, rule).select(*ROW_KEY).distinct(), rare=True
    )


def _build_item_windows(benchmark: DataFrame, rule: LeakRule) -> Dimension:
    """Window each distinct item text, marking its most shared windows ``stock`` while they span too few words to leak."""
    items = benchmark.select(
        *named_columns(item_id="bigint(item_id)", body=_UTF8_TEXT)
    ).distinct()
    dedup_aggs = named_columns(
        item_id="min(struct(item_id)).item_id",
        version="xxhash64(body)",
        n_items="count(*)",
    )
    windows = stored(
        _extract_windows(items.groupBy("body").agg(*dedup_aggs), rule, None)
    ).frame
    order_by = "n DESC, first_word, is_template, stop_word"
    cumulative_spec = f"OVER (PARTITION BY item_id, version ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    stock_expr = f"n > 1 AND max(stop_word) {cumulative_spec} - min(first_word) {cumulative_spec} < {_leak_threshold_expr(rule)} AS stock"
    flagged = with_group_aggregates(windows, ["fingerprint"]).selectExpr(
        *windows.columns, stock_expr, f"n >= {MIN_FAMILY_SIZE} AS common"
    )
    totals = {
        "stock": "count_if(stock)",
        "whole": "count_if(whole)",
        "longest": "max(size(kinds))",
    }
    ungrouped = flagged.selectExpr("*", "bigint(NULL) AS family")
    item_windows = stored(
        ungrouped, "fingerprint", **totals, passages="count_if(common AND NOT stock)"
    )
    return (
        stored(_group_into_families(item_windows.frame, rule), "fingerprint", **totals)
        if item_windows.totals["passages"]
        else item_windows
    )


def _group_into_families(windows: DataFrame, rule: LeakRule) -> DataFrame:
    """Add one representative per family, with ``version`` set to ``family``, to match on its members' common windows."""
    item_partition = f"PARTITION BY {', '.join(_ITEM_KEY)}"
    position_exprs = f"token - min(token) OVER ({item_partition}, is_template), first_word - min(first_word) OVER ({item_partition})"
    bindings_expr = f"zip_with(kinds, fillers, (kind, filler) -> IF(kind IN ({NAME}, {UNIT}), filler, 0))"
    signatures = windows.where("common").selectExpr(
        "*",
        f"xxhash64(fingerprint, {position_exprs}, {bindings_expr}, {_leak_threshold_expr(rule)}) AS mark",
    )
    member_aggs = named_columns(
        family="xxhash64(sort_array(collect_list(mark)))", can_leak="bool_or(NOT stock)"
    )
    members = stored(
        signatures.groupBy(*_ITEM_KEY, "n_items").agg(*member_aggs).where("can_leak"),
        *_ITEM_KEY,
    )
    family_aggs = named_columns(
        first=f"min(struct({', '.join(_ITEM_KEY)}))", n_members="sum(n_items)"
    )
    representatives = stored(
        members.frame.groupBy("family")
        .agg(*family_aggs)
        .select("first.*", "family", "n_members"),
        *_ITEM_KEY,
    )

    item_windows = windows.drop("family")
    representative_windows = attach(
        item_windows.where("common"), representatives, "inner"
    ).drop("version", "n_items")
    member_windows = attach(item_windows, members.select("family"))
    return member_windows.selectExpr(
        "* EXCEPT (stock)", "stock OR common AS stock"
    ).unionByName(
        representative_windows.selectExpr(
            "* EXCEPT (n_members)", "family AS version", "n_members AS n_items"
        )
    )


def _leak_threshold_expr(rule: LeakRule) -> str:
    """Return SQL for the number of matched words at which an item of ``n_words`` words counts as leaked."""
    return f"least({rule.min_words}, {double(rule.min_share)} * n_words)"


def _array_union_agg(array_expr: str) -> str:
    return f"array_distinct(flatten(collect_set({array_expr})))"


def _all_distinct(array_expr: str) -> str:
    return f"size(array_distinct({array_expr})) = size({array_expr})"


def _build_window_filter(item_windows: Dimension) -> _WindowFilter:
    lengths = (
        item_windows.frame.where("whole")
        .selectExpr("is_template", "IF(is_template, size(kinds), n_words)")
        .distinct()
    )
    whole_lengths = (
        sorted(map(tuple, lengths.collect())) if item_windows.totals["whole"] else []
    )
    return _WindowFilter(
        _build_bloom_filter(item_windows),
        item_windows.totals["longest"] or 0,
        whole_lengths,
    )


def _build_bloom_filter(item_windows: Dimension) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets three bits of one 64-bit word."""
    size = max(
        min(item_windows.size.rows * FILTER_BITS_PER_WINDOW, MAX_FILTER_BITS) // 64, 1
    )
    word_index_expr = (
        f"int(shiftright(shiftrightunsigned(fingerprint, 32) * {size}, 32))"
    )
    bitmask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(fingerprint, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    nonzero_words = (
        item_windows.frame.groupBy(*named_columns(word=word_index_expr))
        .agg(*named_columns(bits=f"bit_or({bitmask_expr})"))
        .toArrow()
    )
    bloom = np.zeros(size, np.int64)
    bloom[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom.view(np.uint64)


def _probe_bloom_filter(fingerprints: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    indices = np.arange(len(fingerprints))
    bloom_words = bloom[hash_to_buckets(fingerprints, len(bloom))]
    for shift in (0, 6, 12):
        has_bit = np.flatnonzero(bloom_words >> (fingerprints >> shift & 63) & 1 == 1)
        indices = indices[has_bit]
        bloom_words = bloom_words[has_bit]
        fingerprints = fingerprints[has_bit]
    return indices


def _extract_windows(texts: DataFrame, rule: LeakRule, filter_broadcast) -> DataFrame:
    """Extract windows from every tokenization: all for items, or those passing a broadcast ``_WindowFilter`` for documents."""

    def generate_window_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        window_filter = (
            None
            if filter_broadcast is None
            else _WindowFilter(**filter_broadcast.value)
        )
        for batch in slice_batches(batches):
            verbatim, template, with_names = tokenize_variants(batch["body"])
            for tokens, reference_tokens in (
                (verbatim, None),
                (template, template),
                (with_names, template),
            ):
                for is_whole_item, starts, stops in _generate_spans(
                    tokens, tokens is not verbatim, rule, window_filter
                ):
                    if tokens is with_names:
                        starts, stops = _filter_spans_with_names(
                            tokens, template, starts, stops
                        )
                    if len(starts):
                        fingerprints = sequence_hashes(tokens.shapes, starts, stops)
                        selected = (
                            slice(None)
                            if window_filter is None
                            else _probe_bloom_filter(fingerprints, window_filter.bloom)
                        )
                        yield _build_window_batch(
                            batch,
                            tokens,
                            starts[selected],
                            stops[selected],
                            fingerprints[selected],
                            reference_tokens,
                            is_whole_item,
                        )

    return texts.mapInArrow(
        generate_window_batches,
        ", ".join(
            (
                texts.drop("body").schema.toDDL(),
                _WINDOW_SCHEMA,
                _POSITION_SCHEMA,
                _SLOT_SCHEMA,
            )
        ),
    )


def _generate_spans(
    tokens: Tokens,
    is_template: bool,
    rule: LeakRule,
    window_filter: _WindowFilter | None,
) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
    """Yield sets of window spans as ``(is_whole_item, starts, stops)``."""
    literals_before = lengths_to_offsets(tokens.kinds == WORD)
    if is_template:
        starts, stops = _template_spans(tokens, literals_before, rule)
        within_limit = (
            slice(None)
            if window_filter is None
            else stops - starts <= window_filter.longest
        )
        yield False, starts[within_limit], stops[within_limit]
    else:
        yield False, *_rolling_spans(tokens, rule.window)

    if window_filter is None:
        candidates = [(tokens.offsets[:-1], tokens.offsets[1:])]
    else:
        candidates = (
            _rolling_spans(tokens, n)
            for item_is_template, n in window_filter.whole_lengths
            if item_is_template == is_template
        )
    for starts, stops in candidates:
        lengths = stops - starts
        literal_counts = literals_before[stops] - literals_before[starts]
        if is_template:
            is_whole_item = (literal_counts < lengths) & (
                (lengths < rule.window) != (literal_counts < rule.literals)
            )
        else:
            fills_line = tokens.opens_line[starts] & tokens.opens_line[stops]
            is_whole_item = (
                (lengths > 0)
                & (lengths < rule.window)
                & (fills_line | (lengths >= rule.min_inline))
            )
        if is_whole_item.any():
            yield True, starts[is_whole_item], stops[is_whole_item]


def _filter_spans_with_names(
    tokens: Tokens, template: Tokens, starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the spans that overlap a name in the template. The rest duplicate the template's own windows."""
    name_indices = np.flatnonzero(template.kinds == NAME)
    names_started = np.searchsorted(template.bounds[name_indices], tokens.bounds[stops])
    names_ended = np.searchsorted(
        template.bounds[name_indices + 1], tokens.bounds[starts], "right"
    )
    return starts[names_started > names_ended], stops[names_started > names_ended]


def _rolling_spans(tokens: Tokens, width: int) -> tuple[np.ndarray, np.ndarray]:
    starts, _ = sliding_windows(tokens.offsets, width)
    return starts, starts + width


def _template_spans(
    tokens: Tokens, literals_before: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return spans with placeholders. Those with too few literals are extended each way to cover both ends of an item."""
    starts, stops = _rolling_spans(tokens, rule.window)
    literal_counts = literals_before[stops] - literals_before[starts]
    is_valid = (literal_counts >= rule.literals) & (literal_counts < rule.window)
    needs_extension = literal_counts < rule.literals
    anchor_starts = starts[needs_extension]
    anchor_stops = stops[needs_extension]
    row_indices = find_row_indices(tokens.offsets, anchor_starts)
    literal_offsets = literals_before[tokens.offsets]
    last_literal = literals_before[anchor_starts] + rule.literals - 1
    first_literal = literals_before[anchor_stops] - rule.literals
    extend_forward = last_literal < literal_offsets[row_indices + 1]
    # A window that ends on a literal word is already covered by the forward extensions.
    extend_backward = (first_literal >= literal_offsets[row_indices]) & (
        tokens.kinds[anchor_stops - 1] != WORD
    )
    literal_positions = np.flatnonzero(tokens.kinds == WORD)
    return (
        np.concatenate(
            [
                starts[is_valid],
                anchor_starts[extend_forward],
                literal_positions[first_literal[extend_backward]],
            ]
        ),
        np.concatenate(
            [
                stops[is_valid],
                literal_positions[last_literal[extend_forward]] + 1,
                anchor_stops[extend_backward],
            ]
        ),
    )


def _build_window_batch(
    batch: pa.RecordBatch,
    tokens: Tokens,
    starts: np.ndarray,
    stops: np.ndarray,
    fingerprints: np.ndarray,
    template: Tokens | None,
    is_whole_item: bool,
) -> pa.RecordBatch:
    """Build one row per window. Both template variants use the full template's token positions so that they align."""
    row_indices = find_row_indices(tokens.offsets, starts)
    word_offsets = tokens.bounds[tokens.offsets]
    is_template = template is not None
    reference_tokens = template or tokens
    positions = {
        "token": find_row_indices(reference_tokens.bounds, tokens.bounds[starts])
        - reference_tokens.offsets[row_indices],
        "first_word": tokens.bounds[starts] - word_offsets[row_indices],
        "stop_word": tokens.bounds[stops] - word_offsets[row_indices],
        "n_words": np.diff(word_offsets)[row_indices],
    }
    slot_counts = stops - starts if is_template else np.zeros_like(starts)
    token_indices = concat_ranges(starts, slot_counts)
    offsets = lengths_to_offsets(slot_counts)
    return pa.record_batch(
        {
            **{
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "body"
            },
            "fingerprint": fingerprints.view(np.int64),
            "is_template": np.full(len(starts), is_template),
            "whole": np.full(len(starts), is_whole_item),
            **{name: values.astype(np.int32) for name, values in positions.items()},
            "kinds": pa.ListArray.from_arrays(offsets, tokens.kinds[token_indices]),
            "fillers": pa.ListArray.from_arrays(
                offsets, tokens.values[token_indices].view(np.int64)
            ),
        }
    )
