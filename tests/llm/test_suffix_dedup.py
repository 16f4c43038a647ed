"""Test two-stage suffix sorting and partitioned suffix array deduplication against a brute-force reference."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.suffix_array import compute_lcp_array, build_suffix_array
from starcast.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.samples import make_edge_case_documents, random_text, table
from tests.support import assert_same_rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=70).map(bytes),
    st.sampled_from([3, 11, 80]),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    assert sorted(suffix_array) == list(range(len(text)))
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]
    assert compute_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def get_windows(doc_id: int | None, text: bytes) -> list[bytes]:
        return [
            text[start : start + min_length]
            for start in range(len(text) - min_length + 1)
            if doc_id is not None
        ]

    window_counts = Counter(
        window for row in encoded_docs for window in get_windows(*row)
    )
    results = []
    for doc_id, text in encoded_docs:
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(get_windows(doc_id, text)):
            if window_counts[window] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            {"start": match.start(), "stop": match.end()}
            for match in re.finditer(b"\1+", duplicate_mask)
        ]
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append((doc_id, len(text), sum(duplicate_mask), spans, deduplicated))
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], min_length: int = 200, **options
) -> None:
    assert_same_rows(
        remove_repeated_bytes(table(spark, rows), min_length, **options),
        brute_force_dedup(rows, min_length),
    )


def test_handles_edge_cases_overlaps_and_minimum_length(spark, either_join_plan):
    passage = random_text(20, 60)
    split_passage = random_text(21, 60)[:200]
    rows = [
        *enumerate(
            (
                "a" * 200,
                "b" * 201,
                "cd" * 100 + "c",
                "ef" * 101,
                "é" * 5000,
                random_text(22, 12) * 3,
            )
        ),
        (10, f"<{passage[:199]}>"),
        (11, f"[{passage[:199]}] ({passage[-200:]}) à{passage[-200:]}á"),
        (12, split_passage[:100]),
        (13, split_passage[100:]),
        (14, split_passage),
    ]
    assert_matches_brute_force(spark, make_edge_case_documents() + rows)


@pytest.mark.parametrize(("width", "vocabulary"), [(9, 12), (45, 2)])
def test_finds_all_duplicates_when_skewed_anchors_are_split(spark, width, vocabulary):
    assert_matches_brute_force(
        spark,
        [(i, random_text(i, i, vocabulary)) for i in range(70)],
        width,
        anchor_limit=3,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short"), (3, "short")]])
def test_handles_empty_input_and_null_or_short_texts(spark, rows):
    assert_matches_brute_force(spark, rows)
