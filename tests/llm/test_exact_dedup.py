"""The perfect hash is minimal, and exact deduplication matches a pure-Python reference."""

import hashlib

import numpy as np
import pytest

from starcast.llm import exact_dedup
from starcast.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from starcast.llm.perfect_hash import PerfectHash
from tests.llm.samples import MAX_ID, make_edge_case_documents, table
from tests.support import assert_same_rows

ROWS = (
    make_edge_case_documents()
    + [(i, "hot" if i % 3 == 0 else f"text {i % 100}") for i in range(400)]
    + [(500, "hot ")]
)


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        matching_ids = [
            i
            for i, other in rows
            if None not in (i, doc_id) and (other or "") == (text or "")
        ] or [None]
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        results.append(
            (
                doc_id,
                max(matching_ids),
                len(matching_ids),
                doc_id == max(matching_ids),
                digest,
            )
        )
    return results


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_perfect_hash_is_minimal_and_uses_few_bits_per_key(count):
    keys = np.zeros((count + 100, 4), np.uint64)
    keys[:, 3] = np.arange(len(keys))
    perfect_hash = PerfectHash.build(keys[:count])
    assert sorted(perfect_hash.slots(keys[:count])) == list(range(count))
    assert all(-1 <= slot < count for slot in perfect_hash.slots(keys[count:]))
    assert 8 * len(perfect_hash.bits) <= 3.6 * count + 32


def test_duplicate_groups_match_reference(spark, either_join_plan):
    assert_same_rows(
        find_exact_duplicates(table(spark, ROWS)).drop("checksum"),
        reference_dedup(ROWS),
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "DIGEST", "unhex(sha2(string(length(body)), 256))")
    rows = list(enumerate(["aa", "bb", "aa", "bb", "cc", "d"]))
    actual = find_exact_duplicates(table(spark, rows)).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    assert_same_rows(actual, [row[:4] for row in reference_dedup(rows)])


def test_saved_index_takes_precedence_and_unmatched_texts_are_grouped_separately(
    spark, store
):
    history = table(
        spark,
        [
            (1, "old"),
            (2, "old"),
            (3, None),
            *((i, f"filler {i}") for i in range(100, 400)),
        ],
    )
    index = DigestIndex.load(DigestIndex.build(history).save(store), history)
    batch = table(
        spark,
        [(10, "old"), (11, "new"), (12, "new"), (13, ""), (2, "old"), (14, "alone")],
    )
    actual = find_exact_duplicates(batch, index).select(
        "doc_id", "keep_id", "group_size", "kept"
    )
    index_matches = [(10, 2, 2, False), (2, 2, 2, False), (13, 3, 1, False)]
    assert_same_rows(
        actual,
        [*index_matches, (11, 12, 2, False), (12, 12, 2, True), (14, 14, 1, True)],
    )


def test_drop_preserves_columns_and_keeps_one_copy_of_identical_rows(spark):
    docs = table(
        spark,
        [
            (1, "a"),
            (MAX_ID, "a"),
            (3, "b"),
            (3, "b"),
            (3, "c"),
            (None, "a"),
            (None, "a"),
            (4, None),
        ],
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(MAX_ID, "a"), (3, "b"), (3, "c"), (None, "a"), (None, "a"), (4, None)]
    assert_same_rows(deduplicated, table(spark, expected))


def test_empty_input(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0
