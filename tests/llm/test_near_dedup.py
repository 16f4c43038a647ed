"""Sketches estimate Jaccard similarity, and connected components match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starcast.llm import near_dedup
from starcast.llm.arrays import mix64, lengths_to_offsets
from starcast.llm.components import connected_components
from starcast.llm.near_dedup import (
    choose_lsh_bands,
    drop_near_duplicates,
    find_near_duplicates,
)
from starcast.llm.sketches import compute_similarity_sketches
from tests.llm.samples import make_edge_case_documents, random_text, table
from tests.support import assert_same_rows


def find_component_roots(edges) -> dict:
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_dedup(rows: list[tuple], threshold: float) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, 1))
            if words
        }

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    min_jaccard = Fraction(str(threshold))
    eligible = [row for row in shingle_sets if row[0] is not None and row[1]]
    roots = find_component_roots(
        (a, b)
        for (a, x), (b, y) in combinations(eligible, 2)
        if len(x & y) >= min_jaccard * len(x | y)
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in shingle_sets
    ]


def assert_matches_brute_force(spark, rows: list[tuple], threshold: float) -> None:
    actual = find_near_duplicates(table(spark, rows), threshold)
    assert_same_rows(actual.drop("checksum"), brute_force_dedup(rows, threshold))


def make_near_duplicates(count: int) -> list[str]:
    """Generate texts by changing a few words of an earlier text, so that many pairs fall near any threshold."""
    rng = random.Random(3)
    texts = [random_text(30, 120).split()]
    for i in range(count - 1):
        texts.append(list(rng.choice(texts)))
        for _ in range(rng.randint(1, 4)):
            texts[-1][rng.randrange(120)] = f"edit{i}"
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize(("size", "shared"), [(1, 1), (3, 2), (40, 30), (5000, 4000)])
def test_sketches_are_fully_populated_and_estimate_jaccard_similarity(size, shared):
    elements = mix64(np.r_[0:size, size - shared : 2 * size - shared].astype(np.uint64))
    first, second = compute_similarity_sketches(
        elements, lengths_to_offsets([size, size]), 400
    )
    assert len(set(first)) == 400
    assert np.mean(first == second) == pytest.approx(
        shared / (2 * size - shared), abs=0.08
    )


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 1.0])
def test_lsh_false_negative_rate_is_negligible_at_the_threshold(threshold):
    bands, band_width = choose_lsh_bands(threshold)
    assert bands < 80 and (1 - threshold**band_width) ** bands <= 1e-7


def test_edge_case_rows_and_pairs_exactly_at_the_threshold(spark):
    at = random_text(31, 24).split()
    below = random_text(32, 30).split()
    cases = [
        (1, at),
        (2, at[:21]),
        (3, below),
        (4, below[:26]),
        (5, ["É", "b"]),
        (6, ["é", "B"]),
        (7, ["é", "b"]),
    ]
    rows = [row for row in make_edge_case_documents() if row[0] != 1009] + [
        (i, " ".join(words)) for i, words in cases
    ]
    assert {(2, 17, 1, False), (4, 22, 4, True), (7, 1, 6, False)} <= set(
        brute_force_dedup(rows, 0.85)
    )
    assert_matches_brute_force(spark, rows, 0.85)


def test_near_duplicates_and_boilerplate_match_brute_force_with_small_blocks(
    spark, either_join_plan, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 6000)
    boilerplate = [
        f"{random_text(33, 80)} {random_text(100 + i, 6 + i)}" for i in range(40)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(make_near_duplicates(120) + boilerplate)), 0.8
    )


def test_large_near_duplicate_group_is_resolved_without_pairing_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 50_000)
    monkeypatch.setattr(
        near_dedup,
        "_blocks_of_open_groups",
        lambda _: pytest.fail("blocks were paired"),
    )
    deduplicated = drop_near_duplicates(
        table(spark, [(i, f"{random_text(34, 200)} copy{i // 2}") for i in range(600)])
    )
    assert_same_rows(deduplicated, table(spark, [(0, f"{random_text(34, 200)} copy0")]))


def test_verification_scales_linearly_for_a_chain_just_below_the_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_LOAD", 9000)
    verify, input_counts = near_dedup._verify, []
    monkeypatch.setattr(
        near_dedup,
        "_verify",
        lambda *args: input_counts.append(args[0].count()) or verify(*args),
    )

    def count_last_verify_input(n_pages: int) -> int:
        words = random_text(35, 13 * n_pages + 104).split()
        rows = [
            (i, " ".join(words[13 * i - 4 * (i % 50 == 9) :][:104]))
            for i in range(n_pages)
        ]
        assert_matches_brute_force(spark, rows, 0.8)
        return input_counts[-1]

    assert (
        count_last_verify_input(400) < 2.2 * count_last_verify_input(200)
        and len(input_counts) == 4
    )


def test_rows_with_the_same_id_get_the_same_component(spark):
    rows = [
        (1, random_text(1, 20)),
        (2, random_text(2, 30)),
        (3, random_text(1, 20)),
        (3, random_text(2, 30)),
    ]
    actual = find_near_duplicates(table(spark, rows)).where("doc_id = 3").collect()
    representative = min(actual, key=lambda row: row.checksum)
    assert [row.component_id for row in actual] == [
        {16: 1, 26: 2}[representative.n_shingles]
    ] * 2


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 0.8)


def test_components_are_found_across_many_small_tasks(spark):
    chain = random.Random(1).sample(range(1000), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, spoke) for spoke in range(2000, 2020)),
        (7000, 7000),
        (-1, -2),
        (-2, -1),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a BIGINT, b BIGINT"), links_per_task=12
    )
    assert_same_rows(
        actual.frame,
        [pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]],
    )
