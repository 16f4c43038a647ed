"""Merkle roots and proofs match reference trees built level by level in pure Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starcast.llm import merkle
from starcast.llm.merkle import Manifest, build_manifest, proof_digest, verify_proofs
from starcast.sources.store import Store
from tests.llm.samples import make_edge_case_documents, random_text, table
from tests.support import assert_same_rows, get_final_plan

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, n_chars BIGINT, text STRING"


def digest(parts) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )


def build_reference_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's proof path: its left and right siblings at every level."""
    nodes, paths, stride = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, path in enumerate(paths):
            group_index, offset = divmod(leaf_index // stride, fan_out)
            path.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, stride = list(map(digest, groups)), stride * fan_out
    return nodes[0], paths


def reference_proofs(rows: list[tuple], fan_out: int = 2) -> list[tuple]:
    """Return each row with its leaf digest, subroot, root and proof path."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    trees = [
        build_reference_tree(list(map(leaf_of, group)), fan_out) for group in groups
    ]
    root, upper_paths = build_reference_tree([subroot for subroot, _ in trees], fan_out)
    return [
        (row, leaf_of(row), subroot, root, path + upper_path)
        for group, (subroot, paths), upper_path in zip(groups, trees, upper_paths)
        for row, path in zip(group, paths)
    ]


def assert_matches_reference(
    manifest: Manifest, rows: list[tuple], fan_out: int = 2
) -> None:
    proof_rows = (
        verify_proofs(manifest.proofs()).withColumn("digest", proof_digest()).collect()
    )
    actual = [
        (*row[:5], list(map(tuple, row.path)), row.digest, row.verified)
        for row in proof_rows
    ]
    expected = [
        (row[0], row[2], *digests, path, digest(map("".join, path)), True)
        for row, *digests, path in reference_proofs(rows, fan_out)
    ]
    assert_same_rows(actual, expected)


def make_skewed_groups() -> list[tuple]:
    """Build groups ending just before, at and after a block boundary, plus a very large group and edge-case rows."""
    sizes = {None: 3, "": 1, "de": 2, "en": 300, "fr": 63, "é": 64, "￿": 65, "🎬": 17}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 521, "site" if i % 5 else None, lang, i or None, random_text(i, 4))
        for i, lang in enumerate(langs)
    ]
    return rows + [
        (doc_id, "-", "odd", -1, text) for doc_id, text in make_edge_case_documents()
    ]


@pytest.mark.parametrize(
    ("fan_out", "block_leaves"), [(2, 64), (2, 4), (3, 9), (16, 4)]
)
def test_proofs_match_reference_tree(spark, store, monkeypatch, fan_out, block_leaves):
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", block_leaves)
    build_manifest(
        table(spark, make_skewed_groups(), SCHEMA).repartition(3),
        store,
        fan_out=fan_out,
    )
    assert_matches_reference(
        Manifest(Store(spark, store.path).current()), make_skewed_groups(), fan_out
    )


def test_proof_plan_has_no_join_with_broadcasts_disabled(
    spark, without_broadcasts, store
):
    rows = [(i, "site", f"lang{i}" if i % 3 else "en", 1, "x") for i in range(150)]
    manifest = build_manifest(table(spark, rows, SCHEMA), store)
    assert_matches_reference(manifest, rows)
    assert "Join" not in get_final_plan(manifest.proofs())


def test_single_row_root_equals_its_leaf_digest(spark, store):
    row = (1, None, None, None, None)
    manifest = build_manifest(table(spark, [row], SCHEMA), store)
    assert manifest.root == hashlib.sha256(b"1:1----").hexdigest()
    assert_matches_reference(manifest, [row])


def test_tampered_rows_fail_verification_and_appear_in_differences(spark, store):
    rows = [(i, "site", "en", i, f"text {i}") for i in range(10)]
    docs = table(spark, rows, SCHEMA).selectExpr(
        "*", "'clash' AS tree", "0 AS node", "0 AS rank", "0 AS position"
    )
    tampered_leaf = merkle.leaf_digest(
        [
            F.expr("IF(doc_id = 3, 'forged', text)" if f == "text" else f)
            for f in merkle.LEAF_FIELDS
        ]
    )
    manifest = build_manifest(docs, store, carry={"presented": tampered_leaf})
    assert_same_rows(
        verify_proofs(manifest.proofs(), "presented")
        .where("NOT verified")
        .select("doc_id"),
        [(3,)],
    )

    tampered_row = (3, "site", "en", 3, "forged")
    tampered_df = table(spark, [*rows[1:3], tampered_row, *rows[4:], rows[9]], SCHEMA)
    expected = [(rows[0], 1, 0), (rows[3], 1, 0), (tampered_row, 0, 1), (rows[9], 1, 2)]
    assert_same_rows(
        manifest.differences(tampered_df),
        [(row[0], leaf_of(row), *counts) for row, *counts in expected],
    )


def test_empty_input(spark, store):
    manifest = build_manifest(table(spark, [], SCHEMA), store)
    assert manifest.root is None and manifest.proofs().count() == 0
