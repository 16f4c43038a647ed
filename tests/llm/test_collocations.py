"""Phrase counts and rankings match a brute-force reference, even when fingerprints collide."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import collocations, fingerprints
from starcast.llm.arrays import sequence_hashes
from starcast.llm.collocations import (
    PhraseCounts,
    count_phrases,
    mine_collocations,
    score_collocations,
)
from starcast.llm.corpus import stored
from tests.llm.samples import make_edge_case_documents, table
from tests.support import assert_same_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"


def reference_counts(rows: list[tuple], max_words: int = 5) -> Counter:
    """Count every phrase, keyed by (language, words). The empty phrase holds the language's total word count."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:end])
                    ] += 1
    return counts


def reference_ranking(
    rows: list[tuple], top: int, min_count: int, absorbed_at: float
) -> list[tuple]:
    counts, scored = reference_counts(rows), []
    candidates = [
        (lang, words, freq)
        for (lang, words), freq in counts.items()
        if len(words) > 1 and freq >= min_count
    ]
    for lang, words, freq in candidates:
        phrase, n = " ".join(words), counts[lang, ()]
        others = (
            " ".join(w)
            for other_lang, w, f in candidates
            if other_lang == lang and w != words and f >= absorbed_at * freq
        )
        if not any(f" {phrase} " in f" {other} " for other in others):
            splits = [
                (counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            left, right = min(
                splits, key=lambda split: 1000 * freq * n // (split[0] * split[1])
            )
            scored.append(
                (lang, phrase, freq, left, right, n, 1000 * freq * n // (left * right))
            )
    scored.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    by_lang = (
        [row for row in scored if row[0] == lang][:top]
        for lang in {row[0] for row in scored}
    )
    return [
        (row[0], rank, *row[1:])
        for top_rows in by_lang
        for rank, row in enumerate(top_rows, 1)
    ]


def make_phrase_documents() -> list[tuple]:
    """Build documents with fixed phrases, overlaps, all separators and edge cases. A small vocabulary forces ties."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "🎬",
        "x\x00y",
        "no\xa0break",
        "over the old stone bridge at",
        "ha ha ha ha",
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]
    texts = (
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(i % 41))
        for i in range(90)
    )
    rows = [
        (i, text.rstrip(), rng.choice(["en", "en", "de", None, "und", ""]))
        for i, text in enumerate(texts)
    ]
    return rows + rows[:3] + [(*row, "odd") for row in make_edge_case_documents()]


def assert_counts_match_reference(
    spark, rows: list[tuple], min_count: int, max_words: int
) -> None:
    counts = count_phrases(
        table(spark, rows, SCHEMA),
        min_count,
        max_words,
        block_bytes=900,
        shard_entries=10_000,
    )
    expected = reference_counts(rows, max_words).items()
    frequent = [
        (lang, " ".join(words), len(words), f)
        for (lang, words), f in expected
        if words and f >= min_count
    ]
    assert_same_rows(counts.phrases.frame, frequent)
    assert_same_rows(
        counts.words.frame, [(lang, f) for (lang, words), f in expected if not words]
    )


@pytest.mark.parametrize(("min_count", "max_words"), [(4, 5), (1, 2), (3, 7)])
def test_counts_are_exact_across_blocks_and_shards(spark, min_count, max_words):
    assert_counts_match_reference(spark, make_phrase_documents(), min_count, max_words)


def test_counts_are_exact_with_fingerprint_collisions(spark, monkeypatch):
    monkeypatch.setattr(
        fingerprints,
        "sequence_hashes",
        lambda *spans: sequence_hashes(*spans) & np.uint64(63 << 58),
    )
    assert_counts_match_reference(spark, make_phrase_documents(), 4, 5)


@pytest.mark.parametrize(("top", "absorbed_at"), [(2000, 1.0), (6, 0.75)])
def test_ranking_matches_brute_force(
    spark, either_join_plan, monkeypatch, top, absorbed_at
):
    monkeypatch.setattr(collocations, "HEAT_SIZE", 4)
    actual = mine_collocations(
        table(spark, make_phrase_documents(), SCHEMA),
        top,
        min_count=4,
        absorbed_at=absorbed_at,
    )
    assert_same_rows(
        actual, reference_ranking(make_phrase_documents(), top, 4, absorbed_at)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**12 + 1
    left = 3 * 10**12 + 7
    right = 7 * 10**12 + 3
    n = 10**15 + 9
    rows = [("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, freq)]
    phrases = spark.createDataFrame(rows, fingerprints.PHRASE_SCHEMA)
    words = spark.createDataFrame([("en", n)], "lang STRING, n BIGINT")
    scored = score_collocations(
        PhraseCounts(stored(phrases, "lang", "phrase"), stored(words, "lang"))
    )
    assert_same_rows(
        scored, [("en", "x y", freq, left, right, n, 1000 * freq * n // (left * right))]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, " .. ", "en"), (3, "said only once", "en")]]
)
def test_result_is_empty_without_frequent_phrases(spark, rows):
    assert mine_collocations(table(spark, rows, SCHEMA)).count() == 0


def test_counts_beyond_one_byte_are_exact(spark):
    rows = [
        (1, "a b. " * 300 + "c d. " * 700, "en"),
        (2, "e f. " * 399, "en"),
        (3, "e f", "en"),
    ]
    assert_counts_match_reference(spark, rows, 400, 5)


def test_each_phrase_uses_a_four_byte_entry_and_a_one_bit_frequency_flag():
    block = fingerprints.Block.of_texts(
        pa.array([" ".join(map(str, range(4000))) + ". 7 8"]), pa.array(["en"])
    )
    tally = fingerprints.Tally.of(block, fingerprints.SHORT_PHRASE_LENGTHS)
    serialized = pa.Table.from_batches([tally.to_rows(pa.scalar(0), 1)])
    bitmaps = fingerprints.mark_frequent(serialized, 2)
    assert (
        len(serialized["entries"][0].as_py()),
        len(bitmaps["marks"][0].as_py()),
    ) == (4 * 7999, 1000)
    selected = tally.marked(bitmaps, 1)
    frequent = zip(
        tally.pointers[tally.firsts[selected]],
        tally.n_words[selected],
        tally.counts[selected],
    )
    assert sorted((block.words[pointer], *rest) for pointer, *rest in frequent) == [
        (7, 1, 2),
        (7, 2, 2),
        (8, 1, 2),
    ]
