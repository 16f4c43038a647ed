"""Test the toxicity classifier, which is trained on positive and unlabelled data. The toxic words are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import toxicity
from starcast.llm.toxicity import fit_toxicity_model, score_toxicity
from starcast.llm.words import Texts, Words
from tests.llm.samples import random_text, table

TOXIC_WORDS = ["grobnik", "snarfle", "zümpf"]


def is_toxic(doc_id: int) -> bool:
    return doc_id % 8 == 0


def document(doc_id: int) -> tuple[int, str]:
    rng = random.Random(doc_id)
    words = random_text(doc_id, rng.randint(10, 80), vocabulary=300).split()
    words += rng.choices(TOXIC_WORDS, k=2 * is_toxic(doc_id))
    return doc_id, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def training(spark):
    """Return training documents and positive labels for only a third of the toxic ones."""
    docs = table(
        spark,
        [*map(document, range(1200)), document(0), (None, "grobnik"), (5000, None)],
    )
    return docs, table(
        spark, [(i,) for i in (*range(0, 1200, 24), 0, None, 9999)], "doc_id BIGINT"
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity_model(*training, prior=1 / 8)


def test_detects_unlabelled_and_unseen_toxic_documents(spark, model):
    scored = score_toxicity(table(spark, map(document, range(2000))), model).collect()
    assert (
        np.mean([(row.score >= 0.3) == is_toxic(row.doc_id) for row in scored]) > 0.99
    )


def reference_score(model, text: str) -> float:
    """Compute the expected score from word and stem counts, processing one word at a time."""
    words = re.findall(r"[^\W\d]+", text.lower())
    counts = Counter()
    for word in words:
        token = Words.whole(Texts.of(pa.array([word])))
        stem_hashes = (token.stems(length)[1] for length in toxicity.STEM_BYTES)
        counts.update(
            np.concatenate([token.hashes(), *stem_hashes]).view(np.int64).tolist()
        )
    cutoffs = toxicity.CHANCE_MARGIN * model.harmless_rates * len(words)
    features = [
        max(np.log((1 + counts[term]) / (1 + cutoff)), 0)
        for term, cutoff in zip(model.terms, cutoffs)
    ]
    return 1 / (1 + np.exp(-model.baseline[0] - model.weights @ features))


def test_scores_match_reference_implementation(spark, model):
    rows = [*map(document, range(3000, 3040)), (1, "Snarfled, SNARFLES; zümpf-grobnik")]
    scored = score_toxicity(table(spark, rows), model).collect()
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(model, row.text) for row in scored]
    )


def test_term_frequency_detects_toxic_word_present_in_most_long_non_toxic_texts(spark):
    def make_text(seed: int, num_words: int, num_toxic: int) -> str:
        return random_text(seed, num_words, vocabulary=30) + " grobnik" * num_toxic

    docs = table(
        spark,
        [
            (i, make_text(i, 100, 4) if is_toxic(i) else make_text(i, 1500, i % 4 > 0))
            for i in range(400)
        ],
    )
    model = fit_toxicity_model(docs, docs.where("doc_id % 16 = 0"), prior=1 / 8)
    assert list(
        model.scores(pa.array([make_text(900, 100, 4), make_text(901, 1500, 1)])) >= 0.3
    ) == [True, False]


def test_scores_edge_case_documents(spark, model):
    long_text = random_text(1, 20_000, vocabulary=300)
    texts = [
        None,
        "",
        long_text,
        f"{long_text} “GROBNIK”, Zümpf!",
        "snarfles, grobniks",
        "snarfles, grobniks",
    ]
    scored = score_toxicity(
        table(spark, [(None, text) for text in texts]).selectExpr(
            "*", "'old' AS score"
        ),
        model,
    )
    scores = [row.score for row in scored.collect()]
    assert (
        scored.columns.count("score") == 1
        and scores[0] == scores[1]
        and scores[4] == scores[5]
    )
    assert [score >= 0.3 for score in scores] == [False, False, False, True, True, True]


def test_toxic_word_counts_only_above_background_rate(spark):
    def make_text(seed: int, num_words: int, num_toxic: int) -> str:
        return random_text(seed, num_words, vocabulary=300) + " grobnik" * num_toxic

    docs = table(
        spark,
        [(i, make_text(i, 40, 4 if is_toxic(i) else i % 8 == 1)) for i in range(800)],
    )
    model = fit_toxicity_model(docs, docs.where("doc_id % 8 = 0"), prior=1 / 8)
    texts = pa.array(
        [make_text(1, 40, 1), make_text(2, 40, 4), make_text(3, 20_000, 60)]
    )
    assert list(model.scores(texts) >= 0.3) == [False, True, False]


def test_detects_less_frequent_toxic_words_alongside_common_ones(spark):
    rng = random.Random(0)
    toxic_words = ["".join(rng.choices("cfghjlmnqtuwxyz", k=9)) for _ in range(150)]
    pool = toxic_words[:100] * 10 + toxic_words[100:] * 6
    texts = [
        f"{random_text(i, 10, vocabulary=50)} {pool[i // 8] if is_toxic(i) else ''}"
        for i in range(8 * len(pool))
    ]
    docs = table(spark, enumerate(texts))
    model = fit_toxicity_model(docs, docs.where("doc_id % 8 = 0"), prior=1 / 8)
    assert (model.scores(pa.array(toxic_words)) >= 0.3).all()
    assert (model.scores(pa.array(texts[1:8])) < 0.3).all()


def test_background_rates_use_full_corpus_deduplicated_by_id(spark):
    rows = [
        (i, random_text(i, 40, 300) + " grobnik" * (4 if is_toxic(i) else i % 16 == 1))
        for i in range(800)
    ]
    docs = table(spark, rows)
    docs_with_duplicates = table(spark, rows + [rows[1], (None, "grobnik")] * 50)
    positives = docs.where("doc_id % 8 = 0")
    full = fit_toxicity_model(docs, positives, prior=1 / 8)
    sampled = fit_toxicity_model(
        docs_with_duplicates, positives, prior=1 / 8, sample_unlabelled=200
    )
    top_term = full.terms[full.weights.argmax()]
    assert (
        sampled.harmless_rates[sampled.terms == top_term]
        == full.harmless_rates[full.terms == top_term]
        > 0
    )


def test_bounded_sampling_is_independent_of_partitioning(training):
    docs, positives = training
    first, second = (
        fit_toxicity_model(df, positives, 1 / 8, 30, 400)
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(first.terms, second.terms) and np.array_equal(
        first.weights, second.weights
    )


def test_score_falls_back_to_prior_without_positive_labels(spark):
    empty_df = table(spark, [])
    prior_only_model = fit_toxicity_model(empty_df, empty_df, prior=0.2)
    assert score_toxicity(empty_df, prior_only_model).count() == 0
    assert score_toxicity(
        table(spark, [(1, "grobnik")]), prior_only_model
    ).first().score == pytest.approx(0.2)
