"""Backpropagation matches numerical gradients, and the network classifies synthetic languages correctly."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import recurrent
from starcast.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from starcast.llm.recurrent import ByteTagger
from starcast.llm.words import Texts
from tests.llm.samples import table
from tests.support import assert_same_rows

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# The first two languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "open": ["ka", "to", "mi"],
    "shut": ["ak", "ot", "im"],
    "greek": ["λα", "το", "μι"],
}


def generate_text(language: str, n_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, generate_text(language, 30, i), language)
        for i, language in enumerate(["open"] * 400 + ["shut", "greek"] * 20)
    ]
    return table(
        spark,
        [
            *rows,
            (None, None, "ghost"),
            (500, "12 34", "digits"),
            (501, "unlabelled", None),
        ],
        SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_documents=60, steps=80)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ByteTagger(
        *(values.astype(float) for values in ByteTagger.untrained(3, 2, rng).parameters)
    )
    symbols = rng.integers(4, size=(6, 5))
    labels = rng.integers(2, size=5)
    weights = rng.random((6, 5))

    def perturbed_loss(parameter: np.ndarray, delta: np.ndarray) -> float:
        parameter += delta
        loss = -(
            np.log(tagger.probabilities(symbols)[:, labels, np.arange(5)]) * weights
        ).sum()
        parameter -= delta
        return loss

    for parameter, gradient in zip(
        tagger.parameters, tagger.gradients(symbols, labels, weights), strict=True
    ):
        delta = rng.normal(0, 1e-6, parameter.shape)
        central_difference = (
            perturbed_loss(parameter, delta) - perturbed_loss(parameter, -delta)
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-4)


def reference_probabilities(tagger: ByteTagger, text: str) -> np.ndarray:
    """Return a text's mean language probabilities, using one sequential pass in each direction."""
    logits = np.tile(tagger.bias[:, 0].astype(float), (len(text.encode()), 1))
    for direction, order in enumerate((list, reversed)):
        state = np.zeros(tagger.inputs.shape[-1])
        for position, byte in order(list(enumerate(text.encode()))):
            input_proj = tagger.inputs[direction, :, byte]
            hidden_proj = state @ tagger.recurrent[direction]
            update, reset = np.clip(
                input_proj[:2] + hidden_proj[:2], recurrent.MIN_GATE, 1
            )
            state = (1 - update) * state + update * np.tanh(
                input_proj[2] + reset * hidden_proj[2]
            )
            logits[position] += tagger.outputs[direction] @ state
    return (np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)).sum(
        axis=0
    ) / max(len(logits), 1)


@pytest.mark.parametrize("memory", ["as trained", "never fades"])
def test_parallel_lanes_match_sequential_probabilities(model, monkeypatch, memory):
    tagger = ByteTagger(*(values.copy() for values in model.tagger.parameters))
    if memory == "never fades":
        tagger.inputs[:, 1], tagger.recurrent[:, :2], tagger.recurrent[:, 2] = (
            1,
            0,
            20 * np.eye(8),
        )
    monkeypatch.setattr(recurrent, "LANES", 20)
    monkeypatch.setattr(recurrent, "WARM_UP", 8)
    texts = [
        "",
        "k",
        f"{generate_text('greek', 100)} {generate_text('open', 500)}",
        "",
        generate_text("shut", 40),
        "λ",
    ]
    actual = LanguageModel(model.languages, tagger).probabilities(
        Texts.of(pa.array(texts))
    )
    assert actual == pytest.approx(
        np.array([reference_probabilities(tagger, text) for text in texts]), abs=1e-5
    )


def test_identifies_unseen_texts_including_rare_languages(spark, model):
    rows = [
        (i, generate_text(language, 12, 1000 + i), language)
        for i, language in enumerate([*SYLLABLES] * 20)
    ]
    assert model.languages == ("greek", "open", "shut")
    assert (
        identify_languages(table(spark, rows, SCHEMA), model)
        .where("lang = lang_pred AND score > 0.6")
        .count()
        == 60
    )


def test_prediction_uses_the_whole_text(spark, model):
    text = f"{generate_text('open', 10_000)} {generate_text('shut', 30_000)}"
    row = identify_languages(table(spark, [(1, text)]), model).first()
    assert (row.lang_pred, row.score) == ("shut", pytest.approx(0.75, abs=0.1))


def test_edge_case_rows(spark, model):
    rows = [(1, None), (2, ""), (3, "12 + 🎬"), (None, "λα το"), (None, "λα το")]
    docs = table(spark, rows).selectExpr("*", "'old' AS score", "0 AS `odd.name`")
    actual = identify_languages(docs, model)
    assert actual.columns == [
        *(name for name in docs.columns if name != "score"),
        "lang_pred",
        "score",
    ]
    expected = [
        (1, "und", False),
        (2, "und", False),
        (3, "und", False),
        *[(None, "greek", True)] * 2,
    ]
    assert_same_rows(actual.selectExpr("doc_id", "lang_pred", "score > 0"), expected)
    assert_same_rows(filter_by_language(docs, model), docs.where("doc_id IS NULL"))
    assert filter_by_language(docs, model, languages=["open"]).count() == 0


def test_training_is_independent_of_partitioning(labelled):
    first, second = (
        fit_language_model(df, 50, steps=3)
        for df in (labelled, labelled.repartition(5))
    )
    assert all(map(np.array_equal, first.tagger.parameters, second.tagger.parameters))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = table(spark, [], SCHEMA)
    empty_model = fit_language_model(empty_df)
    assert identify_languages(empty_df, empty_model).count() == 0
    predictions = identify_languages(table(spark, [(1, "kato")]), empty_model)
    assert_same_rows(predictions.select("lang_pred", "score"), [("und", 0.0)])
