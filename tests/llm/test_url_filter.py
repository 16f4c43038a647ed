"""Test rule-based URL filtering with a character n-gram model as the fallback. All URLs are synthetic."""

import random
from itertools import product

import numpy as np
import pytest

from starcast.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.llm.samples import table
from tests.support import assert_same_rows, get_final_plan

LABELLED_SCHEMA = "url STRING, blocked BOOLEAN"
RULES = [
    UrlRule(BLOCK, "test", "/"),
    UrlRule(ALLOW, "site.test", "/en/"),
    UrlRule(ALLOW, "a.test"),
    UrlRule(BLOCK, "test", "/x"),
]


def make_urls_df(spark, *urls: str | None):
    return table(spark, [(url,) for url in urls], "url STRING")


@pytest.fixture(scope="module")
def model(spark):
    topics = {
        "casino": True,
        "pills": True,
        "library": False,
        "garden": False,
        "weather": False,
        "museum": False,
    }
    templates = [
        "https://{}.example/",
        "http://my-{}.example/home",
        "http://www.{}24.example/a",
        "http://x.example/{}/1",
    ]
    rows = [
        (template.format(topic), topics[topic])
        for topic, template in product(topics, templates)
    ]
    return fit_url_model(
        table(
            spark,
            [*rows, (None, True), ("https://unlabelled.example", None)],
            LABELLED_SCHEMA,
        )
    )


def test_classifies_unseen_urls_without_python_udfs_or_shuffles(spark, model):
    expected = {
        "https://topcasinos.example/play": BLOCK,
        "https://cheap-PILLS.example/": BLOCK,
        "https://y.example/casino/2": BLOCK,
        "https://citylibrary.example/play?casino#pills": ALLOW,
        "https://gardening.example/": ALLOW,
    }
    verdicts_df = classify_urls(make_urls_df(spark, *expected), model)
    assert_same_rows(verdicts_df.select("url", "verdict"), expected.items())
    assert not any(
        node in get_final_plan(verdicts_df) for node in ("Python", "Arrow", "Exchange")
    )


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, str, bool]]:
    """Generate random (host, path, is_spam) rows. Hyphens, digits and script extensions are noisy spam signals."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        is_spam, words = i % 3 == 0, [
            "".join(rng.choices("abcdeghiklmnorstu", k=7)) for _ in range(4)
        ]
        separator, digits, tld, extension = (
            rng.choices(variants, (0.15, 0.85) if is_spam else (0.9, 0.1))[0]
            for variants in (
                ("", "-4-"),
                ("", "247"),
                ("example", "test"),
                (".html", ".php"),
            )
        )
        rows.append(
            (
                f"{words[0]}{separator}{words[1]}{digits}.{tld}",
                f"/{words[2]}/{words[3]}{extension}",
                is_spam,
            )
        )
    return rows


def test_predictions_on_unseen_urls_match_reference_logistic_regression(spark):
    train = generate_labelled_urls(1, 150)
    holdout = generate_labelled_urls(2, 300)
    model = fit_url_model(
        table(
            spark,
            [(f"http://{h}{p}", is_spam) for h, p, is_spam in train],
            LABELLED_SCHEMA,
        ),
        buckets=2**17,
    )
    actual = classify_urls(
        make_urls_df(spark, *(f"http://{host}{path}" for host, path, _ in holdout)),
        model,
    ).collect()
    assert (
        np.mean(
            [
                (row.verdict == BLOCK) == is_spam
                for row, (*_, is_spam) in zip(actual, holdout)
            ]
        )
        > 0.9
    )

    def extract_ngrams(host: str, path: str, _) -> set:
        parts = product(enumerate((host, path)), (3, 4, 5))
        return {
            (part_index, part[i : i + n])
            for (part_index, part), n in parts
            for i in range(len(part) - n + 1)
        }

    # Gradient descent on unhashed n-grams in dual form: the weights are a linear combination of the training rows.
    ngrams = [extract_ngrams(*row) for row in train + holdout]
    kernel = np.array([[len(a & b) for b in ngrams[:150]] for a in ngrams])
    labels = np.array([row[2] for row in train])
    dual_coef, intercept = np.zeros(150), 0.0
    for _ in range(5000):
        probabilities = 1 / (1 + np.exp(-kernel @ dual_coef - intercept))
        dual_coef -= 0.2 * ((probabilities[:150] - labels) / 150 + 0.01 * dual_coef)
        intercept -= 0.2 * np.mean(probabilities[:150] - labels)
    assert (
        np.abs([row.block_probability for row in actual] - probabilities[150:]).mean()
        < 0.005
    )


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark, model):
    long_path = "/en/" + "é" * 20_000
    expected = [
        (
            "https://WWW.Site.TEST/en/A?b=/c#d",
            "www.site.test",
            "/en/A",
            "site.test/en/",
            ALLOW,
        ),
        ("https://site.test/EN/", "site.test", "/EN/", "test/", BLOCK),
        ("https://othersite.test/en/", "othersite.test", "/en/", "test/", BLOCK),
        ("https://a.test/x", "a.test", "/x", "test/x", BLOCK),
        (f"://site.test{long_path}", "site.test", long_path, "site.test/en/", ALLOW),
        ("https://site.test?/en/", "site.test", "", None, None),
        ("https://site.test:80/en/", "site.test:80", "/en/", None, None),
        ("x://É.contest/\n?u=y://z/", "É.contest", "/\n", None, None),
        *[(url, "", "", None, None) for url in (None, None, "", "site.test/en/")],
    ]
    verdicts_df = classify_urls(
        make_urls_df(spark, *(row[0] for row in expected)), model, RULES
    )
    assert_same_rows(
        verdicts_df.selectExpr(
            "url", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
        ),
        expected,
    )
    assert (
        verdicts_df.where(
            "rule IS NULL AND verdict = IF(block_probability >= 0.5, 'block', 'allow')"
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], ALLOW), ([("https://a.example/", True)], BLOCK)]
)
def test_handles_empty_or_single_class_training_data(spark, rows, verdict):
    constant_model = fit_url_model(table(spark, rows, LABELLED_SCHEMA))
    assert (
        classify_urls(make_urls_df(spark, "https://b.example/"), constant_model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(make_urls_df(spark), constant_model, RULES).count() == 0
