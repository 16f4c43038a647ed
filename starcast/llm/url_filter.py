"""Allow or block URLs using rules, falling back to logistic regression when no rule matches.

The features are hashed character n-grams of the host and path. Only SQL expressions and MLlib are
used, so no Python runs on the executors, and classifying a table takes a single scan with no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.sql import named_columns
from starcast.llm.corpus import stored
from starcast.llm.urls import HOST_SQL, PATH_SQL
from starcast.operators.ranking import sample_by_hash

ALLOW, BLOCK = "allow", "block"
NGRAM_LENGTHS = (3, 4, 5)

# Magnitude of the intercept used when the training data contains only one class.
_SATURATED_LOGIT = 20.0


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A verdict is '{ALLOW}' or '{BLOCK}', not {self.verdict!r}"
            )

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A linear model of the log-odds of blocking, with an intercept and one weight per n-gram hash bucket."""

    intercept: float
    weights: tuple[float, ...]

    def block_probability(self) -> Column:
        """Return the block probability as an expression over the ``host`` and ``path`` columns."""
        weights = F.split(
            F.lit(" ".join(f"{weight:.9g}" for weight in self.weights)), " "
        ).cast("array<double>")
        buckets = F.expr(_ngram_buckets_sql(len(self.weights)))
        return 1 / (
            1
            + F.exp(
                -F.aggregate(
                    buckets,
                    F.lit(self.intercept),
                    lambda acc, bucket: acc + weights[bucket],
                )
            )
        )


def fit_url_model(
    labelled: DataFrame,
    buckets: int = 2**15,
    penalty: float = 0.01,
    sample_urls: int = 100_000,
) -> UrlModel:
    """Fit a model on ``url`` and the boolean label ``blocked``, using a deterministic sample of up to ``sample_urls`` rows.

    Rows with a null in either column are dropped, and the rest are deduplicated. If only one class is
    present, the model always predicts it; with no training data, it allows everything.
    """
    valid_df = (
        labelled.selectExpr("url", "double(boolean(blocked)) AS label")
        .dropna()
        .distinct()
    )
    sample_df = sample_by_hash(valid_df, "xxhash64(url)", sample_urls, valid_df.count())
    tokens_df = sample_df.select(
        "label", *named_columns(host=HOST_SQL, path=PATH_SQL)
    ).select(
        "label",
        F.expr(_ngram_buckets_sql(buckets)).cast("array<string>").alias("tokens"),
    )
    examples = stored(tokens_df, blocked="count_if(label = 1)")
    observed_buckets = sorted(
        row[0]
        for row in examples.frame.select(F.explode("tokens")).distinct().collect()
    )
    weights = [0.0] * buckets
    if not observed_buckets or examples.totals["blocked"] in (0, examples.size.rows):
        return UrlModel(
            (
                _SATURATED_LOGIT
                if 2 * examples.totals["blocked"] > examples.size.rows
                else -_SATURATED_LOGIT
            ),
            tuple(weights),
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        observed_buckets, inputCol="tokens", outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=1000
    )
    lr_model = estimator.fit(vectorizer.transform(examples.frame))
    for bucket, weight in zip(
        observed_buckets, lr_model.coefficients.toArray().tolist()
    ):
        weights[int(bucket)] = weight
    return UrlModel(lr_model.intercept, tuple(weights))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the model's ``block_probability``.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches, a URL
    is blocked when its probability is at least ``threshold``.

    A null URL, or one without "://", has an empty host and path and is scored by the intercept alone.
    Rows are classified independently and without truncation, so duplicates need no special handling, and
    an empty input produces an empty result. Other columns are preserved; existing columns with the same
    names as the output columns are overwritten.
    """
    host, path = F.col("host"), F.col("path")
    matched_rule = F.lit(None).cast("string")
    verdict = F.when(F.col("block_probability") >= threshold, BLOCK).otherwise(ALLOW)
    for rule in sorted(rules, key=lambda r: (len(str(r)), r.verdict == BLOCK, str(r))):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        matched_rule = F.when(is_match, str(rule)).otherwise(matched_rule)
        verdict = F.when(is_match, rule.verdict).otherwise(verdict)

    base_df = pages.drop("host", "path", "rule", "verdict", "block_probability")
    parsed_df = base_df.select("*", *named_columns(host=HOST_SQL, path=PATH_SQL))
    scored_df = parsed_df.withColumn("block_probability", model.block_probability())
    return scored_df.withColumns({"rule": matched_rule, "verdict": verdict})


def _ngram_buckets_sql(n_buckets: int) -> str:
    """Build SQL for the distinct hash buckets of a URL's n-grams. Host and path n-grams are hashed with different salts."""
    bucket_exprs = (
        f"transform(regexp_extract_all(lower({column}), '(?s)(?=(.{{{length}}}))', 1), "
        f"gram -> pmod(hash('{column}', gram), {n_buckets}))"
        for column in ("host", "path")
        for length in NGRAM_LENGTHS
    )
    return f"array_distinct(concat({', '.join(bucket_exprs)}))"
