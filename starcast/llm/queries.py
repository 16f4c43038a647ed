"""Predefined reports over a corpus directory. Each applies one operator to an entire table."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.llm.collocations import mine_collocations
from starcast.llm.decontamination import flag_contamination
from starcast.llm.exact_dedup import find_exact_duplicates
from starcast.llm.html_extraction import extract_articles
from starcast.llm.language_id import fit_language_model, identify_languages
from starcast.llm.merkle import (
    LEAF_FIELDS,
    build_manifest,
    leaf_digest,
    proof_digest,
    verify_proofs,
)
from starcast.llm.mixing import assign_cyclic_weights, plan_mix
from starcast.llm.near_dedup import find_near_duplicates
from starcast.llm.substring_dedup import remove_repeated_passages
from starcast.llm.suffix_dedup import remove_repeated_bytes
from starcast.llm.tables import HOLDOUT_PREDICATE, read_corpus_table
from starcast.llm.token_files import with_checksums, write_token_files
from starcast.llm.token_ids import Vocabulary
from starcast.llm.toxicity import fit_toxicity_model, score_toxicity
from starcast.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from starcast.sources.scratch import new_scratch_path
from starcast.sources.store import Store

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages found in earlier documents; return word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, folder, "documents"), min_words=13
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return byte and span counts and a digest of each document's remaining bytes."""
    deduped_df = remove_repeated_bytes(
        read_corpus_table(spark, folder, "documents"), min_bytes=200
    )
    return deduped_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Return each page's host, path, matching rule and verdict, falling back to a model trained on ``labelled`` URLs."""
    classified_df = classify_urls(
        read_corpus_table(spark, folder, "pages"), fit_url_model(labelled), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_corpus_table(spark, folder, "pages"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the words sampled per document for a mix the size of the corpus, with source weights cycling 5, 2, 1."""
    docs = read_corpus_table(spark, folder, "documents")
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), share=1.0, max_repeats=3
    ).drop("checksum")


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.85 on five-word shingles."""
    docs = read_corpus_table(spark, folder, "documents")
    return find_near_duplicates(docs, threshold=0.85, shingle_words=5).drop("checksum")


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a neural network trained on the documents outside the holdout set."""
    docs = read_corpus_table(spark, folder, "documents")
    predictions = identify_languages(
        docs.select("doc_id", "text"),
        fit_language_model(docs.where(f"NOT ({HOLDOUT_PREDICATE})")),
    )
    return predictions.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "score"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels outside the holdout set provide the positive examples and the class prior."""
    docs = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, folder, "labels").where(
        f"NOT ({HOLDOUT_PREDICATE})"
    )
    prior = labels.selectExpr("coalesce(avg(int(toxic = 1)), 0D)").first()[0]
    model = fit_toxicity_model(
        docs.where(f"NOT ({HOLDOUT_PREDICATE})"), labels.where("toxic = 1"), prior
    )
    return score_toxicity(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {TOXICITY_THRESHOLD}D) AS predicted",
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs, benchmark = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id in each group as kept."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents")).drop(
        "checksum"
    )


def token_files(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise the corpus into ORC files and read back each document's position, length and checksum.

    The vocabulary file is loaded from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    vocabulary = Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_corpus_table(spark, folder, "documents")
    store = Store(spark, new_scratch_path(spark, "tokens"))
    return with_checksums(write_token_files(docs, vocabulary, store, end_id=0).read())


def manifest_proofs(spark: SparkSession, folder: str, **claimed: str) -> DataFrame:
    """Return each document's leaf, subroot, root and proof digest, and whether its row verifies against the root.

    To verify values other than the recorded ones, pass a SQL expression in ``claimed`` for each field to override.
    """
    claimed_digest = leaf_digest(
        [F.expr(claimed.get(name, name)) for name in LEAF_FIELDS]
    )
    docs = read_corpus_table(spark, folder, "documents")
    store = Store(spark, new_scratch_path(spark, "manifest"))
    results_df = verify_proofs(
        build_manifest(docs, store, carry={"presented": claimed_digest}).proofs(),
        leaf="presented",
    )
    proof_hash = proof_digest().alias("proof_sha256")
    return results_df.select(
        "doc_id", "leaf", "subroot", "root", proof_hash, "folded_root", "verified"
    )


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words that occur at least 100 times."""
    return mine_collocations(
        read_corpus_table(spark, folder, "documents"),
        top=2000,
        min_count=100,
        max_words=5,
    )
