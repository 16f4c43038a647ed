"""Test the built-in corpus queries on sample data against reference SQL, target sizes and held-out labels."""

import os
import pickle
import struct
import subprocess
import sys
import zlib

import duckdb
import pytest
from pyspark.serializers import CloudPickleSerializer
from tokenizers import Tokenizer

from starcast.llm import queries, queries_sql
from starcast.llm.tables import read_corpus_table
from tests.llm.samples import table
from tests.llm.test_url_filter import LABELLED_SCHEMA, generate_labelled_urls
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.substring_dedup: queries_sql.SUBSTRING_DEDUP_SQL,
    queries.near_dedup: queries_sql.NEAR_DEDUP_SQL,
    queries.exact_dedup: queries_sql.EXACT_DEDUP_SQL,
    queries.collocations: queries_sql.COLLOCATIONS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_report_matches_sql(spark, small_dir, query):
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW documents AS FROM '{small_dir}/documents.parquet'")
        expected = conn.sql(SQL_BY_QUERY[query]).to_arrow_table()
    actual = query(spark, small_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def labelled_urls(spark):
    return table(
        spark,
        [
            (f"http://{host}{path}", is_spam)
            for host, path, is_spam in generate_labelled_urls(3, 30)
        ],
        LABELLED_SCHEMA,
    )


def test_url_rule_verdicts_match_sql(spark, medium_dir, labelled_urls):
    verdicts_df = queries.url_verdicts(spark, medium_dir, labelled_urls)
    with duckdb.connect() as conn:
        conn.sql(f"CREATE VIEW pages AS FROM '{medium_dir}/pages.parquet'")
        expected = conn.sql(queries_sql.URL_FILTER_SQL).to_arrow_table()
    assert_same_rows(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "IF(rule IS NULL, NULL, verdict)"
        ),
        expected,
    )


def test_suffix_dedup_empties_duplicates_and_preserves_text_without_repeats(
    spark, small_dir
):
    copy_count_expr = "count(*) OVER (PARTITION BY text) AS copies"
    docs = read_corpus_table(spark, small_dir, "documents").selectExpr(
        "*", copy_count_expr
    )
    df = queries.suffix_array_dedup(spark, small_dir).join(docs, "doc_id").cache()
    assert {
        row.n_removed == row.n_bytes
        for row in df.where("copies > 1 AND n_bytes >= 200").collect()
    } == {True}
    assert (
        df.where("(n_spans = 0) = (kept_sha256 = sha2(text, 256))").count()
        == docs.count()
    )


def test_source_mixing_meets_targets_within_tolerance(spark, medium_dir):
    plan = queries.source_mixing(spark, medium_dir).toPandas()
    by_source = plan.groupby("source")
    assert by_source.target.first().sum() == pytest.approx(plan["size"].sum())
    assert by_source.taken.sum().tolist() == pytest.approx(
        by_source.target.first().tolist(), rel=0.02
    )


def test_language_id_accuracy_on_holdout(spark, medium_dir):
    df = queries.language_id(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id"
    )
    assert (
        df.where("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
    )


def test_toxicity_f1_score_on_holdout(spark, medium_dir):
    df = queries.toxicity(spark, medium_dir).join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert (
        df.where("held_out")
        .selectExpr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
        .first()[0]
        > 0.75
    )


def test_decontamination_flags_all_documents_containing_benchmark_text(
    spark, medium_dir
):
    benchmark_texts = [
        row.text for row in read_corpus_table(spark, medium_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    expected_ids = {
        row.doc_id for row in docs if any(text in row.text for text in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.decontamination(spark, medium_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_extracted_text_matches_article_element(spark, small_dir):
    letters_only = "regexp_replace({}, r'<[^>]*>|&[a-z]+;|[^\\p{{L}}]', '')".format
    article_expr = letters_only("regexp_extract(html, '(?s)<article>(.*)</article>')")
    pages = read_corpus_table(spark, small_dir, "pages")
    df = queries.html_extraction(spark, small_dir).join(pages, "page_id")
    assert df.where(f"{article_expr} = {letters_only('text')}").count() == pages.count()


def test_token_files_match_full_text_tokenization(spark, medium_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected, offset = [], 0
    for row in (
        read_corpus_table(spark, medium_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        expected.append(
            (
                row.doc_id,
                offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        offset += len(ids)
    assert_same_rows(queries.token_files(spark, medium_dir), expected)


def test_closures_and_broadcasts_deserialize_without_starcast(
    spark, small_dir, labelled_urls, tmp_path, monkeypatch
):
    dumps = CloudPickleSerializer.dumps
    broadcast = spark.sparkContext.broadcast
    payloads = []
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda x: payloads.append(pickle.dumps(x)) or broadcast(x),
    )
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: payloads.append(dumps(*args)) or payloads[-1],
    )
    reports = [
        report
        for report in vars(queries).values()
        if getattr(report, "__module__", "") == queries.__name__
    ]
    for report in reports:
        report(
            spark,
            small_dir,
            *([labelled_urls] if report is queries.url_verdicts else []),
        )
    assert len(payloads) > len(reports) > 10
    script = """
import collections, pickle, sys, pyspark.core.broadcast
pyspark.core.broadcast._from_id, sys.modules["starcast"] = int, None
collections.deque(map(pickle.loads, pickle.load(sys.stdin.buffer)))
"""
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickle.dumps(payloads),
        cwd=tmp_path,
        check=True,
        timeout=60,
    )
