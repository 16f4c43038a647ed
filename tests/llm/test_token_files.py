"""Test token IDs against the reference tokenizer, and the round trip, stripes, indexes and pruning of ORC files."""

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc

from starcast.llm import token_ids
from starcast.llm.queries import VOCABULARY_FILE
from starcast.llm.token_files import (
    OrcLayout,
    TokenFiles,
    with_checksums,
    write_token_files,
)
from starcast.llm.token_ids import Encoder, Vocabulary
from starcast.sources.store import Store
from tests.llm.samples import make_edge_case_documents, random_text, table
from tests.support import assert_same_rows, spark_settings

EOT_TOKEN_ID = 50256
TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000.,:!?'-aZ7é終🎬",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "the",
]
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def load(filename: str = VOCABULARY_FILE, plain_specials: bool = False) -> Vocabulary:
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename), plain_specials
    )


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return load()


@pytest.fixture(scope="module")
def plain_ids(vocabulary):
    tokenizer = vocabulary.tokenizer()
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOT_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def even_documents(spark, vocabulary, tmp_path_factory) -> TokenFiles:
    """Write token files for documents with even IDs below 40,000, as four shards with several stripes each."""
    docs = table(spark, [(2 * i, random_text(i, 12)) for i in reversed(range(20_000))])
    path = str(tmp_path_factory.mktemp("tokens"))
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        write_token_files(
            docs,
            vocabulary,
            Store(spark, path),
            EOT_TOKEN_ID,
            OrcLayout(stripe_bytes=2**15, index_rows=1000),
        )
    return TokenFiles(Store(spark, path).current())


def count_scanned_rows(df) -> int:
    """Execute a DataFrame and return the number of rows decoded by its ORC scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().executedPlan().plan()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.mark.parametrize(
    ("name", "plain_specials", "by_words"),
    [
        (VOCABULARY_FILE, False, True),
        (VOCABULARY_FILE, True, True),
        ("word_bpe_49k.json", False, False),
    ],
)
def test_encoder_matches_full_text_tokenization(
    name, plain_specials, by_words, monkeypatch
):
    monkeypatch.setattr(token_ids, "MEMORY_BYTES", 2000)
    vocabulary = load(name, plain_specials)
    tokenizer = vocabulary.tokenizer()
    encoder = Encoder(tokenizer, vocabulary.token_bytes())
    assert (vocabulary.token_bytes() is not None) == by_words

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
            min_size=1,
            max_size=5,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_multiword_token_disables_per_word_encoding(vocabulary):
    definition = json.loads(vocabulary.definition)
    definition["added_tokens"][0]["content"] = "the end"
    assert Vocabulary(json.dumps(definition)).token_bytes() is None


def test_edge_case_documents_round_trip_in_order(
    spark, either_join_plan, vocabulary, plain_ids, store
):
    rows = make_edge_case_documents()
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        files = write_token_files(
            table(spark, rows).repartition(3), vocabulary, store, EOT_TOKEN_ID
        )
    actual = sorted(files.read().collect(), key=lambda row: row.start)
    assert_same_rows(
        [(row.doc_id, row.ids) for row in actual],
        [(doc_id, plain_ids(text)) for doc_id, text in rows],
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    checksums = [
        (row.doc_id, row.start, len(row.ids), zlib.crc32(np.array(row.ids, "<u4")))
        for row in actual
    ]
    assert_same_rows(with_checksums(files.read()), checksums)
    assert store.current().notes == {
        "vocabulary": vocabulary.digest,
        "end_id": EOT_TOKEN_ID,
    }


def test_invalid_utf8_is_decoded_as_replacement_character(
    spark, vocabulary, plain_ids, store
):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert write_token_files(
        docs, vocabulary, store, EOT_TOKEN_ID
    ).read().first().ids == plain_ids("a�b")


def test_duplicate_rows_are_distributed_across_shards(spark, vocabulary, store):
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        files = write_token_files(
            table(spark, [(7, "again")] * 4000), vocabulary, store, EOT_TOKEN_ID
        )
    assert max(row.n_docs for row in files.shards.frame.collect()) < 2500


def test_lookup_reads_all_files_of_multi_file_shard(spark, vocabulary, store):
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": "4"}):
        files = write_token_files(
            table(spark, [(i, "") for i in range(30)]), vocabulary, store, EOT_TOKEN_ID
        )
    assert max(len(shard.files) for shard in files.shards.frame.collect()) > 1
    assert_same_rows(
        files.documents(range(30)), [(i, i, 1, [EOT_TOKEN_ID]) for i in range(30)]
    )


def test_pyarrow_reads_sorted_stripes(even_documents, plain_ids):
    files = [
        orc.ORCFile(path) for path in sorted(Path(even_documents.path).glob("*.orc"))
    ]
    assert len(files) == 4 and all(
        file.nstripes > 2 and file.row_index_stride == 1000 for file in files
    )
    actual = pa.concat_tables(file.read() for file in files)
    assert actual["doc_id"].to_pylist() == list(range(0, 40_000, 2))
    assert actual["ids"][123].as_py() == plain_ids(random_text(123, 12))


def test_token_ids_are_run_length_encoded_and_doc_ids_have_bloom_filters(
    spark, even_documents
):
    apache = spark._jvm.org.apache
    path = str(next(Path(even_documents.path).glob("*.orc")))
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(path), options)
    footer = reader.rows().readStripeFooter(reader.getStripes()[0])
    streams = {
        (stream.getColumn(), stream.getKind().name())
        for stream in footer.getStreamsList()
    }
    assert {(1, "BLOOM_FILTER_UTF8"), (1, "ROW_INDEX")} <= streams
    assert (
        footer.getColumns(reader.getSchema().getMaximumId()).getKind().name()
        == "DIRECT_V2"
    )


def test_files_are_splittable_across_tasks(spark, even_documents):
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "40k"}):
        task_counts = (
            even_documents.read()
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert len(task_counts) > 8 and sum(row["count"] for row in task_counts) == 20_000


def test_lookup_prunes_to_one_file_and_one_row_group(even_documents, plain_ids):
    lookup_df = even_documents.documents([25_000])
    assert [row.ids for row in lookup_df.collect()] == [
        plain_ids(random_text(12_500, 12))
    ]
    assert sum(path.endswith(".orc") for path in lookup_df.inputFiles()) == 1
    assert 0 < count_scanned_rows(even_documents.documents([25_000])) <= 1000
    # Odd IDs fall within a row group's min/max range, so only the Bloom filter can prune the group.
    assert count_scanned_rows(even_documents.documents([2_501, 25_001])) <= 1000
    assert (
        even_documents.documents([-1, 10**6]).count()
        == even_documents.documents([]).count()
        == 0
    )


def test_token_span_crosses_document_and_shard_boundaries(even_documents):
    all_tokens = (
        even_documents.read()
        .orderBy("start")
        .toArrow()["ids"]
        .combine_chunks()
        .flatten()
        .to_pylist()
    )
    boundary = even_documents.shards.frame.where("shard = 2").first().start
    for start, stop in (
        (0, 3),
        (boundary - 100, boundary + 77),
        (len(all_tokens) - 5, len(all_tokens) + 5),
        (9, 9),
    ):
        rows = sorted(
            even_documents.span(start, stop).collect(), key=lambda row: row.start
        )
        assert [token for row in rows for token in row.ids] == all_tokens[start:stop]


def test_handles_empty_input(spark, vocabulary, store):
    assert (
        with_checksums(
            write_token_files(table(spark, []), vocabulary, store, EOT_TOKEN_ID).read()
        ).count()
        == 0
    )
