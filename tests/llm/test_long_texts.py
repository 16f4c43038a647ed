"""A 20 MB document is processed without truncation. All test texts are synthetic."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from starcast.llm import queries
from tests.llm.samples import random_text
from tests.llm.test_merkle import leaf_of

# The long text ends with REPEATED_PHRASES followed by this suffix, which is also a separate document.
SHARED_SUFFIX = random_text(1, 60)
REPEATED_PHRASES = " ".join(f"over again {random_text(10 + i, 3)}" for i in range(100))
NUM_WORDS = 2_950_000


@pytest.fixture(scope="module")
def text() -> str:
    return f"{random_text(2, NUM_WORDS - 560)} {REPEATED_PHRASES} {SHARED_SUFFIX}"


@pytest.fixture(scope="module")
def folder(text, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("long")
    pages = [f"<nav>Home</nav><p>{body}</p>" for body in (SHARED_SUFFIX, text)]
    metadata = {
        "lang": ["en", "en"],
        "source": ["web", "web"],
        "n_chars": [len(SHARED_SUFFIX), len(text)],
    }
    tables = {
        "documents": {"doc_id": [1, 2], "text": [SHARED_SUFFIX, text], **metadata},
        "benchmark": {"item_id": [7], "text": [SHARED_SUFFIX]},
        "pages": {
            "page_id": [1, 2],
            "url": ["http://a.example/1", "http://a.example/2"],
            "html": pages,
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), path / f"{name}.parquet")
    assert len(text) > 20_000_000
    return str(path)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (queries.substring_dedup, {"n_words": NUM_WORDS, "n_removed": 60}),
        (queries.suffix_array_dedup, {"n_removed": len(SHARED_SUFFIX), "n_spans": 1}),
        (queries.near_dedup, {"n_shingles": NUM_WORDS - 4, "kept": True}),
        (queries.decontamination, {"item_id": 7, "matched_words": 60}),
        (queries.source_mixing, {"size": NUM_WORDS, "taken": NUM_WORDS}),
    ],
)
def test_queries_process_the_whole_text(spark, folder, report, expected):
    assert (
        report(spark, folder).where("doc_id = 2").select(*expected).first().asDict()
        == expected
    )


def test_digests_cover_the_whole_text(spark, folder, text):
    digest = hashlib.sha256(text.encode()).hexdigest()
    assert (
        queries.exact_dedup(spark, folder).where("doc_id = 2").first().text_sha256
        == digest
    )
    assert (
        queries.html_extraction(spark, folder)
        .where(f"sha2(text, 256) = '{digest}'")
        .count()
        == 1
    )
    proof = queries.manifest_proofs(spark, folder).where("doc_id = 2").first()
    assert proof.verified and proof.leaf == leaf_of((2, "web", "en", len(text), text))


def test_repeated_phrase_at_the_end_is_the_only_collocation(spark, folder):
    n = NUM_WORDS + 60
    assert queries.collocations(spark, folder).collect() == [
        ("en", 1, "over again", 100, 100, 100, n, 10 * n)
    ]


def test_every_word_is_tokenised(spark, folder, text):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    word_counts = Counter(text.replace(" ", "\n ").splitlines())
    encoded = tokenizer.encode_batch_fast(list(word_counts), add_special_tokens=False)
    n_tokens = sum(
        len(ids) * count for ids, count in zip(encoded, word_counts.values())
    )
    assert (
        queries.token_files(spark, folder).where("doc_id = 2").first().n_tokens
        == n_tokens + 1
    )
