"""Materialization respects the session config, and texts are sent to Python in small Arrow batches."""

import pyarrow as pa
import pytest

from starcast.llm import corpus
from starcast.sources import scratch


def test_shuffle_cleanup_config_is_restored_when_last_overlapping_context_exits(spark):
    original = spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY)
    first = corpus.releasing_shuffles(spark)
    second = corpus.releasing_shuffles(spark)
    with first:
        second.__enter__()
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == "true" != original
    second.__exit__(None, None, None)
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_KEY) == original


@pytest.mark.parametrize(("own_limit", "longest_batch"), [(None, 21), ("8m", 84)])
def test_arrow_batches_are_small_unless_session_overrides_the_limit(
    spark, own_limit, longest_batch
):
    session = spark.newSession()
    if own_limit:
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", own_limit)
    texts = session.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS body"
    )
    batch_sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"n": [len(batch)]}) for batch in batches),
        "n BIGINT",
    )
    assert corpus.stored(batch_sizes, texts="sum(n)", most="max(n)").totals == {
        "texts": 100,
        "most": longest_batch,
    }
