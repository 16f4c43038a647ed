"""Iterative queries return the same result when executors are lost between any two steps."""

import pytest

from starcast.queries import fitting
from tests.support import assert_same_rows, sorted_rows, spark_settings


def simulate_executor_loss(spark) -> None:
    """Simulate executor loss by removing all shuffle output and cached partitions."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize("query", [fitting.converged_biases])
def test_result_is_unchanged_by_executor_loss_after_each_checkpoint(
    spark, awkward_dir, monkeypatch, query
):
    expected = sorted_rows(query(spark, awkward_dir))
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    losses = []

    def checkpoint_then_lose_executor(df):
        checkpointed_df = original_checkpoint(df)
        losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_then_lose_executor)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(query(spark, awkward_dir), expected, tolerance=1e-6)
    assert len(losses) > 3
