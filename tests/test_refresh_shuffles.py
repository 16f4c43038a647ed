"""A refresh merges the rating layers once and avoids shuffling most unchanged ratings."""

from starcast.sources.layers import MergeRule
from tests.support import assert_same_rows, count_shuffled_rows, spark_settings


def test_layer_merge_skips_shuffle_for_most_unchanged_rows(spark):
    base_df = spark.range(20_000).selectExpr("id", "0 AS value")
    changes_df = spark.range(0, 22_000, 44).selectExpr("id", "1 AS value")
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2400"}):
        merged_df = MergeRule("id").merge([base_df, changes_df], 500)
        rows = merged_df.collect()
    assert count_shuffled_rows(merged_df) < 3000
    assert_same_rows(
        map(tuple, rows),
        [(i, int(i % 44 == 0)) for i in range(22_000) if i < 20_000 or i % 44 == 0],
    )
