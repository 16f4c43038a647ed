"""Lookups return the same rows under every join strategy and never concentrate a hot key in one task."""

import pytest

from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew
from starcast.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    get_final_plan,
    largest_partition_share,
    spark_settings,
)

FIXED_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def squares(spark) -> Dimension:
    return Dimension.stage(
        spark.range(5000).selectExpr("id AS k", "id * id AS square"), "k"
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("left", [(None, "null"), (0, "zero"), (1, "one"), (1, "uno"), (2, None)]),
        ("inner", [(None, "null"), (0, "zero"), (1, "one"), (1, "uno")]),
        ("left_semi", [(None,), (0,), (1,)]),
        ("left_anti", [(2,)]),
    ],
)
def test_lookup_is_null_safe(spark, either_join_plan, how, expected):
    num_copies = 3000
    df = spark.range(num_copies).selectExpr("explode(array(NULL, 0L, 1L, 2L)) AS k")
    names_df = spark.sql(
        "VALUES (NULL, 'null'), (0L, 'zero'), (1L, 'one'), (1L, 'uno'), (3L, 'three') AS t(k, name)"
    )
    assert_same_rows(
        lookup(df, Dimension.measure(names_df, "k"), how=how), expected * num_copies
    )


def test_dimension_too_large_to_hash_falls_back_to_sort_merge_join(
    spark, without_broadcasts, squares, monkeypatch
):
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS k"
    )
    monkeypatch.setattr("starcast.operators.lookup.MAX_HASHED_PARTITION_BYTES", 0)
    joined_df = lookup(df, squares)
    assert "SortMergeJoin" in get_final_plan(joined_df)
    assert_same_rows(joined_df, df.selectExpr("*", "IF(k < 5000, k * k, NULL)"))


def test_size_estimate_includes_strings_and_arrays(spark):
    wide_df = spark.range(100).selectExpr(
        "id AS k", "repeat('é', 500) AS text", "array_repeat(1D, 50) AS numbers"
    )
    dimension = Dimension.measure(wide_df, "k")
    assert dimension.select("text").bytes >= 100 * 1000
    assert dimension.select("numbers").bytes >= 100 * 400
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert dimension.select().fits_broadcast
        assert not dimension.select("text").fits_broadcast


def test_small_dimension_is_broadcast_without_shuffle(spark, squares):
    plan = get_final_plan(lookup(spark.range(100).selectExpr("id AS k"), squares))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_large_dimension_is_not_shuffled_for_small_input(spark, squares):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = lookup(spark.range(3).selectExpr("id * 4000 AS k"), squares)
        assert "hashpartitioning" not in get_final_plan(joined_df)
        assert_same_rows(joined_df, [(0, 0), (4000, 4000**2), (8000, None)])


@pytest.mark.parametrize(
    "hot_key", ["7L", "NULL", "-1L"], ids=["listed", "null", "unlisted"]
)
def test_hot_key_is_spread_across_partitions(
    spark, without_broadcasts, squares, hot_key
):
    df = spark.range(300_000).selectExpr(
        "id", f"IF(id % 3 = 0, {hot_key}, id % 5000) AS k"
    )
    with spark_settings(spark, FIXED_PARTITION_SETTINGS):
        joined_df = checkpoint(lookup(df, squares))
    assert joined_df.count() == 300_000
    assert largest_partition_share(joined_df) < 0.15


def test_hot_key_matches_when_join_key_types_differ(spark, without_broadcasts, squares):
    joined_df = lookup(spark.range(30_000).selectExpr("id", "int(7) AS k"), squares)
    assert_same_rows(joined_df.groupBy("square").count(), [(49, 30_000)])


def test_duplicate_rows_are_spread_across_partitions(
    spark, without_broadcasts, squares
):
    df = spark.range(0, 300_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 7, id % 5000) AS k"
    )
    with spark_settings(spark, FIXED_PARTITION_SETTINGS):
        assert largest_partition_share(checkpoint(lookup(df, squares))) < 0.15


def test_clustering_splits_only_hot_keys(spark):
    df = spark.range(300_000).selectExpr("id", "IF(id % 3 = 0, 7, id % 5000) AS k")
    with spark_settings(spark, FIXED_PARTITION_SETTINGS):
        clustered_df = checkpoint(Skew.probe(df, ["k"]).cluster(df, ["k"]))
    partition_counts_df = (
        clustered_df.selectExpr("k", "spark_partition_id() AS part")
        .distinct()
        .groupBy("k")
        .count()
    )
    assert [row.k for row in partition_counts_df.where("count > 1").collect()] == [7]
    assert largest_partition_share(clustered_df) < 0.15
