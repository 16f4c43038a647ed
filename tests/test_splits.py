"""Random splits have exact sizes, preserve every row, and depend only on the input rows and the seed."""

import pytest

from starcast.operators import splits
from starcast.queries import splitting
from starcast.queries.folder import DataFolder
from tests.draws import (
    assert_balanced_folds,
    assert_stratified_sample,
    assert_valid_holdout,
    compute_strata,
)
from tests.support import assert_same_rows, get_final_plan, sorted_rows

parametrize_data_dirs = pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])


@parametrize_data_dirs
def test_holdout_samples_exactly_ten_percent_of_each_stratum(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = splitting.stratified_holdout(spark, data_dir).collect()
    assert len(rows) == DataFolder(spark, data_dir).ratings.count()
    assert [row.stratum for row in rows] == compute_strata(rows)
    assert_stratified_sample(rows, [row.drawn for row in rows])


@parametrize_data_dirs
def test_folds_are_balanced_within_each_stratum(spark, request, folder):
    rows = splitting.stratified_folds(spark, request.getfixturevalue(folder)).collect()
    assert [row.stratum for row in rows] == compute_strata(rows)
    assert_balanced_folds(rows)


@parametrize_data_dirs
def test_nested_split_has_valid_outer_and_inner_holdouts(
    spark, request, either_join_plan, folder
):
    data_dir = request.getfixturevalue(folder)
    ratings_df = DataFolder(spark, data_dir).ratings
    rows = (
        splitting.nested_split(spark, data_dir)
        .join(ratings_df, ["rating_id", "rating"])
        .collect()
    )
    assert len({row.rating_id for row in rows}) == len(rows) == ratings_df.count()
    assert_valid_holdout(
        rows,
        [row.outer_drawn for row in rows],
        [row.split == "validation" for row in rows],
    )
    assert all((row.inner_drawn is None) == (row.split == "validation") for row in rows)
    inner_rows = [row for row in rows if row.split != "validation"]
    assert_valid_holdout(
        inner_rows,
        [row.inner_drawn for row in inner_rows],
        [row.split == "test" for row in inner_rows],
    )


@pytest.mark.parametrize(
    "query",
    [splitting.stratified_holdout, splitting.stratified_folds, splitting.nested_split],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


@pytest.mark.parametrize("draw", [splits.draw_holdout, splits.draw_folds])
def test_sampling_depends_on_seed_but_not_partitioning_or_order(spark, small_dir, draw):
    ratings_df = DataFolder(spark, small_dir).ratings
    baseline = sorted_rows(draw(ratings_df))
    assert (
        sorted_rows(draw(ratings_df.repartition(7).sortWithinPartitions("ts")))
        == baseline
    )
    assert sorted_rows(draw(ratings_df, seed=2)) != baseline


def test_holdout_is_uniform_over_ids_and_independent_of_folds(spark):
    ratings_df = spark.range(100_000).selectExpr("id AS rating_id", "3D AS rating")
    assigned_df = splits.draw_folds(splits.draw_holdout(ratings_df))
    for group_expr in ("rating_id DIV 10000", "rating_id % 10", "fold"):
        fractions = (
            assigned_df.selectExpr(f"{group_expr} AS g", "int(drawn) AS drawn")
            .groupBy("g")
            .avg("drawn")
            .collect()
        )
        assert all(
            fraction == pytest.approx(0.1, abs=0.012) for _, fraction in fractions
        )


def test_holdout_sampling_does_not_shuffle(spark, small_dir):
    assert "Exchange" not in get_final_plan(
        splitting.stratified_holdout(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("count", "share", "drawn"),
    [(25, 0.1, 3), (30, 0.1, 3), (100, 0.07, 7), (1, 0.1, 1)],
)
def test_sample_size_is_rounded_up_without_floating_point_error(
    spark, count, share, drawn
):
    ratings_df = spark.range(count).selectExpr("id AS rating_id", "4D AS rating")
    assert splits.draw_holdout(ratings_df, share).where("drawn").count() == drawn


def test_cold_start_repair_checks_user_and_movie_separately_in_one_pass(spark):
    ratings_df = spark.sql(
        """VALUES (1L, 10L, false), (2L, 20L, false), (1L, 20L, true), (9L, 10L, true), (9L, 20L, true),
                  (1L, 99L, true) AS t(user_id, movie_id, drawn)"""
    )
    repaired_df = splits.repair_cold_start(ratings_df)
    assert repaired_df.count() == 6
    assert_same_rows(
        repaired_df.where("held_out").select("user_id", "movie_id"), [(1, 20)]
    )


def test_invalid_parameters_raise_value_error(spark):
    ratings_df = spark.range(3).selectExpr("id AS rating_id", "4D AS rating")
    with pytest.raises(ValueError, match="share"):
        splits.draw_holdout(ratings_df, share=0)
    with pytest.raises(ValueError, match="folds"):
        splits.draw_folds(ratings_df, folds=1)
