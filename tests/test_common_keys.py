"""Joins to a table too large to broadcast skip the shuffle for the most frequent keys, with the same results."""

import numpy as np
import pytest

from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import NO_SKEW, Skew
from starcast.queries import fitting, fitting_sql, validation, validation_sql
from tests.support import (
    get_operators_above_scan,
    assert_matches_sql,
    assert_same_rows,
    spark_settings,
    write_tables,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    rng = np.random.default_rng(1)
    pairs = [
        [key or None for key in pair]
        for pair in (90 * rng.random((900, 2)) ** 3).astype(int).tolist()
    ]
    ratings = [
        (i, *pair, int(rng.integers(1, 11)) / 2, i * 50_000)
        for i, pair in enumerate(pairs)
    ]
    movies = [
        (movie_id, "Same (1960)", ("Saga", "Saga|Noir")[movie_id % 2])
        for movie_id in range(2, 80)
    ]
    return write_tables(
        tmp_path_factory.mktemp("skewed"),
        ratings=ratings,
        holdout_ratings=ratings[::9],
        movies=movies,
    )


@pytest.fixture
def splits(spark, monkeypatch):
    """Make users and movies too large to broadcast, and record the frequent key hashes of each split join."""
    recorded_hashes = []
    original_commonest = Skew.commonest

    def spy_commonest(skew, limit):
        hashes = original_commonest(skew, limit)
        recorded_hashes.extend([] if hashes is None else [hashes])
        return hashes

    monkeypatch.setattr(Skew, "commonest", spy_commonest)
    with spark_settings(spark, {BROADCAST_THRESHOLD_KEY: "900"}):
        yield recorded_hashes


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_only_rows_with_rare_keys_are_shuffled(spark, skewed_dir, splits, how):
    ratings_df = spark.read.parquet(f"{skewed_dir}/ratings.parquet")
    dimension = Dimension.stage(
        spark.range(0, 160, 2).selectExpr("nullif(id, 0) AS movie_id", "-id AS value"),
        "movie_id",
    )
    skew = Skew.of_stored_rows(
        ratings_df.groupBy("movie_id").count().toDF("movie_id", "n"), ["movie_id"], 900
    )
    joined_df = lookup(ratings_df, dimension, how=how, skew=skew)
    shuffle = next(
        node
        for node in get_operators_above_scan(joined_df, "rating")
        if node.nodeName() == "Exchange"
    )
    assert 0 < shuffle.metrics().apply("shuffleRecordsWritten").value() < 300
    assert_same_rows(joined_df, lookup(ratings_df, dimension, how=how, skew=NO_SKEW))


def test_residuals_skip_shuffle_for_frequent_keys_in_fitting_and_scoring(
    spark, skewed_dir, splits
):
    assert_matches_sql(
        fitting.training_residuals(spark, skewed_dir),
        skewed_dir,
        fitting_sql.TRAINING_RESIDUALS,
    )
    assert len(splits) == 4


def test_time_effect_comparison_skips_shuffle_for_frequent_keys(
    spark, skewed_dir, splits
):
    assert_matches_sql(
        validation.compare_time_effects(spark, skewed_dir),
        skewed_dir,
        validation_sql.TIME_EFFECT_COMPARISON,
    )
    assert len(splits) == 4


def test_genre_affinity_skips_shuffle_for_frequent_keys(spark, skewed_dir, splits):
    assert_matches_sql(
        fitting.user_genre_affinity(spark, skewed_dir),
        skewed_dir,
        fitting_sql.GENRE_AFFINITY,
    )
    assert len(splits) == 4
