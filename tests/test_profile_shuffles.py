"""Fitting several time terms at once shuffles only the ratings of rarely rated movies and gives the same effects."""

from starcast.models import additive
from starcast.models.additive import HOUR, MONTH, fit_with_time_profiles
from starcast.models.features import as_catalogue
from starcast.sources.scratch import checkpoint, materialise
from tests.support import (
    assert_same_rows,
    sorted_rows,
    count_shuffled_rows,
    spark_settings,
)


def test_ratings_of_popular_movies_are_not_shuffled(spark, monkeypatch):
    key_exprs = (
        "nullif(id % 7, 0) AS user_id",
        "nullif(IF(id % 10 = 0, id % 3000, id % 9), 0) AS movie_id",
    )
    value_exprs = (
        "double(1 + pmod(xxhash64(id), 5)) AS rating",
        "pmod(xxhash64(id, 1), 600000000) AS ts",
    )
    ratings_df = materialise(spark.range(20_000).selectExpr(*key_exprs, *value_exprs))
    shuffled_row_counts = []
    movies_df = spark.range(2, 400).selectExpr(
        "id AS movie_id", "'Same (1960)' AS title", "string(id % 2) AS genres"
    )

    def fit_effects() -> list[list[tuple]]:
        model, profiles = fit_with_time_profiles(
            ratings_df, as_catalogue(movies_df), (HOUR, MONTH)
        )
        return [
            sorted_rows(table.frame)
            for table in (*model.effects.values(), *profiles.values())
        ]

    def spy_checkpoint(df):
        df.collect()
        shuffled_row_counts.append(count_shuffled_rows(df))
        return checkpoint(df)

    expected = fit_effects()
    monkeypatch.setattr(additive, "checkpoint", spy_checkpoint)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2000"}):
        for actual_rows, expected_rows in zip(fit_effects(), expected, strict=True):
            assert_same_rows(actual_rows, expected_rows)
    assert sum(shuffled_row_counts) < 6000
