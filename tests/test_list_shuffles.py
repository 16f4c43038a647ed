"""Computing ranking metrics avoids shuffling most recommendations that are not hits."""

from starcast.analysis.lists import compute_ranking_metrics
from starcast.operators.lookup import Dimension
from tests.support import (
    assert_same_rows,
    sorted_rows,
    count_shuffled_rows,
    spark_settings,
)


def test_most_unmatched_recommendations_are_not_shuffled(spark):
    recs_df = spark.range(30_000).selectExpr(
        "id DIV 10 AS user_id", "int(id % 10) + 1 AS place", "id % 10 AS movie_id"
    )
    relevant_df = spark.range(500).selectExpr(
        "id * 6 AS user_id", "id % 20 AS movie_id"
    )
    expected = sorted_rows(
        compute_ranking_metrics(
            {"some": recs_df}, Dimension.stage(relevant_df, "user_id", "movie_id"), 10
        )
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2400"}):
        metrics_df = compute_ranking_metrics(
            {"some": recs_df}, Dimension.stage(relevant_df, "user_id", "movie_id"), 10
        )
        (actual,) = metrics_df.collect()
    assert actual.hit_rate == 0.5 and count_shuffled_rows(metrics_df) < 6000
    assert_same_rows([tuple(actual)], expected)
