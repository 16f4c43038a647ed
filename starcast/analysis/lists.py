"""Ranking metrics for recommendation lists, evaluated against relevant holdout ratings."""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame

from starcast.functions.numeric import is_on_scale
from starcast.functions.sql import array, double, named_columns
from starcast.models.additive import MOVIE, USER, AdditiveModel
from starcast.operators.lookup import Dimension, semi_join, lookup
from starcast.operators.skew import NO_SKEW
from starcast.sources.scratch import materialise

RELEVANCE_THRESHOLD = 4.0


def find_relevant_pairs(
    model: AdditiveModel,
    ratings: DataFrame,
    holdout: DataFrame,
    catalogue: Dimension,
    min_rating: float = RELEVANCE_THRESHOLD,
) -> Dimension:
    """Return holdout pairs where a known user gives at least ``min_rating`` to a known, catalogued movie new to them."""
    pair_key = ("user_id", "movie_id")
    is_valid_rating = is_on_scale(scale=model.scale)
    high_ratings = holdout.where(
        f"{is_valid_rating} AND rating >= {double(min_rating)}"
    )
    positive_pairs = materialise(high_ratings.select(*pair_key).dropna().distinct())
    known_keys = (
        model.effects[USER].select(),
        model.effects[MOVIE].select(),
        catalogue.select(),
    )
    eligible_pairs = Dimension.stage(
        lookup(positive_pairs, *known_keys, how="left_semi"), *pair_key
    )
    already_rated = Dimension.stage(
        semi_join(
            ratings.where(is_valid_rating).select(*pair_key), eligible_pairs
        ).distinct(),
        *pair_key,
    )
    return Dimension.stage(
        lookup(eligible_pairs.frame, already_rated, how="left_anti", skew=NO_SKEW),
        *pair_key,
    )


def compute_ranking_metrics(
    methods: Mapping[str, DataFrame], relevant_pairs: Dimension, k: int
) -> DataFrame:
    """Return one row of ranking metrics per ``method``, given recommendation lists of at most ``k`` items.

    ``hit_rate``, ``precision``, ``recall`` and ``ndcg`` are averaged over the ``n_users`` with a relevant
    movie, and are null if there are none. ``n_movies`` counts the distinct movies across all lists.
    """
    ideal_dcg = array(
        map(double, accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ground_truth = relevant_pairs.frame.selectExpr("user_id", "int(NULL) AS place")

    def evaluate_method(method: str, recommendations: DataFrame) -> DataFrame:
        hits = semi_join(recommendations, relevant_pairs, NO_SKEW).select(
            "user_id", "place"
        )
        dcg = "coalesce(sum(1 / log2(place + 1)), 0)"
        aggregates = named_columns(
            liked="count_if(place IS NULL)", hits="count(place)", gain=dcg
        )
        per_user = ground_truth.union(hits).groupBy("user_id").agg(*aggregates)
        return per_user.unionByName(
            recommendations.select("movie_id").distinct(), allowMissingColumns=True
        ).selectExpr(
            f"'{method}' AS method",
            "count(user_id) AS n_users",
            "avg(int(hits > 0)) AS hit_rate",
            f"avg(hits / {k}) AS precision",
            "avg(hits / liked) AS recall",
            f"avg(gain / {ideal_dcg}[int(least(liked, {k})) - 1]) AS ndcg",
            "count(movie_id) AS n_movies",
        )

    return reduce(
        DataFrame.union, (evaluate_method(*method) for method in methods.items())
    )
