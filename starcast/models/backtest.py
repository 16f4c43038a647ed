"""Expanding-window backtest of the movie and user model: train on all prior years and predict the next.

The fits for all years share four scans. Each movie has an array of its effect as of every year, and a
rating contributes to its user's effect only for the later years in which that user is active.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA, RATING_SCALE
from starcast.functions.calendar import utc_year
from starcast.functions.numeric import clamp, is_on_scale, root_mean_square
from starcast.functions.sql import array, double, named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import Skew
from starcast.session import run_concurrently
from starcast.sources.scratch import materialise


@dataclass(frozen=True)
class _History:
    """The calendar years in the data, with the cumulative count and mean of the ratings before each year."""

    years: list[int]
    counts: list[int]
    means: list[float | None]

    @classmethod
    def of(cls, sums: DataFrame) -> "_History":
        history, n, total = cls([], [], []), 0, 0.0
        for row in sorted(
            sums.groupBy("year")
            .agg(*named_columns(n="sum(n)", total="sum(total)"))
            .collect()
        ):
            history.years.append(row.year)
            history.counts.append(n)
            history.means.append(total / n if n else None)
            n, total = n + row.n, total + row.total
        return history if history.years else cls([0], [0], [None])


def run_yearly_backtest(
    ratings: DataFrame, lam: float = LAMBDA, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Return ``n_train``, ``n_test``, ``n_cold`` and ``rmse`` for each ``test_year`` after the first year.

    Unseen users and movies have an effect of zero; ``n_cold`` counts these cold-start rows.
    """
    with_year = ratings.selectExpr(
        "user_id", "movie_id", "rating", f"{utc_year()} AS year"
    )
    valid_ratings = with_year.where(f"year IS NOT NULL AND {is_on_scale(scale=scale)}")
    movie_years, user_years = run_concurrently(
        ratings.sparkSession,
        lambda: materialise(
            valid_ratings.groupBy("movie_id", "year").agg(
                *named_columns(n="count(*)", total="sum(rating)")
            )
        ),
        lambda: materialise(
            valid_ratings.groupBy("user_id", "year").agg(*named_columns(n="count(*)"))
        ),
    )
    history = _History.of(movie_years)
    years = array(map(str, history.years))
    means = array(map(double, history.means))
    period_expr = f"int(array_position({years}, year)) - 1 AS period"
    rows = valid_ratings.selectExpr("user_id", "movie_id", "rating", period_expr)
    user_periods = user_years.selectExpr("*", period_expr)

    effects = array(
        f"sum(IF(year < {year}, total - n * {double(mu)}, NULL)) / (sum(IF(year < {year}, n, 0)) + {double(lam)})"
        for year, mu in zip(history.years, history.means)
    )
    by_user = user_periods.groupBy("user_id").agg(
        *named_columns(n="sum(n)", periods="collect_set(period)")
    )
    movies, users = run_concurrently(
        ratings.sparkSession,
        lambda: Dimension.stage(
            movie_years.groupBy("movie_id").agg(
                *named_columns(n="sum(n)", b_i=effects)
            ),
            "movie_id",
        ),
        lambda: Dimension.stage(by_user, "user_id", total="coalesce(sum(n), 0)"),
    )
    # Estimate skew from the existing counts, so the joins do not need to measure it first.
    counts = {
        movies.keys: movies.frame,
        users.keys: users.frame,
        ("user_id", "period"): user_periods,
    }
    skew = {
        keys: Skew.from_counts(df, keys, users.totals["total"])
        for keys, df in counts.items()
    }
    movies = movies.select("b_i")
    returning_users = users.where("size(periods) > 1").select("periods")

    exploded = lookup(rows, returning_users, movies, how="inner", skew=skew).selectExpr(
        "*", "explode(periods) AS later"
    )
    residuals = exploded.where("later > period").selectExpr(
        "user_id", "later AS period", f"rating - {means}[later] - b_i[later] AS resid"
    )
    user_effects = residuals.groupBy("user_id", "period").agg(
        *named_columns(b_u=f"sum(resid) / (count(*) + {double(lam)})")
    )

    test_df = lookup(
        rows.where("period > 0"),
        Dimension.stage(user_effects, "user_id", "period"),
        movies,
        skew=skew,
    )
    predictions = test_df.selectExpr(
        "period",
        "rating",
        "b_i[period] IS NULL OR b_u IS NULL AS cold",
        f"{means}[period] + coalesce(b_i[period], 0) + coalesce(b_u, 0) AS raw_pred",
    )
    rmse = root_mean_square(f"{clamp('raw_pred', scale)} - rating")
    metrics = predictions.groupBy("period").agg(
        *named_columns(n_test="count(*)", n_cold="count_if(cold)", rmse=rmse)
    )
    return metrics.selectExpr(
        f"{years}[period] AS test_year",
        f"{array(f'{n}L' for n in history.counts)}[period] AS n_train",
        "n_test",
        "n_cold",
        "rmse",
    )
