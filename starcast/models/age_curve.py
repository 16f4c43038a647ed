"""Spline smoothing of the movie-age effect.

The unsmoothed effect is one mean per age. It is noisy where ratings are sparse, as for very old movies, and undefined
for ages with no ratings. A spline pools information across neighbouring ages and interpolates the gaps.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.defaults import FOLDS
from starcast.functions.numeric import DECIMALS, is_on_scale
from starcast.models.additive import AGE, BASE_TERMS, AdditiveModel
from starcast.models.features import truncate_to_year
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import NO_SKEW
from starcast.operators.smoothing import MAX_POSITIONS, Spline, fit_spline
from starcast.operators.splits import deal_folds

SMOOTHING_PENALTIES = tuple(10.0**power for power in range(9))


@dataclass(frozen=True)
class AgeCurve:
    """A ``spline`` fitted to the residuals of the ``plain`` model's movie, user and genre effects."""

    plain: AdditiveModel
    spline: Spline

    def smoothed_model(self, *extra_ages: int | None) -> AdditiveModel:
        """Return the model with the spline as its age effect, over the range of training ages and ``extra_ages``.

        The age table retains the unsmoothed effect as ``plain``. A null age keeps its unsmoothed effect.
        """
        age_effects = self.plain.effects[AGE].select("n", "b_t", plain="b_t")
        bounds = (
            *age_effects.frame.selectExpr("min(years_old)", "max(years_old)").first(),
            *extra_ages,
        )
        non_null_bounds = [age for age in bounds if age is not None]
        ages = range(
            min(non_null_bounds, default=0), max(non_null_bounds, default=-1) + 1
        )
        if len(ages) > MAX_POSITIONS:
            raise ValueError(
                f"Ages from {ages[0]} to {ages[-1]} are too many for a curve"
            )
        values = pa.array(
            [round(self.spline.at(age), DECIMALS) + 0.0 for age in ages], pa.float64()
        )
        points = pa.table({AGE.key: pa.array(ages, pa.int32()), "b_t": values})
        curve = age_effects.frame.sparkSession.createDataFrame(points)
        joined = lookup(curve, age_effects.select("n", "plain"), skew=NO_SKEW).fillna(
            {"n": 0}
        )
        table = Dimension.stage(
            age_effects.frame.where("years_old IS NULL").unionByName(joined), AGE.key
        )
        return replace(self.plain, effects={**self.plain.effects, AGE: table})


def fit_age_curve(
    model: AdditiveModel,
    ratings: DataFrame,
    catalogue: Dimension | None = None,
    penalties: Sequence[float] = SMOOTHING_PENALTIES,
    folds: int = FOLDS,
) -> AgeCurve:
    """Tune and fit the spline on a full model's training ratings, assigning folds if there is no ``fold`` column."""
    ratings = ratings.where(is_on_scale(scale=model.scale))
    with_folds = (
        ratings
        if "fold" in ratings.columns
        else deal_folds(truncate_to_year(ratings), folds)
    )
    base_model = replace(
        model, effects={term: model.effects[term] for term in BASE_TERMS}
    )
    residuals = base_model.score(with_folds, catalogue, as_trained=True)
    return AgeCurve(model, fit_spline(residuals, AGE.key, "resid", penalties))
