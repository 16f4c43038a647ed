"""Smoothing job: replace the model's age effect with a tuned spline, save the model, and evaluate both variants."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA
from starcast.functions.numeric import clamp, is_on_scale, root_mean_square
from starcast.functions.sql import array, double, named_columns, struct
from starcast.models.additive import AGE, AdditiveModel, fit_additive_model
from starcast.models.age_curve import SMOOTHING_PENALTIES, fit_age_curve
from starcast.models.features import truncate_to_year, with_features
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.splits import deal_folds
from starcast.session import run_concurrently
from starcast.sources.store import Store, Version


def smooth_and_validate(
    ratings: DataFrame,
    validation: DataFrame,
    catalogue: Dimension | None,
    store: Store,
    penalties: Sequence[float] = SMOOTHING_PENALTIES,
    lam: float = LAMBDA,
    user_lam: float | None = None,
) -> Version:
    """Publish an additive model with a smoothed age effect, and its cross-validation results as ``stiffness_errors``.

    The ``stiffness`` note records the selected penalty. The validation set affects only the range of the age table,
    not its values. ``validation_error`` reports ``rmse_plain`` and ``rmse_smooth`` over the ``n`` validation rows,
    using the reloaded model and treating unseen effects as zero.
    """
    ratings, validation = ratings.where(is_on_scale()), validation.where(is_on_scale())
    model, folds_df, age_range = run_concurrently(
        store.spark,
        lambda: fit_additive_model(ratings, catalogue, lam=lam, user_lam=user_lam),
        lambda: deal_folds(truncate_to_year(ratings)),
        lambda: with_features(validation, catalogue)
        .selectExpr("min(years_old)", "max(years_old)")
        .first(),
    )
    curve = fit_age_curve(model, folds_df, catalogue, penalties)
    version = store.begin()
    version.notes["stiffness"] = curve.spline.stiffness
    cv_expr = array(
        struct(stiffness=double(penalty), rmse=double(rmse))
        for penalty, rmse in curve.spline.errors.items()
    )
    cv_results = store.spark.sql(f"SELECT inline({cv_expr})")
    version.write(
        {**curve.smoothed_model(*age_range).tables(), "stiffness_errors": cv_results}
    )

    saved_model = AdditiveModel.load(version)
    scored = lookup(
        saved_model.score(validation, catalogue),
        saved_model.effects[AGE].select("plain"),
    )
    unsmoothed_pred = clamp("base_pred - coalesce(b_t, 0) + coalesce(plain, 0)")
    residuals = {
        "rmse_plain": f"{unsmoothed_pred} - rating",
        "rmse_smooth": "pred_fallback - rating",
    }
    metrics = named_columns(
        n="count(*)",
        **{name: root_mean_square(residual) for name, residual in residuals.items()},
    )
    version.write({"validation_error": scored.agg(*metrics)})
    return store.commit(version)
