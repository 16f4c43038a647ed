"""Training job: split the working set, tune regularisation, fit, and evaluate on the test and validation sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.analysis import effects
from starcast.analysis.accuracy import (
    evaluate_model_stages,
    score_by_stage,
    compute_stage_errors,
)
from starcast.analysis.errors import error_histogram
from starcast.defaults import FOLDS, HOLDOUT_SHARE, LAMBDA, LAMBDA_GRIDS, SEED
from starcast.functions.numeric import is_on_scale
from starcast.models.additive import AGE, HOUR, MONTH, fit_with_time_profiles
from starcast.models.tuning import CrossValidation, error_curves
from starcast.operators.lookup import Dimension
from starcast.operators.placement import get_bucketing_columns
from starcast.operators.splits import draw_folds, hold_out
from starcast.plans.scoring import select_scored_columns
from starcast.session import run_concurrently
from starcast.sources.scratch import materialise
from starcast.sources.store import Store, Version


@dataclass(frozen=True)
class TrainingRun:
    """Training output: the published version, the selected lambda, and training rows with ``drawn`` and ``fold``."""

    version: Version
    lam: float
    training_rows: DataFrame


def train_and_validate(
    working_df: DataFrame,
    validation_df: DataFrame,
    catalogue: Dimension | None,
    store: Store,
    lambda_grid: Sequence[float] = LAMBDA_GRIDS[-1],
    test_fraction: float = HOLDOUT_SHARE,
    folds: int = FOLDS,
    seed: int = SEED,
    tag: str = "",
    coarser_grids: Sequence[Sequence[float]] = LAMBDA_GRIDS[:-1],
) -> TrainingRun:
    """Train the model and publish it together with its evaluation tables.

    The tables are ``cv_errors`` for ``lambda_grid``, ``cv_rounds`` (which also covers the coarser grids), the
    ``comparison`` of model stages, ``scored_test``, ``scored_validation`` and the ``chart_*`` tables.
    The model is fitted once, on the working set excluding its test rows; the validation set is used only
    for evaluation. If the data is too sparse for any fold to have a test row, the default lambda is used and
    the version's ``lam_tuned`` note is false.
    """
    split_df = hold_out(working_df.where(is_on_scale()), test_fraction, seed, "test")
    train_df, test_df = (
        split_df.where(condition).selectExpr(*working_df.columns)
        for condition in ("NOT held_out", "held_out")
    )
    bucket_cols = get_bucketing_columns(working_df)
    cv_input_df = split_df.where("NOT held_out").selectExpr(
        "rating_id", "user_id", "movie_id", "rating", "drawn", *bucket_cols
    )
    # Don't materialise input that is bucketed by user, as the copy would lose its bucketing.
    folds_df = draw_folds(
        cv_input_df if bucket_cols else materialise(cv_input_df, compact=True),
        folds,
        seed,
    )
    cv_rounds, tuned_lam = CrossValidation(folds_df, folds).choose(
        *coarser_grids, lambda_grid
    )
    cv_errors = cv_rounds.where(f"round_no = {len(coarser_grids) + 1}")
    lam = LAMBDA if tuned_lam is None else tuned_lam

    model, profiles = fit_with_time_profiles(train_df, catalogue, (HOUR, MONTH), lam)
    version = store.begin(tag)
    version.notes["lam_tuned"] = tuned_lam is not None
    scored_test, _ = run_concurrently(
        store.spark,
        lambda: materialise(score_by_stage(model, test_df, catalogue)),
        lambda: version.write(
            {
                "scored_validation": select_scored_columns(
                    model.score(validation_df, catalogue)
                )
            }
        ),
    )
    scored_validation = version.read("scored_validation")
    validation_errors = compute_stage_errors(
        scored_validation, {"validation": "pred"}, first_step=8
    )
    version.write(
        {
            **model.tables(),
            "cv_errors": cv_errors,
            "cv_rounds": cv_rounds,
            "comparison": evaluate_model_stages(model, scored_test).union(
                validation_errors
            ),
            "scored_test": select_scored_columns(scored_test),
            "chart_cv_curves": error_curves(cv_errors, lambda_grid, folds),
            "chart_movie_means": effects.movie_mean_histogram(model),
            "chart_user_effects": effects.user_effect_histogram(model),
            "chart_genres_effects": effects.genres_effect_histogram(model),
            "chart_residual_by_hour": effects.profile_residuals(
                profiles[HOUR].frame, HOUR, mean=HOUR.effect
            ),
            "chart_residual_by_month": effects.profile_residuals(
                profiles[MONTH].frame, MONTH, mean=MONTH.effect
            ),
            "chart_residual_by_age": effects.build_effect_table(model, AGE),
            "chart_errors": error_histogram(scored_validation),
        }
    )
    return TrainingRun(store.commit(version), lam, folds_df)
