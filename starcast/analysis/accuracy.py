"""Accuracy metrics on held-out ratings. Inputs are rows from ``AdditiveModel.score``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starcast.defaults import RATING_SCALE, SEED, TARGET_RMSE
from starcast.functions.numeric import root_mean_square, round_stable, seeded_hash
from starcast.functions.sql import array, double, named_columns, struct
from starcast.kernels.resampling import compute_bootstrap_sums
from starcast.models.additive import AGE, HOUR, MONTH, AdditiveModel, Term
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.summary import compute_summary_rows
from starcast.sources.scratch import checkpoint_with_aggregates
from starcast.sources.sizes import Size

RESAMPLES = 200
# Z-score for a two-sided 95% confidence interval.
CONFIDENCE_Z_SCORE = 1.96


def evaluate_mean_baseline(training: DataFrame, holdout: DataFrame) -> DataFrame:
    """Evaluate the training-mean baseline, returning one row: ``mu``, ``n_train``, ``n_holdout`` and ``rmse``."""
    combined = training.selectExpr("rating AS seen").unionByName(
        holdout.selectExpr("rating AS held"), allowMissingColumns=True
    )
    # The MSE of a constant prediction is the variance plus the squared bias.
    return combined.selectExpr(
        "avg(seen) AS mu",
        "count(seen) AS n_train",
        "count(held) AS n_holdout",
        "sqrt(var_pop(held) + pow(avg(held) - avg(seen), 2)) AS rmse",
    )


def score_by_stage(
    model: AdditiveModel, ratings: DataFrame, catalogue: Dimension | None = None
) -> DataFrame:
    """Score ratings with the full model, adding the unshrunk effects that ``evaluate_model_stages`` needs."""
    return model.score(ratings, catalogue, details=["plain"])


def evaluate_model_stages(model: AdditiveModel, scored: DataFrame) -> DataFrame:
    """Return the error of each model stage: ``step``, ``method``, ``n``, ``n_missing`` and ``rmse``.

    ``scored`` comes from ``score_by_stage``; only rows with a known user and movie are evaluated. All
    seven stages are computed in a single aggregation.
    """
    mu = double(model.mu)
    stages = {
        "mean": mu,
        "movie": f"{mu} + movie_plain",
        "user": f"{mu} + movie_plain + user_plain",
        "shrunk": f"{mu} + b_i + b_u",
        "genres": f"{mu} + b_i + b_u + b_g",
        "age": "raw_pred",
        "clamped": "pred",
    }
    return compute_stage_errors(
        scored.where("b_i IS NOT NULL AND b_u IS NOT NULL"), stages
    )


def compute_stage_errors(
    scored: DataFrame, stages: dict[str, str], first_step: int = 1
) -> DataFrame:
    """Return one row of error metrics per stage. ``stages`` maps method names to SQL prediction expressions."""

    def build_stage_row(step: int, method: str, pred: str) -> str:
        counts = {"n": f"count({pred})", "n_missing": f"count(*) - count({pred})"}
        return struct(
            step=step,
            method=f"'{method}'",
            **counts,
            rmse=root_mean_square(f"{pred} - rating"),
        )

    return compute_summary_rows(
        scored,
        (
            build_stage_row(step, *stage)
            for step, stage in enumerate(stages.items(), first_step)
        ),
    )


def compute_stage_gains(
    stage_errors: DataFrame, target: float = TARGET_RMSE
) -> DataFrame:
    """Return each stage's relative RMSE ``gain`` over the previous stage, its ``total_gain`` and ``meets_target``."""
    sorted_steps = stage_errors.selectExpr(
        "sort_array(collect_list(struct(step, method, rmse))) AS steps"
    )

    def gain_expr(baseline_index: str) -> str:
        return round_stable(
            f"1 - try_divide(col.rmse, get(steps, {baseline_index}).rmse)"
        )

    return sorted_steps.selectExpr("steps", "posexplode(steps)").selectExpr(
        "col.*",
        f"{gain_expr('pos - 1')} AS gain",
        f"{gain_expr('0')} AS total_gain",
        f"coalesce(col.rmse < {double(target)}, false) AS meets_target",
    )


def compute_accuracy_metrics(
    scored: DataFrame, target: float = TARGET_RMSE
) -> DataFrame:
    """Return one row of error metrics that explicitly accounts for missing predictions.

    ``rmse`` is null if any of the ``n`` rows has no prediction (``n_missing`` > 0). ``rmse_scored`` and
    ``mae`` skip those rows, and ``rmse_fallback`` treats their unseen effects as zero.
    """
    rmse = root_mean_square("error")
    return scored.selectExpr(
        "count(*) AS n",
        "count(*) - count(error) AS n_missing",
        f"IF(count(*) = count(error), {rmse}, NULL) AS rmse",
        f"{rmse} AS rmse_scored",
        "avg(error) AS mae",
        f"{root_mean_square('pred_fallback - rating')} AS rmse_fallback",
        f"coalesce({rmse} < {double(target)}, false) AS meets_target",
    )


def compute_generalization_gap(
    model: AdditiveModel, training: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return ``train_rmse``, ``holdout_rmse`` and their relative ``gap`` for each model stage.

    Both inputs come from ``score_by_stage``. A stage that widens the gap is overfitting.
    """
    train_errors = evaluate_model_stages(model, training).withColumnRenamed(
        "rmse", "train_rmse"
    )
    by_stage = train_errors.unionByName(
        evaluate_model_stages(model, holdout), allowMissingColumns=True
    ).groupBy("step", "method")
    gap = "try_divide(max(rmse), max(train_rmse)) - 1"
    return by_stage.agg(
        *named_columns(train_rmse="max(train_rmse)", holdout_rmse="max(rmse)", gap=gap)
    )


def summarize_prediction_range(
    scored: DataFrame, scale: tuple[float, float] = RATING_SCALE
) -> DataFrame:
    """Summarize unclamped predictions in one row: count, min, max and counts outside the rating scale."""
    return scored.selectExpr(f"{round_stable('raw_pred')} AS raw").selectExpr(
        "count(raw) AS n",
        "min(raw) AS min_pred",
        "max(raw) AS max_pred",
        f"count_if(raw < {double(scale[0])}) AS n_below",
        f"count_if(raw > {double(scale[1])}) AS n_above",
    )


def bootstrap_rmse_interval(
    scored: DataFrame, resamples: int = RESAMPLES, seed: int = SEED
) -> DataFrame:
    """Return one row with ``n``, ``rmse``, its bootstrap ``std_error`` and confidence bounds ``low`` and ``high``.

    Uses the Poisson bootstrap, which samples with replacement without needing the row count.
    The input is scanned once, and each task emits one partial sum per resample.
    """
    row_hash = seeded_hash("resample", seed, "rating_id")
    squared_errors = scored.where("error IS NOT NULL").selectExpr(
        f"{row_hash} AS lot", "pow(error, 2) AS value"
    )
    schema = "resample BIGINT, n DOUBLE, total DOUBLE"
    partial_sums = squared_errors.mapInArrow(
        lambda batches: compute_bootstrap_sums(batches, resamples), schema
    )
    resample_rmse = partial_sums.groupBy("resample").agg(
        *named_columns(n="sum(n)", rmse="sqrt(try_divide(sum(total), sum(n)))")
    )
    summary = resample_rmse.selectExpr(
        "coalesce(bigint(max(n) FILTER (WHERE resample = 0)), 0) AS n",
        "max(rmse) FILTER (WHERE resample = 0) AS rmse",
        "stddev(rmse) FILTER (WHERE resample > 0) AS std_error",
    )
    margin = f"{double(CONFIDENCE_Z_SCORE)} * std_error"
    return summary.selectExpr(
        "*", f"rmse - {margin} AS low", f"rmse + {margin} AS high"
    )


def evaluate_time_terms(
    training: DataFrame,
    holdout: DataFrame,
    candidates: Sequence[Term] = (HOUR, MONTH, AGE),
) -> DataFrame:
    """Evaluate each time term as the next effect, returning ``candidate``, ``n_levels``, ``n`` and ``rmse``.

    Both inputs must be scored by the same model, with no time term; candidate 'none' is that baseline.
    All candidates are fitted in one scan of the training set and evaluated in one scan of the holdout.
    """
    levels = array(
        struct(candidate=f"'{term.name}'", level=term.key) for term in candidates
    )
    by_level = training.selectExpr("resid", f"inline({levels})").groupBy(
        "candidate", "level"
    )
    fitted_effects, n_levels = checkpoint_with_aggregates(
        by_level.agg(*named_columns(effect="avg(resid)")),
        **{term.name: f"count_if(candidate = '{term.name}')" for term in candidates},
    )

    def build_effect_dimension(term: Term) -> Dimension:
        term_effects = fitted_effects.where(f"candidate = '{term.name}'").selectExpr(
            f"level AS {term.key}", f"effect AS b_{term.name}"
        )
        return Dimension(term_effects, (term.key,), Size(n_levels[term.name]))

    def build_candidate_row(name: str, effect: str) -> str:
        rmse = root_mean_square(f"base_pred + {effect} - rating")
        return struct(
            candidate=f"'{name}'",
            n_levels=f"{n_levels.get(name, 0)}L",
            n="count(*)",
            rmse=rmse,
        )

    rows = [
        build_candidate_row("none", "0"),
        *(
            build_candidate_row(term.name, f"coalesce(b_{term.name}, 0)")
            for term in candidates
        ),
    ]
    return compute_summary_rows(
        lookup(holdout, *map(build_effect_dimension, candidates)), rows
    )
