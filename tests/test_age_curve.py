"""Test the banded spline solver, penalty tuning and extrapolation, and provide a dense per-rating reference."""

import numpy as np
import pytest
from starcast.models.age_curve import SMOOTHING_PENALTIES
from starcast.operators.smoothing import fit_spline, solve_spline
from starcast.queries.model_sql import FITTED_CTES, SCORED_CTES
from starcast.queries.splitting_sql import REPAIRED_FOLDS
from tests.support import sorted_rows, sql


def fit_dense_curve(
    indices: np.ndarray, values: np.ndarray, grid_size: int, penalty: float
) -> np.ndarray:
    """Fit a curve by penalized least squares, with one equation per observation and per second difference."""
    if len(set(indices)) < 2:
        return np.zeros(grid_size)
    design_matrix = np.vstack(
        [
            np.sqrt(penalty) * np.diff(np.eye(grid_size), 2, axis=0),
            np.eye(grid_size)[indices],
        ]
    )
    return np.linalg.lstsq(design_matrix, np.append(np.zeros(grid_size - 2), values))[0]


def reference_report(data_dir: str) -> list[tuple]:
    from_clause = f"FROM residuals JOIN ({REPAIRED_FOLDS}) USING (rating_id) WHERE years_old IS NOT NULL"
    train = sql(
        data_dir, f"{FITTED_CTES} SELECT years_old, resid, fold {from_clause}"
    ).to_pandas()
    holdout = sql(
        data_dir,
        f"{SCORED_CTES} SELECT years_old, rating, base, coalesce(b_t, 0) AS b_t FROM scored",
    ).to_pandas()
    unsmoothed = {
        age: stats
        for age, *stats in sorted_rows(sql(data_dir, f"{FITTED_CTES} FROM by_age"))
    }
    observed_ages = [*train.years_old, *holdout.years_old.dropna().astype(int)]
    ages = range(min(observed_ages), max(observed_ages) + 1)
    indices = train.years_old.to_numpy() - ages[0]
    resid = train.resid.to_numpy()

    def compute_cv_rmse(penalty: float) -> float:
        fold_masks = [train.fold.to_numpy() == fold for fold in range(1, 6)]
        errors = [
            resid[m]
            - fit_dense_curve(indices[~m], resid[~m], len(ages), penalty)[indices[m]]
            for m in fold_masks
        ]
        return round(np.sqrt(np.mean(np.concatenate(errors) ** 2)), 9)

    best_penalty = min(SMOOTHING_PENALTIES, key=compute_cv_rmse)
    curve = dict(
        zip(
            ages,
            fit_dense_curve(indices, resid, len(ages), best_penalty).round(9).tolist(),
        )
    )
    smoothed = holdout.base + (holdout.years_old.map(curve) - holdout.b_t).fillna(0)
    rmses = [
        float(np.sqrt(np.mean((pred.clip(0.5, 5) - holdout.rating) ** 2)))
        for pred in (holdout.base, smoothed)
    ]
    return [
        (age, *unsmoothed.get(age, (0, None)), curve[age], best_penalty, *rmses)
        for age in ages
    ]


def test_high_penalty_spline_recovers_line_across_large_gap():
    counts = np.zeros(10_001)
    counts[[0, 1, -1]] = 3, 1, 1
    line = 0.25 + np.arange(len(counts)) / 4096
    assert solve_spline(counts, counts * line, 1e8) == pytest.approx(line, abs=1e-12)


def test_tuned_spline_recovers_noisy_sine_and_extrapolates_line(spark):
    df = spark.range(20_000).selectExpr(
        "int(id % 101) AS x", "id % 5 AS fold", "randn(1) AS noise"
    )
    sine_fit = fit_spline(
        df.selectExpr("*", "sin(x / 8) + noise AS y"), "x", "y", SMOOTHING_PENALTIES
    )
    assert 1 < sine_fit.stiffness < 1e6 and sine_fit.values == pytest.approx(
        np.sin(np.arange(101) / 8), abs=0.15
    )
    linear_fit = fit_spline(
        df.selectExpr("*", "x / 50 AS y"), "x", "y", SMOOTHING_PENALTIES
    )
    assert (
        linear_fit.stiffness,
        linear_fit.at(-50),
        linear_fit.at(300),
    ) == pytest.approx((1, -1, 6))
