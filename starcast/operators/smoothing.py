"""A weighted smoothing spline over integer positions (Whittaker, 1923), tuned by cross-validation.

The fit minimises the squared error plus a smoothing penalty (``stiffness``) times the squared second differences.
It needs only the count, sum and sum of squares per position and fold, so Spark reduces input of any size in one
aggregation. Each combination of fold and penalty is then a banded system with one unknown per position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
from pyspark.sql import DataFrame

from starcast.functions.numeric import DECIMALS
from starcast.functions.sql import named_columns
from starcast.sources.scratch import checkpoint_with_aggregates

# Fitting a spline over more positions than this raises an error.
MAX_POSITIONS = 100_000
# A large penalty across a long gap in the data is too ill-conditioned for double precision.
_DECIMAL_PRECISION = 50


@dataclass(frozen=True)
class Spline:
    """Fitted ``values`` starting at position ``first``, with the cross-validation RMSE of each candidate penalty."""

    first: int
    values: np.ndarray
    stiffness: float
    errors: dict[float, float | None]

    def at(self, position: int) -> float:
        """Evaluate the spline at ``position``. Extrapolation is linear, which incurs no penalty."""
        segment = min(max(position - self.first, 0), len(self.values) - 2)
        slope = self.values[segment + 1] - self.values[segment]
        return float(self.values[segment] + slope * (position - self.first - segment))


def fit_spline(
    rows: DataFrame, x_col: str, y_col: str, penalties: Sequence[float]
) -> Spline:
    """Fit ``y_col`` against the integer ``x_col``, cross-validating by ``fold``. Rows with a null x or y are dropped.

    Each fold is predicted from a fit on the others. The penalty with the lowest RMSE is selected, and ties at nine
    decimals go to the smaller penalty. Fewer than two distinct positions give an all-zero spline.
    """
    if not penalties or not all(penalty > 0 for penalty in penalties):
        raise ValueError(f"Every stiffness must be positive, not {penalties}")
    grouped = rows.where(f"{x_col} IS NOT NULL AND {y_col} IS NOT NULL").groupBy(
        *named_columns(x=x_col), "fold"
    )
    stats_df, x_range = checkpoint_with_aggregates(
        grouped.agg(
            *named_columns(
                n="count(*)", total=f"sum({y_col})", squares=f"sum({y_col} * {y_col})"
            )
        ),
        first="coalesce(min(x), 0)",
        positions="coalesce(bigint(max(x)) - min(x) + 1, 0)",
    )
    if x_range["positions"] > MAX_POSITIONS:
        raise ValueError(
            f"{x_col} spans {x_range['positions']} values, which is too many for a curve"
        )
    stats = stats_df.toArrow()
    folds, fold_indices = np.unique(stats["fold"].to_numpy(), return_inverse=True)
    counts, sums = np.zeros((2, len(folds), max(x_range["positions"], 2)))
    indices = fold_indices, stats["x"].to_numpy() - x_range["first"]
    counts[indices], sums[indices] = stats["n"].to_numpy(), stats["total"].to_numpy()

    def compute_cv_rmse(penalty: float) -> float | None:
        squared_error = stats["squares"].to_numpy().sum()
        for fold_counts, fold_sums in zip(counts, sums):
            fitted = solve_spline(
                counts.sum(axis=0) - fold_counts, sums.sum(axis=0) - fold_sums, penalty
            )
            squared_error += fitted @ (fold_counts * fitted - 2 * fold_sums)
        return (
            float(np.sqrt(max(squared_error, 0) / counts.sum())) if len(folds) else None
        )

    cv_errors = {
        float(penalty): compute_cv_rmse(penalty) for penalty in sorted(penalties)
    }
    best_penalty = min(
        cv_errors, key=lambda penalty: round(cv_errors[penalty] or 0, DECIMALS)
    )
    return Spline(
        x_range["first"],
        solve_spline(counts.sum(axis=0), sums.sum(axis=0), best_penalty),
        best_penalty,
        cv_errors,
    )


def solve_spline(counts: np.ndarray, sums: np.ndarray, penalty: float) -> np.ndarray:
    """Solve for the spline values from per-position ``counts`` and ``sums``, by pentadiagonal Gaussian elimination."""
    size = len(counts)
    if np.count_nonzero(counts) < 2:
        return np.zeros(size)
    with localcontext() as context:
        context.prec = _DECIMAL_PRECISION
        penalty_weight = Decimal(penalty)
        padding = [Decimal(0)] * 2
        # Upper banded storage: row i starts at the diagonal. Two padding rows avoid bounds checks in the loops.
        bands = [[Decimal(count), *padding] for count in [*counts.tolist(), 1, 1]]
        for i in range(size - 2):
            for row, coefficients in enumerate(((1, -2, 1), (4, -2), (1,))):
                for column, coefficient in enumerate(coefficients):
                    bands[i + row][column] += penalty_weight * coefficient
        solution = [*map(Decimal, sums.tolist()), *padding]
        for i in range(size):
            for offset in (1, 2):
                factor = bands[i][offset] / bands[i][0]
                solution[i + offset] -= factor * solution[i]
                for column in range(3 - offset):
                    bands[i + offset][column] -= factor * bands[i][offset + column]
        for i in reversed(range(size)):
            solution[i] = (
                solution[i]
                - bands[i][1] * solution[i + 1]
                - bands[i][2] * solution[i + 2]
            ) / bands[i][0]
        return np.array(solution[:size], float)
