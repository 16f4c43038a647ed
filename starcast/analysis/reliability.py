"""Calibration and prediction interval diagnostics. Inputs are ratings scored by a calibrated model."""

from pyspark.sql import DataFrame

from starcast.defaults import RATING_STEP
from starcast.functions.numeric import clamp, root_mean_square, round_stable
from starcast.functions.sql import array, double, named_columns
from starcast.models.calibration import CalibratedModel, band_index_sql

_CLAMPED_PREDICTION = clamp("raw_pred")
_RMSE_AGGREGATES = {
    "rmse_clamped": root_mean_square(f"{_CLAMPED_PREDICTION} - rating"),
    "rmse": root_mean_square("pred - rating"),
}


def summarize_calibration(scored: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``rmse_clamped``, ``rmse`` and the prediction interval ``coverage``."""
    return scored.agg(
        *named_columns(
            n="count(*)", **_RMSE_AGGREGATES, coverage=_coverage_expr("margin")
        )
    )


def build_reliability_table(scored: DataFrame) -> DataFrame:
    """Bin raw predictions to the nearest ``step``; return ``n``, mean rating, and clamped and calibrated mean and RMSE."""
    step = f"floor(raw_pred / {double(RATING_STEP)} + 0.5D) * {double(RATING_STEP)}"
    means = {
        "avg_rating": "avg(rating)",
        "avg_clamped": f"avg({_CLAMPED_PREDICTION})",
        "avg_pred": "avg(pred)",
    }
    return scored.groupBy(*named_columns(step=step)).agg(
        *named_columns(n="count(*)", **means, **_RMSE_AGGREGATES)
    )


def compute_coverage_by_support(
    scored: DataFrame, banded_model: CalibratedModel
) -> DataFrame:
    """Compare the ``coverage`` of the scored ``margin`` and the band-specific margin per user band (``min_ratings``)."""
    band_lower_bound = (
        f"{array(map(str, banded_model.bands))}[{band_index_sql(banded_model.bands)}]"
    )
    return scored.groupBy(*named_columns(min_ratings=band_lower_bound)).agg(
        *named_columns(
            n="count(*)",
            margin="max(margin)",
            coverage=_coverage_expr("margin"),
            own_margin=f"max({banded_model.margin})",
            own_coverage=_coverage_expr(banded_model.margin),
        )
    )


def _coverage_expr(margin: str) -> str:
    # The margin is an observed error that many rows tie with; round so floating-point noise doesn't exclude them.
    return f"avg(int({round_stable(f'abs(pred - rating) - {margin}')} <= 0))"
