"""Isotonic calibration and conformal prediction intervals.

Summed effects overshoot at both ends of the rating scale, and clamping only fixes out-of-range predictions. Here
every training rating gets an out-of-fold prediction. An isotonic regression of the ratings on those predictions
gives the correction, and an order statistic of the remaining errors gives the *margin* of a conformal
interval (Vovk et al., 2005). Neither requires a validation set.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame

from starcast.defaults import FOLDS, LAMBDA
from starcast.functions.numeric import clamp, is_on_scale, round_stable
from starcast.functions.sql import array, double
from starcast.models.additive import AdditiveModel, fit_additive_model
from starcast.models.features import truncate_to_year
from starcast.models.out_of_fold import predict_out_of_fold
from starcast.operators.isotonic import IsotonicMap, fit_isotonic
from starcast.operators.lookup import Dimension
from starcast.operators.quantiles import order_statistics
from starcast.operators.splits import deal_folds
from starcast.session import run_concurrently
from starcast.sources.store import Store, Version

TARGET_COVERAGE = 0.9
# Errors can depend on a user's rating count. Each value is the minimum rating count of a user band.
ONE_BAND, SUPPORT_BANDS = (0,), (0, 1, 4, 16, 64)


@dataclass(frozen=True)
class CalibratedModel:
    """An additive model with an isotonic ``correction`` and an interval margin for each user band in ``bands``.

    A margin is None if its band had too few ratings to guarantee the target ``coverage``.
    """

    base: AdditiveModel
    correction: IsotonicMap
    coverage: float = TARGET_COVERAGE
    bands: tuple[int, ...] = ONE_BAND
    margins: tuple[float | None, ...] = (None,)

    def predict(self, rows: DataFrame, catalogue: Dimension | None = None) -> DataFrame:
        """Add the unclamped ``raw_pred``, the calibrated ``pred``, and the interval bounds ``low`` and ``high``.

        Unseen effects count as zero. ``user_n`` is the user's number of training ratings, which selects the ``margin``.
        """
        base_preds = self.base.predict(rows, catalogue, details=["n"])
        raw_preds = base_preds.selectExpr(
            *rows.columns,
            "coalesce(user_n, 0) AS user_n",
            f"{round_stable('base_pred')} AS raw_pred",
        )
        calibrated = self.correction.apply(raw_preds, "raw_pred", "pred").selectExpr(
            "*", f"{self.margin} AS margin"
        )
        low, high = (clamp(f"pred {sign} margin", self.base.scale) for sign in "-+")
        return calibrated.selectExpr("*", f"{low} AS low", f"{high} AS high")

    @property
    def margin(self) -> str:
        """SQL expression that selects a row's margin from its ``user_n``."""
        return f"{array(map(double, self.margins))}[{band_index_sql(self.bands)}]"

    def with_margins(
        self, unseen: DataFrame, coverage: float, bands: Sequence[int] = ONE_BAND
    ) -> "CalibratedModel":
        """Return a copy with per-band margins that achieve ``coverage`` on the out-of-fold predictions in ``unseen``."""
        if not 0 < coverage < 1 or list(bands) != sorted({0, *bands}) or bands[0]:
            raise ValueError(
                "The coverage must lie between 0 and 1, and the bands must ascend from 0"
            )

        def get_conformal_ranks(n: int) -> list[int]:
            rank = math.ceil(Fraction(str(coverage)) * (n + 1))
            return [rank] if rank <= n else []

        calibrated = self.correction.apply(unseen, "raw_pred", "pred")
        max_error = self.base.scale[1] - self.base.scale[0]
        error_stats = order_statistics(
            calibrated,
            "abs(pred - rating)",
            get_conformal_ranks,
            (0.0, float(max_error)),
            band_index_sql(bands),
        )
        margin_by_band = {
            band: margin
            for band, stats in error_stats.items()
            for margin in stats.at.values()
        }
        return replace(
            self,
            coverage=coverage,
            bands=tuple(bands),
            margins=tuple(map(margin_by_band.get, range(len(bands)))),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables that ``load`` requires, keyed by name."""
        tables = self.base.tables()
        params = tables["parameters"].selectExpr(
            "*",
            f"{double(self.coverage)} AS coverage",
            f"{array(map(str, self.bands))} AS bands",
            f"{array(map(double, self.margins))} AS margins",
        )
        return {**tables, "parameters": params, "correction": self.correction.table}

    def save(self, store: Store, tag: str = "") -> Version:
        """Publish the effects, correction and margins together as the store's next version."""
        return store.publish(self.tables(), tag)

    @classmethod
    def load(cls, version: Version) -> "CalibratedModel":
        """Load a saved model. Raise ``ValueError`` if it is not calibrated."""
        if "correction" not in version.tables:
            raise ValueError(f"The model in {version.path} is not calibrated")
        params = version.read("parameters").collect()[0]
        correction = IsotonicMap.of(version.read("correction"))
        return cls(
            AdditiveModel.load(version),
            correction,
            params.coverage,
            tuple(params.bands),
            tuple(params.margins),
        )


def calibrate(
    ratings: DataFrame,
    catalogue: Dimension | None = None,
    coverage: float = TARGET_COVERAGE,
    bands: Sequence[int] = ONE_BAND,
    folds: int = FOLDS,
    lam: float = LAMBDA,
) -> tuple[CalibratedModel, DataFrame]:
    """Fit a calibrated model and return it with its out-of-fold ``rating``, ``raw_pred`` and ``user_n`` rows.

    An existing ``fold`` column is reused; otherwise the ratings are split into ``folds`` folds.
    """
    ratings = ratings.where(is_on_scale())

    def compute_oof_predictions() -> DataFrame:
        with_year = truncate_to_year(ratings)
        with_folds = (
            with_year if "fold" in with_year.columns else deal_folds(with_year, folds)
        )
        return predict_out_of_fold(with_folds, catalogue, folds, lam, keep=["rating"])

    fit_base_model = partial(fit_additive_model, ratings, catalogue, lam=lam)
    oof_predictions, base_model = run_concurrently(
        ratings.sparkSession, compute_oof_predictions, fit_base_model
    )
    model = CalibratedModel(
        base_model, fit_isotonic(oof_predictions, "raw_pred", "rating")
    )
    return model.with_margins(oof_predictions, coverage, bands), oof_predictions


def band_index_sql(bands: Sequence[int]) -> str:
    """Return a SQL expression for the zero-based index of the band that contains ``user_n``."""
    return f"({' + '.join(f'int(user_n >= {lower_bound})' for lower_bound in bands[1:]) or '0'})"
