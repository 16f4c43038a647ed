"""Calibration job: fit a correction and prediction intervals on the working set, then save and evaluate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starcast.analysis.reliability import summarize_calibration
from starcast.defaults import LAMBDA
from starcast.functions.numeric import is_on_scale
from starcast.models.calibration import (
    TARGET_COVERAGE,
    ONE_BAND,
    CalibratedModel,
    calibrate,
)
from starcast.operators.lookup import Dimension
from starcast.sources.store import Store, Version

_SCORED_COLUMNS = (
    "rating_id",
    "user_id",
    "movie_id",
    "rating",
    "user_n",
    "raw_pred",
    "pred",
    "margin",
    "low",
    "high",
)


def calibrate_and_validate(
    ratings: DataFrame,
    validation: DataFrame,
    catalogue: Dimension | None,
    store: Store,
    coverage: float = TARGET_COVERAGE,
    bands: Sequence[int] = ONE_BAND,
    lam: float = LAMBDA,
) -> Version:
    """Publish the calibrated model, plus ``scored_validation`` and its ``summary`` computed from the reloaded model.

    The validation set is used only for evaluation.
    """
    model, _ = calibrate(ratings, catalogue, coverage, bands, lam=lam)
    version = store.begin()
    version.write(model.tables())
    scored = CalibratedModel.load(version).predict(
        validation.where(is_on_scale()), catalogue
    )
    version.write({"scored_validation": scored.select(*_SCORED_COLUMNS)})
    version.write({"summary": summarize_calibration(version.read("scored_validation"))})
    return store.commit(version)
