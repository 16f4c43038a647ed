"""The additive model as a ``pyspark.ml`` stage, for use with MLlib's evaluators and tuning tools."""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from starcast.defaults import LAMBDA, RATING_SCALE
from starcast.models.additive import AdditiveModel, fit_additive_model
from starcast.sources.store import Store

_PREDICTION_COLUMN_BY_STRATEGY = {"null": "pred", "zero": "pred_fallback"}


class _AdditiveParams(HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    lam = Param(
        Params._dummy(),
        "lam",
        "shrinkage of the movie and user effects",
        TypeConverters.toFloat,
    )
    scale = Param(
        Params._dummy(),
        "scale",
        "lowest and highest rating",
        TypeConverters.toListFloat,
    )
    unseen = Param(
        Params._dummy(),
        "unseen",
        "the effect of an unseen key: 'null' or 'zero'",
        TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(lam=LAMBDA, scale=list(RATING_SCALE), unseen="null")


class AdditiveRegressor(Estimator, _AdditiveParams):
    """Fits the additive model on rows with ``user_id``, ``movie_id``, ``rating``, ``ts``, ``title`` and ``genres``."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "AdditiveRegressionModel":
        fitted = fit_additive_model(
            dataset,
            lam=self.getOrDefault("lam"),
            scale=tuple(self.getOrDefault("scale")),
        )
        return self._copyValues(AdditiveRegressionModel(fitted))


class AdditiveRegressionModel(Model, _AdditiveParams):
    """Adds a clamped prediction column. Supports standard MLlib persistence, including within a ``Pipeline``."""

    def __init__(self, fitted: AdditiveModel | None = None, **params):
        super().__init__()
        self.fitted = fitted
        self._set(**params)

    def write(self) -> DefaultParamsWriter:
        """Return a writer that saves the parameters and the fitted effects."""
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        """Return a reader that loads a model saved by ``write``."""
        return _ModelReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        strategy = self.getOrDefault("unseen")
        if strategy not in _PREDICTION_COLUMN_BY_STRATEGY:
            raise ValueError(f"unseen must be 'null' or 'zero', not {strategy!r}")
        predictions = self.fitted.predict(dataset)
        prediction_col = predictions[_PREDICTION_COLUMN_BY_STRATEGY[strategy]].alias(
            self.getPredictionCol()
        )
        return predictions.select(*dataset.columns, prediction_col)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(Store(self.sparkSession, f"{path}/effects"))


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> AdditiveRegressionModel:
        model = super().load(path)
        model.fitted = AdditiveModel.load(
            Store(self.sparkSession, f"{path}/effects").current()
        )
        return model
