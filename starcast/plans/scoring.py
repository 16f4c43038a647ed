"""Jobs that apply a fitted model to a validation set or to prediction requests."""

from pyspark.sql import DataFrame

from starcast.functions.numeric import round_stable
from starcast.models.additive import AdditiveModel
from starcast.operators.lookup import Dimension
from starcast.sources.store import Store, Version


def select_scored_columns(scored: DataFrame) -> DataFrame:
    """Select the columns of scored ratings that are stored for the error report."""
    return scored.selectExpr(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        "title",
        "genres",
        "years_old",
        f"{round_stable('pred')} AS pred",
        f"{round_stable('error')} AS error",
    )


def score_validation_set(
    model: AdditiveModel,
    validation: DataFrame,
    catalogue: Dimension | None,
    store: Store,
) -> Version:
    """Publish ``scored_validation``: each rating with its prediction and error, both null if a key is unseen."""
    return store.publish(
        {"scored_validation": select_scored_columns(model.score(validation, catalogue))}
    )


def score_requests(
    model: AdditiveModel, requests: DataFrame, catalogue: Dimension, store: Store
) -> Version:
    """Deduplicate retried requests and publish ``predictions``, with one row per request."""
    scored = model.predict(requests.distinct(), catalogue)
    predictions = scored.selectExpr(
        "request_id", "user_id", "movie_id", "n_unseen", "pred", "pred_fallback"
    )
    return store.publish({"predictions": predictions})
