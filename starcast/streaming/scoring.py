"""Streaming scoring of requests and monitoring on new ratings, using a fixed, saved model.

Retries produce exact duplicate rows that can arrive arbitrarily late, so these streams deduplicate
without a watermark and keep every id in state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.functions.calendar import utc_date
from starcast.functions.numeric import is_on_scale, round_stable
from starcast.functions.sql import double, named_columns
from starcast.models.additive import AdditiveModel
from starcast.models.calibration import CalibratedModel
from starcast.operators.lookup import Dimension
from starcast.sources.store import Store, Version
from starcast.streaming.batches import (
    update_running_totals,
    deduplicate_stream,
    stage_batch,
    start_versioned_stream,
)

# Flag intervals as too narrow when a day's misses exceed the expected count by over this many standard deviations.
ALERT_THRESHOLD_STDDEVS = 3.0


def start_scoring(
    requests_df: DataFrame,
    model: AdditiveModel,
    catalogue: Dimension,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append one prediction per ``request_id``. Effects of unseen keys default to zero."""

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        predictions_df = model.predict(
            stage_batch(batch_df, version), catalogue
        ).selectExpr(
            "request_id",
            "user_id",
            "movie_id",
            "pred_fallback AS pred",
            "n_unseen > 0 AS used_fallback",
        )
        version.write({"answers": predictions_df})

    return start_versioned_stream(
        deduplicate_stream(requests_df, "request_id"), store, write_batch, every
    )


def read_predictions(store: Store) -> DataFrame:
    """Return all predictions written so far."""
    schema = "request_id BIGINT, user_id BIGINT, movie_id BIGINT, pred DOUBLE, used_fallback BOOLEAN"
    return store.read_appended("answers", schema)


def start_error_monitoring(
    feed_df: DataFrame,
    model: AdditiveModel,
    catalogue: Dimension,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Track the model's error per rating date. Late messages update the totals for their event date."""

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        deltas_df = model.score(stage_batch(batch_df, version), catalogue).selectExpr(
            f"{utc_date()} AS rating_date",
            "1L AS n",
            "bigint(error IS NULL) AS n_missing",
            "pow(error, 2) AS squares",
        )
        update_running_totals(store, version, "days", deltas_df)

    return start_versioned_stream(
        _deduplicate_dated_messages(feed_df, model), store, write_batch, every
    )


def read_daily_errors(store: Store) -> DataFrame:
    """Return daily message counts (``n``), missing prediction counts (``n_missing``) and the ``rmse`` of the rest."""
    daily_df = store.read_latest(
        "days", "rating_date DATE, n BIGINT, n_missing BIGINT, squares DOUBLE"
    )
    return daily_df.selectExpr(
        "rating_date",
        "n",
        "n_missing",
        "sqrt(try_divide(squares, n - n_missing)) AS rmse",
    )


def start_interval_monitoring(
    feed_df: DataFrame,
    model: CalibratedModel,
    catalogue: Dimension,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Count the ratings that fall outside their prediction interval, per rating date.

    Nominal coverage holds only while new ratings resemble the calibration data, so this signals when to
    recalibrate. Expected misses are accumulated per message, so the stream can restart with a different model.
    """
    miss_probability = 1 - model.coverage
    delta_columns = named_columns(
        rating_date=utc_date(),
        n="1L",
        n_missing="bigint(margin IS NULL)",
        n_below=f"IF({round_stable('pred - margin - rating')} > 0, 1L, 0L)",
        n_above=f"IF({round_stable('rating - pred - margin')} > 0, 1L, 0L)",
        expected=f"IF(margin IS NULL, 0D, {double(miss_probability)})",
        variance=f"IF(margin IS NULL, 0D, {double(miss_probability * model.coverage)})",
    )

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        update_running_totals(
            store,
            version,
            "misses",
            model.predict(stage_batch(batch_df, version), catalogue).select(
                *delta_columns
            ),
        )

    return start_versioned_stream(
        _deduplicate_dated_messages(feed_df, model.base), store, write_batch, every
    )


def read_daily_coverage(
    store: Store, threshold_stddevs: float = ALERT_THRESHOLD_STDDEVS
) -> DataFrame:
    """Return daily message counts: ``n`` in total, ``n_missing`` without an interval, ``n_below`` and ``n_above`` it.

    ``coverage`` is the fraction of intervals containing their rating; ``too_narrow`` flags significant undercoverage.
    """
    count_cols = ("n", "n_missing", "n_below", "n_above")
    schema = f"rating_date DATE, {', '.join(f'{name} BIGINT' for name in count_cols)}, expected DOUBLE, variance DOUBLE"
    excess = round_stable(
        f"n_below + n_above - expected - {double(threshold_stddevs)} * sqrt(variance)"
    )
    metrics = named_columns(
        coverage="1 - try_divide(n_below + n_above, n - n_missing)",
        too_narrow=f"{excess} > 0",
    )
    return store.read_latest("misses", schema).select(
        "rating_date", *count_cols, *metrics
    )


def _deduplicate_dated_messages(feed_df: DataFrame, model: AdditiveModel) -> DataFrame:
    valid_df = feed_df.where(f"ts IS NOT NULL AND {is_on_scale(scale=model.scale)}")
    return deduplicate_stream(
        valid_df.select("message_id", "user_id", "movie_id", "rating", "ts"),
        "message_id",
    )
