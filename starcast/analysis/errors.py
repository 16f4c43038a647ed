"""Prediction error analysis. Inputs are scored ratings with ``rating``, ``pred`` and ``error``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from starcast.defaults import RATING_SCALE, RATING_STEP
from starcast.functions.numeric import root_mean_square, round_stable
from starcast.functions.sql import array, double, named_columns, struct
from starcast.operators.histogram import relative_frequency_histogram
from starcast.operators.placement import sum_by_key
from starcast.operators.quantiles import exact_quantiles
from starcast.operators.ranking import get_top_k
from starcast.operators.summary import compute_summary_rows

WORST_COUNT = 10
ERROR_BIN_WIDTH = 0.25
MAX_ERROR = RATING_SCALE[1] - RATING_SCALE[0]
ERROR_BINS = round(MAX_ERROR / ERROR_BIN_WIDTH)
TAIL_PERCENTILES = (25, 50, 75, 90, 95, 99)
# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def summarize_errors(scored: DataFrame) -> DataFrame:
    """Return one row with ``n``, ``n_missing`` and the exact min, max, quartiles and mean of the errors.

    The input is scanned several times, so ``scored`` should be materialised or checkpointed.
    """
    q1, median, q3 = map(
        double, exact_quantiles(scored, "error", (0.25, 0.5, 0.75), (0, MAX_ERROR))
    )
    statistics = {
        "min_error": "min(error)",
        "q1": q1,
        "median": median,
        "mean_error": "avg(error)",
        "q3": q3,
        "max_error": "max(error)",
    }
    return scored.selectExpr(
        "count(error) AS n",
        "count(*) - count(error) AS n_missing",
        *(f"{round_stable(value)} AS {name}" for name, value in statistics.items()),
    )


def approximate_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = TAIL_PERCENTILES
) -> DataFrame:
    """Return one row per ``pct`` with ``n`` and the ``estimate`` from a single-pass, mergeable sketch."""
    probabilities = array(double(pct / 100) for pct in percentiles)
    sketch = f"percentile_approx(error, {probabilities}, {SKETCH_ACCURACY})"
    rows = (
        struct(pct=pct, n="count(error)", estimate=f"{sketch}[{i}]")
        for i, pct in enumerate(percentiles)
    )
    return compute_summary_rows(scored, rows)


def error_histogram(scored: DataFrame) -> DataFrame:
    """Return the count and share of errors in each quarter-point bin."""
    return relative_frequency_histogram(scored, "error", ERROR_BIN_WIDTH, ERROR_BINS)


def count_errors_within_tolerance(scored: DataFrame) -> DataFrame:
    """Return the count ``n``, ``share`` and percentage ``label`` of errors at or below each ``tolerance``."""
    tolerances = (double(step * ERROR_BIN_WIDTH) for step in range(1, ERROR_BINS + 1))
    rows = (
        struct(
            tolerance=tolerance, n=f"count_if(miss <= {tolerance})", total="count(miss)"
        )
        for tolerance in tolerances
    )
    percent = "int(floor(try_divide(100 * n, total) + 0.5D))"
    return compute_summary_rows(
        scored.selectExpr(f"{round_stable('error')} AS miss"), rows
    ).selectExpr(
        "tolerance",
        "n",
        "try_divide(n, total) AS share",
        f"concat({percent}, '%') AS label",
    )


def find_worst_predictions(scored: DataFrame, k: int = WORST_COUNT) -> DataFrame:
    """Return the ``k`` ratings with the largest error, ranked by ``place``."""
    predictions = scored.where("error IS NOT NULL").selectExpr(
        "rating_id",
        "title",
        "rating",
        f"{round_stable('pred')} AS pred",
        f"{round_stable('error')} AS error",
    )
    return get_top_k(predictions, k, by="error", ties="rating_id")


def find_worst_groups(scored: DataFrame, key: str, k: int = WORST_COUNT) -> DataFrame:
    """Return the ``k`` values of ``key`` with the largest mean error, regardless of group size."""
    groups = scored.where("error IS NOT NULL").groupBy(key)
    means = groups.agg(
        *named_columns(
            avg_rating="avg(rating)", avg_error=round_stable("avg(error)"), n="count(*)"
        )
    )
    return get_top_k(means, k, by="avg_error", ties=key)


def compute_error_by_support(scored: DataFrame) -> DataFrame:
    """Aggregate errors by ``side`` (movie or user) and ``band``, a power-of-two bucket of its training rating count.

    ``scored`` must include those counts as ``movie_n`` and ``user_n``.
    """
    bands = _group_by_support(scored.where("error IS NOT NULL"))
    return bands.agg(
        *named_columns(
            n="count(*)", avg_error="avg(error)", rmse=root_mean_square("error")
        )
    )


def compare_shrinkage_by_support(scored: DataFrame, mu: float | None) -> DataFrame:
    """Return ``rmse_plain`` and ``rmse_shrunk`` of the movie and user effects model per support band.

    ``scored`` must include the rating counts and unshrunk effects of the model whose global mean is ``mu``.
    """
    baseline_error = f"{double(mu)} - rating"
    return _group_by_support(scored.where("b_i IS NOT NULL AND b_u IS NOT NULL")).agg(
        *named_columns(
            n="count(*)",
            rmse_plain=root_mean_square(f"{baseline_error} + movie_plain + user_plain"),
            rmse_shrunk=root_mean_square(f"{baseline_error} + b_i + b_u"),
        )
    )


def compute_user_errors(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n``, the mean signed error ``mean_miss`` and ``rmse`` of ``pred_fallback`` per user and ``group_cols``."""
    signed_error = "(pred_fallback - rating)"
    sums = sum_by_key(
        scored,
        "user_id",
        *group_cols,
        n="1L",
        total=signed_error,
        squares=f"{signed_error} * {signed_error}",
    )
    return sums.selectExpr(
        "user_id",
        *group_cols,
        "n",
        "total / n AS mean_miss",
        "sqrt(squares / n) AS rmse",
    )


def _group_by_support(scored: DataFrame) -> GroupedData:
    sides = array(
        struct(side=f"'{side}'", support=f"{side}_n") for side in ("movie", "user")
    )
    band = "shiftleft(1L, int(floor(log2(support + 0.5D))))"
    return scored.selectExpr("*", f"inline({sides})").groupBy(
        "side", *named_columns(band=band)
    )


def build_confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the count ``n`` per ``rating`` and rounded prediction ``pred_step``, and its ``share`` within that rating."""
    step = double(RATING_STEP)
    cells = scored.groupBy(
        "rating",
        *named_columns(
            pred_step=f"floor({round_stable('pred')} / {step} + 0.5D) * {step}"
        ),
    )
    return cells.agg(*named_columns(n="count(*)")).selectExpr(
        "*", "n / sum(n) OVER (PARTITION BY rating) AS share"
    )
