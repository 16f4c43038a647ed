"""Build the error report from a stored, scored validation set, without fitting a model."""

from functools import reduce

from pyspark.sql import DataFrame

from starcast.analysis.errors import (
    summarize_errors,
    find_worst_groups,
    find_worst_predictions,
)
from starcast.functions.numeric import round_stable
from starcast.functions.sql import array, struct
from starcast.sources.store import Store, Version

REPORT_LENGTH = 6

_STATISTIC_COLUMNS = {
    "min": "min_error",
    "q1": "q1",
    "median": "median",
    "mean": "mean_error",
    "q3": "q3",
    "max": "max_error",
}
_SECTION_GROUP_KEYS = {
    "titles": "title",
    "users": "user_id",
    "genres": "genres",
    "ages": "years_old",
}
SECTIONS = ("summary", "predictions", *_SECTION_GROUP_KEYS)


def write_error_report(
    scored_version: Version, store: Store, top_n: int = REPORT_LENGTH, tag: str = ""
) -> Version:
    """Publish one table per section, with columns ``place``, ``label``, ``error``, ``avg_rating`` and ``n``.

    'summary' has the six-number summary of the errors. The other sections list the predictions,
    titles, users, genre combinations and movie ages with the largest mean error.
    """
    scored = scored_version.read("scored_validation")
    statistics_expr = array(
        struct(place=rank, label=f"'{label}'", error=column)
        for rank, (label, column) in enumerate(_STATISTIC_COLUMNS.items(), 1)
    )
    summary = summarize_errors(scored).where("n > 0")
    sections = {
        "summary": summary.selectExpr(
            f"inline({statistics_expr})", "double(NULL) AS avg_rating", "n"
        ),
        "predictions": _format_section(
            find_worst_predictions(scored, top_n), "rating_id", "error", "rating", "1L"
        ),
    }
    for name, key in _SECTION_GROUP_KEYS.items():
        sections[name] = _format_section(
            find_worst_groups(scored, key, top_n), key, "avg_error", "avg_rating", "n"
        )
    return store.publish(sections, tag)


def read_error_report(version: Version) -> DataFrame:
    """Read a published report as a single DataFrame with a leading ``section`` column."""
    sections = (
        version.read(name).selectExpr(f"'{name}' AS section", "*") for name in SECTIONS
    )
    return reduce(DataFrame.union, sections)


def _format_section(
    ranked: DataFrame, label_col: str, error_col: str, rating_col: str, count_expr: str
) -> DataFrame:
    return ranked.selectExpr(
        "place",
        f"string({label_col}) AS label",
        f"{error_col} AS error",
        f"{round_stable(rating_col)} AS avg_rating",
        f"{count_expr} AS n",
    )
