"""Data quality checks that validate a rating log against the models' assumptions."""

from pyspark.sql import DataFrame

from starcast.defaults import RATING_STEP
from starcast.functions.numeric import is_on_scale
from starcast.functions.sql import array, double, named_columns, struct
from starcast.models.features import with_features
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.summary import compute_summary_rows
from starcast.sources.scratch import materialise

_MISSING_RATING = "(rating IS NULL OR isnan(rating))"

# Row-level rules, each mapped to the SQL predicate that flags a violation.
ROW_RULES = {
    "null_user": "user_id IS NULL",
    "null_movie": "movie_id IS NULL",
    "null_ts": "ts IS NULL",
    "missing_rating": _MISSING_RATING,
    "off_scale": f"NOT {_MISSING_RATING} AND NOT {is_on_scale()}",
    "off_step": f"{is_on_scale()} AND rating % {double(RATING_STEP)} != 0",
    "unlisted_movie": "movie_id IS NOT NULL AND listed IS NULL",
    "no_release_year": "listed AND release_year IS NULL",
    "before_release": "years_old < 0",
}
RULES = (*ROW_RULES, "repeated_pair", "repeated_row")

_PAIR_KEY = ("user_id", "movie_id")
_CONTENT_COLUMNS = (*_PAIR_KEY, "rating", "ts")


def find_rule_violations(ratings: DataFrame, catalogue: Dimension) -> DataFrame:
    """Return each ``rating_id`` that fails a check, with the sorted names of the violated ``rules``.

    A row is a duplicate if a row with a lower id has the same user and movie, or the same content.
    """
    enriched = with_features(ratings, catalogue.select("release_year", listed="true"))
    invalid_rows = enriched.where(
        " OR ".join(f"({condition})" for condition in ROW_RULES.values())
    )
    violated_rules = array(
        f"IF({condition}, '{rule}', NULL)" for rule, condition in ROW_RULES.items()
    )

    # Exact duplicates share a user-movie pair, so only rows with a duplicate pair need checking.
    duplicate_pairs = materialise(_find_duplicate_rows(ratings, _PAIR_KEY))
    exact_duplicates = _find_duplicate_rows(
        duplicate_pairs.drop("first_id"), _CONTENT_COLUMNS
    )
    violations = (
        invalid_rows.selectExpr("rating_id", f"explode({violated_rules}) AS rule")
        .union(
            duplicate_pairs.where("rating_id > first_id").selectExpr(
                "rating_id", "'repeated_pair'"
            )
        )
        .union(
            exact_duplicates.where("rating_id > first_id").selectExpr(
                "rating_id", "'repeated_row'"
            )
        )
    )
    return (
        violations.where("rule IS NOT NULL")
        .groupBy("rating_id")
        .agg(*named_columns(rules="sort_array(collect_list(rule))"))
    )


def count_rule_violations(violations: DataFrame, total_rows: int) -> DataFrame:
    """Return the violation count ``n`` and ``share`` of audited rows per ``rule``, including rules with no violations."""
    counts = (
        struct(rule=f"'{rule}'", n=f"count_if(array_contains(rules, '{rule}'))")
        for rule in RULES
    )
    return compute_summary_rows(violations, counts).selectExpr(
        "*", f"try_divide(n, {total_rows}L) AS share"
    )


def _find_duplicate_rows(ratings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return rows with duplicate keys and their group's ``first_id``. A window would send a skewed key to one task."""
    groups = ratings.groupBy(*keys).agg(
        *named_columns(first_id="min(rating_id)", n="count(*)")
    )
    return lookup(
        ratings, Dimension.stage(groups.where("n > 1").drop("n"), *keys), how="inner"
    )
