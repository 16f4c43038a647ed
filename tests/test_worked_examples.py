"""Test reports against hand-calculated expected results on small datasets."""

from math import log2, sqrt

import pytest

from starcast.plans import ingest
from starcast.queries import fitting, jobs, profiles, splitting, tuning, validation
from starcast.queries.folder import DataFolder
from tests.awkward import YEAR_2000_TS, SECONDS_PER_YEAR
from tests.support import assert_same_rows, write_tables

IN_2000 = YEAR_2000_TS
IN_2002 = YEAR_2000_TS + 5 * SECONDS_PER_YEAR // 2

# Both users give movie 1 four stars and movie 2 two stars, in 2000 and 2002, so the global mean is 3 and
# user effects are zero. Shrinkage reduces the magnitude of each movie effect from 1 to SHRINKAGE_FACTOR.
# The movies have the same genres and ages, so those effects cannot absorb the residual.
TRAINING = [
    (1, 1, 1, 4.0, IN_2000),
    (2, 1, 2, 2.0, IN_2000),
    (3, 2, 1, 4.0, IN_2002),
    (4, 2, 2, 2.0, IN_2002),
]
SHRINKAGE_FACTOR = 2 / (2 + 4.83)
# Only the first two rows can be predicted. Row 3 has an unseen user; row 4 has an unseen movie, genre and age.
HOLDOUT = [
    (1, 1, 1, 5.0, IN_2000),
    (2, 2, 2, 3.0, IN_2002),
    (3, 9, 1, 3.0, IN_2000),
    (4, 1, 3, 1.0, IN_2000),
]
LARGE_MISS = 2 - SHRINKAGE_FACTOR
SMALL_MISS = SHRINKAGE_FACTOR
EXPECTED_RMSE = sqrt((LARGE_MISS**2 + SMALL_MISS**2) / 2)
MOVIES = [(1, "Up (1990)", "A"), (2, "Down (1990)", "A"), (3, "New (1999)", "B")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        ratings=TRAINING,
        holdout_ratings=HOLDOUT,
        movies=MOVIES,
    )


def test_audit_lists_violated_rules_for_each_invalid_row(spark, tmp_path, store):
    ratings = [
        (1, 1, 1, 4.0, IN_2000),
        (2, 1, 1, 4.0, IN_2000),
        (3, 1, 1, 3.75, 0),
        (4, None, 2, 9.0, None),
        (5, 2, 7, None, IN_2000),
        (6, 2, None, float("nan"), IN_2000),
        (7, 3, 1, 0.5, IN_2000),
        (8, 4, 1, 5.0, IN_2000),
    ]
    movies = [(1, "Up (1990)", "A"), (2, "Undated", "A")]
    data = DataFolder(spark, write_tables(tmp_path, ratings=ratings, movies=movies))
    audit_df = ingest.audit_ratings(data.table("ratings"), data.catalogue, store)
    violations_by_rule = {row.rule: (row.n, row.share) for row in audit_df.collect()}
    assert dict(store.current().read("offenders").collect()) == {
        2: ["repeated_pair", "repeated_row"],
        3: ["before_release", "off_step", "repeated_pair"],
        4: ["no_release_year", "null_ts", "null_user", "off_scale"],
        5: ["missing_rating", "unlisted_movie"],
        6: ["missing_rating", "null_movie"],
    }
    assert (
        violations_by_rule.pop("missing_rating")
        == violations_by_rule.pop("repeated_pair")
        == (2, 0.25)
    )
    assert list(violations_by_rule.values()) == [(1, 0.125)] * 9


def test_coverage_counts_unseen_keys_and_leaked_pairs(spark, folder):
    expected_key_coverage = [
        ("user", 3, 1, 2, 1),
        ("movie", 3, 1, 2, 1),
        ("genres", 3, 1, 1, 1),
        ("age", 3, 1, 2, 1),
    ]
    assert_same_rows(
        profiles.holdout_coverage(spark, folder),
        [*expected_key_coverage, ("pair", 2, 2, 2, 2)],
    )


def test_error_report_summarizes_and_ranks_prediction_errors(spark, folder):
    report_df = jobs.error_report(spark, folder).select(
        "section", "place", "label", "error"
    )
    half_iqr = (LARGE_MISS - SMALL_MISS) / 4
    summary = {
        "min": SMALL_MISS,
        "q1": 1 - half_iqr,
        "median": 1.0,
        "mean": 1.0,
        "q3": 1 + half_iqr,
        "max": LARGE_MISS,
    }
    ranked_labels = {
        "predictions": "12",
        "titles": ["Up (1990)", "Down (1990)"],
        "users": "12",
        "ages": ["10", "12"],
    }
    expected = [
        ("summary", position, *entry)
        for position, entry in enumerate(summary.items(), 1)
    ]
    expected += [("genres", 1, "A", 1.0)]
    for section, (first, second) in ranked_labels.items():
        expected += [(section, 1, first, LARGE_MISS), (section, 2, second, SMALL_MISS)]
    assert_same_rows(report_df, expected)


def test_gains_are_relative_to_previous_step_and_mean_baseline(spark, folder):
    gains_df = (
        validation.model_stage_gains(spark, folder)
        .where("step IN (1, 2, 3, 4, 7)")
        .drop("method", "meets_target")
    )
    unregularized_gain = 1 - 1 / sqrt(2)
    regularized_gain = 1 - EXPECTED_RMSE / sqrt(2)
    expected_steps = [
        (1, sqrt(2), None, 0.0),
        (2, 1.0, unregularized_gain, unregularized_gain),
        (3, 1.0, 0.0, unregularized_gain),
        (4, EXPECTED_RMSE, 1 - EXPECTED_RMSE, regularized_gain),
    ]
    assert_same_rows(
        gains_df, [*expected_steps, (7, EXPECTED_RMSE, 0.0, regularized_gain)]
    )


def test_backtest_predicts_second_year_from_one_rating_per_movie(spark, folder):
    assert_same_rows(
        tuning.yearly_backtest(spark, folder), [(2002, 2, 2, 2, 1 - 1 / (1 + 4.83))]
    )


def test_generalization_gap_compares_training_and_holdout_rmse(spark, folder):
    gaps_df = (
        validation.generalization_gap(spark, folder)
        .where("step IN (1, 2, 4)")
        .drop("method")
    )
    regularized_row = (
        4,
        1 - SHRINKAGE_FACTOR,
        EXPECTED_RMSE,
        EXPECTED_RMSE / (1 - SHRINKAGE_FACTOR) - 1,
    )
    assert_same_rows(
        gaps_df, [(1, 1.0, sqrt(2), sqrt(2) - 1), (2, 0.0, 1.0, None), regularized_row]
    )


def test_shrinkage_comparison_excludes_rows_with_unseen_keys(spark, folder):
    support_bands_df = validation.shrinkage_by_support(spark, folder).select(
        "side", "n", "rmse_plain", "rmse_shrunk"
    )
    assert_same_rows(
        support_bands_df,
        [("movie", 2, 1.0, EXPECTED_RMSE), ("user", 2, 1.0, EXPECTED_RMSE)],
    )


def test_errors_are_counted_within_each_tolerance(spark, folder):
    within_tolerance_df = validation.errors_within_tolerance(spark, folder).where(
        "tolerance IN (0.25, 0.5, 1.5, 1.75)"
    )
    assert_same_rows(
        within_tolerance_df,
        [
            (0.25, 0, 0.0, "0%"),
            (0.5, 1, 0.5, "50%"),
            (1.5, 1, 0.5, "50%"),
            (1.75, 2, 1.0, "100%"),
        ],
    )


def test_split_repair_removes_rows_with_unseen_user_or_movie(spark, folder):
    assert_same_rows(
        splitting.repair_impact(spark, folder),
        [(1.0, 1, 1, 1.0), (3.0, 2, 1, 0.5), (5.0, 1, 0, 0.0)],
    )


def test_rating_summary_interpolates_quartiles(spark, folder):
    assert_same_rows(
        profiles.rating_summary(spark, folder), [(4, 2.0, 2.0, 3.0, 3.0, 4.0, 4.0)]
    )


def test_yearly_residuals_show_rating_drift(spark, tmp_path):
    ratings = [
        (1, 1, 1, 2.0, IN_2000),
        (2, 1, 1, 2.0, IN_2000),
        (3, 1, 1, 5.0, IN_2002),
    ]
    drift_folder = write_tables(tmp_path, ratings=ratings)
    assert_same_rows(
        fitting.residual_by_year(spark, drift_folder), [(2000, 2, -1.0), (2002, 1, 2.0)]
    )
