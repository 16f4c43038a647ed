"""Jointly fitted effects and tag weights match dense ridge regression solutions."""

import numpy as np
import pytest

from starcast.defaults import LAMBDA
from starcast.queries import fitting
from starcast.queries.model_sql import FITTED_CTES
from tests.support import assert_same_rows, sorted_rows, sql

parametrize_data_dirs = pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])


def fit_dense_ridge(features_per_row, targets) -> list[tuple]:
    """Fit a dense ridge regression and return (feature, row count, coefficient) for each feature."""
    features = list({feature for row in features_per_row for feature in row})
    design = np.array(
        [[feature in row for feature in features] for row in features_per_row],
        dtype=float,
    )
    weights = np.linalg.solve(
        design.T @ design + LAMBDA * np.eye(len(features)), design.T @ targets
    )
    return list(
        zip(features, design.sum(axis=0).astype(int).tolist(), weights.tolist())
    )


def expected_joint_effects(data_dir) -> list[tuple]:
    users, movies, ratings = zip(
        *sorted_rows(
            sql(data_dir, f"{FITTED_CTES} SELECT user_id, movie_id, rating FROM train")
        )
    )
    features = [
        {("user", user), ("movie", movie)} for user, movie in zip(users, movies)
    ]
    mu = float(np.mean(ratings))
    return [
        (*feature, n, effect, mu + effect)
        for feature, n, effect in fit_dense_ridge(features, np.array(ratings) - mu)
    ]


def expected_tag_weights(data_dir) -> list[tuple]:
    genres, residuals = zip(
        *sorted_rows(
            sql(
                data_dir,
                f"{FITTED_CTES} SELECT genres, after_mean - b_i - b_u FROM fitted",
            )
        )
    )
    return fit_dense_ridge(
        [set((genre_str or "").split("|")) - {""} for genre_str in genres], residuals
    )


@parametrize_data_dirs
def test_joint_effects_match_dense_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        fitting.converged_biases(spark, data_dir),
        expected_joint_effects(data_dir),
        tolerance=1e-5,
    )


def test_joint_effects_are_correct_with_broadcast_disabled(
    spark, without_broadcasts, awkward_dir
):
    assert_same_rows(
        fitting.converged_biases(spark, awkward_dir),
        expected_joint_effects(awkward_dir),
        tolerance=1e-5,
    )


@parametrize_data_dirs
def test_tag_weights_match_dense_ridge_solution(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        fitting.genre_tag_weights(spark, data_dir), expected_tag_weights(data_dir)
    )


@pytest.mark.parametrize("query", [fitting.converged_biases, fitting.genre_tag_weights])
def test_empty_input_returns_no_effects(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
