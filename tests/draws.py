"""Assertions that any valid random split must pass, computed directly from its rows."""

import math
from collections import Counter

import numpy as np


def compute_strata(rows) -> list[int]:
    """Return each row's stratum based on the rating quartiles, as a reference implementation."""
    ratings = [row.rating for row in rows]
    min_rating = min(ratings)
    quartiles = set(np.quantile(ratings, (0.25, 0.5, 0.75)))
    return [
        sum(min_rating < quartile < rating for quartile in quartiles)
        for rating in ratings
    ]


def assert_stratified_sample(rows, sample_mask: list[bool]) -> None:
    strata = compute_strata(rows)
    sample_counts = Counter(
        stratum for stratum, is_sampled in zip(strata, sample_mask) if is_sampled
    )
    assert sample_counts == {
        stratum: math.ceil(n / 10) for stratum, n in Counter(strata).items()
    }


def assert_valid_holdout(
    rows, sample_mask: list[bool], holdout_mask: list[bool]
) -> None:
    """Assert that 10% of each stratum is sampled, and exactly the sampled rows with known keys are held out."""
    assert_stratified_sample(rows, sample_mask)
    unsampled_rows = [
        row for row, is_sampled in zip(rows, sample_mask) if not is_sampled
    ]
    users = {row.user_id for row in unsampled_rows}
    movies = {row.movie_id for row in unsampled_rows}
    assert holdout_mask == [
        s and row.user_id in users and row.movie_id in movies
        for row, s in zip(rows, sample_mask)
    ]


def assert_balanced_folds(rows, num_folds: int = 5) -> None:
    strata = compute_strata(rows)
    counts = Counter(zip(strata, (row.fold for row in rows)))
    for stratum, n in Counter(strata).items():
        fold_sizes = [counts[stratum, fold] for fold in range(1, num_folds + 1)]
        assert sum(fold_sizes) == n and max(fold_sizes) - min(fold_sizes) <= 1
