"""Test that the smoothing job passes years instead of timestamps to fold assignment and fits the same curve."""

import pytest

from starcast.models.age_curve import fit_age_curve
from starcast.operators.splits import deal_folds
from starcast.plans import smooth
from starcast.queries.folder import DataFolder


def test_fold_assignment_input_excludes_timestamps(
    spark, awkward_dir, store, monkeypatch
):
    data = DataFolder(spark, awkward_dir)
    captured_columns = []
    monkeypatch.setattr(
        smooth,
        "deal_folds",
        lambda df: captured_columns.append(df.columns) or deal_folds(df),
    )
    saved = smooth.smooth_and_validate(
        data.ratings, data.holdout, data.catalogue, store
    )
    expected = fit_age_curve(
        data.fit(), deal_folds(data.ratings), data.catalogue
    ).spline
    assert captured_columns == [
        ["rating_id", "user_id", "movie_id", "rating", "rating_year"]
    ]
    assert dict(saved.read("stiffness_errors").collect()) == pytest.approx(
        expected.errors, abs=1e-9
    )
