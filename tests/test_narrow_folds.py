"""Fold assignment carries the rating year instead of the timestamp, and its output is compact on disk."""

import os
from urllib.parse import urlparse

from starcast.models import calibration
from starcast.models.out_of_fold import predict_out_of_fold
from starcast.operators.splits import deal_folds
from starcast.queries.folder import DataFolder
from tests.support import assert_same_rows


def test_calibration_uses_rating_year_and_matches_timestamp_predictions(
    spark, awkward_dir, monkeypatch
):
    data = DataFolder(spark, awkward_dir)
    input_dfs = []
    monkeypatch.setattr(
        calibration,
        "deal_folds",
        lambda df, *args: input_dfs.append(df) or deal_folds(df, *args),
    )
    _, out_of_fold_df = calibration.calibrate(data.ratings, data.catalogue)
    assert [df.columns for df in input_dfs] == [
        ["rating_id", "user_id", "movie_id", "rating", "rating_year"]
    ]
    assert_same_rows(
        out_of_fold_df,
        predict_out_of_fold(deal_folds(data.ratings), data.catalogue, keep=["rating"]),
    )


def test_sorted_ids_and_row_numbers_compress_well(spark):
    folds_df = deal_folds(
        spark.range(100_000).selectExpr("id AS rating_id", "double(id % 2) AS rating")
    )
    assert (
        sum(os.path.getsize(urlparse(file).path) for file in folds_df.inputFiles())
        < 50_000
    )
    assert_same_rows(
        folds_df.groupBy("fold").count(), [(fold, 20_000) for fold in range(1, 6)]
    )
