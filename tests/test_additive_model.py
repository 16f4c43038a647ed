"""Test the additive model on seven ratings against effects computed by hand as exact fractions."""

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from starcast.analysis.accuracy import compute_accuracy_metrics
from starcast.functions.numeric import clamp
from starcast.models.additive import (
    AGE,
    GENRES,
    MOVIE,
    USER,
    AdditiveModel,
    fit_additive_model,
)
from starcast.models.estimator import AdditiveRegressor
from starcast.models.features import as_catalogue, with_time_features
from starcast.queries.folder import DataFolder
from starcast.sources.tables import MOVIE_SCHEMA, RATING_SCHEMA
from tests.support import assert_same_rows, get_final_plan

# The last second of 1999 and the first of 2000 and of 2001, in UTC.
T0, T1, T2 = 946_684_799, 946_684_800, 978_307_200

MOVIES = [
    (10, "Harbour Lights (1995)", "A|B"),
    (20, "2001: Orbit (Cut 2) (1968)", "C"),
    (30, "Early (2000)", "A|B"),
]
TRAIN = [
    (1, 10, 5.0, T0),
    (1, 20, 4.0, T1),
    (2, 10, 4.0, T1),
    (2, 30, 1.0, T0),
    (3, 20, 3.0, T0),
    (3, 30, 1.0, T1),
    (4, 10, 3.0, T1),
]
TEST = [(1, 30, 2.0, T1), (2, 20, 3.5, T0), (3, 10, 4.0, T1), (4, 20, 3.0, T2)]

EXPECTED_EFFECTS = {
    0: {
        MOVIE: {10: 1, 20: 1 / 2, 30: -2},
        USER: {1: 3 / 4, 2: 0, 3: -1 / 4, 4: -1},
        GENRES: {"A|B": 1 / 10, "C": -1 / 4},
        AGE: {-1: -1 / 10, 0: 3 / 20, 4: 3 / 20, 5: -1 / 10, 31: 0, 32: 0},
    },
    1: {
        MOVIE: {10: 3 / 4, 20: 1 / 3, 30: -4 / 3},
        USER: {1: 23 / 36, 2: -5 / 36, 3: -1 / 3, 4: -3 / 8},
        GENRES: {"A|B": -17 / 360, "C": 1 / 72},
        AGE: {
            -1: -173 / 360,
            0: -103 / 360,
            4: 79 / 120,
            5: 13 / 240,
            31: -1 / 72,
            32: 1 / 72,
        },
    },
}
EXPECTED_PREDICTIONS = {
    0: [2, 13 / 4, 15 / 4, 9 / 4],
    1: [71 / 36, 115 / 36, 493 / 144, 107 / 36],
}
EXPECTED_RMSE = {0: 0.2041241452319315, 1: 0.3769880430038879}


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, RATING_SCHEMA)


@pytest.fixture(scope="module")
def held_out(spark):
    return spark.createDataFrame(TEST, RATING_SCHEMA)


@pytest.fixture(scope="module")
def movies(spark):
    return spark.createDataFrame(MOVIES, MOVIE_SCHEMA)


@pytest.mark.parametrize("lam", [0, 1])
def test_effects_and_predictions_match_expected_values(train, held_out, movies, lam):
    catalogue = as_catalogue(movies)
    model = fit_additive_model(train, catalogue, lam=lam)
    assert (model.mu, model.n) == (3, 7)
    for term, expected in EXPECTED_EFFECTS[lam].items():
        assert dict(
            model.effects[term].frame.select(term.key, term.effect).collect()
        ) == pytest.approx(expected)

    scored = model.score(held_out, catalogue)
    rows = scored.orderBy("user_id").collect()
    assert [row.pred_fallback for row in rows] == pytest.approx(
        EXPECTED_PREDICTIONS[lam], abs=1e-12
    )
    assert [row.pred for row in rows] == pytest.approx(
        [*EXPECTED_PREDICTIONS[lam][:3], None], abs=1e-12
    )
    metrics = compute_accuracy_metrics(scored).first()
    assert (metrics.n, metrics.n_missing, metrics.rmse) == (4, 1, None)
    assert metrics.rmse_scored == pytest.approx(EXPECTED_RMSE[lam], abs=1e-12)


def test_fit_on_denormalized_ratings_matches_fit_with_catalogue(
    either_join_plan, train, movies
):
    expected_model = fit_additive_model(train, as_catalogue(movies))
    assert_same_rows(
        fit_additive_model(train.join(movies, "movie_id")).listing(),
        expected_model.listing(),
    )


def test_save_and_load_preserves_parameters_and_predictions(
    train, held_out, movies, store
):
    catalogue = as_catalogue(movies)
    model = fit_additive_model(train, catalogue, lam=2.5, scale=(1.0, 4.0))
    loaded = AdditiveModel.load(model.save(store))
    assert (loaded.mu, loaded.n, loaded.lam, loaded.scale) == (
        model.mu,
        6,
        2.5,
        (1.0, 4.0),
    )
    assert_same_rows(
        loaded.score(held_out, catalogue), model.score(held_out, catalogue)
    )


def test_model_works_as_mllib_pipeline_stage(train, held_out, movies):
    regressor = AdditiveRegressor(lam=9)
    pipeline_model = Pipeline(stages=[regressor]).fit(
        train.join(movies, "movie_id"), {regressor.lam: 1}
    )
    holdout_df = held_out.join(movies, "movie_id")
    predictions = pipeline_model.transform(holdout_df)
    assert predictions.columns == [*holdout_df.columns, "prediction"]
    assert RegressionEvaluator(labelCol="rating").evaluate(
        predictions.dropna()
    ) == pytest.approx(EXPECTED_RMSE[1])
    stage = pipeline_model.stages[0]
    fallback_rows = (
        stage.transform(holdout_df, {stage.unseen: "zero"}).orderBy("user_id").collect()
    )
    assert [row.prediction for row in fallback_rows] == pytest.approx(
        EXPECTED_PREDICTIONS[1]
    )


def test_pipeline_save_and_load_round_trip(train, held_out, movies, tmp_path):
    Pipeline(stages=[AdditiveRegressor(lam=1, unseen="zero")]).save(
        str(tmp_path / "pipeline")
    )
    Pipeline.load(str(tmp_path / "pipeline")).fit(train.join(movies, "movie_id")).save(
        str(tmp_path / "model")
    )
    predictions = PipelineModel.load(str(tmp_path / "model")).transform(
        held_out.join(movies, "movie_id")
    )
    assert [
        row.prediction for row in predictions.orderBy("user_id").collect()
    ] == pytest.approx(EXPECTED_PREDICTIONS[1])


def test_invalid_timestamps_produce_null_features(spark):
    df = spark.sql(
        "VALUES (999999999999999999L), (-999999999999999999L), (NULL) AS t(ts)"
    )
    assert_same_rows(with_time_features(df).drop("ts"), [(None,) * 4] * 3)


def test_clamp_preserves_null(spark):
    df = spark.sql("VALUES (-0.5D), (0.5D), (5D), (5.9D), (NULL) AS t(x)")
    assert [row[0] for row in df.selectExpr(clamp("x")).collect()] == [
        0.5,
        0.5,
        5,
        5,
        None,
    ]


def test_scoring_runs_in_jvm_with_predicate_pushdown(spark, small_dir):
    plan = get_final_plan(DataFolder(spark, small_dir).scored_holdout().select("error"))
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Cartesian", "NestedLoop", "SinglePartition")
    )


def test_rejects_invalid_parameters(train):
    with pytest.raises(ValueError, match="order"):
        fit_additive_model(train, terms=(USER, MOVIE))
    with pytest.raises(ValueError, match="shrinkage"):
        fit_additive_model(train, lam=-1)
