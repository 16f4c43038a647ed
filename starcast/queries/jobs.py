"""Queries that run a batch job end to end and return its stored output."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.sql import double
from starcast.models.additive import AdditiveModel
from starcast.plans import maintenance, prepare, report, scoring, train
from starcast.plans.full_run import run_from_text
from starcast.queries.folder import DataFolder
from starcast.session import run_concurrently
from starcast.sources.scratch import new_scratch_path
from starcast.sources.store import Version


def prepare_data_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, enrich and split the raw text dumps into working and validation sets."""
    data = DataFolder(spark, data_dir)
    datasets = prepare.prepare_data_sets(
        data.dump("rating_lines"), data.dump("movie_lines"), data.new_store("sets")
    )
    working_df, validation_df = (
        datasets.read(name).selectExpr("*", f"'{name}' AS split")
        for name in ("working", "validation")
    )
    return working_df.union(validation_df).drop("rating_id")


def train_and_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return each rating with its split and, if held out, its prediction."""
    data = DataFolder(spark, data_dir)
    run = train.train_and_validate(
        data.ratings, data.holdout, data.catalogue, data.new_store("training")
    )

    split_dfs = (
        run.training_rows.selectExpr("*", "'ratings' AS origin", "'train' AS split"),
        run.version.read("scored_test").selectExpr(
            "*", "'ratings' AS origin", "'test' AS split", "true AS drawn"
        ),
        run.version.read("scored_validation").selectExpr(
            "*", "'holdout_ratings' AS origin", "'validation' AS split"
        ),
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), split_dfs
    ).selectExpr(
        "origin",
        "rating_id",
        "rating",
        "drawn",
        "split",
        "fold",
        f"{double(run.lam)} AS lam",
        "pred",
        "error",
    )


def score_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and store the validation set, returning each rating's prediction and absolute error."""
    return _publish_scored_holdout(DataFolder(spark, data_dir)).read(
        "scored_validation"
    )


def error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise validation errors and list the predictions, titles, users, genres and ages with the highest error."""
    data = DataFolder(spark, data_dir)
    return report.read_error_report(
        report.write_error_report(
            _publish_scored_holdout(data), data.new_store("report")
        )
    )


def full_run_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable pipeline from the raw text dumps to the report, and return the model comparison."""
    data = DataFolder(spark, data_dir)
    run = run_from_text(
        spark,
        data.dump("rating_lines"),
        data.dump("movie_lines"),
        new_scratch_path(spark, "run"),
    )
    lam = double(AdditiveModel.load(run.training).lam)
    return run.training.read("comparison").selectExpr(
        "step", "method", "n", "rmse", f"{lam} AS lam"
    )


def score_unrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each requested user-movie pair with a saved model, using a fallback for unseen keys."""
    data = DataFolder(spark, data_dir)
    requests_df = data.table("score_requests")
    store = data.new_store("predictions")
    return scoring.score_requests(
        data.saved_model(), requests_df, data.catalogue, store
    ).read("predictions")


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored model from the rating feed and catalogue revisions, and compare old and new effects."""
    data = DataFolder(spark, data_dir)
    rating_store, movie_store, model_store = map(
        data.new_store, ("ratings", "movies", "model")
    )
    old_version, *merged_versions = run_concurrently(
        spark,
        lambda: data.fit().save(model_store),
        lambda: maintenance.merge_rating_feed(
            data.table("rating_feed"), rating_store, initial=data.table("ratings")
        ),
        lambda: maintenance.merge_revisions(
            data.table("movie_revisions"), movie_store, initial=data.table("movies")
        ),
    )
    new_version = maintenance.refresh_model(*merged_versions, model_store)
    return maintenance.compare_models(
        AdditiveModel.load(old_version), AdditiveModel.load(new_version)
    )


def _publish_scored_holdout(data: DataFolder) -> Version:
    return scoring.score_validation_set(
        data.fit(), data.holdout, data.catalogue, data.new_store("scored")
    )
