"""Queries that fit the full model on the training set and evaluate it on the holdout set."""

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import accuracy, errors
from starcast.functions.numeric import round_stable
from starcast.functions.sql import double
from starcast.models.additive import BASE_TERMS, MOVIE, USER
from starcast.queries.folder import DataFolder
from starcast.sources.scratch import checkpoint


def mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of a baseline that predicts the training mean for every rating."""
    data = DataFolder(spark, data_dir)
    return accuracy.evaluate_mean_baseline(data.ratings, data.holdout)


def model_stage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a comparison of seven model stages, from the global mean to the clamped full model."""
    data = DataFolder(spark, data_dir)
    return (
        data.new_store("comparison")
        .publish({"comparison": _compare_model_stages(data)})
        .read("comparison")
    )


def model_stage_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model stage's relative improvement and whether it meets the target RMSE."""
    return accuracy.compute_stage_gains(
        _compare_model_stages(DataFolder(spark, data_dir))
    )


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative gap between holdout and training RMSE for each model stage."""
    data = DataFolder(spark, data_dir)
    model = data.fit()
    scored_dfs = (
        accuracy.score_by_stage(model, df, data.catalogue)
        for df in (data.ratings, data.holdout)
    )
    return accuracy.compute_generalization_gap(model, *scored_dfs)


def shrinkage_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare RMSE with and without shrinkage, bucketed by the movie's or user's rating count."""
    data = DataFolder(spark, data_dir)
    model = data.fit([MOVIE, USER])
    return errors.compare_shrinkage_by_support(
        model.score(data.holdout, details=["n", "plain"]), model.mu
    )


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the final model against the target RMSE and count the rows with no prediction."""
    return accuracy.compute_accuracy_metrics(
        DataFolder(spark, data_dir).scored_holdout()
    )


def rmse_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a confidence interval for the holdout RMSE, to distinguish real improvements from noise."""
    return accuracy.bootstrap_rmse_interval(
        DataFolder(spark, data_dir).scored_holdout()
    )


def compare_time_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout RMSE with hour, month or movie age as the fourth effect, and with no fourth effect."""
    data = DataFolder(spark, data_dir)
    model = data.fit(BASE_TERMS)
    scored_train_df = model.score(data.ratings, data.catalogue, as_trained=True)
    return accuracy.evaluate_time_terms(
        scored_train_df, model.score(data.holdout, data.catalogue)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each holdout prediction into the mean and four effects, with its raw and clamped values."""
    data = DataFolder(spark, data_dir)
    model = data.fit()
    column_exprs = {
        "mu": double(model.mu),
        **{c: c for c in ("b_i", "b_u", "b_g", "b_t", "raw_pred", "pred")},
    }
    predictions_df = model.predict(data.holdout, data.catalogue)
    return predictions_df.selectExpr(
        "rating_id",
        *(f"{round_stable(expr)} AS {name}" for name, expr in column_exprs.items()),
    )


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of unclamped predictions and how many fall outside the rating scale."""
    return accuracy.summarize_prediction_range(
        DataFolder(spark, data_dir).scored_holdout()
    )


def prediction_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate actual ratings against predictions rounded to the nearest half point."""
    return errors.build_confusion_matrix(DataFolder(spark, data_dir).scored_holdout())


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout error, bucketed by the movie's or user's training rating count."""
    return errors.compute_error_by_support(
        DataFolder(spark, data_dir).scored_holdout(details=["n"])
    )


def error_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of holdout errors in each quarter-point bin."""
    return errors.error_histogram(DataFolder(spark, data_dir).scored_holdout())


def errors_within_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of predictions within each tolerance of the actual rating."""
    return errors.count_errors_within_tolerance(
        DataFolder(spark, data_dir).scored_holdout()
    )


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact minimum, quartiles, mean and maximum of the holdout errors."""
    return errors.summarize_errors(
        checkpoint(DataFolder(spark, data_dir).scored_holdout().selectExpr("error"))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles and tail quantiles of the holdout errors in a single pass."""
    return errors.approximate_error_quantiles(
        DataFolder(spark, data_dir).scored_holdout()
    )


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten holdout ratings with the largest absolute error."""
    return errors.find_worst_predictions(DataFolder(spark, data_dir).scored_holdout())


def worst_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten titles with the largest mean error; movies that share a title are grouped together."""
    return errors.find_worst_groups(
        DataFolder(spark, data_dir).scored_holdout(), "title"
    )


def worst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the largest mean error."""
    return errors.find_worst_groups(
        DataFolder(spark, data_dir).scored_holdout(), "user_id"
    )


def worst_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten genre combinations with the largest mean error."""
    return errors.find_worst_groups(
        DataFolder(spark, data_dir).scored_holdout(), "genres"
    )


def worst_movie_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten movie ages with the largest mean error."""
    return errors.find_worst_groups(
        DataFolder(spark, data_dir).scored_holdout(), "years_old"
    )


def _compare_model_stages(data: DataFolder) -> DataFrame:
    model = data.fit()
    return accuracy.evaluate_model_stages(
        model, accuracy.score_by_stage(model, data.holdout, data.catalogue)
    )
