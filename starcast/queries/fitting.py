"""Queries on the effects and residuals of models fitted to the working set."""

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import effects
from starcast.functions.numeric import round_stable
from starcast.models import ridge
from starcast.models.additive import (
    AGE,
    BASE_TERMS,
    GENRES,
    HOUR,
    MONTH,
    MOVIE,
    USER,
    YEAR,
    Term,
)
from starcast.queries.folder import DataFolder


def fit_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the model, then return its global mean and movie, user, genres and age effects."""
    return DataFolder(spark, data_dir).saved_model().listing()


def movie_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's mean rating and its effect with and without regularisation."""
    return effects.compare_shrunk_effects(
        DataFolder(spark, data_dir).fit([MOVIE]), MOVIE
    )


def user_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating bias after removing movie effects, with and without regularisation."""
    return effects.compare_shrunk_effects(
        DataFolder(spark, data_dir).fit([MOVIE, USER]), USER
    )


def genre_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each genre combination after removing movie and user effects."""
    return effects.build_effect_table(
        DataFolder(spark, data_dir).fit(BASE_TERMS), GENRES
    )


def age_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each movie age: the mean residual after removing movie, user and genres effects."""
    return effects.build_effect_table(DataFolder(spark, data_dir).fit(), AGE)


def training_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training rating's time features and its residual after movie, user and genres effects."""
    data = DataFolder(spark, data_dir)
    scored_df = data.fit(BASE_TERMS).score(
        data.ratings, data.catalogue, as_trained=True
    )
    time_cols = ("rating_year", "rating_month", "rating_hour", "years_old")
    return scored_df.selectExpr(
        "rating_id",
        "user_id",
        "movie_id",
        "rating",
        *time_cols,
        f"{round_stable('resid')} AS resid",
    )


def movie_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of mean ratings across movies."""
    return effects.movie_mean_histogram(DataFolder(spark, data_dir).fit([MOVIE]))


def user_bias_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of unregularised user effects."""
    return effects.user_effect_histogram(DataFolder(spark, data_dir).fit([MOVIE, USER]))


def genre_bias_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of genre combination effects."""
    return effects.genres_effect_histogram(DataFolder(spark, data_dir).fit(BASE_TERMS))


def genre_bias_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten genre combinations by effect."""
    return effects.find_extreme_effects(
        DataFolder(spark, data_dir).fit(BASE_TERMS), GENRES
    )


def residual_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual by hour of day after removing movie, user and genres effects."""
    return _mean_residual_by(DataFolder(spark, data_dir), HOUR)


def residual_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual by month of year after removing movie, user and genres effects."""
    return _mean_residual_by(DataFolder(spark, data_dir), MONTH)


def residual_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean residual by rating year after removing movie, user and genres effects."""
    return _mean_residual_by(DataFolder(spark, data_dir), YEAR)


def converged_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly rather than in one sequential pass."""
    return ridge.joint_effects(DataFolder(spark, data_dir).ratings)


def genre_tag_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one additive weight per genre tag, which generalises to unseen genre combinations."""
    return ridge.tag_weights(
        DataFolder(spark, data_dir).fit(BASE_TERMS).effects[GENRES]
    )


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's affinity for each genre tag from the additive model's residuals."""
    data = DataFolder(spark, data_dir)
    return effects.compute_genre_affinity(
        data.fit().score(data.ratings, data.catalogue, as_trained=True)
    )


def _mean_residual_by(data: DataFolder, time_term: Term) -> DataFrame:
    """Compute the mean residual per value of ``time_term``, which equals its effect as the model's fourth term."""
    model = data.fit([*BASE_TERMS, time_term])
    return effects.profile_residuals(
        model.effects[time_term].frame, time_term, mean=time_term.effect
    )
