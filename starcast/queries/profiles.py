"""Data profiling queries for ratings, genres, and the most active users and movies."""

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis import activity, profile
from starcast.queries.folder import DataFolder


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of ratings, users, movies and genre combinations, plus the rating and timestamp ranges."""
    data = DataFolder(spark, data_dir)
    return profile.profile_dataset(data.ratings, data.catalogue)


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min, quartiles, mean and max of the ratings. The quartiles define the strata for every split."""
    return profile.summarize_ratings(DataFolder(spark, data_dir).ratings)


def split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating distributions of the working and validation sets."""
    data = DataFolder(spark, data_dir)
    return profile.compare_split_distributions(data.ratings, data.holdout)


def holdout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation rows and keys unseen in training, and user-movie pairs that leak between the two sets."""
    data = DataFolder(spark, data_dir)
    return profile.compute_key_coverage(data.ratings, data.holdout, data.catalogue)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie and rating counts for each genre tag among the rated movies."""
    data = DataFolder(spark, data_dir)
    return profile.summarize_genre_tags(data.ratings, data.catalogue)


def genres_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated movies by their number of genre tags."""
    data = DataFolder(spark, data_dir)
    return profile.count_genres_per_movie(data.ratings, data.catalogue)


def approx_yearly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active users and movies, per year and overall."""
    return profile.approximate_yearly_profile(DataFolder(spark, data_dir).ratings)


def approx_most_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users and movies with at least 0.1% of all ratings, using a frequency sketch."""
    return activity.find_heavy_hitters(
        DataFolder(spark, data_dir).ratings
    ).withColumnRenamed("n", "approx_n")


def active_rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rating matrix for the top 10% of users and top 10% of movies by rating count."""
    return activity.build_active_rating_matrix(DataFolder(spark, data_dir).ratings)


def active_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the k-core of the user-movie graph in which every user and movie has at least 20 neighbours."""
    return activity.find_k_core(DataFolder(spark, data_dir).ratings)
