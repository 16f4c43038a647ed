"""Queries on the ratings archive, which is partitioned by split and year and bucketed by user."""

from pyspark.sql import DataFrame, SparkSession

from starcast.analysis.errors import compute_user_errors
from starcast.functions.numeric import is_on_scale
from starcast.plans.archive import update_archive
from starcast.plans.history import compare_history_lengths
from starcast.queries.folder import DataFolder


def archive_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, user count and mean rating for each (split, year) partition of the archive."""
    return DataFolder(spark, data_dir).archived().archive.profile()


def merge_feed_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the archive and return per-partition statistics, flagging rewritten partitions."""
    data = DataFolder(spark, data_dir)
    data.archived(store := data.new_store("archive"))
    updated_archive = update_archive(
        data.table("rating_feed"), store, keep=is_on_scale()
    )
    return updated_archive.profile().withColumn(
        "rewritten", updated_archive.is_rewritten()
    )


def user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors per user and split, fitting and scoring from the archive without shuffling ratings by user."""
    data = DataFolder(spark, data_dir).archived()
    return compute_user_errors(
        data.fit().score(data.archive.read(), data.catalogue), "split"
    )


def accuracy_by_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest year's validation error for models trained on the last 1, 2, 5, 10 or all archived years."""
    return compare_history_lengths(DataFolder(spark, data_dir).archived().archive)
