"""Queries that ingest, enrich, validate and maintain the rating and movie tables."""

from pyspark.sql import DataFrame, SparkSession

from starcast.models.features import with_features, with_time_features
from starcast.plans import ingest, maintenance
from starcast.queries.folder import DataFolder


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the raw rating dump with its parsed fields or its quarantine reason."""
    data = DataFolder(spark, data_dir)
    loaded = ingest.load_rating_dump(
        data.dump("rating_lines"), data.new_store("ratings")
    )
    valid_df = loaded.read("ratings").selectExpr("*", "'ok' AS status")
    return loaded.read("quarantine").unionByName(valid_df, allowMissingColumns=True)


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw catalogue line into id, title and genres, with the number of lines sharing its id."""
    data = DataFolder(spark, data_dir)
    return ingest.load_movie_dump(
        data.dump("movie_lines"), data.new_store("movies")
    ).read("movies")


def enrich_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the denormalized table of all ratings, valid or not, with movie title and genres."""
    data = DataFolder(spark, data_dir)
    return ingest.enrich_ratings(
        data.table("ratings"), data.catalogue, data.new_store("enriched")
    ).read("enriched")


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each data quality rule across the unfiltered ratings."""
    data = DataFolder(spark, data_dir)
    return ingest.audit_ratings(
        data.table("ratings"), data.catalogue, data.new_store("audit")
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC timestamp, year, month and hour of every rating."""
    return with_time_features(
        DataFolder(spark, data_dir).table("ratings").selectExpr("rating_id", "ts")
    ).drop("ts")


def movie_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie's release year and its age at rating time for every rating."""
    data = DataFolder(spark, data_dir)
    features_df = with_features(
        data.table("ratings"), data.catalogue.select("release_year")
    )
    return features_df.selectExpr("rating_id", "movie_id", "release_year", "years_old")


def merge_rating_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected ratings and return the stored rating table."""
    data = DataFolder(spark, data_dir)
    merged = maintenance.merge_rating_feed(
        data.table("rating_feed"), data.new_store("ratings"), data.table("ratings")
    )
    return merged.read("ratings")


def upsert_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each movie's latest revision and return the stored catalogue."""
    data = DataFolder(spark, data_dir)
    merged = maintenance.merge_revisions(
        data.table("movie_revisions"), data.new_store("movies"), data.table("movies")
    )
    return merged.read("movies").selectExpr(
        "movie_id", "title", "genres", "revision_id", "action"
    )
