"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size, so that an interruption loses at most one batch of work.
BYTES_PER_BATCH = 8 * 2**30

RATING_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT"
MOVIE_SCHEMA = "movie_id BIGINT, title STRING, genres STRING"

SCHEMAS = {
    "ratings": f"rating_id BIGINT, {RATING_SCHEMA}",
    "holdout_ratings": f"rating_id BIGINT, {RATING_SCHEMA}",
    "movies": MOVIE_SCHEMA,
    "rating_feed": f"message_id BIGINT, rating_id BIGINT, {RATING_SCHEMA}, sent_at TIMESTAMP",
    "movie_revisions": f"revision_id BIGINT, {MOVIE_SCHEMA}, revised_at TIMESTAMP",
    "score_requests": "request_id BIGINT, user_id BIGINT, movie_id BIGINT, ts BIGINT",
    "rating_lines": "file_name STRING, line STRING",
    "movie_lines": "line STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream, which also picks up files that are added later."""
    # The file stream source rejects a path to a single file, but accepts a glob matching it.
    return create_file_stream_reader(spark, SCHEMAS[name], bytes_per_batch).parquet(
        f"{data_dir}/{{{name}}}.parquet"
    )


def create_file_stream_reader(
    spark: SparkSession, schema: str, bytes_per_batch: int | None
) -> DataStreamReader:
    """Create a file stream reader. Each batch reads whole files up to the given size, and always at least one."""
    # By default, Spark skips files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )
