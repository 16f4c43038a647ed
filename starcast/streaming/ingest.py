"""Parsing and enriching rating files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starcast.operators.lookup import Dimension, lookup
from starcast.sources.dumps import (
    parse_rating_lines,
    filter_invalid_lines,
    filter_valid_ratings,
)
from starcast.sources.store import Store, Version
from starcast.sources.tables import RATING_SCHEMA
from starcast.streaming.batches import start_versioned_stream


def start_ingest(
    lines_df: DataFrame, catalogue: Dimension, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append a stream's valid lines to the ratings table and its invalid lines to the quarantine table.

    Ratings are left-joined to the catalogue: one row per match, or one with null title and genres if unmatched.
    """
    movie_dim = catalogue.select("title", "genres")

    def write_batch(batch_df: DataFrame, version: Version) -> None:
        parsed_df = parse_rating_lines(batch_df)
        ratings_df = lookup(filter_valid_ratings(parsed_df).drop("line"), movie_dim)
        version.write(
            {"ratings": ratings_df, "quarantine": filter_invalid_lines(parsed_df)}
        )

    return start_versioned_stream(lines_df, store, write_batch, every)


def read_ingested_ratings(store: Store) -> DataFrame:
    """Return all ratings ingested so far."""
    return store.read_appended(
        "ratings", f"file_name STRING, {RATING_SCHEMA}, title STRING, genres STRING"
    )


def read_quarantined_lines(store: Store) -> DataFrame:
    """Return all lines quarantined so far, with the rejection reason in ``status``."""
    return store.read_appended(
        "quarantine", "file_name STRING, line STRING, status STRING"
    )
