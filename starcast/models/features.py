"""Feature columns derived from a rating's timestamp and its movie's catalogue entry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_datetime, utc_hour, utc_month, utc_year
from starcast.functions.catalogue import release_year
from starcast.operators.lookup import Dimension, SkewSpec, lookup

MOVIE_AGE_SQL = "rating_year - release_year"


def as_catalogue(movies: DataFrame) -> Dimension:
    """Build the catalogue dimension from a table of ``movie_id``, ``title`` and ``genres``.

    The release year is parsed from the title here, once per movie instead of once per rating.
    """
    dimension = Dimension.measure(
        movies.selectExpr("bigint(movie_id) AS movie_id", "title", "genres"), "movie_id"
    )
    return dimension.select("title", "genres", release_year=release_year())


def truncate_to_year(rows: DataFrame) -> DataFrame:
    """Replace ``ts`` with ``rating_year``, which is enough to compute movie age and much cheaper to shuffle."""
    return rows.withColumn("rating_year", F.expr(utc_year())).drop("ts")


def with_time_features(rows: DataFrame) -> DataFrame:
    """Add ``rated_at``, ``rating_year``, ``rating_month`` and ``rating_hour`` from ``ts``, in UTC.

    Rows already processed by ``truncate_to_year`` are returned unchanged.
    """
    if "rating_year" in rows.columns and "ts" not in rows.columns:
        return rows
    return rows.selectExpr(
        "*",
        f"{utc_datetime()} AS rated_at",
        f"{utc_year()} AS rating_year",
        f"{utc_month()} AS rating_month",
        f"{utc_hour()} AS rating_hour",
    )


def with_movie_details(
    rows: DataFrame,
    catalogue: Dimension | None,
    *extra_tables: Dimension,
    skew: SkewSpec = None,
) -> DataFrame:
    """Add ``title``, ``genres`` and ``release_year``, and join any ``extra_tables`` in the same lookup.

    Without a catalogue, the rows must already have ``title`` and ``genres`` columns.
    """
    if catalogue is None:
        return lookup(rows, *extra_tables, skew=skew).withColumn(
            "release_year", F.expr(release_year())
        )
    return lookup(rows.drop("title", "genres"), *extra_tables, catalogue, skew=skew)


def with_features(
    rows: DataFrame,
    catalogue: Dimension | None,
    *extra_tables: Dimension,
    skew: SkewSpec = None,
) -> DataFrame:
    """Add the movie details, the time features and ``years_old``, the movie's age when rated."""
    enriched = with_movie_details(rows, catalogue, *extra_tables, skew=skew)
    return with_time_features(enriched).withColumn("years_old", F.expr(MOVIE_AGE_SQL))
