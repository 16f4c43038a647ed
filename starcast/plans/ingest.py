"""Jobs that ingest ratings and movies into typed tables and validate them."""

from pyspark.sql import DataFrame

from starcast.analysis.audit import count_rule_violations, find_rule_violations
from starcast.functions.sql import named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.skew import SALT_COLUMN, Skew
from starcast.sources.dumps import (
    TextDump,
    parse_movie_lines,
    parse_rating_lines,
    filter_invalid_lines,
    filter_valid_ratings,
)
from starcast.sources.store import Store, Version


def restore_dump(archived_lines: DataFrame, path: str) -> TextDump:
    """Write a table of archived lines, with an optional ``file_name`` column, back to text files at ``path``.

    Arbitrary file names and lines round-trip unchanged. File names are stored in a lookup table
    because not every name is valid in a path.
    """
    if "file_name" not in archived_lines.columns:
        _write_text(
            archived_lines.selectExpr(
                _prepend_bom_sql(f"monotonically_increasing_id() % {2**33}L = 0")
            ),
            path,
        )
        return TextDump(path)
    digest_expr = "sha2(to_json(array(file_name)), 256) AS digest"
    line_counts = (
        archived_lines.groupBy("file_name")
        .agg(*named_columns(n="count(*)"))
        .selectExpr("*", digest_expr)
    )
    file_names = Dimension.stage(
        line_counts,
        "file_name",
        total="coalesce(sum(n), 0)",
        most="coalesce(max(n), 0)",
    )

    # Salt large files so that several tasks write them in parts. Each small file is written by one task.
    skew = Skew.from_counts(file_names.frame, file_names.keys, **file_names.totals)
    lines = lookup(
        archived_lines.selectExpr("file_name", "line", "hash(line) AS scatter"),
        file_names.select("digest"),
        skew=skew,
    )
    part_number = "0" if skew.hot is None else SALT_COLUMN
    parts = skew.salt(lines, file_names.keys).selectExpr(
        f"concat(digest, '-', {part_number}) AS part", "line"
    )
    _write_text(
        parts.selectExpr(
            "part",
            _prepend_bom_sql("row_number() OVER (PARTITION BY part ORDER BY part) = 1"),
        ),
        path,
    )
    return TextDump(
        path, file_names.keyed_by("digest") if file_names.size.rows else None
    )


def _prepend_bom_sql(is_first_line: str) -> str:
    """Build SQL to prepend a byte order mark to each file. Readers strip one, so this preserves any BOM in the data."""
    return rf"IF({is_first_line}, concat('\uFEFF', line), line) AS line"


def _write_text(lines: DataFrame, path: str) -> None:
    lines.write.option("maxRecordsPerFile", 0).partitionBy(*lines.columns[:-1]).text(
        path
    )


def load_rating_dump(dump: TextDump, store: Store) -> Version:
    """Parse a rating dump, publishing valid lines to the typed ``ratings`` table and the rest to ``quarantine``."""
    parsed = parse_rating_lines(dump.read(store.spark))
    return store.publish(
        {
            "ratings": filter_valid_ratings(parsed),
            "quarantine": filter_invalid_lines(parsed),
        }
    )


def load_movie_dump(dump: TextDump, store: Store) -> Version:
    """Publish a catalogue dump as ``movies``. An ``id_lines`` value above 1 indicates a duplicate movie id."""
    movies = parse_movie_lines(dump.read(store.spark))
    id_counts = (
        movies.where("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(*named_columns(listings="count(*)"))
    )
    duplicate_ids = Dimension.stage(id_counts.where("listings > 1"), "movie_id")
    id_lines_expr = "IF(movie_id IS NULL, NULL, coalesce(listings, 1)) AS id_lines"
    return store.publish(
        {
            "movies": lookup(movies, duplicate_ids).selectExpr(
                *movies.columns, id_lines_expr
            )
        }
    )


def enrich_ratings(ratings: DataFrame, catalogue: Dimension, store: Store) -> Version:
    """Publish ``enriched``: every rating with its movie's title and genres, and a ``listed`` flag for catalogue matches."""
    joined = lookup(ratings, catalogue.select("title", "genres", found="true"))
    enriched = joined.selectExpr(
        *ratings.columns, "title", "genres", "found IS NOT NULL AS listed"
    )
    return store.publish({"enriched": enriched})


def audit_ratings(ratings: DataFrame, catalogue: Dimension, store: Store) -> DataFrame:
    """Publish ratings that violate data quality rules as ``offenders``, and return the violation count per rule."""
    version = store.publish({"offenders": find_rule_violations(ratings, catalogue)})
    return count_rule_violations(version.read("offenders"), ratings.count())
