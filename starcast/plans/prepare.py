"""Split raw text dumps into a working set for modelling and a validation set for final evaluation."""

from pyspark.sql import DataFrame

from starcast.defaults import HOLDOUT_SHARE, SEED
from starcast.functions.sql import named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.ranking import with_content_ids
from starcast.operators.splits import hold_out
from starcast.sources.dumps import (
    TextDump,
    parse_movie_lines,
    parse_rating_lines,
    filter_invalid_lines,
    filter_valid_ratings,
)
from starcast.sources.scratch import materialise
from starcast.sources.store import Store, Version

_RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts"]


def prepare_data_sets(
    rating_dump: TextDump,
    movie_dump: TextDump,
    store: Store,
    holdout_share: float = HOLDOUT_SHARE,
    seed: int = SEED,
    tag: str = "",
) -> Version:
    """Publish ``working``, ``validation`` and a ``quarantine`` table of invalid rating lines.

    A rating appears once per matching catalogue line, or once with null title and genres if unmatched.
    Every user and movie in the validation set also occurs in the working set. The dumps have no row
    ids, so ``rating_id`` is derived from each row's content.
    """
    parsed = parse_rating_lines(rating_dump.read(store.spark))
    movies = parse_movie_lines(movie_dump.read(store.spark)).where(
        "movie_id IS NOT NULL"
    )
    # Keep rows narrow during the split by carrying a hash of the catalogue entry instead of its text.
    grouped = movies.groupBy("movie_id", "title", "genres")
    entries = Dimension.stage(
        grouped.agg(*named_columns(entry="xxhash64(title, genres)", lines="count(*)")),
        "movie_id",
    )
    ratings = filter_valid_ratings(parsed).selectExpr(*_RATING_COLUMNS)
    entry_hashes = entries.select("entry", "lines")
    # A shuffle join first samples its input for hot keys, so materialise it to avoid parsing the text twice.
    joined = lookup(
        ratings if entry_hashes.fits_broadcast else materialise(ratings), entry_hashes
    )
    ratings_with_ids = with_content_ids(
        joined, "rating_id", [*_RATING_COLUMNS, "entry"], copies="coalesce(lines, 1)"
    )
    split_df = hold_out(ratings_with_ids, holdout_share, seed)
    movie_metadata = entries.keyed_by("movie_id", "entry").select("title", "genres")

    def enrich_split(split_filter: str) -> DataFrame:
        columns = ("rating_id", *_RATING_COLUMNS, "title", "genres", "stratum", "drawn")
        return lookup(split_df.where(split_filter), movie_metadata).selectExpr(*columns)

    splits = {
        "working": enrich_split("NOT held_out"),
        "validation": enrich_split("held_out"),
    }
    return store.publish({**splits, "quarantine": filter_invalid_lines(parsed)}, tag)
