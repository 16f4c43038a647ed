"""Descriptive statistics for a ratings table, independent of any fitted model."""

from pyspark.sql import DataFrame

from starcast.defaults import RATING_SCALE
from starcast.functions.calendar import utc_year
from starcast.functions.catalogue import split_genres
from starcast.functions.sql import double, named_columns, struct
from starcast.models.features import with_features
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.quantiles import exact_quantiles
from starcast.operators.skew import NO_SKEW
from starcast.operators.summary import compute_summary_rows
from starcast.sources.scratch import checkpoint_with_aggregates

# HyperLogLog sketches with 2^14 registers estimate distinct counts with a standard error below 1%.
SKETCH_BITS = 14


def profile_dataset(ratings: DataFrame, catalogue: Dimension) -> DataFrame:
    """Return one row with exact counts of ratings, users, movies and genres strings, plus value ranges."""
    per_movie = ratings.groupBy("movie_id").agg(
        *named_columns(
            n="count(*)",
            total="sum(rating)",
            low="min(rating)",
            high="max(rating)",
            t0="min(ts)",
            t1="max(ts)",
        )
    )
    movies = lookup(per_movie, catalogue.select("genres"), skew=NO_SKEW)
    entities = movies.unionByName(
        ratings.selectExpr("user_id").distinct(), allowMissingColumns=True
    )
    return entities.selectExpr(
        "coalesce(sum(n), 0) AS n_ratings",
        "count(user_id) AS n_users",
        "count(movie_id) AS n_movies",
        "count(DISTINCT genres) AS n_genre_strings",
        "min(low) AS min_rating",
        "max(high) AS max_rating",
        "sum(total) / sum(n) AS avg_rating",
        "min(t0) AS first_ts",
        "max(t1) AS last_ts",
    )


def summarize_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row with ``n`` and the exact min, max, quartiles and mean of the ratings."""
    q1, median, q3 = map(
        double, exact_quantiles(ratings, "rating", (0.25, 0.5, 0.75), RATING_SCALE)
    )
    return ratings.selectExpr(
        "count(rating) AS n",
        "min(rating) AS min_rating",
        f"{q1} AS q1",
        f"{median} AS median",
        "avg(rating) AS mean_rating",
        f"{q3} AS q3",
        "max(rating) AS max_rating",
    )


def compare_split_distributions(working: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return the row count and share of each ``rating`` value in the working and holdout sets."""
    splits = ("working", "holdout")
    combined = working.selectExpr("rating", "true AS working").union(
        holdout.selectExpr("rating", "false")
    )
    counts, totals = checkpoint_with_aggregates(
        combined.groupBy("rating").agg(
            *named_columns(
                n_working="count_if(working)", n_holdout="count_if(NOT working)"
            )
        ),
        **{split: f"coalesce(sum(n_{split}), 0)" for split in splits},
    )
    return counts.selectExpr(
        "*",
        *(
            f"try_divide(n_{split}, {totals[split]}L) AS share_{split}"
            for split in splits
        ),
    )


def compute_key_coverage(
    training: DataFrame, holdout: DataFrame, catalogue: Dimension
) -> DataFrame:
    """Count the holdout rows and distinct keys that were seen or unseen in training, per ``kind`` of key."""
    columns = ("user_id", "movie_id", "ts")
    combined = training.selectExpr(*columns, "true AS trains").union(
        holdout.selectExpr(*columns, "false")
    )
    keys_by_kind = {
        "pair": ["user_id", "movie_id"],
        "user": ["user_id"],
        "movie": ["movie_id"],
        "genres": ["genres"],
        "age": ["years_old"],
    }
    kind_cases = " ".join(
        f"WHEN {' AND '.join(f'grouping({key}) = 0' for key in keys)} THEN '{name}'"
        for name, keys in keys_by_kind.items()
    )
    enriched = with_features(combined, catalogue.select("genres", "release_year"))
    grouped = enriched.groupingSets(
        list(keys_by_kind.values()), "user_id", "movie_id", "genres", "years_old"
    )
    holdout_keys = grouped.agg(
        *named_columns(
            kind=f"CASE {kind_cases} END",
            seen="bool_or(trains)",
            n="count_if(NOT trains)",
        )
    ).where("n > 0")

    def build_coverage_row(name: str) -> str:
        is_seen = f"kind = '{name}' AND seen"
        is_unseen = f"kind = '{name}' AND NOT seen"
        return struct(
            kind=f"'{name}'",
            seen_rows=f"coalesce(sum(IF({is_seen}, n, 0)), 0)",
            unseen_rows=f"coalesce(sum(IF({is_unseen}, n, 0)), 0)",
            seen_keys=f"count_if({is_seen})",
            unseen_keys=f"count_if({is_unseen})",
        )

    return compute_summary_rows(holdout_keys, map(build_coverage_row, keys_by_kind))


def summarize_genre_tags(ratings: DataFrame, catalogue: Dimension) -> DataFrame:
    """Return ``n_movies``, ``n_ratings`` and ``avg_rating`` for each genre ``tag`` of the rated movies."""
    tagged = _aggregate_by_genres(ratings, catalogue).selectExpr(
        "*", f"explode(array_distinct({split_genres()})) AS tag"
    )
    return tagged.groupBy("tag").agg(
        *named_columns(
            n_movies="sum(n_movies)",
            n_ratings="sum(n)",
            avg_rating="sum(total) / sum(n)",
        )
    )


def count_genres_per_movie(ratings: DataFrame, catalogue: Dimension) -> DataFrame:
    """Count rated movies and distinct genres strings per ``n_tags``; ``is_max`` flags the highest tag count."""
    by_tag_count = _aggregate_by_genres(ratings, catalogue).groupBy(
        *named_columns(n_tags="regexp_count(genres, '[|]') + 1")
    )
    counts, stats = checkpoint_with_aggregates(
        by_tag_count.agg(
            *named_columns(n_movies="sum(n_movies)", n_genre_strings="count(*)")
        ),
        most="coalesce(max(n_tags), 0)",
    )
    return counts.selectExpr("*", f"n_tags = {stats['most']} AS is_max")


def _aggregate_by_genres(ratings: DataFrame, catalogue: Dimension) -> DataFrame:
    """Pre-aggregate ratings by genres string, so that each distinct string is split only once."""
    per_movie = ratings.groupBy("movie_id").agg(
        *named_columns(n="count(*)", total="sum(rating)")
    )
    movie_genres = catalogue.select("genres").where("genres IS NOT NULL")
    movies = lookup(per_movie, movie_genres, how="inner", skew=NO_SKEW)
    return movies.groupBy("genres").agg(
        *named_columns(n_movies="count(*)", n="sum(n)", total="sum(total)")
    )


def approximate_yearly_profile(ratings: DataFrame) -> DataFrame:
    """Return the exact ``n_ratings`` and approximate ``n_users`` and ``n_movies`` per year and for 'all'.

    Tasks shuffle fixed-size HyperLogLog sketches instead of ids, and 'all' merges the yearly sketches.
    """
    yearly_sketches = ratings.groupBy(*named_columns(year=utc_year())).agg(
        *named_columns(
            n="count(*)",
            users=f"hll_sketch_agg(user_id, {SKETCH_BITS})",
            movies=f"hll_sketch_agg(movie_id, {SKETCH_BITS})",
        )
    )
    periods = yearly_sketches.selectExpr(
        "explode(array(coalesce(string(year), 'unknown'), 'all')) AS period", "*"
    )
    default_total_row = ratings.sparkSession.sql("SELECT 'all' AS period, 0L AS n")
    return (
        periods.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            *named_columns(
                n_ratings="sum(n)",
                n_users="hll_sketch_estimate(hll_union_agg(users))",
                n_movies="hll_sketch_estimate(hll_union_agg(movies))",
            )
        )
    )
