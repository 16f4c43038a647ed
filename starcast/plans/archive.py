"""A ratings archive laid out for modelling jobs: partitioned by split and year, and bucketed by user.

Writing the archive shuffles the ratings once. Later jobs read only the partitions they need, and fitting,
cross-validation and scoring align the user tables with the buckets instead of shuffling the ratings.

New and corrected ratings are upserted by rewriting only the affected year partitions. An update therefore costs
a scan of the ids plus a rewrite of those partitions, and does not degrade read performance.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.calendar import utc_year
from starcast.functions.sql import named_columns
from starcast.operators.lookup import Dimension, lookup
from starcast.operators.placement import Placement, get_bucketing_columns, sum_by_key
from starcast.operators.skew import NO_SKEW
from starcast.operators.upsert import winning_changes
from starcast.session import run_concurrently, get_shuffle_partitions
from starcast.sources.layers import MergeRule
from starcast.sources.store import Store, Version

WORKING, VALIDATION = "working", "validation"

# Tracks the latest merged message for each rating that has appeared in the feed.
_MERGED = "merged_messages"
_MERGED_SCHEMA = "rating_id BIGINT, message_id BIGINT"


@dataclass(frozen=True)
class RatingArchive:
    """One version of an archive. Rows have their original columns plus ``split``, ``year`` and user bucketing columns."""

    version: Version

    def read(self, *splits: str, years: tuple[int, int] | None = None) -> DataFrame:
        """Read the ratings in the given splits, or all by default. ``years`` is an inclusive range of UTC years."""
        ratings = self.version.read("ratings")
        if splits:
            ratings = ratings.where(F.col("split").isin(list(splits)))
        return ratings.where(F.col("year").between(*years)) if years else ratings

    def during(self, start: int, stop: int, *splits: str) -> DataFrame:
        """Read the ratings with ``start <= ts < stop``, pruning year partitions outside that range."""
        first_year = f"coalesce({utc_year(f'{start}L')}, {-(2**31)})"
        last_year = f"coalesce({utc_year(f'{stop - 1}L')}, {2**31 - 1})"
        return self.read(*splits).where(
            f"year >= {first_year} AND year <= {last_year} AND ts >= {start}L AND ts < {stop}L"
        )

    def of_users(self, user_ids: Sequence[int], *splits: str) -> DataFrame:
        """Read the ratings of a small set of users, scanning only their buckets."""
        ratings = self.read(*splits)
        user_ids = list(user_ids)
        placement = Placement.of(ratings, ["user_id"])
        users_df = self.version.spark.range(1).select(
            F.explode(F.lit(user_ids).cast("ARRAY<BIGINT>")).alias("user_id")
        )
        bucket_rows = placement.deliver(
            users_df, placement.spread_of(self.version.read("split_users"))
        ).collect()
        bucket_filter = F.col(placement.slot).isin(
            [row[placement.slot] for row in bucket_rows]
        )
        return ratings.where(bucket_filter & F.col("user_id").isin(user_ids))

    def contents(self) -> DataFrame:
        """Return the row count ``n`` per ``split`` and ``year``, precomputed at write time."""
        return self.version.read("contents")

    def is_rewritten(self) -> Column:
        """Return a predicate for rows whose ``split`` and ``year`` partition was rewritten by this version's update."""
        return _in_working_years(self.version.notes.get("rewritten_years", []))

    def profile(self) -> DataFrame:
        """Compute ``n``, ``n_users``, ``busiest_user`` (max ratings per user) and ``avg_rating`` per split and year."""
        user_totals = sum_by_key(
            self.read(), "user_id", "split", "year", n="1L", total="rating"
        )
        metrics = named_columns(
            n="sum(n)",
            n_users="count(*)",
            busiest_user="max(n)",
            avg_rating="sum(total) / sum(n)",
        )
        return user_totals.groupBy("split", "year").agg(*metrics)


def archive_ratings(
    splits: Mapping[str, DataFrame], store: Store, num_buckets: int | None = None
) -> RatingArchive:
    """Publish named rating splits with the same columns as one archive. No rows are modified or dropped.

    Jobs on the archive run one task per bucket, so choose ``num_buckets`` to keep each within a few gigabytes.
    It defaults to the shuffle partition count. Users with too many ratings for one bucket are salted across
    several, and ratings without a timestamp get their own partition.
    """
    placement = Placement(
        "user_id",
        get_shuffle_partitions(store.spark) if num_buckets is None else num_buckets,
    )
    if placement.buckets < 1 or not splits or not all(splits):
        raise ValueError(
            "An archive needs at least one bucket and one set, and every set needs a name"
        )
    combined = reduce(
        DataFrame.unionByName,
        (ratings.withColumn("split", F.lit(name)) for name, ratings in splits.items()),
    )
    bucketed = placement.place(combined.withColumn("year", F.expr(utc_year())))

    version = store.begin()
    version.write({"ratings": bucketed}, placement.layout("split", "year"))
    version.write(_build_partition_summaries(version.read("ratings")))
    return RatingArchive(store.commit(version))


def update_archive(
    messages: DataFrame, store: Store, keep: str = "true"
) -> RatingArchive:
    """Upsert feed messages, by ``rating_id``, into the working set of the store's archive.

    The highest ``message_id`` per rating is applied, even with out-of-order or duplicate delivery. If that message
    fails the SQL predicate ``keep``, the rating is deleted. Only affected year partitions are rewritten, and users
    who have outgrown a bucket are salted in them. If there are no changes to apply, the current version is returned.
    """
    current = RatingArchive(store.current())
    working = current.read(WORKING)
    placement = Placement.of(working, ["user_id"])
    existing = working.drop(*get_bucketing_columns(working))
    changes = messages.select(*existing.drop("split", "year").columns, "message_id")
    latest_changes = winning_changes(
        store.read_latest(_MERGED, _MERGED_SCHEMA), changes, "rating_id", ["message_id"]
    )
    if not latest_changes.size.rows:
        return current

    retained_changes = latest_changes.frame.where(keep).withColumns(
        {"split": F.lit(WORKING), "year": F.expr(utc_year())}
    )
    upserts = retained_changes.select(*existing.columns)
    changed_ids = latest_changes.select()
    years = [
        row.year
        for row in _find_replaced_ratings(existing, changed_ids)
        .union(upserts)
        .select("year")
        .distinct()
        .collect()
    ]
    is_rewritten = _in_working_years(years)
    merged = lookup(
        existing.where(is_rewritten), changed_ids, how="left_anti", skew=NO_SKEW
    ).union(upserts)
    (unaffected_count,) = (
        current.contents()
        .where(~is_rewritten)
        .selectExpr("coalesce(sum(n), 0)")
        .first()
    )

    version = store.begin()
    partitions = [(WORKING, year) for year in years]
    version.notes["rewritten_years"] = years
    run_concurrently(
        store.spark,
        lambda: version.replace_folders(
            "ratings",
            current.version,
            partitions,
            placement.place(merged),
            unaffected_count,
        ),
        lambda: store.amend(
            version,
            _MERGED,
            latest_changes.select("message_id").frame,
            MergeRule("rating_id"),
        ),
    )
    summaries = _build_partition_summaries(version.read("ratings").where(is_rewritten))
    version.write(
        {
            name: current.version.read(name)
            .where(~is_rewritten)
            .unionByName(summaries[name])
            for name in summaries
        }
    )
    return RatingArchive(store.commit(version))


def _build_partition_summaries(ratings: DataFrame) -> dict[str, DataFrame]:
    """Build the per-partition metadata tables: row counts and the salt values of hot users."""
    salt_col = Placement.of(ratings, ["user_id"]).piece
    return {
        "contents": ratings.groupBy("split", "year").agg(*named_columns(n="count(*)")),
        "split_users": ratings.where(f"{salt_col} > 0")
        .select("split", "year", "user_id", salt_col)
        .distinct(),
    }


def _find_replaced_ratings(ratings: DataFrame, changed_ids: Dimension) -> DataFrame:
    """Return the ratings with the given ids. If ids increase over time, file statistics let Spark skip earlier years."""
    min_id, max_id = changed_ids.frame.selectExpr(
        "min(rating_id)", "max(rating_id)"
    ).first()
    return lookup(
        ratings.where(F.col("rating_id").between(min_id, max_id)),
        changed_ids,
        how="left_semi",
        skew=NO_SKEW,
    )


def _in_working_years(years: Sequence[int | None]) -> Column:
    year_filter = F.col("year").isin([year for year in years if year is not None])
    return (F.col("split") == WORKING) & F.when(
        F.col("year").isNull(), None in years
    ).otherwise(year_filter)
