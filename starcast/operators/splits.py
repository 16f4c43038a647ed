"""Exact-size holdout sets and cross-validation folds, with cold-start users and movies excluded from evaluation.

Sampling uses a seeded hash of each row's unique ``rating_id``. It computes hash thresholds per
stratum and compares each row against them, so it needs no sort or shuffle of the rows and does not
depend on their order or partitioning. Rows without a finite rating are dropped.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.defaults import FOLDS, HOLDOUT_SHARE, RATING_SCALE, SEED
from starcast.functions.numeric import seeded_hash
from starcast.functions.sql import double
from starcast.operators.lookup import lookup
from starcast.operators.members import aggregate_by_entity, stage_by_kind
from starcast.operators.placement import Placement
from starcast.operators.quantiles import exact_quantiles, order_statistics
from starcast.operators.ranking import with_position
from starcast.sources.scratch import materialise

SPLITS = ("train", "test", "validation")

_HASH_RANGE = (-(2**63), 2**63 - 1)
_HAS_RATING = "abs(rating) < double('infinity')"


def with_stratum(ratings: DataFrame) -> DataFrame:
    """Add ``stratum``: the number of distinct quartiles strictly between the minimum rating and the row's rating."""
    ratings = ratings.where(_HAS_RATING)
    min_rating, *quartiles = exact_quantiles(
        ratings, "rating", (0, 0.25, 0.5, 0.75), RATING_SCALE
    )
    indicators = (
        f"int(rating > {double(threshold)})"
        for threshold in sorted(set(quartiles) - {min_rating})
    )
    return ratings.withColumn("stratum", F.expr(" + ".join(indicators) or "0"))


def draw_holdout(
    ratings: DataFrame,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
    purpose: str = "validation",
) -> DataFrame:
    """Add ``stratum`` and a ``drawn`` flag that samples exactly ``ceil(n * share)`` of each stratum's ``n`` rows.

    Samples with different ``purpose`` values are independent.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"The holdout share must be above 0 and at most 1, not {share}"
        )
    stratified = with_stratum(ratings)
    split_expr = _stratum_split_sql(
        stratified, purpose, seed, lambda n: [math.ceil(n * Fraction(str(share)))]
    )
    return stratified.withColumn("drawn", F.expr(f"{split_expr} = 0"))


def draw_folds(ratings: DataFrame, folds: int = FOLDS, seed: int = SEED) -> DataFrame:
    """Add ``stratum`` and a random 1-based ``fold``. Fold sizes within a stratum differ by at most one."""
    _validate_folds(folds)
    stratified = with_stratum(ratings)
    split_expr = _stratum_split_sql(
        stratified,
        "fold",
        seed,
        lambda n: [math.ceil(Fraction(n * i, folds)) for i in range(1, folds)],
    )
    return stratified.withColumn("fold", F.expr(f"{split_expr} + 1"))


def deal_folds(ratings: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Assign ``fold`` round-robin, ordered by rating and id. No seed is needed."""
    _validate_folds(folds)
    ordered = with_position(ratings.where(_HAS_RATING), "rating", "rating_id")
    return ordered.withColumn(
        "fold", F.expr(f"int(pmod(position - 1, {folds})) + 1")
    ).drop("position")


def repair_cold_start(ratings: DataFrame, sampled_col: str = "drawn") -> DataFrame:
    """Add ``held_out``, which is true for sampled rows whose user and movie each occur in unsampled rows.

    This is a single pass: moving a sampled row back to training does not mark its keys as seen.
    """
    cold_entities = aggregate_by_entity(ratings, cold=f"bool_and({sampled_col})").where(
        "cold"
    )
    users, movies = stage_by_kind(cold_entities)
    dimensions = users.select(cold_user="cold"), movies.select(cold_movie="cold")
    held_out_expr = (
        f"{sampled_col} AND cold_user IS NULL AND cold_movie IS NULL AS held_out"
    )
    if all(
        dimension.fits_broadcast or Placement.of(ratings, dimension.keys)
        for dimension in dimensions
    ):
        return lookup(ratings, *dimensions).selectExpr(*ratings.columns, held_out_expr)
    # Only sampled rows need the lookups, so avoid shuffling the rest.
    flagged = materialise(
        lookup(materialise(ratings.where(sampled_col)), *dimensions).selectExpr(
            *ratings.columns, held_out_expr
        )
    )
    return flagged.unionByName(
        ratings.where(f"NOT {sampled_col}").selectExpr("*", "false AS held_out")
    )


def hold_out(
    ratings: DataFrame,
    share: float = HOLDOUT_SHARE,
    seed: int = SEED,
    purpose: str = "validation",
) -> DataFrame:
    """Sample a holdout set and exclude cold-start rows from it, adding ``stratum``, ``drawn`` and ``held_out``."""
    return repair_cold_start(draw_holdout(ratings, share, seed, purpose))


def with_split(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out a validation set, then split the remaining rows into test and training sets.

    Keeps the input columns and adds ``outer_drawn``, ``inner_drawn`` and ``split``, the name of the row's set.
    """
    ratings = ratings.drop("split")
    columns = [*ratings.columns, "outer_drawn"]
    outer = materialise(
        hold_out(ratings, share, seed).withColumnRenamed("drawn", "outer_drawn")
    )
    inner = hold_out(
        outer.where("NOT held_out").selectExpr(*columns), share, seed, "test"
    )
    working = inner.selectExpr(
        *columns, "drawn AS inner_drawn", "IF(held_out, 'test', 'train') AS split"
    )
    return working.union(
        outer.where("held_out").selectExpr(*columns, "boolean(NULL)", "'validation'")
    )


def split_three_ways(
    ratings: DataFrame, share: float = HOLDOUT_SHARE, seed: int = SEED
) -> dict[str, DataFrame]:
    """Return the train, test and validation sets from ``with_split``, keyed by name."""
    split_df = with_split(ratings, share, seed)
    return {name: split_df.where(f"split = '{name}'").drop("split") for name in SPLITS}


def repair_folds(folds_df: DataFrame) -> DataFrame:
    """Add ``user_known`` and ``movie_known`` (the key occurs in another fold), and ``tested`` (both are true)."""
    single_fold_entities = aggregate_by_entity(
        folds_df, confined="min(fold) = max(fold)"
    ).where("confined")
    users, movies = stage_by_kind(single_fold_entities)
    flagged = lookup(
        folds_df,
        users.select(lone_user="confined"),
        movies.select(lone_movie="confined"),
    )
    return flagged.selectExpr(
        *folds_df.columns,
        "lone_user IS NULL AS user_known",
        "lone_movie IS NULL AS movie_known",
        "lone_user IS NULL AND lone_movie IS NULL AS tested",
    )


def _stratum_split_sql(
    stratified: DataFrame,
    purpose: str,
    seed: int,
    get_cutoff_ranks: Callable[[int], list[int]],
) -> str:
    """Build SQL for a row's 0-based split index, splitting each stratum in hash order after the cutoff ranks."""
    hash_expr = seeded_hash(purpose, seed, "rating_id")
    stats_by_stratum = order_statistics(
        stratified, hash_expr, get_cutoff_ranks, _HASH_RANGE, group="stratum"
    )
    thresholds = [
        [f"{stats.at[rank]}L" for rank in get_cutoff_ranks(stats.count)]
        for stats in stats_by_stratum.values()
    ]
    indicators = []
    for split_thresholds in zip(*thresholds):
        map_entries = ", ".join(
            f"{stratum}, {threshold}"
            for stratum, threshold in zip(stats_by_stratum, split_thresholds)
        )
        indicators.append(f"int({hash_expr} > map({map_entries})[stratum])")
    return f"({' + '.join(indicators) or '0'})"


def _validate_folds(folds: int) -> None:
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}")
