"""Queries that split ratings into training, test and validation sets, or into cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from starcast.functions.sql import named_columns
from starcast.operators import splits
from starcast.queries.folder import DataFolder
from starcast.sources.layout import Layout

_CORE_COLUMNS = ("rating_id", "user_id", "movie_id", "rating")


def stratified_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag a reproducible sample of exactly 10% of each rating stratum."""
    flagged_df = splits.draw_holdout(DataFolder(spark, data_dir).ratings)
    return flagged_df.selectExpr("rating_id", "rating", "stratum", "drawn")


def cold_start_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both sets, reassigning holdout rows with an unseen user or movie to training."""
    repaired_df = _build_repaired_splits(DataFolder(spark, data_dir))
    return repaired_df.selectExpr(
        "IF(drawn, 'holdout_ratings', 'ratings') AS origin",
        *_CORE_COLUMNS,
        "IF(held_out, 'holdout', 'train') AS split",
    )


def repair_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout rows removed by the cold-start repair per rating value, to check whether it biases the set."""
    holdout_by_rating = (
        _build_repaired_splits(DataFolder(spark, data_dir))
        .where("drawn")
        .groupBy("rating")
    )
    removed_expr = "count_if(NOT held_out)"
    return holdout_by_rating.agg(
        *named_columns(
            n_drawn="count(*)",
            n_removed=removed_expr,
            share_removed=f"{removed_expr} / count(*)",
        )
    )


def nested_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ratings into about 81% train, 9% test and 10% validation, and store them partitioned by split."""
    data = DataFolder(spark, data_dir)
    version = data.new_store("sets").publish(
        {"ratings": splits.with_split(data.ratings)}, layout=Layout(["split"])
    )
    return version.read("ratings").select(
        "rating_id", "rating", "outer_drawn", "inner_drawn", "split"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ratings to five reproducible random folds, evenly sized within each rating stratum."""
    folds_df = splits.draw_folds(DataFolder(spark, data_dir).ratings)
    return folds_df.selectExpr("rating_id", "rating", "stratum", "fold")


def fold_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign five folds round-robin and flag rows as testable if their user and movie both appear in other folds."""
    folds_df = splits.deal_folds(
        DataFolder(spark, data_dir).ratings.selectExpr(*_CORE_COLUMNS)
    )
    return splits.repair_folds(folds_df).selectExpr(
        "rating_id", "fold", "user_known", "movie_known", "tested"
    )


def _build_repaired_splits(data: DataFolder) -> DataFrame:
    combined_df = data.ratings.selectExpr(*_CORE_COLUMNS, "false AS drawn").union(
        data.holdout.selectExpr(*_CORE_COLUMNS, "true")
    )
    return splits.repair_cold_start(combined_df)
