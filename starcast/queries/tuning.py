"""Queries that validate the movie and user model on the training set to tune its regularization (lambda)."""

from pyspark.sql import DataFrame, SparkSession

from starcast.defaults import LAMBDA_GRIDS
from starcast.models import backtest
from starcast.models.tuning import CrossValidation, error_curves, with_winners
from starcast.operators.splits import deal_folds
from starcast.queries.folder import DataFolder

COARSE_GRID, *_, FINE_GRID = LAMBDA_GRIDS


def cv_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of each of the five folds at each lambda in the fine grid."""
    errors_df = _build_cross_validation(spark, data_dir).errors(FINE_GRID)
    return errors_df.selectExpr(
        "concat_ws(' ', 'CV', string(fold)) AS iteration", "* EXCEPT (round_no, fold)"
    )


def select_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fold's best lambda in the fine grid, with their mean as the selected value."""
    best_df = with_winners(
        _build_cross_validation(spark, data_dir).errors(FINE_GRID)
    ).where("is_best")
    return best_df.selectExpr(
        "fold", "lam AS best_lam", "rmse AS best_rmse", "chosen_lam"
    )


def cv_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE at each integer lambda in the coarse grid, pivoted by fold, to narrow the search."""
    curves_df = error_curves(
        _build_cross_validation(spark, data_dir).errors(COARSE_GRID), COARSE_GRID
    )
    return curves_df.selectExpr("int(lam) AS lam", "* EXCEPT (lam)")


def refine_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the RMSE, per-fold best and selected lambda for three coarse-to-fine grids on the same folds."""
    results_df = with_winners(
        _build_cross_validation(spark, data_dir).errors(*LAMBDA_GRIDS)
    )
    return results_df.selectExpr(
        "round_no", "fold", "grid_index", "lam", "rmse", "is_best", "chosen_lam"
    )


def lambda_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for each fold's best lambda between 0 and 20 without a predefined grid."""
    return (
        _build_cross_validation(spark, data_dir)
        .search()
        .selectExpr("fold", "n_test", "lam", "rmse", "chosen_lam")
    )


def yearly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's RMSE using a model trained on all preceding years."""
    return backtest.run_yearly_backtest(DataFolder(spark, data_dir).ratings)


def _build_cross_validation(spark: SparkSession, data_dir: str) -> CrossValidation:
    return CrossValidation(deal_folds(DataFolder(spark, data_dir).ratings.drop("ts")))
