"""Plain SQL equivalents of the grid search queries in ``tuning``, fitting each model independently."""

from starcast.queries.model_sql import BASE_CTES, LAM
from starcast.queries.splitting_sql import FOLD_ASSIGNMENT_CTES


def fold_errors_sql(lambdas: list[float]) -> str:
    """Build the SQL that computes the RMSE of every fold at each of the given lambdas."""
    return f"""{FOLD_ASSIGNMENT_CTES},
    per_fold AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS trial FROM folded),
    per_fit AS (
        SELECT user_id, movie_id, rating, trial, NOT (tested AND fold = trial) AS trains,
               unnest({lambdas}::DOUBLE[]) AS lam
        FROM per_fold),
    with_mean AS (SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY trial, lam) AS mu FROM per_fit),
    with_movie AS (
        SELECT *, sum(rating - mu) FILTER (trains) OVER w / (count_if(trains) OVER w + lam) AS b_i
        FROM with_mean WINDOW w AS (PARTITION BY trial, lam, movie_id)),
    with_user AS (
        SELECT *, sum(rating - mu - b_i) FILTER (trains) OVER w / (count_if(trains) OVER w + lam) AS b_u
        FROM with_movie WINDOW w AS (PARTITION BY trial, lam, user_id))
    SELECT trial AS fold, list_position({lambdas}::DOUBLE[], lam) AS grid_index, lam,
           count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test, min(mu) AS mu,
           sqrt(avg((mu + b_i + b_u - rating) ^ 2) FILTER (NOT trains)) AS rmse
    FROM with_user GROUP BY trial, lam HAVING n_test > 0"""


def _best_lambdas_sql(lambdas: list[float]) -> str:
    return f"""
    SELECT *, avg(lam) FILTER (is_best) OVER () AS chosen_lam
    FROM (SELECT fold, grid_index, lam, rmse,
                 row_number() OVER (PARTITION BY fold ORDER BY round(rmse, 9), lam) = 1 AS is_best
          FROM ({fold_errors_sql(lambdas)}))"""


_COARSE_GRID = [3, 4, 5, 6, 7]
_MEDIUM_GRID = [4.5, 4.75, 5, 5.25, 5.5]
_FINE_GRID = [4.65, 4.75, 4.85, 4.95, 5.05]

FINE_GRID_ERRORS = f"SELECT 'CV ' || fold AS iteration, * EXCLUDE (fold) FROM ({fold_errors_sql(_FINE_GRID)})"

BEST_LAMBDA_BY_FOLD = f"""
SELECT fold, lam AS best_lam, rmse AS best_rmse, chosen_lam FROM ({_best_lambdas_sql(_FINE_GRID)}) WHERE is_best"""

CV_ERROR_CURVES = f"""
SELECT lam, {", ".join(f"min(rmse) FILTER (fold = {fold}) AS cv_{fold}" for fold in range(1, 6))},
       avg(rmse) AS mean_rmse
FROM (SELECT unnest({_COARSE_GRID}) AS lam) LEFT JOIN ({fold_errors_sql(_COARSE_GRID)}) USING (lam) GROUP BY lam"""

LAMBDA_REFINEMENT_ROUNDS = " UNION ALL ".join(
    f"SELECT {round_no} AS round_no, * FROM ({_best_lambdas_sql(grid)})"
    for round_no, grid in enumerate((_COARSE_GRID, _MEDIUM_GRID, _FINE_GRID), 1)
)

YEARLY_BACKTEST = f"""{BASE_CTES},
per_fit AS (
    SELECT user_id, movie_id, rating, test_year, rating_year < test_year AS trains
    FROM train JOIN (SELECT DISTINCT rating_year AS test_year FROM train) ON rating_year <= test_year),
with_mean AS (SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY test_year) AS mu FROM per_fit),
with_movie AS (
    SELECT *, sum(rating - mu) FILTER (trains) OVER w / (count_if(trains) OVER w + {LAM}) AS b_i
    FROM with_mean WINDOW w AS (PARTITION BY test_year, movie_id)),
with_user AS (
    SELECT *, sum(rating - mu - b_i) FILTER (trains) OVER w / (count_if(trains) OVER w + {LAM}) AS b_u,
           least(greatest(mu + coalesce(b_i, 0) + coalesce(b_u, 0), 0.5), 5) AS pred
    FROM with_movie WINDOW w AS (PARTITION BY test_year, user_id))
SELECT test_year, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       count(*) FILTER (NOT trains AND (b_i IS NULL OR b_u IS NULL)) AS n_cold,
       sqrt(avg((pred - rating) ^ 2) FILTER (NOT trains)) AS rmse
FROM with_user GROUP BY test_year HAVING n_train > 0"""
