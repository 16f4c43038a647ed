"""Reference SQL for the queries in ``archived``, computed directly from the input tables."""

from starcast.queries.model_sql import (
    BASE_CTES,
    FITTED_CTES,
    LAM,
    VALID_RATING_PREDICATE,
    with_predictions,
    with_features,
)
from starcast.queries.tables_sql import MERGED_RATINGS

_BOTH_SETS_CTE = "both_sets AS (SELECT 'working' AS split, * FROM train UNION ALL SELECT 'validation', * FROM holdout)"

YEARLY_PARTITION_STATS = f"""{BASE_CTES}, {_BOTH_SETS_CTE}
SELECT split, rating_year AS year, count(*) AS n, count(DISTINCT [user_id]) AS n_users,
       max(of_user) AS busiest_user, avg(rating) AS avg_rating
FROM (SELECT *, count(*) OVER (PARTITION BY split, rating_year, user_id) AS of_user FROM both_sets)
GROUP BY split, rating_year"""

MERGED_PARTITION_STATS = f"""
WITH merged AS ({MERGED_RATINGS}),
touched AS (
    SELECT DISTINCT 'working' AS split, rating_year
    FROM ({with_features("(FROM ratings UNION ALL BY NAME FROM merged)")})
    WHERE {VALID_RATING_PREDICATE} AND rating_id IN (SELECT rating_id FROM rating_feed)),
folders AS (WITH ratings AS (SELECT * EXCLUDE (message_id, action) FROM merged) FROM ({YEARLY_PARTITION_STATS}))
SELECT f.*, t.split IS NOT NULL AS rewritten
FROM folders f LEFT JOIN touched t ON t.split = f.split AND t.rating_year IS NOT DISTINCT FROM f.year"""

USER_ERRORS = f"""{FITTED_CTES}, {_BOTH_SETS_CTE}
SELECT user_id, split, count(*) AS n, avg(pred_fallback - rating) AS mean_miss,
       sqrt(avg((pred_fallback - rating) ^ 2)) AS rmse
FROM ({with_predictions("both_sets")}) GROUP BY user_id, split"""

ERRORS_BY_HISTORY = f"""{BASE_CTES}, {_BOTH_SETS_CTE},
trials AS (
    SELECT unnest([1, 2, 5, 10, NULL]) AS history_years, test_year
    FROM (SELECT max(rating_year) AS test_year FROM train) WHERE test_year IS NOT NULL),
per_fit AS (
    SELECT *, split = 'working' AS trains FROM trials, both_sets
    WHERE if(trains, history_years IS NULL OR rating_year > test_year - history_years, rating_year = test_year)),
with_mean AS (SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY history_years) AS mu FROM per_fit),
with_movie AS (
    SELECT *, sum(rating - mu) FILTER (trains) OVER w / (count_if(trains) OVER w + {LAM}) AS b_i
    FROM with_mean WINDOW w AS (PARTITION BY history_years, movie_id)),
with_user AS (
    SELECT *, sum(rating - mu - b_i) FILTER (trains) OVER w / (count_if(trains) OVER w + {LAM}) AS b_u,
           least(greatest(mu + coalesce(b_i, 0) + coalesce(b_u, 0), 0.5), 5) AS pred
    FROM with_movie WINDOW w AS (PARTITION BY history_years, user_id))
SELECT history_years, test_year, count(*) FILTER (trains) AS n_train, count(*) FILTER (NOT trains) AS n_test,
       count(*) FILTER (NOT trains AND (b_i IS NULL OR b_u IS NULL)) AS n_cold,
       sqrt(avg((pred - rating) ^ 2) FILTER (NOT trains)) AS rmse
FROM with_user GROUP BY history_years, test_year"""
