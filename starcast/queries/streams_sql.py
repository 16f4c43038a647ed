"""Reference SQL for the final output of the queries in ``streams``, computed as one batch over the full input."""

from starcast.queries.jobs_sql import SCORED_REQUESTS
from starcast.queries.model_sql import (
    FITTED_CTES,
    LAM,
    VALID_RATING_PREDICATE,
    RATED_AT,
    with_predictions,
    with_features,
)
from starcast.queries.refinements_sql import CALIBRATED_HOLDOUT
from starcast.queries.tables_sql import (
    MERGED_RATINGS,
    LATEST_MESSAGES,
    PARSED_MOVIE_LINES,
    PARSED_RATING_LINES,
)

INGESTED_RATINGS = f"""
SELECT file_name, user_id, movie_id, rating, ts, title, genres
FROM ({PARSED_RATING_LINES}) LEFT JOIN ({PARSED_MOVIE_LINES}) USING (movie_id) WHERE status = 'ok'"""

REQUEST_PREDICTIONS = f"""
SELECT request_id, user_id, movie_id, pred_fallback AS pred, n_unseen > 0 AS used_fallback
FROM ({SCORED_REQUESTS})"""

DAILY_ERRORS = f"""{FITTED_CTES},
messages AS ({with_features("(SELECT DISTINCT * FROM rating_feed)")} WHERE {VALID_RATING_PREDICATE} AND ts IS NOT NULL)
SELECT {RATED_AT}::DATE AS rating_date, count(*) AS n, count(*) - count(pred) AS n_missing,
       sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM ({with_predictions("messages")}) GROUP BY 1"""

DAILY_COVERAGE = f"""
WITH holdout_ratings AS (
    SELECT DISTINCT message_id AS rating_id, user_id, movie_id, rating, ts FROM rating_feed WHERE ts IS NOT NULL),
days AS (
    SELECT {RATED_AT}::DATE AS rating_date, count(*) AS n, count(*) - count(margin) AS n_missing,
           count(*) FILTER (round(low - rating, 9) > 0) AS n_below,
           count(*) FILTER (round(rating - high, 9) > 0) AS n_above
    FROM ({CALIBRATED_HOLDOUT}) JOIN holdout_ratings USING (rating_id, rating) GROUP BY 1)
SELECT *, 1 - (n_below + n_above) / nullif(n - n_missing, 0) AS coverage,
       10 * (n_below + n_above) > n - n_missing + 9 * sqrt(n - n_missing) AS too_narrow
FROM days"""

CURRENT_MOVIE_EFFECTS = f"""
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating,
       round(sum(rating - mu) / (count(*) + {LAM}), 9) AS b_i
FROM (SELECT *, avg(rating) OVER () AS mu FROM ({MERGED_RATINGS}) WHERE {VALID_RATING_PREDICATE})
GROUP BY movie_id"""

NEW_USER_EFFECTS = f"""{FITTED_CTES}
SELECT user_id, count(*) AS n,
       round(sum(rating - (FROM overall) - coalesce(b_i, 0)) / (count(*) + {LAM}), 9) AS b_u
FROM ({LATEST_MESSAGES}) m LEFT JOIN by_movie i ON i.movie_id IS NOT DISTINCT FROM m.movie_id
WHERE {VALID_RATING_PREDICATE} AND NOT EXISTS (FROM by_user u WHERE u.user_id IS NOT DISTINCT FROM m.user_id)
GROUP BY user_id"""
