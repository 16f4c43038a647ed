"""Reference SQL for the queries in ``jobs`` that do not use random sampling."""

from starcast.queries.fitting_sql import MODEL_LISTING
from starcast.queries.model_sql import (
    FITTED_CTES,
    SCORED_CTES,
    with_predictions,
    with_features,
)
from starcast.queries.tables_sql import MERGED_RATINGS, REVISED_CATALOGUE
from starcast.queries.validation_sql import ERROR_SUMMARY, worst_groups_sql

SCORED_HOLDOUT = f"""{SCORED_CTES}
SELECT rating_id, user_id, movie_id, rating, title, genres, years_old,
       round(pred, 9) AS pred, round(error, 9) AS error
FROM scored"""

_SECTION_GROUP_KEYS = {
    "predictions": "rating_id",
    "titles": "title",
    "users": "user_id",
    "genres": "genres",
    "ages": "years_old",
}
ERROR_REPORT = f"""
SELECT 'summary' AS section, unnest([1, 2, 3, 4, 5, 6]) AS place,
       unnest(['min', 'q1', 'median', 'mean', 'q3', 'max']) AS label,
       unnest([min_error, q1, median, mean_error, q3, max_error]) AS error, NULL::DOUBLE AS avg_rating, n
FROM ({ERROR_SUMMARY}) WHERE n > 0""" + "".join(
    f"""
    UNION ALL SELECT '{section}', place, {key}::VARCHAR, avg_error, round(avg_rating, 9), n
    FROM ({worst_groups_sql(key)}) WHERE place <= 6"""
    for section, key in _SECTION_GROUP_KEYS.items()
)

SCORED_REQUESTS = f"""{FITTED_CTES},
requests AS ({with_features("(SELECT DISTINCT * FROM score_requests)")})
SELECT request_id, user_id, movie_id, n_unseen, pred, pred_fallback FROM ({with_predictions("requests")})"""

REFRESHED_EFFECTS = f"""
WITH merged AS ({MERGED_RATINGS}), revised AS ({REVISED_CATALOGUE}),
before AS ({MODEL_LISTING}),
after AS (WITH ratings AS (FROM merged), movies AS (FROM revised) FROM ({MODEL_LISTING}))
SELECT coalesce(b.term, a.term) AS term, coalesce(b.effect_key, a.effect_key) AS effect_key,
       b.effect AS old_effect, a.effect AS new_effect, coalesce(a.n, 0) AS new_n
FROM before b FULL JOIN after a ON a.term = b.term AND a.effect_key IS NOT DISTINCT FROM b.effect_key"""
