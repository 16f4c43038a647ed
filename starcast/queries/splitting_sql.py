"""Reference SQL for the queries in ``splitting`` that do not use random sampling."""

from starcast.queries.model_sql import BASE_CTES

REPAIRED_SPLITS = f"""{BASE_CTES}
SELECT 'ratings' AS origin, rating_id, user_id, movie_id, rating, 'train' AS split FROM train
UNION ALL
SELECT 'holdout_ratings', rating_id, user_id, movie_id, rating,
       CASE WHEN EXISTS (FROM train t WHERE t.user_id IS NOT DISTINCT FROM h.user_id)
             AND EXISTS (FROM train t WHERE t.movie_id IS NOT DISTINCT FROM h.movie_id)
            THEN 'holdout' ELSE 'train' END
FROM holdout h"""

REPAIR_IMPACT = f"""
SELECT rating, count(*) AS n_drawn, count(*) FILTER (split = 'train') AS n_removed,
       n_removed / n_drawn AS share_removed
FROM ({REPAIRED_SPLITS}) WHERE origin = 'holdout_ratings' GROUP BY rating"""

FOLD_ASSIGNMENT_CTES = f"""{BASE_CTES},
dealt AS (
    SELECT rating_id, user_id, movie_id, rating,
           ((row_number() OVER (ORDER BY rating, rating_id) - 1) % 5 + 1)::INTEGER AS fold
    FROM train),
folded AS (
    SELECT *,
           count(*) OVER (PARTITION BY user_id) > count(*) OVER (PARTITION BY user_id, fold) AS user_known,
           count(*) OVER (PARTITION BY movie_id) > count(*) OVER (PARTITION BY movie_id, fold) AS movie_known,
           user_known AND movie_known AS tested
    FROM dealt)"""

REPAIRED_FOLDS = f"{FOLD_ASSIGNMENT_CTES} SELECT rating_id, fold, user_known, movie_known, tested FROM folded"
