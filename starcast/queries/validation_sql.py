"""Plain SQL equivalents of the exact (non-approximate) queries in ``validation``."""

from starcast.queries.model_sql import SCORED_CTES

_TARGET_RMSE = 0.8649

MEAN_BASELINE = f"""{SCORED_CTES}
SELECT (FROM overall) AS mu, (SELECT count(*) FROM train) AS n_train, count(*) AS n_holdout,
       sqrt(avg((rating - scored.mu) ^ 2)) AS rmse
FROM scored"""

_STAGE_PREDICTIONS = {
    "mean": "mu",
    "movie": "mu + movie_plain",
    "user": "mu + movie_plain + user_plain",
    "shrunk": "mu + b_i + b_u",
    "genres": "mu + b_i + b_u + b_g",
    "age": "mu + b_i + b_u + b_g + b_t",
    "clamped": "pred",
}
MODEL_STAGE_COMPARISON = SCORED_CTES + " UNION ALL ".join(
    f"""
    SELECT {step} AS step, '{method}' AS method, count({pred}) AS n, count(*) - n AS n_missing,
           sqrt(avg(({pred} - rating) ^ 2)) AS rmse
    FROM scored WHERE movie_n > 0 AND user_n > 0"""
    for step, (method, pred) in enumerate(_STAGE_PREDICTIONS.items(), 1)
)

MODEL_STAGE_GAINS = f"""
SELECT step, method, rmse,
       round(1 - rmse / nullif(lag(rmse) OVER (ORDER BY step), 0), 9) AS gain,
       round(1 - rmse / nullif(min(rmse) FILTER (step = 1) OVER (), 0), 9) AS total_gain,
       coalesce(rmse < {_TARGET_RMSE}, false) AS meets_target
FROM ({MODEL_STAGE_COMPARISON})"""

GENERALIZATION_GAP = f"""
SELECT step, method, seen.rmse AS train_rmse, unseen.rmse AS holdout_rmse,
       holdout_rmse / nullif(train_rmse, 0) - 1 AS gap
FROM (WITH holdout_ratings AS (FROM ratings) FROM ({MODEL_STAGE_COMPARISON})) seen
JOIN ({MODEL_STAGE_COMPARISON}) unseen USING (step, method)"""

HOLDOUT_ACCURACY = f"""{SCORED_CTES}
SELECT count(*) AS n, count(*) FILTER (pred IS NULL) AS n_missing,
       CASE WHEN n_missing = 0 THEN sqrt(avg(error ^ 2)) END AS rmse,
       sqrt(avg(error ^ 2)) AS rmse_scored, avg(error) AS mae,
       sqrt(avg((pred_fallback - rating) ^ 2)) AS rmse_fallback,
       coalesce(rmse_scored < {_TARGET_RMSE}, false) AS meets_target
FROM scored"""

_PREDICTION_WITHOUT_TIME = "mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0)"


def _time_effect_sql(candidate: str, key: str) -> str:
    return f"""
    SELECT '{candidate}', (SELECT count(*) FROM (SELECT DISTINCT {key} FROM train)), count(*),
           sqrt(avg(({_PREDICTION_WITHOUT_TIME} + coalesce(effect, 0) - rating) ^ 2))
    FROM scored LEFT JOIN (SELECT {key} AS level, avg(resid) AS effect FROM residuals GROUP BY 1)
        ON level IS NOT DISTINCT FROM {key}"""


TIME_EFFECT_COMPARISON = f"""{SCORED_CTES}
SELECT 'none' AS candidate, 0::BIGINT AS n_levels, count(*) AS n,
       sqrt(avg(({_PREDICTION_WITHOUT_TIME} - rating) ^ 2)) AS rmse
FROM scored
UNION ALL {_time_effect_sql("hour", "rating_hour")}
UNION ALL {_time_effect_sql("month", "rating_month")}
UNION ALL {_time_effect_sql("age", "years_old")}"""

EXPLAINED_PREDICTIONS = f"""{SCORED_CTES}
SELECT rating_id, round(mu, 9) AS mu, round(b_i, 9) AS b_i, round(b_u, 9) AS b_u, round(b_g, 9) AS b_g,
       round(b_t, 9) AS b_t, round(raw_pred, 9) AS raw_pred, round(pred, 9) AS pred
FROM scored"""

PREDICTION_RANGE = f"""
SELECT count(raw_pred) AS n, min(raw_pred) AS min_pred, max(raw_pred) AS max_pred,
       count(*) FILTER (raw_pred < 0.5) AS n_below, count(*) FILTER (raw_pred > 5) AS n_above
FROM ({EXPLAINED_PREDICTIONS})"""

PREDICTION_CONFUSION_MATRIX = f"""{SCORED_CTES}
SELECT rating, round(round(pred, 9) * 2) / 2 AS pred_step, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY rating) AS share
FROM scored GROUP BY 1, 2"""

_SUPPORT_BUCKETS_CTE = f"""{SCORED_CTES},
banded AS (
    SELECT *, 1::BIGINT << (length(bin(support)) - 1) AS band
    FROM (SELECT *, unnest(['movie', 'user']) AS side, unnest([movie_n, user_n]) AS support FROM scored))"""

ERROR_BY_SUPPORT = f"""{_SUPPORT_BUCKETS_CTE}
SELECT side, band, count(*) AS n, avg(error) AS avg_error, sqrt(avg(error ^ 2)) AS rmse
FROM banded WHERE error IS NOT NULL GROUP BY side, band"""

SHRINKAGE_BY_SUPPORT = f"""{_SUPPORT_BUCKETS_CTE}
SELECT side, band, count(*) AS n, sqrt(avg(({_STAGE_PREDICTIONS["user"]} - rating) ^ 2)) AS rmse_plain,
       sqrt(avg(({_STAGE_PREDICTIONS["shrunk"]} - rating) ^ 2)) AS rmse_shrunk
FROM banded WHERE movie_n > 0 AND user_n > 0 GROUP BY side, band"""

ERROR_HISTOGRAM = f"""{SCORED_CTES},
bins AS (
    SELECT bin::INTEGER AS bin, (bin - 1) / 4 AS low, bin / 4 AS high FROM generate_series(1, 18) t(bin))
SELECT bin, low, high, count(e) AS n, count(e) / nullif(sum(count(e)) OVER (), 0) AS share
FROM bins LEFT JOIN (SELECT round(error, 9) AS e FROM scored) ON e <= high AND (e > low OR bin = 1)
GROUP BY bin, low, high"""

ERRORS_WITHIN_TOLERANCE = f"""{SCORED_CTES}
SELECT tolerance, count(e) AS n, n / (SELECT nullif(count(error), 0) FROM scored) AS share,
       round(100 * n / (SELECT nullif(count(error), 0) FROM scored))::INTEGER || '%' AS label
FROM (SELECT step / 4 AS tolerance FROM generate_series(1, 18) t(step))
LEFT JOIN (SELECT round(error, 9) AS e FROM scored) ON e <= tolerance
GROUP BY tolerance"""

ERROR_SUMMARY = f"""{SCORED_CTES}
SELECT count(error) AS n, count(*) - n AS n_missing, round(min(error), 9) AS min_error,
       round(quantile_cont(error, 0.25), 9) AS q1, round(quantile_cont(error, 0.5), 9) AS median,
       round(avg(error), 9) AS mean_error, round(quantile_cont(error, 0.75), 9) AS q3,
       round(max(error), 9) AS max_error
FROM scored"""

WORST_PREDICTIONS = f"""{SCORED_CTES}
SELECT row_number() OVER (ORDER BY round(error, 9) DESC, rating_id)::INTEGER AS place,
       rating_id, title, rating, round(pred, 9) AS pred, round(error, 9) AS error
FROM scored WHERE scored.error IS NOT NULL QUALIFY place <= 10"""


def worst_groups_sql(key: str) -> str:
    """Build the SQL that selects the ten values of ``key`` with the largest mean holdout error."""
    return f"""{SCORED_CTES}
    SELECT row_number() OVER (ORDER BY round(avg(error), 9) DESC, {key} NULLS LAST)::INTEGER AS place,
           {key}, avg(rating) AS avg_rating, round(avg(error), 9) AS avg_error, count(*) AS n
    FROM scored WHERE error IS NOT NULL GROUP BY {key} QUALIFY place <= 10"""


WORST_TITLES = worst_groups_sql("title")
WORST_USERS = worst_groups_sql("user_id")
WORST_GENRES = worst_groups_sql("genres")
WORST_MOVIE_AGES = worst_groups_sql("years_old")
