"""Reference SQL for the calibration queries in ``refinements``.

Each fold is fitted independently. The isotonic fit is the slope of the lower convex hull of the cumulative sums.
"""

from starcast.queries.model_sql import LAM, SCORED_CTES
from starcast.queries.splitting_sql import REPAIRED_FOLDS


def _with_effect(
    rows: str, key: str, residual_expr: str, lam: str, effect_col: str
) -> str:
    return f"""
    SELECT *, coalesce(sum({residual_expr}) FILTER (trains) OVER w / (count_if(trains) OVER w + {lam}), 0) AS {effect_col}
    FROM {rows} WINDOW w AS (PARTITION BY trial, {key})"""


def _with_calibration(rows: str) -> str:
    return f"""
    SELECT r.*, [0, 1, 4, 16, 64][len([1 FOR edge IN [0, 1, 4, 16, 64] IF support >= edge])] AS min_ratings,
           if(raw_pred IS NULL, NULL, coalesce(value + slope * (raw_pred - x), (SELECT min(value) FROM knots))) AS pred
    FROM {rows} r ASOF LEFT JOIN knots ON raw_pred >= x"""


OUT_OF_FOLD_CTES = f"""{SCORED_CTES},
per_fit AS (
    SELECT *, fold != trial AS trains
    FROM train JOIN ({REPAIRED_FOLDS}) USING (rating_id), generate_series(1, 5) trials(trial)),
fit_mean AS (SELECT *, avg(rating) FILTER (trains) OVER (PARTITION BY trial) AS mu FROM per_fit),
fit_movie AS ({_with_effect("fit_mean", "movie_id", "rating - mu", LAM, "b_i")}),
fit_user AS ({_with_effect("fit_movie", "user_id", "rating - mu - b_i", LAM, "b_u")}),
fit_genres AS ({_with_effect("fit_user", "genres", "rating - mu - b_i - b_u", "0", "b_g")}),
fit_age AS ({_with_effect("fit_genres", "years_old", "rating - mu - b_i - b_u - b_g", "0", "b_t")}),
unseen AS (
    SELECT rating_id, rating, round(mu + b_i + b_u + b_g + b_t, 9) AS raw_pred,
           count_if(trains) OVER (PARTITION BY trial, user_id) AS support
    FROM fit_age QUALIFY NOT trains)"""

_MARGIN_SQL = "list_sort(list(abs(pred - rating)))[(9 * (count(*) + 1) + 9) // 10]"

_CALIBRATED_CTES = f"""{OUT_OF_FOLD_CTES},
running AS MATERIALIZED (
    SELECT raw_pred AS x, sum(count(*)) OVER (ORDER BY raw_pred)::DOUBLE AS n,
           sum(sum(rating)) OVER (ORDER BY raw_pred) AS total
    FROM unseen WHERE raw_pred IS NOT NULL GROUP BY raw_pred),
hull AS (
    WITH RECURSIVE corner(x, n, total, value) AS (
        SELECT '-inf'::DOUBLE, 0::DOUBLE, 0::DOUBLE, NULL::DOUBLE
        UNION ALL (
            SELECT r.x, r.n, r.total, (r.total - c.total) / (r.n - c.n) AS mean
            FROM corner c JOIN running r ON r.x > c.x ORDER BY mean, r.x DESC LIMIT 1))
    FROM corner),
knots AS MATERIALIZED (
    SELECT r.x, value, coalesce((lead(value) OVER w - value) / (lead(r.x) OVER w - r.x), 0) AS slope
    FROM running r ASOF JOIN hull ON r.x <= hull.x WINDOW w AS (ORDER BY r.x)),
tuned AS ({_with_calibration("unseen")}),
raw AS (SELECT rating_id, rating, round(base, 9) AS raw_pred, coalesce(user_n, 0) AS support FROM scored),
calibrated AS (
    SELECT *, if(raw_pred IS NULL, NULL, least(greatest(raw_pred, 0.5), 5)) AS clamped,
           (SELECT {_MARGIN_SQL} FROM tuned) AS margin
    FROM ({_with_calibration("raw")}))"""

CALIBRATED_HOLDOUT = f"""{_CALIBRATED_CTES}
SELECT rating_id, rating, raw_pred, pred, margin, low, high
FROM holdout LEFT JOIN (
    SELECT rating_id, raw_pred, pred, margin, greatest(pred - margin, 0.5) AS low, least(pred + margin, 5) AS high
    FROM calibrated WHERE margin IS NOT NULL) USING (rating_id)"""

RELIABILITY = f"""{_CALIBRATED_CTES}
SELECT floor(2 * raw_pred + 0.5) / 2 AS step, count(*) AS n, avg(rating) AS avg_rating, avg(clamped) AS avg_clamped,
       avg(pred) AS avg_pred, sqrt(avg((clamped - rating) ^ 2)) AS rmse_clamped, sqrt(avg((pred - rating) ^ 2)) AS rmse
FROM calibrated GROUP BY step"""

COVERAGE_BY_SUPPORT = f"""{_CALIBRATED_CTES}
SELECT min_ratings, count(*) AS n, margin, avg((round(abs(pred - rating) - margin, 9) <= 0)::INTEGER) AS coverage,
       own_margin, avg((round(abs(pred - rating) - own_margin, 9) <= 0)::INTEGER) AS own_coverage
FROM calibrated LEFT JOIN (SELECT min_ratings, {_MARGIN_SQL} AS own_margin FROM tuned GROUP BY 1) USING (min_ratings)
GROUP BY min_ratings, margin, own_margin"""
