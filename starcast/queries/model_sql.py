"""Reference SQL for the additive model, as CTEs shared by the other ``*_sql`` modules."""

VALID_RATING_PREDICATE = "rating BETWEEN 0.5 AND 5"
LAM = "4.83::DOUBLE"
RATED_AT = "make_timestamp(ts * 1000000)"
RELEASE_YEAR = r"TRY_CAST(regexp_extract(title, '([0-9]{4})\)\z', 1) AS INTEGER)"


def with_features(table: str) -> str:
    """Build SQL that left-joins movie details and adds time features to a table with ``movie_id`` and ``ts``."""
    return f"""
        SELECT r.*, m.title, m.genres, m.movie_id IS NOT NULL AS listed,
               year({RATED_AT})::INTEGER AS rating_year,
               month({RATED_AT})::INTEGER AS rating_month,
               hour({RATED_AT})::INTEGER AS rating_hour,
               {RELEASE_YEAR} AS release_year,
               rating_year - release_year AS years_old
        FROM {table} r LEFT JOIN movies m ON m.movie_id = r.movie_id"""


def with_predictions(rows: str) -> str:
    """Build SQL that adds the four ``FITTED_CTES`` effects and predictions to rows that already have features."""
    return f"""
        SELECT x.*, b_i, b_u, b_g, b_t,
               i.n AS movie_n, u.n AS user_n, i.plain AS movie_plain, u.plain AS user_plain,
               4 - list_count([b_i, b_u, b_g, b_t])::INTEGER AS n_unseen,
               mu + b_i + b_u + b_g + b_t AS raw_pred,
               CASE WHEN raw_pred IS NOT NULL THEN least(greatest(raw_pred, 0.5), 5) END AS pred,
               mu + coalesce(b_i, 0) + coalesce(b_u, 0) + coalesce(b_g, 0) + coalesce(b_t, 0) AS base,
               CASE WHEN base IS NOT NULL THEN least(greatest(base, 0.5), 5) END AS pred_fallback
        FROM (SELECT *, (FROM overall) AS mu FROM {rows}) x
        LEFT JOIN by_movie i ON i.movie_id IS NOT DISTINCT FROM x.movie_id
        LEFT JOIN by_user u ON u.user_id IS NOT DISTINCT FROM x.user_id
        LEFT JOIN by_genres g ON g.genres IS NOT DISTINCT FROM x.genres
        LEFT JOIN by_age t ON t.years_old IS NOT DISTINCT FROM x.years_old"""


BASE_CTES = f"""
WITH train AS ({with_features("ratings")} WHERE {VALID_RATING_PREDICATE}),
holdout AS ({with_features("holdout_ratings")} WHERE {VALID_RATING_PREDICATE})"""

FITTED_CTES = f"""{BASE_CTES},
overall AS (SELECT avg(rating) FROM train),
centred AS (SELECT *, rating - (FROM overall) AS after_mean FROM train),
with_movie AS (
    SELECT *, avg(after_mean) OVER w AS plain_i, sum(after_mean) OVER w / (count(*) OVER w + {LAM}) AS b_i
    FROM centred WINDOW w AS (PARTITION BY movie_id)),
with_user AS (
    SELECT *, avg(after_mean - plain_i) OVER w AS plain_u,
           sum(after_mean - b_i) OVER w / (count(*) OVER w + {LAM}) AS b_u
    FROM with_movie WINDOW w AS (PARTITION BY user_id)),
with_genres AS (SELECT *, avg(after_mean - b_i - b_u) OVER (PARTITION BY genres) AS b_g FROM with_user),
residuals AS (SELECT *, after_mean - b_i - b_u - b_g AS resid FROM with_genres),
fitted AS (SELECT *, avg(resid) OVER (PARTITION BY years_old) AS b_t FROM residuals),
by_movie AS (
    SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating, min(plain_i) AS plain, min(b_i) AS b_i
    FROM fitted GROUP BY 1),
by_user AS (
    SELECT user_id, count(*) AS n, avg(rating) AS avg_rating, min(plain_u) AS plain, min(b_u) AS b_u
    FROM fitted GROUP BY 1),
by_genres AS (SELECT genres, count(*) AS n, min(b_g) AS b_g FROM fitted GROUP BY 1),
by_age AS (SELECT years_old, count(*) AS n, min(b_t) AS b_t FROM fitted GROUP BY 1)"""

SCORED_CTES = f"""{FITTED_CTES},
scored AS (SELECT *, abs(pred - rating) AS error FROM ({with_predictions("holdout")}))"""
