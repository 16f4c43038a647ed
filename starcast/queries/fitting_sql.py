"""Reference SQL for the closed-form queries in ``fitting``."""

from starcast.queries.model_sql import FITTED_CTES, LAM

MODEL_LISTING = f"""{FITTED_CTES}
SELECT 'mu' AS term, NULL::VARCHAR AS effect_key, count(*) AS n, round(avg(rating), 9) AS effect FROM train
UNION ALL SELECT 'movie', movie_id::VARCHAR, n, round(b_i, 9) FROM by_movie
UNION ALL SELECT 'user', user_id::VARCHAR, n, round(b_u, 9) FROM by_user
UNION ALL SELECT 'genres', genres, n, round(b_g, 9) FROM by_genres
UNION ALL SELECT 'age', years_old::VARCHAR, n, round(b_t, 9) FROM by_age"""

MOVIE_EFFECTS = f"""{FITTED_CTES}
SELECT movie_id, n, round(avg_rating, 9) AS avg_rating, round(plain, 9) AS b_plain,
       round(b_i, 9) AS b_shrunk
FROM by_movie"""

USER_EFFECTS = f"""{FITTED_CTES}
SELECT user_id, n, round(avg_rating, 9) AS avg_rating, round(plain, 9) AS b_plain,
       round(b_u, 9) AS b_shrunk
FROM by_user"""

GENRES_EFFECTS = f"{FITTED_CTES} SELECT genres, n, round(b_g, 9) AS b_g FROM by_genres"

AGE_EFFECTS = f"{FITTED_CTES} SELECT years_old, n, round(b_t, 9) AS b_t FROM by_age"

TRAINING_RESIDUALS = f"""{FITTED_CTES}
SELECT rating_id, user_id, movie_id, rating, rating_year, rating_month, rating_hour, years_old,
       round(resid, 9) AS resid
FROM residuals"""


def _histogram_sql(table: str, value_col: str, bin_width: float) -> str:
    return f"""{FITTED_CTES},
    binned AS (SELECT ceil(round({value_col} / {bin_width} - 0.5, 9))::INTEGER AS hit FROM {table}),
    bins AS (SELECT unnest(generate_series(min(hit), max(hit)))::INTEGER AS bin FROM binned)
    SELECT bin, bin * {bin_width}::DOUBLE AS centre, count(hit) AS n
    FROM bins LEFT JOIN binned ON hit = bin GROUP BY bin"""


MOVIE_MEAN_HISTOGRAM = _histogram_sql("by_movie", "avg_rating", 0.25)
USER_EFFECT_HISTOGRAM = _histogram_sql("by_user", "plain", 0.25)
GENRES_EFFECT_HISTOGRAM = _histogram_sql("by_genres", "b_g", 0.1)


def _extremes_sql(side: str, sort_order: str) -> str:
    return f"""
    SELECT '{side}' AS side,
           row_number() OVER (ORDER BY b_g {sort_order}, genres NULLS LAST)::INTEGER AS place, genres, b_g, n
    FROM ({GENRES_EFFECTS}) QUALIFY place <= 10"""


EXTREME_GENRES = (
    f"{_extremes_sql('highest', 'DESC')} UNION ALL {_extremes_sql('lowest', 'ASC')}"
)

RESIDUAL_BY_HOUR = f"""{FITTED_CTES}
SELECT rating_hour,
       CASE WHEN rating_hour % 4 = 0
            THEN ['midnight', '4 am', '8 am', 'noon', '4 pm', '8 pm'][rating_hour // 4 + 1] END AS label,
       count(*) AS n, round(avg(resid), 9) AS avg_resid
FROM residuals GROUP BY rating_hour"""

RESIDUAL_BY_MONTH = f"""{FITTED_CTES}
SELECT rating_month, strftime(make_date(2000, rating_month, 1), '%b') AS label,
       count(*) AS n, round(avg(resid), 9) AS avg_resid
FROM residuals GROUP BY rating_month"""

RESIDUAL_BY_YEAR = f"""{FITTED_CTES}
SELECT rating_year, count(*) AS n, round(avg(resid), 9) AS avg_resid FROM residuals GROUP BY 1"""

GENRE_AFFINITY = f"""{FITTED_CTES}
SELECT user_id, tag, count(*) AS n, round(sum(resid - b_t) / (count(*) + {LAM}), 9) AS affinity
FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS tag FROM fitted)
WHERE user_id IS NOT NULL AND tag != '' GROUP BY user_id, tag"""
