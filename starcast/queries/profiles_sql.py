"""Reference SQL for the exact queries in ``profiles``."""

from starcast.queries.model_sql import BASE_CTES

DATASET_PROFILE = f"""{BASE_CTES}
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(DISTINCT genres) AS n_genre_strings, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS avg_rating, min(ts) AS first_ts, max(ts) AS last_ts
FROM train"""

RATING_SUMMARY = f"""{BASE_CTES}
SELECT count(*) AS n, min(rating) AS min_rating, quantile_cont(rating, 0.25) AS q1,
       quantile_cont(rating, 0.5) AS median, avg(rating) AS mean_rating,
       quantile_cont(rating, 0.75) AS q3, max(rating) AS max_rating
FROM train"""

SPLIT_BALANCE = f"""{BASE_CTES}
SELECT rating, count(*) FILTER (working) AS n_working, count(*) FILTER (NOT working) AS n_holdout,
       n_working / (SELECT nullif(count(*), 0) FROM train) AS share_working,
       n_holdout / (SELECT nullif(count(*), 0) FROM holdout) AS share_holdout
FROM (SELECT rating, true AS working FROM train UNION ALL SELECT rating, false FROM holdout)
GROUP BY rating"""


def _coverage_sql(kind: str, key: str) -> str:
    return f"""
    SELECT '{kind}' AS kind,
           coalesce(sum(n) FILTER (seen), 0)::BIGINT AS seen_rows,
           coalesce(sum(n) FILTER (seen IS NULL), 0)::BIGINT AS unseen_rows,
           count(seen) AS seen_keys, count(*) - count(seen) AS unseen_keys
    FROM (SELECT {key} AS k, count(*) AS n FROM holdout GROUP BY 1) h
    LEFT JOIN (SELECT DISTINCT {key} AS k, true AS seen FROM train) t ON t.k IS NOT DISTINCT FROM h.k"""


_COVERAGE_KEYS = {
    "user": "user_id",
    "movie": "movie_id",
    "genres": "genres",
    "age": "years_old",
    "pair": "[user_id, movie_id]",
}
HOLDOUT_COVERAGE = BASE_CTES + " UNION ALL ".join(
    _coverage_sql(kind, key) for kind, key in _COVERAGE_KEYS.items()
)

GENRE_VOCABULARY = f"""{BASE_CTES}
SELECT tag, count(DISTINCT movie_id) AS n_movies, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM (SELECT *, unnest(list_distinct(string_split(genres, '|'))) AS tag FROM train)
GROUP BY tag"""

GENRES_PER_MOVIE = f"""{BASE_CTES}
SELECT *, n_tags = max(n_tags) OVER () AS is_max
FROM (SELECT len(string_split(genres, '|'))::INTEGER AS n_tags, count(DISTINCT movie_id) AS n_movies,
             count(DISTINCT genres) AS n_genre_strings
      FROM train WHERE genres IS NOT NULL GROUP BY 1)"""

HEAVY_HITTERS = f"""{BASE_CTES}
SELECT kind, id, count(*) AS approx_n
FROM (SELECT 'user' AS kind, user_id AS id FROM train UNION ALL SELECT 'movie', movie_id FROM train)
WHERE id IS NOT NULL
GROUP BY kind, id HAVING count(*) * 1000 >= (SELECT count(*) FROM train)"""


def _top_decile_sql(key: str, index_col: str) -> str:
    return f"""
    SELECT {key}, row_number() OVER (ORDER BY count(*) DESC, {key}) AS {index_col}
    FROM identified GROUP BY {key} QUALIFY {index_col} <= (count(*) OVER () + 9) // 10"""


ACTIVE_RATING_MATRIX = f"""{BASE_CTES},
identified AS (SELECT * FROM train WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)
SELECT user_id, movie_id, row_index, col_index, count(*) AS n, avg(rating) AS rating
FROM identified
JOIN ({_top_decile_sql("user_id", "row_index")}) USING (user_id)
JOIN ({_top_decile_sql("movie_id", "col_index")}) USING (movie_id)
GROUP BY ALL"""
