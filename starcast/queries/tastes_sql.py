"""Plain SQL equivalents of the additive model's recommendation queries in ``tastes``."""

from starcast.queries.model_sql import (
    FITTED_CTES,
    VALID_RATING_PREDICATE,
    RATED_AT,
    RELEASE_YEAR,
)
from starcast.queries.tables_sql import MERGED_RATINGS, REVISED_CATALOGUE

RANKED_MOVIES_CTES = f"""{FITTED_CTES},
offered AS (
    SELECT DISTINCT movie_id, b_i + b_g AS timeless,
           (SELECT max(rating_year) FROM train) - release_year AS age_now
    FROM fitted WHERE listed),
ranked AS (
    SELECT movie_id, timeless + coalesce(b_t, 0) AS appeal,
           row_number() OVER (ORDER BY round(appeal, 9) DESC, movie_id) AS position
    FROM offered LEFT JOIN by_age ON years_old IS NOT DISTINCT FROM age_now)"""

TOP_UNRATED_MOVIES = f"""{RANKED_MOVIES_CTES}
SELECT u.user_id, row_number() OVER (PARTITION BY u.user_id ORDER BY position)::INTEGER AS place,
       m.movie_id, least(greatest((FROM overall) + u.b_u + appeal, 0.5), 5) AS pred
FROM by_user u JOIN ranked m ON m.position <= u.n + 10
WHERE u.user_id IS NOT NULL
  AND NOT EXISTS (FROM train t WHERE t.user_id = u.user_id AND t.movie_id = m.movie_id)
QUALIFY place <= 10"""

REQUESTED_TOP_MOVIES = f"""{FITTED_CTES},
asking AS (SELECT user_id, year(max({RATED_AT})) AS asked_in FROM score_requests WHERE user_id IS NOT NULL GROUP BY 1),
taken AS (SELECT user_id, movie_id FROM ({MERGED_RATINGS}) WHERE {VALID_RATING_PREDICATE}),
offered AS (
    SELECT a.user_id, m.movie_id, coalesce(b_i, 0) + coalesce(b_g, 0) + coalesce(b_t, 0) AS appeal
    FROM asking a CROSS JOIN (SELECT *, {RELEASE_YEAR} AS release_year FROM ({REVISED_CATALOGUE})) m
    LEFT JOIN by_movie i ON i.movie_id = m.movie_id
    LEFT JOIN by_genres g ON g.genres IS NOT DISTINCT FROM m.genres
    LEFT JOIN by_age t ON t.years_old IS NOT DISTINCT FROM asked_in - release_year)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(appeal, 9) DESC, movie_id)::INTEGER AS place,
       movie_id, least(greatest((FROM overall) + coalesce(b_u, 0) + appeal, 0.5), 5) AS pred,
       b_u IS NOT NULL AS known_user
FROM offered ANTI JOIN taken USING (user_id, movie_id) LEFT JOIN by_user USING (user_id)
QUALIFY place <= 10"""

RECOMMENDATION_QUALITY = f"""{RANKED_MOVIES_CTES},
candidates AS (
    SELECT user_id, movie_id, position, by_movie.n
    FROM (FROM by_user WHERE user_id IS NOT NULL) CROSS JOIN ranked JOIN by_movie USING (movie_id)
    ANTI JOIN train USING (user_id, movie_id)),
liked AS (FROM candidates SEMI JOIN (FROM holdout WHERE rating >= 4) USING (user_id, movie_id)),
methods(method) AS (VALUES ('model'), ('popular')),
lists AS (
    SELECT method, user_id, movie_id,
           row_number() OVER (PARTITION BY method, user_id ORDER BY if(method = 'model', position, -n), movie_id)
               AS place
    FROM candidates, methods QUALIFY place <= 10),
users AS (
    SELECT method, user_id, count(*) AS wanted, count(place) AS hits, coalesce(sum(1 / log2(place + 1)), 0) AS gain
    FROM liked CROSS JOIN methods LEFT JOIN lists USING (method, user_id, movie_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users, avg((hits > 0)::INTEGER) AS hit_rate, avg(hits / 10) AS precision_at_10,
       avg(hits / wanted) AS recall_at_10,
       avg(gain / list_sum([1 / log2(place + 2) FOR place IN range(least(wanted, 10))])) AS ndcg_at_10,
       (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies
FROM methods LEFT JOIN users USING (method) GROUP BY method"""

NEAREST_MOVIES = f"""{FITTED_CTES},
cells AS (
    SELECT user_id, movie_id, round(avg(resid - b_t), 9) AS value
    FROM fitted WHERE listed AND user_id IS NOT NULL GROUP BY ALL),
scaled AS (SELECT *, sqrt(sum(value * value) OVER (PARTITION BY movie_id)) AS norm FROM cells QUALIFY norm > 0),
pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_common,
           round(sum(a.value * b.value) / min(a.norm * b.norm), 9) AS similarity
    FROM scaled a JOIN scaled b ON a.user_id = b.user_id AND a.movie_id != b.movie_id GROUP BY ALL)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id)::INTEGER AS place,
       similar_id, n_common, similarity
FROM pairs WHERE n_common >= 5 AND similarity > 0
QUALIFY place <= 10"""
