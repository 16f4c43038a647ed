"""Plain SQL equivalents of the queries in ``tables``."""

from starcast.queries.model_sql import VALID_RATING_PREDICATE, RATED_AT, with_features

_INTEGER_PATTERN = "'-?[0-9]{1,18}'"
_DECIMAL_PATTERN = "'-?[0-9]{1,18}([.][0-9]+)?'"

PARSED_RATING_LINES = rf"""
WITH cut AS (
    SELECT *, [trim(field, ' ') FOR field IN string_split_regex(line, '::|\t')] AS f FROM rating_lines),
checked AS (
    SELECT *, CASE
        WHEN len(f) != 4 THEN 'field_count'
        WHEN NOT (regexp_full_match(f[1], {_INTEGER_PATTERN}) AND regexp_full_match(f[2], {_INTEGER_PATTERN})
                  AND regexp_full_match(f[3], {_DECIMAL_PATTERN}) AND regexp_full_match(f[4], {_INTEGER_PATTERN}))
            THEN 'bad_number'
        WHEN TRY_CAST(f[3] AS DOUBLE) NOT BETWEEN 0.5 AND 5 THEN 'off_scale'
        ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN f END AS good
    FROM cut)
SELECT file_name, line, status, good[1]::BIGINT AS user_id, good[2]::BIGINT AS movie_id,
       good[3]::DOUBLE AS rating, good[4]::BIGINT AS ts
FROM checked"""

PARSED_MOVIE_LINES = f"""
WITH cut AS (SELECT line, string_split(line, '::') AS f, trim(f[1], ' ') AS id FROM movie_lines),
typed AS (
    SELECT line, CASE WHEN regexp_full_match(id, {_INTEGER_PATTERN}) THEN TRY_CAST(id AS BIGINT) END AS movie_id,
           coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
    FROM cut)
SELECT *, nullif(count(movie_id) OVER (PARTITION BY movie_id), 0) AS id_lines FROM typed"""

ENRICHED_RATINGS = f"""
SELECT rating_id, user_id, movie_id, rating, ts, title, genres, listed FROM ({with_features("ratings")})"""

RULE_VIOLATIONS = f"""
WITH numbered AS (
    SELECT *, rating IS NULL OR isnan(rating) AS missing,
           row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_id) AS nth_of_pair,
           row_number() OVER (PARTITION BY user_id, movie_id, rating, ts ORDER BY rating_id) AS nth_copy
    FROM ({with_features("ratings")})),
counts AS (
    SELECT count(*) FILTER (user_id IS NULL) AS null_user,
           count(*) FILTER (movie_id IS NULL) AS null_movie,
           count(*) FILTER (ts IS NULL) AS null_ts,
           count(*) FILTER (missing) AS missing_rating,
           count(*) FILTER (NOT missing AND NOT {VALID_RATING_PREDICATE}) AS off_scale,
           count(*) FILTER ({VALID_RATING_PREDICATE} AND rating * 2 != floor(rating * 2)) AS off_step,
           count(*) FILTER (movie_id IS NOT NULL AND NOT listed) AS unlisted_movie,
           count(*) FILTER (listed AND release_year IS NULL) AS no_release_year,
           count(*) FILTER (rating_year < release_year) AS before_release,
           count(*) FILTER (nth_of_pair > 1) AS repeated_pair,
           count(*) FILTER (nth_copy > 1) AS repeated_row
    FROM numbered)
SELECT rule, n, n / (SELECT nullif(count(*), 0) FROM ratings) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME rule VALUE n)"""

TIME_FEATURES = f"""
SELECT rating_id, {RATED_AT} AS rated_at, rating_year, rating_month, rating_hour
FROM ({with_features("ratings")})"""

MOVIE_AGES = f"SELECT rating_id, movie_id, release_year, years_old FROM ({with_features('ratings')})"

LATEST_MESSAGES = """
SELECT * FROM rating_feed QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY message_id DESC) = 1"""

MERGED_RATINGS = f"""
SELECT rating_id, user_id, movie_id, rating, ts, message_id,
       CASE WHEN rating_id IN (SELECT rating_id FROM ratings) THEN 'replaced' ELSE 'inserted' END AS action
FROM ({LATEST_MESSAGES})
UNION ALL
SELECT rating_id, user_id, movie_id, rating, ts, NULL, 'kept'
FROM ratings WHERE rating_id NOT IN (SELECT rating_id FROM rating_feed)"""

REVISED_CATALOGUE = """
WITH newest AS (
    SELECT * FROM movie_revisions
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY revised_at DESC, revision_id DESC) = 1)
SELECT r.movie_id, r.title, r.genres, r.revision_id,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN r.title IS DISTINCT FROM m.title OR r.genres IS DISTINCT FROM m.genres THEN 'updated'
            ELSE 'unchanged' END AS action
FROM newest r LEFT JOIN movies m ON m.movie_id = r.movie_id
UNION ALL
SELECT movie_id, title, genres, NULL, 'unchanged'
FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM newest)"""
