"""DuckDB reference queries that compute exact results for the movie and genre jobs."""

from tallymill.functions.sql import (
    parse_digits,
    parse_finite_decimal,
    split_nonempty_fields,
    trimmed,
)
from tallymill.jobs.ratings.sql import VALID_RATINGS, SPLIT_LINES

_FROM_VALID_LISTINGS = (
    f"FROM ({SPLIT_LINES}) WHERE len(list_filter(f[3:], lambda piece: piece <> '')) > 0"
)

_GENRE_MENTIONS = f"SELECT unnest({split_nonempty_fields('f[3]', '|')}) AS spelling {_FROM_VALID_LISTINGS} AND is_movie"

MOVIE_GENRES = f"""
    SELECT DISTINCT movie_id, {trimmed("piece")} AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies) WHERE genre <> ''
"""

TRIMMED_GENRE_COUNTS = f"""
    SELECT genre, count(*) AS mentions, concat(genre, chr(9), count(*)) AS out_line
    FROM (SELECT {trimmed("spelling")} AS genre FROM ({_GENRE_MENTIONS})) GROUP BY genre
"""

UNTRIMMED_GENRE_COUNTS = f"""
    SELECT spelling AS genre, count(*) AS mentions, concat(spelling, ' ', count(*)) AS out_line
    FROM ({_GENRE_MENTIONS}) GROUP BY spelling
"""

TOP_FANTASY_MOVIES = f"""
    WITH fantasy AS (
        SELECT {trimmed("f[1]")} AS movie_id, max(f[2]) AS title
        {_FROM_VALID_LISTINGS} AND is_movie AND list_contains(string_split({trimmed("f[3]")}, '|'), 'Fantasy')
        GROUP BY movie_id
    ), marks AS (
        SELECT f[2] AS movie_id, {parse_finite_decimal(trimmed("f[3]"))} AS rating
        {_FROM_VALID_LISTINGS} AND NOT is_movie
    )
    SELECT (row_number() OVER (ORDER BY round(avg(rating), 9) DESC, movie_id))::INT AS place,
           movie_id, title, avg(rating) AS mean_rating
    FROM fantasy JOIN marks USING (movie_id)
    GROUP BY movie_id, title HAVING sum(rating) <> 0 QUALIFY place <= 10
"""

MERGED_CATALOG = f"""
    WITH delivered AS (
        SELECT {parse_digits(trimmed("f[1]"))} AS movie_id, f[2] AS title, f[3] AS genres
        FROM ({SPLIT_LINES}) WHERE is_movie AND len(f) >= 3 AND movie_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY movie_id)
    )
    SELECT movie_id, coalesce(d.title, m.title) AS title, coalesce(d.genres, m.genres) AS genres,
           CASE WHEN m.movie_id IS NULL THEN 'inserted'
                WHEN d.movie_id IS NULL OR (d.title = m.title AND d.genres = m.genres)
                THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM movies m FULL JOIN delivered d USING (movie_id)
"""

TOP_MOVIES_PER_GENRE = f"""
    SELECT genre,
           (row_number() OVER (
               PARTITION BY genre ORDER BY round(avg(rating), 9) DESC, movie_id))::INT AS place,
           movie_id, title, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM movies JOIN ({MOVIE_GENRES}) USING (movie_id) JOIN ({VALID_RATINGS}) USING (movie_id)
    GROUP BY genre, movie_id, title HAVING count(*) >= 5 AND sum(rating) <> 0 QUALIFY place <= 10
"""

_CUBE_MEASURES = """
    count(DISTINCT movie_id) AS movie_count, count(rating) AS rating_count,
    avg(rating) AS mean_rating
"""

GENRE_DECADE_CUBE = rf"""
    WITH rated AS (
        SELECT movie_id, rating, 10 * (
            TRY_CAST(regexp_extract({trimmed("title")}, '\((\d\d\d\d)\)$', 1) AS INT) // 10
        ) AS decade
        FROM movies LEFT JOIN ({VALID_RATINGS}) USING (movie_id)
    ), tagged AS (FROM rated JOIN ({MOVIE_GENRES}) USING (movie_id))
    SELECT 'genre_decade' AS grain, genre, decade, {_CUBE_MEASURES} FROM tagged GROUP BY ALL
    UNION ALL SELECT 'genre', genre, NULL, {_CUBE_MEASURES} FROM tagged GROUP BY genre
    UNION ALL SELECT 'decade', NULL, decade, {_CUBE_MEASURES} FROM rated GROUP BY decade
    UNION ALL SELECT 'total', NULL, NULL, {_CUBE_MEASURES} FROM rated HAVING count(*) > 0
"""

GENRE_PAIR_LIFT = f"""
    WITH tags AS (SELECT *, count(*) OVER (PARTITION BY genre) AS size FROM ({MOVIE_GENRES}))
    SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movie_count,
           count(*) * (SELECT count(DISTINCT movie_id) FROM tags) / (a.size * b.size) AS lift
    FROM tags a JOIN tags b ON a.movie_id = b.movie_id AND a.genre < b.genre
    GROUP BY a.genre, b.genre, a.size, b.size
"""

GENRE_MONTHLY_TREND = f"""
    WITH tags AS ({MOVIE_GENRES}), dated AS (
        SELECT movie_id, rating, date_trunc('month', rated_at)::DATE AS month_start,
               count(*) OVER (PARTITION BY month_start) AS total
        FROM ({VALID_RATINGS}) SEMI JOIN tags USING (movie_id) WHERE rated_at IS NOT NULL
    ), monthly AS (
        SELECT genre, month_start, count(*) AS rating_count, avg(rating) AS mean_rating,
               count(*) / max(total) AS share
        FROM dated JOIN tags USING (movie_id) GROUP BY genre, month_start
    )
    SELECT m.*, p.mean_rating AS previous_mean
    FROM monthly m LEFT JOIN monthly p
        ON p.genre = m.genre AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

FAVOURITE_GENRES = f"""
    WITH liked AS (
        SELECT DISTINCT user_id, movie_id, genre FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id)
        WHERE user_id IS NOT NULL AND rating BETWEEN 4 AND 5
    ), totals AS (SELECT user_id, count(DISTINCT movie_id) AS liked_total FROM liked GROUP BY ALL)
    SELECT user_id, genre, count(*) AS liked_in_genre, liked_total
    FROM liked JOIN totals USING (user_id) GROUP BY user_id, genre, liked_total
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, genre) = 1
"""

EXACT_GENRE_AUDIENCE = f"""
    SELECT genre, year(rated_at)::INT AS rated_year, count(*) AS row_count,
           count(DISTINCT user_id) AS audience
    FROM ratings JOIN ({MOVIE_GENRES}) USING (movie_id)
    WHERE user_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY genre, ROLLUP (rated_year)
"""
