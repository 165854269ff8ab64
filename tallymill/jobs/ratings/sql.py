"""DuckDB reference queries that compute the exact results of the rating jobs."""

from tallymill.functions.sql import parse_digits, parse_finite_decimal, trimmed

SPLIT_LINES = """
    SELECT line_id, contains(file_name, 'movies.dat') AS is_movie, string_split(line, '::') AS f
    FROM movie_lines
"""

VALID_RATINGS = "FROM ratings WHERE movie_id IS NOT NULL AND rating BETWEEN 0 AND 5"

LOADED_RATINGS = f"""
    SELECT *, strftime(rated_at, '%Y-%m') AS rated_month
    FROM (SELECT line_id, {parse_digits(trimmed("f[1]"))} AS user_id,
                 {parse_digits(trimmed("f[2]"))} AS movie_id,
                 {parse_finite_decimal(trimmed("f[3]"))} AS rating,
                 make_timestamp({parse_digits(trimmed("f[4]"), 10)} * 1000000) AS rated_at
          FROM ({SPLIT_LINES}) WHERE NOT is_movie)
    WHERE COLUMNS(*) IS NOT NULL AND rating BETWEEN 0 AND 5
"""

_COMBINED_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at, 'delivered' AS origin FROM ({LOADED_RATINGS})
    UNION ALL SELECT user_id, movie_id, rating, rated_at, 'stored' {VALID_RATINGS}
"""

CURRENT_RATINGS = f"""
    FROM ({_COMBINED_RATINGS}) WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, origin, rating DESC) = 1
"""

MOVIE_TOTALS = f"""
    SELECT movie_id, count(*) AS rating_count,
           count(*) FILTER (origin = 'delivered') AS delivered_count, avg(rating) AS mean_rating
    FROM ({_COMBINED_RATINGS}) GROUP BY movie_id
"""

MOVIE_SUMMARIES = f"""
    SELECT movie_id, title, count(rating) AS rating_count, count(DISTINCT user_id) AS rater_count,
           avg(rating) AS mean_rating, median(rating) AS median_rating
    FROM movies LEFT JOIN ({VALID_RATINGS}) USING (movie_id) GROUP BY movie_id, title
"""

RATING_SEQUENCES = f"""
    SELECT movie_id, row_number() OVER w AS seq, rated_at, user_id, rating,
           avg(rating) OVER w AS running_mean
    {VALID_RATINGS} AND rated_at IS NOT NULL
    WINDOW w AS (
        PARTITION BY movie_id ORDER BY rated_at, user_id NULLS LAST, rating ROWS UNBOUNDED PRECEDING
    )
"""

RATING_MISMATCHES = f"""
    SELECT movie_id,
           CASE WHEN m.movie_id IS NULL THEN 'unknown_movie' WHEN n IS NULL THEN 'unrated'
                WHEN best = 0 THEN 'zero_sum' END AS problem,
           title, coalesce(n, 0) AS rating_count
    FROM movies m FULL JOIN (
        SELECT movie_id, count(*) AS n, max(rating) AS best {VALID_RATINGS} GROUP BY movie_id
    ) USING (movie_id)
    WHERE problem IS NOT NULL
"""

BAYESIAN_RANKING = f"""
    WITH known AS (FROM movies JOIN ({VALID_RATINGS}) USING (movie_id)), scored AS (
        SELECT movie_id, title, count(*) AS rating_count, avg(rating) AS mean_rating,
               (sum(rating) + 25 * (SELECT avg(rating) FROM known)) / (count(*) + 25) AS score
        FROM known GROUP BY movie_id, title
    )
    SELECT (row_number() OVER (ORDER BY round(score, 9) DESC, movie_id))::INT AS place, *
    FROM scored QUALIFY place <= 50
"""


def _build_bias_step_cte(step: int, fitted_key: str, fixed_key: str) -> str:
    """Build the ``biases_<step>`` CTE, which fits user or movie biases given the previous step."""
    return f""", biases_{step} AS MATERIALIZED (
        SELECT {fitted_key} AS id, count(*) AS n,
               sum(rating - (FROM mean) - bias) / (count(*) + 3) AS bias
        FROM rated JOIN biases_{step - 1} ON id = {fixed_key} GROUP BY {fitted_key}
    )"""


_BIAS_STEPS = "".join(
    _build_bias_step_cte(step, *keys)
    for step, keys in enumerate(
        [("movie_id", "user_id"), ("user_id", "movie_id")] * 10, 1
    )
)

ADJUSTED_MEANS = f"""
    WITH rated AS ({VALID_RATINGS} AND user_id IS NOT NULL),
    mean AS (SELECT avg(rating) FROM rated),
    biases_0 AS (SELECT DISTINCT user_id AS id, 0 AS bias FROM rated){_BIAS_STEPS}
    SELECT kind, id AS entity_id, n AS rating_count, (FROM mean) + bias AS adjusted_mean
    FROM (SELECT 'movie' AS kind, * FROM biases_19 UNION ALL SELECT 'user', * FROM biases_20)
"""

COHORT_RETENTION = """
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS active_month
        FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
    ), members AS (
        SELECT user_id, min(active_month) AS cohort_month,
               count(*) OVER (PARTITION BY min(active_month)) AS cohort_size
        FROM active GROUP BY user_id
    )
    SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
           cohort_size, count(*) AS active_users, count(*) / cohort_size AS retention
    FROM active JOIN members USING (user_id) GROUP BY cohort_month, active_month, cohort_size
"""
