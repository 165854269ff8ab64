"""DuckDB batch queries that define the expected final results of the streaming jobs."""

from tallymill.functions.sql import trimmed
from tallymill.jobs.employees.sql import CURRENT_EMPLOYEES
from tallymill.jobs.matrices.sql import DELIVERED_PRODUCT
from tallymill.jobs.products.sql import WITH_RELATIONS
from tallymill.jobs.ratings.sql import VALID_RATINGS
from tallymill.jobs.words.sql import SPACE_SPLIT_TOKENS

_ON_TIME_CONDITION = (
    "rated_at BETWEEN received_at - INTERVAL 24 HOUR AND received_at + INTERVAL 24 HOUR"
)

WORD_ARRIVALS = f"""
    SELECT word, count(*) AS occurrences, min(arrived_at) AS first_arrived_at
    FROM ({SPACE_SPLIT_TOKENS}) GROUP BY word
"""

FANTASY_LEADERBOARD = f"""
    SELECT (row_number() OVER (ORDER BY round(avg(rating), 9) DESC, movie_id))::INT AS place,
           movie_id, title, count(*) AS rating_count, avg(rating) AS mean_rating
    FROM movies JOIN ({VALID_RATINGS}) USING (movie_id)
    WHERE list_contains(string_split({trimmed("genres")}, '|'), 'Fantasy')
    GROUP BY movie_id, title HAVING count(*) >= 5 AND sum(rating) <> 0 QUALIFY place <= 10
"""

RATING_WINDOWS = f"""
    SELECT rated_at::DATE - days_back::INT AS window_start, movie_id, count(*) AS rating_count,
           avg(rating) AS mean_rating
    FROM (SELECT *, unnest(range(7)) AS days_back {VALID_RATINGS} AND {_ON_TIME_CONDITION})
    GROUP BY window_start, movie_id HAVING count(*) >= 3
"""

RATING_SESSIONS = f"""
    WITH marked AS (
        SELECT user_id, rated_at,
               rated_at > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)
                   + INTERVAL 30 MINUTE AS starts
        FROM ratings WHERE user_id IS NOT NULL AND {_ON_TIME_CONDITION}
    )
    SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
           count(*) AS row_count
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY rated_at) AS n
          FROM marked)
    GROUP BY user_id, n
"""

RATING_EVENTS = f"""
    SELECT user_id, movie_id, rated_at, rating, min(received_at) AS received_at
    {VALID_RATINGS} AND user_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL
"""

RATING_DELAYS = """
    SELECT received_at::DATE AS received_date,
           CASE WHEN rated_at IS NULL THEN 'untimed' WHEN rated_at > received_at THEN 'early'
                WHEN rated_at + INTERVAL 24 HOUR < received_at THEN 'late'
                ELSE 'on_time' END AS status,
           count(*) AS row_count,
           floor(max(epoch_us(received_at) - epoch_us(rated_at)) / 1e6)::BIGINT AS max_delay_seconds
    FROM ratings GROUP BY received_date, status
"""

LABELLED_PRODUCTS = f"""{WITH_RELATIONS}
    SELECT p.line_id AS product_line_id, l.line_id AS label_line_id, p.code, product_id, price,
           description
    FROM products p LEFT JOIN labels l
        ON l.code = p.code AND l.arrived_at <= p.arrived_at + INTERVAL 14 DAY
"""

DEPT_PAYROLL = f"""
    SELECT dept_id, count(*) AS headcount, sum(salary)::BIGINT AS payroll, max(salary) AS top_salary
    FROM ({CURRENT_EMPLOYEES}) GROUP BY dept_id
"""

NONZERO_PRODUCT = f"FROM ({DELIVERED_PRODUCT}) WHERE cell_value <> 0"
