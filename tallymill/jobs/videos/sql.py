"""DuckDB reference queries that give the exact expected results of the video jobs."""

from tallymill.functions.sql import parse_finite_decimal, split_nonempty_fields, trimmed

LISTINGS = f"""
    SELECT *, f[1] AS video_id, f[2] AS uploader, coalesce(f[4], '') AS category,
           {parse_finite_decimal(trimmed("f[-1]"))} AS rating
    FROM (SELECT *, {split_nonempty_fields("line", "|")} AS f FROM video_lines) WHERE rating IS NOT NULL
"""

CURRENT_VIDEOS = f"""
    SELECT video_id, uploader, category, rating FROM ({LISTINGS}) WHERE len(f) >= 5
    QUALIFY line_id = max(line_id) OVER (PARTITION BY video_id)
"""

TOP_CATEGORIES = f"""
    SELECT (row_number() OVER (ORDER BY round(avg(rating), 9) DESC, category))::INT AS place,
           category, avg(rating) AS mean_rating
    FROM ({LISTINGS}) GROUP BY category QUALIFY place <= 5
"""

CATEGORY_STATS = f"""
    SELECT category, count(*) AS video_count, count(DISTINCT uploader) AS uploader_count,
           count(*) FILTER (rating = 0) AS unrated_count, avg(rating) AS mean_rating,
           avg(rating) FILTER (rating <> 0) AS rated_mean
    FROM ({CURRENT_VIDEOS}) GROUP BY category
"""

TOP_VIDEOS_PER_CATEGORY = f"""
    SELECT category,
           (row_number() OVER (PARTITION BY category ORDER BY rating DESC, video_id))::INT AS place,
           video_id, uploader, rating
    FROM ({CURRENT_VIDEOS}) QUALIFY place <= 10
"""

TOP_UPLOADERS = f"""
    WITH margins AS (
        SELECT *, rating - avg(rating) OVER (PARTITION BY category) AS margin
        FROM ({CURRENT_VIDEOS}) WHERE rating <> 0
    )
    SELECT (row_number() OVER (ORDER BY round(avg(margin), 9) DESC, uploader))::INT AS place,
           uploader, count(*) AS video_count, avg(rating) AS mean_rating, avg(margin) AS mean_margin
    FROM margins GROUP BY uploader HAVING count(*) >= 5 QUALIFY place <= 20
"""

CATEGORY_FLOWS = f"""
    WITH videos AS (
        FROM ({LISTINGS}) WHERE len(f) >= 5
        QUALIFY line_id = max(line_id) OVER (PARTITION BY video_id)
    ), links AS (
        SELECT DISTINCT video_id AS source, category AS from_category,
               unnest(f[7:len(f) - 1]) AS target
        FROM videos
    )
    SELECT from_category, category AS to_category, count(*) AS link_count,
           count(DISTINCT source) AS source_count, count(DISTINCT target) AS target_count,
           count(*) / sum(count(*)) OVER (PARTITION BY from_category) AS share
    FROM links LEFT JOIN videos ON target = video_id
    WHERE source <> target GROUP BY from_category, category
"""
