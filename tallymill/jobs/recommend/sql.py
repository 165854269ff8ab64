"""Exact, brute-force DuckDB reference queries for the similarity and recommendation jobs."""

_SEEN_MOVIES = """
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
"""

SIMILAR_MOVIES = """
    WITH entries AS (
        SELECT user_id, movie_id, avg(rating) AS v,
               sqrt(sum(avg(rating) ** 2) OVER (PARTITION BY movie_id)) AS norm
        FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating > 0 AND rating <= 5
        GROUP BY user_id, movie_id
    ), pairs AS (
        SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS common_raters,
               sum(a.v * b.v) / max(a.norm * b.norm) AS similarity
        FROM entries a JOIN entries b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 3
    )
    SELECT movie_id,
           (row_number() OVER (PARTITION BY movie_id
               ORDER BY round(similarity, 9) DESC, other_movie_id))::INT AS place,
           other_movie_id, common_raters, similarity
    FROM pairs QUALIFY place <= 10
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
    WITH liked AS ({_SEEN_MOVIES} AND rating BETWEEN 4 AND 5), neighbours AS (
        SELECT a.movie_id, b.movie_id AS neighbour, count(*) AS overlap
        FROM liked a JOIN liked b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id HAVING count(*) >= 2
        QUALIFY row_number() OVER (PARTITION BY a.movie_id ORDER BY count(*) DESC, b.movie_id) <= 10
    ), scores AS (
        SELECT user_id, neighbour AS movie_id, sum(overlap)::BIGINT AS score
        FROM liked JOIN neighbours USING (movie_id) GROUP BY user_id, neighbour
    )
    SELECT user_id,
           (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id))::INT AS place,
           movie_id, score
    FROM scores ANTI JOIN ({_SEEN_MOVIES}) USING (user_id, movie_id) QUALIFY place <= 5
"""

FREQUENT_MOVIE_SETS = f"""
    WITH seen AS ({_SEEN_MOVIES}), baskets AS (SELECT count(DISTINCT user_id) AS n FROM seen),
    common AS (FROM seen QUALIFY count(*) OVER (PARTITION BY movie_id) * 100 >= (FROM baskets)),
    pairs AS (
        SELECT user_id, a.movie_id AS movie_a, b.movie_id AS movie_b
        FROM common a JOIN common b USING (user_id) WHERE a.movie_id < b.movie_id
    )
    SELECT movie_a, movie_b, movie_c, count(*) AS user_count, count(*) / (FROM baskets) AS support
    FROM (SELECT movie_a, movie_b, NULL::BIGINT AS movie_c FROM pairs
          UNION ALL SELECT movie_a, movie_b, movie_id
          FROM pairs JOIN common USING (user_id) WHERE movie_id > movie_b)
    GROUP BY movie_a, movie_b, movie_c HAVING count(*) >= 5 AND count(*) * 100 >= (FROM baskets)
"""

ALL_SIMILAR_RATERS = f"""
    WITH active AS (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM ({_SEEN_MOVIES}) QUALIFY size >= 20
    )
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS common_movies,
           count(*) / (max(a.size + b.size) - count(*)) AS similarity
    FROM active a JOIN active b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
    GROUP BY a.user_id, b.user_id HAVING similarity >= 0.6
"""
