"""Map each exact (non-approximate) query to its independent reference SQL."""

from tallymill.jobs.deliveries import queries as deliveries
from tallymill.jobs.deliveries import sql as deliveries_sql
from tallymill.jobs.employees import queries as employees
from tallymill.jobs.employees import sql as employees_sql
from tallymill.jobs.graphs import queries as graphs
from tallymill.jobs.graphs import sql as graphs_sql
from tallymill.jobs.matrices import queries as matrices
from tallymill.jobs.matrices import sql as matrices_sql
from tallymill.jobs.movies import queries as movies
from tallymill.jobs.movies import sql as movies_sql
from tallymill.jobs.products import queries as products
from tallymill.jobs.products import sql as products_sql
from tallymill.jobs.ratings import queries as ratings
from tallymill.jobs.ratings import sql as ratings_sql
from tallymill.jobs.recommend import queries as recommend
from tallymill.jobs.recommend import sql as recommend_sql
from tallymill.jobs.trips import queries as trips
from tallymill.jobs.trips import sql as trips_sql
from tallymill.jobs.videos import queries as videos
from tallymill.jobs.videos import sql as videos_sql
from tallymill.jobs.words import queries as words
from tallymill.jobs.words import sql as words_sql
from tallymill.streaming import queries as streaming
from tallymill.streaming import sql as streaming_sql

STATEMENTS = {
    words.word_count_job: words_sql.WORD_COUNTS,
    words.top_words_per_language: words_sql.TOP_WORDS_PER_LANGUAGE,
    words.word_pair_collocations: words_sql.COLLOCATIONS,
    words.file_keywords: words_sql.FILE_KEYWORDS,
    words.inverted_word_index: words_sql.WORD_INDEX,
    movies.genre_count_job: movies_sql.TRIMMED_GENRE_COUNTS,
    movies.genre_count_untrimmed_job: movies_sql.UNTRIMMED_GENRE_COUNTS,
    movies.top_fantasy_movies_job: movies_sql.TOP_FANTASY_MOVIES,
    movies.movie_catalog_upsert: movies_sql.MERGED_CATALOG,
    movies.top_movies_per_genre: movies_sql.TOP_MOVIES_PER_GENRE,
    movies.genre_decade_cube: movies_sql.GENRE_DECADE_CUBE,
    movies.genre_pair_lift: movies_sql.GENRE_PAIR_LIFT,
    movies.genre_monthly_trend: movies_sql.GENRE_MONTHLY_TREND,
    movies.user_favourite_genre: movies_sql.FAVOURITE_GENRES,
    trips.weekday_trips_job: trips_sql.WEEKDAY_TRIPS,
    trips.weekday_trips_lenient_job: trips_sql.LENIENT_WEEKDAY_TRIPS,
    trips.trip_line_rejects: trips_sql.TRIP_REJECTS,
    trips.trip_days_replace: trips_sql.RESTATED_TRIP_DAYS,
    trips.trip_calendar_rollup: trips_sql.CALENDAR_ROLLUP,
    trips.trip_weekday_pivot: trips_sql.WEEKDAY_PIVOT,
    trips.top_regions_per_month: trips_sql.TOP_REGIONS_PER_MONTH,
    trips.trip_rolling_week: trips_sql.ROLLING_WEEK,
    trips.trip_reporting_gaps: trips_sql.REPORTING_GAPS,
    trips.trip_day_anomalies: trips_sql.DAILY_ANOMALIES,
    videos.top_video_categories_job: videos_sql.TOP_CATEGORIES,
    videos.video_category_stats: videos_sql.CATEGORY_STATS,
    videos.top_videos_per_category: videos_sql.TOP_VIDEOS_PER_CATEGORY,
    videos.top_uploaders: videos_sql.TOP_UPLOADERS,
    videos.related_video_flows: videos_sql.CATEGORY_FLOWS,
    employees.top_salaries_job: employees_sql.TOP_SALARIES,
    employees.employee_distinct_records: employees_sql.DISTINCT_RECORDS,
    employees.top_salaries_per_dept: employees_sql.TOP_SALARIES_PER_DEPT,
    employees.dept_salary_stats: employees_sql.DEPT_SALARY_STATS,
    employees.salary_global_rank: employees_sql.SALARY_RANKING,
    employees.department_moves: employees_sql.DEPARTMENT_TRANSFERS,
    products.product_code_joins_job: products_sql.CODE_JOINS,
    products.product_lookup_job: products_sql.PRODUCT_LOOKUP,
    products.product_sorted_join_job: products_sql.SORTED_JOIN,
    products.relation_secondary_sort: products_sql.CODE_SEQUENCES,
    products.relation_key_audit: products_sql.JOIN_KEY_AUDIT,
    products.code_price_summary: products_sql.CODE_PRICE_SUMMARY,
    products.product_price_history: products_sql.PRICE_HISTORY,
    matrices.matrix_multiply_job: matrices_sql.DELIVERED_PRODUCT,
    matrices.matrix_transpose: matrices_sql.TRANSPOSE,
    matrices.matrix_elementwise: matrices_sql.ELEMENTWISE,
    matrices.matrix_chain_vector: matrices_sql.CHAIN_VECTOR,
    matrices.matrix_product_row_top: matrices_sql.TOP_PRODUCT_ENTRIES_PER_ROW,
    matrices.dense_gram_matrix: matrices_sql.GRAM_MATRIX,
    matrices.dense_matrix_product: matrices_sql.DENSE_PRODUCT,
    deliveries.input_file_profile: deliveries_sql.FILE_PROFILES,
    deliveries.rejected_line_summary: deliveries_sql.REJECT_SUMMARY,
    ratings.rating_lines_load: ratings_sql.LOADED_RATINGS,
    ratings.current_ratings_merge: ratings_sql.CURRENT_RATINGS,
    ratings.movie_totals_refresh: ratings_sql.MOVIE_TOTALS,
    ratings.movie_rating_summary: ratings_sql.MOVIE_SUMMARIES,
    ratings.movie_rating_sequence: ratings_sql.RATING_SEQUENCES,
    ratings.movie_rating_mismatches: ratings_sql.RATING_MISMATCHES,
    ratings.weighted_movie_chart: ratings_sql.BAYESIAN_RANKING,
    ratings.rater_cohort_retention: ratings_sql.COHORT_RETENTION,
    ratings.rating_bias_fit: ratings_sql.ADJUSTED_MEANS,
    recommend.similar_movies: recommend_sql.SIMILAR_MOVIES,
    recommend.neighbour_recommendations: recommend_sql.NEIGHBOUR_RECOMMENDATIONS,
    recommend.frequent_movie_sets: recommend_sql.FREQUENT_MOVIE_SETS,
    graphs.matrix_pagerank: graphs_sql.PAGERANK,
    graphs.matrix_components: graphs_sql.COMPONENTS,
    graphs.matrix_shortest_paths: graphs_sql.SHORTEST_PATHS_TO_HUB,
    graphs.matrix_triangle_counts: graphs_sql.TRIANGLE_COUNTS,
    streaming.stream_word_count: streaming_sql.WORD_ARRIVALS,
    streaming.stream_weekday_trips: trips_sql.WEEKDAY_TOTALS,
    streaming.stream_top_fantasy_movies: streaming_sql.FANTASY_LEADERBOARD,
    streaming.stream_late_ratings: streaming_sql.RATING_DELAYS,
    streaming.stream_dept_payroll: streaming_sql.DEPT_PAYROLL,
    streaming.stream_matrix_product: streaming_sql.NONZERO_PRODUCT,
    streaming.stream_rating_windows: streaming_sql.RATING_WINDOWS,
    streaming.stream_rating_sessions: streaming_sql.RATING_SESSIONS,
    streaming.stream_rating_dedup: streaming_sql.RATING_EVENTS,
    streaming.stream_product_code_join: streaming_sql.LABELLED_PRODUCTS,
}
