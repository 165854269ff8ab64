"""Genre analytics over the movie catalog and its ratings.

A movie can have several genres, so ratings are aggregated per movie before the genres are exploded.
This also prevents very popular movies from skewing the joins.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_prepend,
    coalesce,
    col,
    count_if,
    explode,
    grouping,
    lag,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from tallymill.functions.dates import month_start
from tallymill.functions.numbers import rounded_sort_key
from tallymill.functions.text import trimmed
from tallymill.jobs.movies.records import distinct_genres, extract_movie_genres
from tallymill.jobs.ratings.records import (
    filter_eligible_movies,
    get_liked_movies,
    aggregate_rating_totals,
)
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.plans.workspace import materialize, materialize_with_metrics


def _explode_genres_with_total(genres: Column) -> Column:
    """Explode to one row per genre, plus a null-genre row so that totals count each movie once."""
    return explode(array_prepend(genres, lit(None))).alias("genre")


def _rating_aggregates() -> list[Column]:
    count = coalesce(F.sum("rating_count"), lit(0))
    return [
        count.alias("rating_count"),
        try_divide(F.sum("points"), count).alias("mean_rating"),
    ]


def get_top_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, k: int = 10, min_ratings: int = 5
) -> DataFrame:
    """Return each genre's top ``k`` movies by mean rating, requiring at least ``min_ratings``."""
    rated_movies = movies.join(
        filter_eligible_movies(aggregate_rating_totals(ratings), min_ratings),
        "movie_id",
    )
    movie_genres = rated_movies.withColumn("genre", explode(distinct_genres())).drop(
        "genres"
    )
    return top_per_group(
        movie_genres, ["genre"], [rounded_sort_key("mean_rating").desc(), "movie_id"], k
    )


def build_genre_decade_cube(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade. Subtotals count each movie once.

    The decade comes from the year in parentheses at the end of the title, and is null if missing.
    The ``grain`` column distinguishes a missing decade from the null in a subtotal row.
    """
    year = regexp_extract(trimmed("title"), r"\(([0-9]{4})\)\z", 1).try_cast("int")
    movie_genres = movies.join(
        aggregate_rating_totals(ratings), "movie_id", "left"
    ).select(
        _explode_genres_with_total(distinct_genres()),
        (year - year % 10).alias("decade"),
        "rating_count",
        "points",
    )
    cube = movie_genres.groupingSets(
        [("genre", "decade"), ("genre",)], "genre", "decade"
    ).agg(
        (grouping("decade") == 0).alias("by_decade"),
        F.count("*").alias("movie_count"),
        *_rating_aggregates(),
    )
    by_genre = col("genre").isNotNull()
    by_decade = col("by_decade")
    grain = (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
        .otherwise("total")
    )
    return cube.select(grain.alias("grain"), "*").drop("by_decade")


def compute_genre_pair_lift(movies: DataFrame) -> DataFrame:
    """Compute the movie count and lift (observed / expected) for each co-occurring genre pair.

    Movies are grouped by genre set first, so pairs are generated once per distinct set rather than
    once per movie.
    """
    genre_sets = extract_movie_genres(movies).groupBy(
        sort_array("genres").alias("genres")
    )
    genre_sets, metrics = materialize_with_metrics(
        genre_sets.agg(F.count("*").alias("movies")), total=F.sum("movies")
    )
    exploded = genre_sets.select("*", posexplode("genres").alias("position", "genre_a"))
    genre_counts = exploded.groupBy("genre_a").agg(F.sum("movies"))
    remaining_genres = F.slice("genres", col("position") + 2, size("genres"))
    pairs = (
        exploded.withColumn("genre_b", explode(remaining_genres))
        .groupBy("genre_a", "genre_b")
        .agg(F.sum("movies").alias("movie_count"))
    )
    for genre_col in ("genre_a", "genre_b"):
        pairs = pairs.join(genre_counts.toDF(genre_col, f"{genre_col}_size"), genre_col)
    expected_count = col("genre_a_size") / lit(metrics["total"]) * col("genre_b_size")
    lift = col("movie_count") / expected_count
    return pairs.select("genre_a", "genre_b", "movie_count", lift.alias("lift"))


def compute_genre_monthly_trend(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each genre's monthly rating count, mean, share of ratings and previous month's mean.

    A rating counts towards each of its movie's genres but only once in the monthly total, so a
    month's shares can sum to more than 1.
    """
    ratings_with_month = ratings.withColumn("month_start", month_start(col("rated_at")))
    monthly_stats = materialize(
        aggregate_rating_totals(
            ratings_with_month.dropna(subset=["rated_at"]), "month_start"
        )
        .join(extract_movie_genres(movies), "movie_id")
        .select("*", _explode_genres_with_total(col("genres")))
        .groupBy("genre", "month_start")
        .agg(*_rating_aggregates())
    )
    monthly_totals = monthly_stats.where("genre IS NULL").selectExpr(
        "month_start", "rating_count AS total"
    )
    genre_window = Window.partitionBy("genre").orderBy("month_start")
    has_previous_month = lag("month_start").over(genre_window) == add_months(
        "month_start", -1
    )
    return (
        monthly_stats.where("genre IS NOT NULL")
        .join(monthly_totals, "month_start")
        .select(
            *monthly_stats.columns,
            (col("rating_count") / col("total")).alias("share"),
            when(has_previous_month, lag("mean_rating").over(genre_window)).alias(
                "previous_mean"
            ),
        )
    )


def find_favourite_genres(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the most common genre among each user's liked movies, breaking ties by genre name."""
    liked_movies = lookup_join(
        get_liked_movies(ratings), extract_movie_genres(movies), "movie_id"
    )
    # Each movie has exactly one genre at position 0, so counting those rows counts each movie once.
    user_genre_counts = (
        liked_movies.select("user_id", posexplode("genres").alias("position", "genre"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("*").alias("liked"), count_if(col("position") == 0).alias("movies")
        )
    )
    return user_genre_counts.groupBy("user_id").agg(
        min_by("genre", struct(-col("liked"), "genre")).alias("genre"),
        F.max("liked").alias("liked_in_genre"),
        F.sum("movies").alias("liked_total"),
    )
