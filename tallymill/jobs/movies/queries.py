"""Entry points that run the movie and genre jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.movies import (
    audience,
    best_of_genre,
    catalog,
    classifier,
    genre_counts,
    genres,
)
from tallymill.jobs.movies.records import FANTASY
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table, read_tables


def genre_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each trimmed genre in the movie files and write a sorted text report."""
    lines = read_table(spark, data_dir, "movie_lines")
    return genre_counts.write_genre_counts(
        spark, lines, make_temp_path(spark, "genre_counts")
    )


def genre_count_untrimmed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each untrimmed genre in the movie files and write a text report."""
    lines = read_table(spark, data_dir, "movie_lines")
    return genre_counts.write_untrimmed_genre_counts(
        spark, lines, make_temp_path(spark, "spellings")
    )


def top_fantasy_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten highest-rated Fantasy movies in the input files and write a text report."""
    lines = read_table(spark, data_dir, "movie_lines")
    return best_of_genre.write_top_genre_movies(
        spark, lines, make_temp_path(spark, "top_fantasy")
    )


def movie_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming movie files into the catalog and return it with each row's merge outcome."""
    movies, lines = read_tables(spark, data_dir, "movies", "movie_lines")
    return catalog.upsert_catalog(movies, lines, make_temp_path(spark, "catalog"))


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies in each genre."""
    return genres.get_top_movies_per_genre(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies and ratings by genre and release decade, with subtotals."""
    return genres.build_genre_decade_cube(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def genre_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift (observed over expected co-occurrence) of each genre pair."""
    return genres.compute_genre_pair_lift(read_table(spark, data_dir, "movies"))


def genre_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly rating count and mean rating for each genre."""
    return genres.compute_genre_monthly_trend(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def user_favourite_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most-liked genre."""
    return genres.find_favourite_genres(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct raters per genre, by year and overall, from persisted sketches."""
    movies, ratings = read_tables(spark, data_dir, "movies", "ratings")
    return audience.write_genre_audience(
        movies, ratings, make_temp_path(spark, "audience_sketches")
    )


def fantasy_tag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each movie is Fantasy from its title."""
    scores = classifier.predict_genre_scores(
        read_table(spark, data_dir, "movies"), FANTASY
    )
    return scores.withColumnRenamed("has_genre", "is_fantasy")
