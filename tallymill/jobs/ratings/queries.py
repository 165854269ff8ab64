"""Entry points that run the rating jobs against a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.ratings import biases, cohorts, loads, summaries
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table, read_tables

# Backtests of rating models hold out the last quarter of 2023.
MODEL_CUTOFF = date(2023, 10, 1)


def rating_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid incoming ratings into a typed table partitioned by month."""
    lines = read_table(spark, data_dir, "movie_lines")
    return loads.load_ratings(lines, make_temp_path(spark, "loaded_ratings"))


def current_ratings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge stored and incoming ratings, keeping the latest per user and movie."""
    ratings, lines = read_tables(spark, data_dir, "ratings", "movie_lines")
    return loads.merge_current_ratings(
        ratings, lines, make_temp_path(spark, "current_ratings")
    )


def movie_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh each movie's rating count and mean from stored and incoming ratings."""
    ratings, lines = read_tables(spark, data_dir, "ratings", "movie_lines")
    return loads.refresh_movie_totals(
        ratings, lines, make_temp_path(spark, "movie_totals")
    )


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, rater count, mean and median for each movie in the catalog."""
    return summaries.summarize_movies(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def movie_rating_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ratings in chronological order with a running mean."""
    return summaries.compute_running_mean_ratings(
        read_table(spark, data_dir, "ratings")
    )


def movie_rating_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie IDs that are missing from the catalog, are unrated or have only zero ratings."""
    return summaries.find_rating_mismatches(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def weighted_movie_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 movies by Bayesian average, which shrinks toward the global mean."""
    return summaries.rank_by_bayesian_average(
        *read_tables(spark, data_dir, "movies", "ratings")
    )


def rating_sample_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted random sample of up to 20 ratings per movie."""
    return summaries.sample_ratings_per_movie(read_table(spark, data_dir, "ratings"))


def rater_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first rating."""
    return cohorts.compute_cohort_retention(read_table(spark, data_dir, "ratings"))


def rating_bias_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie means adjusted for user bias and user means adjusted for movie bias."""
    return biases.BiasModel.fit(read_table(spark, data_dir, "ratings")).adjusted_means()


def rating_prediction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual ratings for the holdout quarter, training on earlier data."""
    ratings = read_table(spark, data_dir, "ratings")
    return biases.backtest_rating_predictions(
        ratings, make_temp_path(spark, "biases"), MODEL_CUTOFF
    )
