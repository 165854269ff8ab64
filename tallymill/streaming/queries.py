"""Queries that run each streaming job to completion over the tables in a data directory.

Each source table is replayed in arrival order over several batches, with a restart between batches.
"""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.sizing import session_settings, estimate_partition_count
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table
from tallymill.streaming.activity import RatingSessionStream, RatingWindowStream
from tallymill.streaming.intake import LateRatingStream, RatingDedupStream
from tallymill.streaming.job import StreamJob
from tallymill.streaming.labelling import ProductLabelStream
from tallymill.streaming.matrix import MatrixProductStream
from tallymill.streaming.payroll import DeptPayrollStream
from tallymill.streaming.sources import replay
from tallymill.streaming.totals import (
    GenreLeaderboardStream,
    WeekdayTripStream,
    WordCountStream,
)


def _run_replay(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    df = read_table(job.spark, data_dir, table)
    arrival_col = "arrived_at" if "arrived_at" in df.columns else "received_at"
    # Each state partition costs one commit per batch, so use fewer partitions for small tables.
    with session_settings(
        job.spark, {"spark.sql.shuffle.partitions": str(estimate_partition_count(df))}
    ):
        for stream in replay(df, arrival_col, f"{job.path}/replay"):
            job.catch_up(stream)
    return job.result()


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text lines and return each word's count and first arrival time."""
    job = WordCountStream(spark, make_temp_path(spark, "word_counts"))
    return _run_replay(job, data_dir, "text_lines")


def stream_weekday_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the trip lines and return trip and vehicle totals per region and weekday."""
    job = WeekdayTripStream(spark, make_temp_path(spark, "weekday_trips"))
    return _run_replay(job, data_dir, "trip_lines")


def stream_top_fantasy_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ratings and return the final leaderboard of Fantasy movies."""
    movies = read_table(spark, data_dir, "movies")
    job = GenreLeaderboardStream(spark, make_temp_path(spark, "leaderboard"), movies)
    return _run_replay(job, data_dir, "ratings")


def stream_late_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, early and untimed ratings per received date."""
    job = LateRatingStream(spark, make_temp_path(spark, "late_ratings"))
    return _run_replay(job, data_dir, "ratings")


def stream_dept_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the employee lines and return headcount, payroll and top salary per department."""
    job = DeptPayrollStream(spark, make_temp_path(spark, "payroll"))
    return _run_replay(job, data_dir, "employee_lines")


def stream_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the matrix lines and return the non-zero entries of the final product."""
    job = MatrixProductStream(spark, make_temp_path(spark, "matrix_product"))
    return _run_replay(job, data_dir, "matrix_lines")


def stream_rating_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movies with at least three on-time ratings in a seven-day sliding window."""
    job = RatingWindowStream(spark, make_temp_path(spark, "rating_windows"))
    return _run_replay(job, data_dir, "ratings")


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's on-time ratings."""
    job = RatingSessionStream(spark, make_temp_path(spark, "rating_sessions"))
    return _run_replay(job, data_dir, "ratings")


def stream_rating_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate complete ratings, keeping the earliest received time of each."""
    job = RatingDedupStream(spark, make_temp_path(spark, "rating_events"))
    return _run_replay(job, data_dir, "ratings")


def stream_product_code_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each product on ``code`` to the labels that arrived at most two weeks after it."""
    job = ProductLabelStream(spark, make_temp_path(spark, "labelled_products"))
    return _run_replay(job, data_dir, "relation_lines")
