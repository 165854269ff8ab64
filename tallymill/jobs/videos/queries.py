"""Entry points that run the video jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.videos import charts, flows, model
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table

# The backtest holds out videos first listed on or after this date.
MODEL_CUTOFF = date(2024, 3, 5)


def top_video_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five video categories by mean rating and write them as a text report."""
    lines = read_table(spark, data_dir, "video_lines")
    return charts.write_top_video_categories(
        spark, lines, make_temp_path(spark, "top_categories")
    )


def video_category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video counts, uploader counts and mean ratings per category."""
    return charts.compute_category_stats(read_table(spark, data_dir, "video_lines"))


def top_videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated videos per category."""
    return charts.get_top_videos_per_category(
        read_table(spark, data_dir, "video_lines")
    )


def top_uploaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty uploaders by mean rating margin over the category mean."""
    return charts.get_top_uploaders(read_table(spark, data_dir, "video_lines"))


def related_video_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count related-video links per source and target category, including dead links."""
    return flows.compute_category_flows(read_table(spark, data_dir, "video_lines"))


def video_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier videos and return predicted and actual ratings for the holdout set."""
    lines = read_table(spark, data_dir, "video_lines")
    return model.backtest_video_ratings(
        lines, make_temp_path(spark, "video_model"), MODEL_CUTOFF
    )
