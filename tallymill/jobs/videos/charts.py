"""Rankings and summaries of video listings. Categories are compared without normalization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    when,
)

from tallymill.functions.numbers import rounded_sort_key
from tallymill.functions.text import format_template
from tallymill.jobs.videos.records import get_current_videos, parse_videos
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_k, top_per_group
from tallymill.plans.workspace import materialize
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def top_categories(listings_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by mean listing rating; a null category becomes ``''``."""
    category = coalesce("category", lit("")).alias("category")
    means_df = listings_df.groupBy(category).agg(avg("rating").alias("mean_rating"))
    return top_k(means_df, [rounded_sort_key("mean_rating").desc(), "category"], k)


def write_top_video_categories(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    k: int = 5,
    *,
    strict: bool = False
) -> DataFrame:
    """Find the video categories with the highest mean rating in video files.

    Writes ``category<tab>mean`` lines, highest mean last, overwriting any existing report. Lines
    that do not end in a rating are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_videos(read_lines(spark, source))
    line = format_template("{}\t{}", "category", "mean_rating")
    report = TextReport(output_path, line, order=[desc("place")], replace=True)
    return report.publish(
        top_categories(parsed.accepted, k), parsed.rejected, strict=strict
    )


def compute_category_stats(lines: DataFrame) -> DataFrame:
    """Compute video counts, uploader counts and mean ratings per category.

    Uses each video's latest listing. A rating of 0 means unrated; ``rated_mean`` excludes those.
    """
    rating = col("rating")
    return (
        get_current_videos(lines)
        .groupBy("category")
        .agg(
            count("*").alias("video_count"),
            count_distinct("uploader").alias("uploader_count"),
            count_if(rating == 0).alias("unrated_count"),
            avg(rating).alias("mean_rating"),
            avg(when(rating != 0, rating)).alias("rated_mean"),
        )
    )


def get_top_videos_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated videos per category, using each video's latest listing."""
    return top_per_group(
        get_current_videos(lines), ["category"], [desc("rating"), "video_id"], k
    )


def get_top_uploaders(lines: DataFrame, k: int = 20, min_videos: int = 5) -> DataFrame:
    """Return the top ``k`` uploaders by their rated videos' mean margin over the category mean.

    Subtracting the category mean avoids bias towards uploaders in highly rated categories.
    """
    uploader_category_df = materialize(
        get_current_videos(lines)
        .where("rating <> 0")
        .groupBy("uploader", "category")
        .agg(count("*").alias("videos"), F.sum("rating").alias("points"))
    )
    mean_rating = F.sum("points") / F.sum("videos")
    categories_df = uploader_category_df.groupBy("category").agg(
        mean_rating.alias("category_mean")
    )
    expected_rating = F.sum(col("videos") * col("category_mean")) / F.sum("videos")
    uploaders_df = (
        lookup_join(uploader_category_df, categories_df, "category")
        .groupBy("uploader")
        .agg(
            F.sum("videos").alias("video_count"),
            mean_rating.alias("mean_rating"),
            (mean_rating - expected_rating).alias("mean_margin"),
        )
        .where(col("video_count") >= min_videos)
    )
    return top_k(uploaders_df, [rounded_sort_key("mean_margin").desc(), "uploader"], k)
