"""Approximate distinct user counts per genre using mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    year,
)

from tallymill.jobs.movies.records import extract_movie_genres
from tallymill.sinks.tables import write_table

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_SKETCH_BITS = 14


def audience_sketches(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the exact ``row_count`` and a ``sketch`` of user IDs per genre and rating year."""
    movie_sketches = (
        ratings.dropna(subset=["user_id", "rated_at"])
        .groupBy("movie_id", year("rated_at").alias("rated_year"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("user_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return (
        movie_sketches.join(extract_movie_genres(movies), "movie_id")
        .withColumn("genre", explode("genres"))
        .groupBy("genre", "rated_year")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_audience_union() -> Column:
    """Return an aggregate expression that merges sketches and estimates the distinct user count."""
    return hll_sketch_estimate(hll_union_agg("sketch")).alias("audience")


def write_genre_audience(
    movies: DataFrame, ratings: DataFrame, output_path: str
) -> DataFrame:
    """Write a user sketch per genre and year, and estimate each genre's audience from them.

    Rows with a null year are totals across all years, in which returning users are counted once.
    """
    sketches = write_table(audience_sketches(movies, ratings), output_path)
    grouped = sketches.groupingSets(
        [("genre", "rated_year"), ("genre",)], "genre", "rated_year"
    )
    return grouped.agg(F.sum("row_count").alias("row_count"), estimate_audience_union())
