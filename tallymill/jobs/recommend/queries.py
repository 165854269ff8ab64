"""Entry points that run the similarity and recommendation jobs on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.ratings.queries import MODEL_CUTOFF
from tallymill.jobs.recommend import (
    frequent_sets,
    recommenders,
    similar_raters,
    similarity,
)
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each movie's ten nearest neighbours by cosine similarity of their ratings."""
    return similarity.find_similar_movies(read_table(spark, data_dir, "ratings"))


def neighbour_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five unseen movies per user with item-based collaborative filtering."""
    return recommenders.recommend_from_neighbours(
        read_table(spark, data_dir, "ratings")
    )


def learned_movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ten movies that each user is most likely to rate in the held-out quarter."""
    return recommenders.write_learned_recommendations(
        read_table(spark, data_dir, "ratings"),
        make_temp_path(spark, "next_movie_model"),
        make_temp_path(spark, "recommendations"),
        MODEL_CUTOFF,
    )


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs and triples of movies co-rated by at least 1% of users."""
    return frequent_sets.find_frequent_movie_sets(
        read_table(spark, data_dir, "ratings")
    )


def approx_similar_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active users with similar sets of rated movies, using MinHash LSH."""
    return similar_raters.find_similar_raters(read_table(spark, data_dir, "ratings"))
