"""Item-item movie similarity based on user ratings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg

from tallymill.jobs.ratings.records import filter_valid_ratings
from tallymill.operators.overlaps import closest_items
from tallymill.plans.workspace import materialize


def find_similar_movies(
    ratings: DataFrame, k: int = 10, min_common: int = 3
) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours by cosine similarity of their rating vectors.

    Vectors span all users, and each component is the mean of a user's positive ratings of the
    movie. Only movies with at least ``min_common`` raters in common are compared. L2-normalizing
    first makes the dot product equal the cosine, avoiding a join on the far more numerous pairs.
    """
    rating_matrix = materialize(
        filter_valid_ratings(ratings, "user_id")
        .where("rating > 0")
        .groupBy("user_id", "movie_id")
        .agg(avg("rating").alias("entry"))
    )
    neighbours = closest_items(
        rating_matrix, "user_id", "movie_id", min_common, k, "entry", cosine=True
    )
    return neighbours.toDF(
        "movie_id", "place", "other_movie_id", "common_raters", "similarity"
    )


def find_movie_neighbours(
    interactions: DataFrame, k: int, min_overlap: int = 2
) -> DataFrame:
    """Find each movie's top ``k`` co-occurring movies, as ``neighbour`` and ``overlap``.

    ``interactions`` holds distinct user-movie pairs and should be materialized.
    """
    neighbours = closest_items(interactions, "user_id", "movie_id", min_overlap, k)
    return neighbours.selectExpr(
        "item AS movie_id", "other_item AS neighbour", "common AS overlap"
    )
