"""Frequent itemset mining for pairs and triples of movies rated by the same users.

An itemset can be frequent only if its subsets are (the Apriori property), so pairs are counted
among frequent movies, and triples among frequent pairs that share their first movie.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from tallymill.jobs.ratings.records import get_seen_movies
from tallymill.operators.joins import balanced_join, lookup_join
from tallymill.operators.overlaps import item_overlaps
from tallymill.plans.workspace import materialize


def _find_frequent_triples(
    seen: DataFrame, pairs: DataFrame, min_users: int
) -> DataFrame:
    """Build triples from frequent pairs that share a first movie and ``min_users`` or more users."""
    pairs_by_movie_b = pairs.selectExpr("movie_b AS movie_id", "movie_a", "pair_id")
    seen_movie_b = balanced_join(seen, pairs_by_movie_b, "movie_id")
    seen_both = seen_movie_b.join(
        seen.toDF("user_id", "movie_a"), ["user_id", "movie_a"], "semi"
    )
    pair_baskets = materialize(
        seen_both.select(struct("user_id", "movie_a").alias("start"), "pair_id")
    )
    return (
        item_overlaps(pair_baskets, "start", "pair_id", min_users)
        .join(pairs.selectExpr("pair_id AS item", "movie_a", "movie_b AS one"), "item")
        .join(
            pairs.selectExpr("pair_id AS other_item", "movie_b AS other"), "other_item"
        )
        .selectExpr(
            "movie_a",
            "least(one, other) AS movie_b",
            "greatest(one, other) AS movie_c",
            "common AS user_count",
        )
    )


def find_frequent_movie_sets(
    ratings: DataFrame, min_support: float = 0.01, min_users: int = 5
) -> DataFrame:
    """Find movie pairs and triples that meet both ``min_support`` and ``min_users``.

    Support is the fraction of users who rated every movie in the set, regardless of rating value.
    Movie ids are in ascending order within a set, and ``movie_c`` is null for a pair.
    """
    seen = materialize(get_seen_movies(ratings))
    user_count = seen.select("user_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * user_count))
    frequent_movies = materialize(
        seen.groupBy("movie_id").count().where(col("count") >= min_count)
    )
    seen = materialize(
        lookup_join(seen, frequent_movies, "movie_id", "semi").select(*seen.columns)
    )
    pairs = materialize(
        item_overlaps(seen, "user_id", "movie_id", min_count)
        .selectExpr("item AS movie_a", "other_item AS movie_b", "common AS user_count")
        .withColumn("pair_id", monotonically_increasing_id())
    )
    triples = _find_frequent_triples(seen, pairs, min_count)
    itemsets = triples.unionByName(pairs.drop("pair_id"), allowMissingColumns=True)
    return itemsets.withColumn("support", col("user_count") / user_count)
