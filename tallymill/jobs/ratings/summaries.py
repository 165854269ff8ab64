"""Per-movie statistics, rankings and samples from the stored ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_distinct, lit, when

from tallymill.functions.numbers import rounded_sort_key
from tallymill.jobs.ratings.records import filter_valid_ratings, aggregate_rating_totals
from tallymill.operators.ordered import ordered_window
from tallymill.operators.quantiles import exact_quantiles
from tallymill.operators.ranking import top_k
from tallymill.operators.sampling import sample_per_group
from tallymill.plans.workspace import materialize_with_metrics


def summarize_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the rating count, rater count, mean and exact median for every catalogue movie."""
    valid_ratings = filter_valid_ratings(ratings)
    rating_stats = exact_quantiles(
        valid_ratings, ["movie_id"], "rating", {"median_rating": 0.5}
    )
    rater_counts = valid_ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("rater_count")
    )
    summaries = movies.join(
        rating_stats.join(rater_counts, "movie_id"), "movie_id", "left"
    ).selectExpr(
        "movie_id",
        "title",
        "value_count AS rating_count",
        "rater_count",
        "value_sum / value_count AS mean_rating",
        "median_rating",
    )
    return summaries.fillna(0, ["rating_count", "rater_count"])


def compute_running_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Number each movie's ratings chronologically and compute their running mean."""
    valid_ratings = filter_valid_ratings(ratings, "rated_at").select(
        "movie_id", "rated_at", "user_id", "rating"
    )
    order_by = ["rated_at", asc_nulls_last("user_id"), "rating"]
    numbered = ordered_window(
        valid_ratings, ["movie_id"], order_by, number="seq", running={"sum": "rating"}
    )
    return numbered.selectExpr(
        "movie_id", "seq", "rated_at", "user_id", "rating", "sum / seq AS running_mean"
    )


def find_rating_mismatches(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find movies that a mean-rating ranking would silently drop, with the reason in ``problem``."""
    catalog = movies.select("movie_id", "title", lit(True).alias("known"))
    problem = (
        when(col("known").isNull(), "unknown_movie")
        .when(col("points").isNull(), "unrated")
        .when(col("points") == 0, "zero_sum")
    )
    return (
        catalog.join(aggregate_rating_totals(ratings), "movie_id", "full")
        .select("movie_id", problem.alias("problem"), "title", "rating_count")
        .where("problem IS NOT NULL")
        .fillna({"rating_count": 0})
    )


def rank_by_bayesian_average(
    movies: DataFrame, ratings: DataFrame, k: int = 50, prior_weight: int = 25
) -> DataFrame:
    """Return the top ``k`` movies by Bayesian average rating.

    The prior counts as ``prior_weight`` ratings at the global mean, so that a few perfect ratings
    do not outrank thousands of good ones.
    """
    movie_totals, metrics = materialize_with_metrics(
        movies.select("movie_id", "title").join(
            aggregate_rating_totals(ratings), "movie_id"
        ),
        mean=F.sum("points") / F.sum("rating_count"),
    )
    rating_sum = col("points")
    rating_count = col("rating_count")
    score = (rating_sum + prior_weight * lit(metrics["mean"])) / (
        rating_count + prior_weight
    )
    scored = movie_totals.withColumns(
        {"mean_rating": rating_sum / rating_count, "score": score}
    ).drop("points")
    return top_k(scored, [rounded_sort_key("score").desc(), "movie_id"], k)


def sample_ratings_per_movie(
    ratings: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` ratings per movie, with weights for estimating true totals."""
    valid_ratings = filter_valid_ratings(ratings, "rated_at").select(
        "movie_id", "user_id", "rating", "rated_at"
    )
    return sample_per_group(valid_ratings, ["movie_id"], sample_size, seed)
