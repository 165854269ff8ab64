"""Predict whether a movie belongs to a genre from its title alone.

The model is naive Bayes over title words. Because it consists only of counts, subtracting a movie's
own label gives the exact leave-one-out model without retraining.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode_outer,
    expr,
    lit,
    log,
    lower,
    regexp_extract_all,
    size,
    when,
)

from tallymill.jobs.movies.records import distinct_genres
from tallymill.operators.joins import lookup_join
from tallymill.plans.workspace import materialize_with_metrics


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))


def predict_genre_scores(
    movies: DataFrame, genre: str, smoothing: float = 5.0
) -> DataFrame:
    """Return the ``has_genre`` label and predicted ``score`` for each movie with a title.

    The label is null for movies with no genres, where a high score suggests a missing tag. A score
    that contradicts the label suggests mislabelling. Word probabilities are smoothed towards the
    prior with a pseudocount of ``smoothing``.
    """
    title_words = regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0)
    titled_movies = movies.dropna(subset=["title"]).withColumn(
        "genres", distinct_genres()
    )
    examples, label_counts = materialize_with_metrics(
        titled_movies.select(
            "movie_id",
            when(size("genres") > 0, array_contains("genres", genre)).alias(
                "has_genre"
            ),
            array_distinct(title_words).alias("words"),
        ),
        labelled=count("has_genre"),
        positive=count_if("has_genre"),
    )
    movie_words = examples.select(
        "movie_id", "has_genre", explode_outer("words").alias("word")
    )
    word_counts = movie_words.groupBy("word").agg(
        count("has_genre").alias("labelled"), count_if("has_genre").alias("positive")
    )

    is_labelled = expr("int(has_genre IS NOT NULL)")
    is_positive = expr("int(has_genre IS TRUE)")
    prior = (label_counts["positive"] - is_positive + 1) / (
        label_counts["labelled"] - is_labelled + 2
    )
    prob_given_word = (col("positive") - is_positive + smoothing * prior) / (
        col("labelled") - is_labelled + smoothing
    )
    log_likelihood_ratio = coalesce(
        F.sum(_log_odds(prob_given_word) - _log_odds(prior)), lit(0.0)
    )
    return (
        lookup_join(movie_words, word_counts, "word", "left")
        .groupBy("movie_id", "has_genre")
        .agg((1 / (1 + exp(-_log_odds(prior) - log_likelihood_ratio))).alias("score"))
    )
