"""Parse rating lines (``user_id::movie_id::rating::seconds``); filter and aggregate ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallymill.functions.dates import from_epoch_seconds
from tallymill.functions.numbers import digits, finite_decimal
from tallymill.functions.text import has_min_fields, split_fields
from tallymill.jobs.movies.records import MOVIE_FILE_MARKER, SEPARATOR
from tallymill.sources.lines import (
    ParsedLines,
    any_null,
    field,
    fields,
    file_name_contains,
    parse_lines,
)

LOWEST_RATING = 0.0
LIKED_FROM = 4.0
HIGHEST_RATING = 5.0


def filter_rating_lines(lines: DataFrame) -> DataFrame:
    """Return the lines from rating files, excluding those from movie files."""
    return lines.where(~file_name_contains(MOVIE_FILE_MARKER))


def parse_rating_values(lines: DataFrame) -> ParsedLines:
    """Parse only the movie id (as a string) and the rating (any finite number)."""
    return parse_lines(
        lines,
        split_fields("line", SEPARATOR),
        columns={
            "movie_id": field(1),
            "rating": finite_decimal(field(2)),
            "_complete": has_min_fields(fields(), 3),
        },
        faults={"too_few_fields": ~col("_complete"), "bad_rating": any_null("rating")},
    )


def parse_ratings(lines: DataFrame) -> ParsedLines:
    """Parse full rating records: two numeric ids, a rating from 0 to 5, and epoch seconds.

    Timestamps are limited to ten digits, which reaches the 23rd century. Longer values indicate
    milliseconds and are rejected.
    """
    return parse_lines(
        lines,
        split_fields("line", SEPARATOR),
        columns={
            "user_id": digits(field(0)),
            "movie_id": digits(field(1)),
            "rating": finite_decimal(field(2)),
            "rated_at": from_epoch_seconds(digits(field(3), most=10)),
            "_last_field": field(3),
        },
        faults={
            "too_few_fields": any_null("_last_field"),
            "bad_id": any_null("user_id", "movie_id"),
            "bad_rating": any_null("rating"),
            "off_scale": ~col("rating").between(LOWEST_RATING, HIGHEST_RATING),
            "bad_time": any_null("rated_at"),
        },
    )


def filter_valid_ratings(ratings: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with an in-range rating and no nulls in ``movie_id`` or ``required_cols``."""
    in_range = ratings.where(col("rating").between(LOWEST_RATING, HIGHEST_RATING))
    return in_range.where(~any_null("movie_id", *required_cols))


def aggregate_rating_totals(ratings: DataFrame, *group_cols: str) -> DataFrame:
    """Count (``rating_count``) and sum (``points``) valid ratings by movie and ``group_cols``."""
    return (
        filter_valid_ratings(ratings)
        .groupBy("movie_id", *group_cols)
        .agg(count("*").alias("rating_count"), F.sum("rating").alias("points"))
    )


def filter_eligible_movies(totals: DataFrame, min_ratings: int) -> DataFrame:
    """Keep movies with at least ``min_ratings`` ratings and a nonzero sum; add ``mean_rating``."""
    eligible = totals.where((col("rating_count") >= min_ratings) & (col("points") != 0))
    return eligible.withColumn("mean_rating", col("points") / col("rating_count")).drop(
        "points"
    )


def get_seen_movies(ratings: DataFrame) -> DataFrame:
    """Return distinct non-null ``(user_id, movie_id)`` pairs, regardless of rating."""
    return ratings.select("user_id", "movie_id").dropna().distinct()


def is_like() -> Column:
    """Return a predicate that is true for ratings from 4 to 5."""
    return col("rating").between(LIKED_FROM, HIGHEST_RATING)


def get_liked_movies(ratings: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, movie_id)`` pairs with at least one rating from 4 to 5."""
    return get_seen_movies(ratings.where(is_like()))
