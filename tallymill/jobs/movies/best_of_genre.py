"""Find a genre's top-rated movies from a directory of raw movie and rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, desc

from tallymill.functions.numbers import rounded_sort_key
from tallymill.functions.text import (
    format_template,
    has_min_fields,
    split_fields,
    trimmed,
)
from tallymill.jobs.movies.records import (
    FANTASY,
    SEPARATOR,
    contains_genre,
    movie_lines,
    parse_listings,
)
from tallymill.jobs.ratings.records import parse_rating_values, filter_rating_lines
from tallymill.operators.ranking import top_k
from tallymill.sinks.quarantine import fail_on_rejects
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def get_top_movies_in_genre(
    movies: DataFrame, ratings: DataFrame, genre: str, k: int
) -> DataFrame:
    """Return a genre's top ``k`` movies by mean rating. IDs are joined and sorted as strings.

    Movies whose ratings sum to 0, such as unreleased ones, are excluded. Both sides are aggregated
    to one row per movie first, so a very popular movie does not skew the join.
    """
    titles = (
        movies.where(contains_genre(genre))
        .groupBy(trimmed("movie_id").alias("movie_id"))
        .agg(F.max("title").alias("title"))
    )
    mean_ratings = (
        ratings.groupBy("movie_id")
        .agg(avg("rating").alias("mean_rating"), F.sum("rating").alias("points"))
        .where(rounded_sort_key("points") != 0)
    )
    rated_movies = titles.join(mean_ratings.drop("points"), "movie_id")
    return top_k(rated_movies, [rounded_sort_key("mean_rating").desc(), "movie_id"], k)


def write_top_genre_movies(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    k: int = 10,
    *,
    genre: str = FANTASY,
    strict: bool = False,
) -> DataFrame:
    """Find a genre's top-rated movies in a directory containing both movie and rating files.

    Writes ``title<tab>mean`` lines, highest-rated last, overwriting any existing report. Malformed
    lines are quarantined. If ``strict`` is set they fail the job, except for single-field lines
    such as blank lines, which are not considered records.
    """
    lines = read_lines(spark, source)
    parsed_movies = parse_listings(movie_lines(lines))
    parsed_ratings = parse_rating_values(filter_rating_lines(lines))
    rejected = parsed_movies.rejected.unionByName(parsed_ratings.rejected)
    if strict:
        fail_on_rejects(
            rejected.where(has_min_fields(split_fields("line", SEPARATOR), 2))
        )
    output_line = format_template("{}\t{}", "title", "mean_rating")
    report = TextReport(output_path, output_line, order=[desc("place")], replace=True)
    return report.publish(
        get_top_movies_in_genre(
            parsed_movies.accepted, parsed_ratings.accepted, genre, k
        ),
        rejected,
    )
