"""Count genre occurrences in movie files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import format_template, split_nonempty_fields, trimmed
from tallymill.jobs.movies.records import movie_lines, parse_listings
from tallymill.operators.counting import count_items
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def count_untrimmed_genres(movies: DataFrame) -> DataFrame:
    """Count the ``mentions`` of each raw genre value, including duplicates within a movie."""
    return count_items(
        movies, split_nonempty_fields("genres", "|"), "genre", "mentions"
    )


def count_trimmed_genres(movies: DataFrame) -> DataFrame:
    """Count ``mentions`` per trimmed genre, pre-aggregating so each raw value is trimmed once."""
    grouped = count_untrimmed_genres(movies).groupBy(trimmed("genre").alias("genre"))
    return grouped.agg(F.sum("mentions").alias("mentions"))


def write_genre_counts(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Count trimmed genres in files whose name contains ``movies.dat``.

    Writes ``genre<tab>count`` lines sorted by genre, overwriting any existing report. Lines with
    too few fields are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_listings(movie_lines(read_lines(spark, source)))
    output_line = format_template("{}\t{}", "genre", "mentions")
    result = count_trimmed_genres(parsed.accepted).withColumn("out_line", output_line)
    report = TextReport(output_path, order=["genre"], replace=True)
    return report.publish(result, parsed.rejected, strict=strict)


def write_untrimmed_genre_counts(
    spark: SparkSession, source: LineSource, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Count raw, untrimmed genres in files whose name contains ``movies.dat``.

    Writes ``genre count`` lines and fails if the output directory exists. Lines with too few
    fields are quarantined, or fail the job if ``strict`` is set.
    """
    parsed = parse_listings(movie_lines(read_lines(spark, source)))
    output_line = format_template("{} {}", "genre", "mentions")
    result = count_untrimmed_genres(parsed.accepted).withColumn("out_line", output_line)
    return TextReport(output_path).publish(result, parsed.rejected, strict=strict)
