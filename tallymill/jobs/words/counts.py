"""Word counts for a directory of text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallymill.functions.text import format_template, space_pieces
from tallymill.operators.counting import count_items
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import LineSource, read_lines


def word_counts(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each space-delimited token, without normalization.

    Leading spaces, consecutive spaces and empty lines produce empty tokens, which are also counted.
    """
    return count_items(lines, space_pieces(col("line")), "word", "occurrences")


def write_word_counts(
    spark: SparkSession, source: LineSource, output_path: str
) -> DataFrame:
    """Count the words in text files and write a ``(word,count)`` line for each.

    Fails if the output directory exists.
    """
    counts_df = word_counts(read_lines(spark, source))
    result_df = counts_df.withColumn(
        "out_line", format_template("({},{})", "word", "occurrences")
    )
    return TextReport(output_path).publish(result_df)
