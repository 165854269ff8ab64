"""Per-file word counts from free-text lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode_outer

from tallymill.functions.text import words
from tallymill.plans.workspace import materialize


def count_words_per_file(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return materialized ``occurrences`` per ``file_name`` and ``word``, and the number of files.

    Lines without words are counted under a null word, so that every file has a row.
    """
    tokens_df = lines.withColumn("word", explode_outer(words("line")))
    occurrences = count("*").alias("occurrences")
    counts_df = materialize(tokens_df.groupBy("file_name", "word").agg(occurrences))
    return counts_df, counts_df.select("file_name").distinct().count()
