"""Keyword extraction and an inverted index for searching text files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count, explode, log, sort_array

from tallymill.functions.numbers import rounded_sort_key
from tallymill.functions.text import words
from tallymill.jobs.words.records import count_words_per_file
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import top_per_group
from tallymill.sinks.tables import write_sorted_table


def extract_file_keywords(lines: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` words per file by TF-IDF."""
    counts_df, num_files = count_words_per_file(lines)
    doc_freq_df = counts_df.groupBy("word").agg(count("*").alias("file_count"))
    scored_df = lookup_join(counts_df, doc_freq_df, "word").withColumn(
        "score", col("occurrences") * log(num_files / col("file_count"))
    )
    return top_per_group(
        scored_df, ["file_name"], [rounded_sort_key("score").desc(), "word"], k
    )


def word_index(lines: DataFrame) -> DataFrame:
    """Build an inverted index with ``occurrences`` and ascending ``line_ids`` per word and file."""
    tokens_df = lines.withColumn("word", explode(words("line")))
    return tokens_df.groupBy("word", "file_name").agg(
        count("*").alias("occurrences"),
        sort_array(collect_set("line_id")).alias("line_ids"),
    )


def write_word_index(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the inverted index sorted by word, so that lookups avoid a full scan."""
    return write_sorted_table(word_index(lines), output_path, ["word", "file_name"])
