"""Entry points that run the text jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.words import counts, search, statistics, topics
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts for the input text files and write them as a text report."""
    lines = read_table(spark, data_dir, "text_lines")
    return counts.write_word_counts(spark, lines, make_temp_path(spark, "word_counts"))


def top_words_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty most frequent words per language in the documents."""
    return statistics.get_top_words_per_language(
        read_table(spark, data_dir, "documents")
    )


def word_pair_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their lift."""
    return statistics.find_collocations(read_table(spark, data_dir, "text_lines"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words that make up at least 0.2% of the text, with counts estimated by a sketch."""
    return statistics.find_frequent_words(read_table(spark, data_dir, "text_lines"))


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five words per text file by TF-IDF."""
    return search.extract_file_keywords(read_table(spark, data_dir, "text_lines"))


def inverted_word_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index from words to files and lines, as a table sorted by word."""
    lines = read_table(spark, data_dir, "text_lines")
    return search.write_word_index(lines, make_temp_path(spark, "word_index"))


def text_file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ten topics and return each topic's words and each text file's topic distribution."""
    return topics.learn_file_topics(read_table(spark, data_dir, "text_lines"))
