"""Input data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.deliveries.profile import profile_files
from tallymill.jobs.deliveries.records import SEPARATORS
from tallymill.jobs.deliveries.rejects import summarize_rejects
from tallymill.operators.joins import tagged_union
from tallymill.sources.tables import read_table


def input_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile field counts, empty fields, padding and duplicates in each delimited input file."""
    profiles = {
        table: profile_files(read_table(spark, data_dir, table), separator)
        for table, separator in SEPARATORS.items()
    }
    return tagged_union("source_table", profiles)


def rejected_line_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rejected lines in each input file by reason."""
    return summarize_rejects(
        {table: read_table(spark, data_dir, table) for table in SEPARATORS}
    )
