"""Profiling of input files, to catch malformed exports before the jobs run on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    count,
    exists,
    expr,
    when,
)

from tallymill.functions.text import split_fields, trimmed


def profile_files(lines: DataFrame, separator: str) -> DataFrame:
    """Compute total, empty and duplicate line counts and field statistics for each file.

    Field statistics exclude empty lines. ``gapped_lines`` counts lines with an empty field, and
    ``padded_lines`` counts lines where a field has leading or trailing padding. Identical lines are
    pre-aggregated, which finds duplicates and distributes a large file across partitions.
    """
    copies, fields = col("copies"), col("fields")
    line_counts = lines.groupBy("file_name", "line").agg(count("*").alias("copies"))
    split_lines = line_counts.withColumn(
        "fields", when(col("line") != "", split_fields("line", separator))
    )
    line_stats = split_lines.select(
        "file_name",
        "copies",
        array_size(fields).alias("width"),
        array_contains(fields, "").alias("gapped"),
        exists(fields, lambda field: field != trimmed(field)).alias("padded"),
    )

    def count_lines_where(condition: str, alias: str) -> Column:
        return F.sum(when(expr(condition), copies).otherwise(0)).alias(alias)

    return line_stats.groupBy("file_name").agg(
        F.sum(copies).alias("line_count"),
        count_lines_where("width IS NULL", "empty_lines"),
        F.sum(copies - 1).alias("repeated_lines"),
        F.min("width").alias("min_fields"),
        F.max("width").alias("max_fields"),
        count_lines_where("gapped", "gapped_lines"),
        count_lines_where("padded", "padded_lines"),
    )
