"""Ingestion of text files into the table of numbered lines that the incremental jobs read."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tallymill.operators.joins import lookup_join
from tallymill.operators.ordered import ordered_window
from tallymill.plans.workspace import materialize, materialize_with_metrics
from tallymill.sources import files
from tallymill.sources.lines import source_modification_time, source_file_name
from tallymill.sources.tables import LINE_SCHEMA


def _validate_line_counts(splits: DataFrame, ingested_files: DataFrame) -> None:
    """Raise ``ValueError`` if an ingested file's line count on disk differs from the table's."""
    source_counts = splits.groupBy("file_name").agg(F.sum("lines").alias("lines"))
    for mismatch in (
        source_counts.join(ingested_files, "file_name")
        .where("lines <> known_lines")
        .take(1)
    ):
        raise ValueError(
            f"{mismatch.file_name} has {mismatch.lines} lines, but the table holds "
            f"{mismatch.known_lines}: the file has changed or was ingested only in part"
        )


def _arrival_timestamp(arrived_at: datetime | None) -> Column:
    if arrived_at is None:
        return source_modification_time()
    naive_utc = arrived_at.replace(tzinfo=None) - (
        arrived_at.utcoffset() or timedelta(0)
    )
    return lit(naive_utc.isoformat()).cast("timestamp_ntz").alias("arrived_at")


def ingest_text_files(
    spark: SparkSession,
    text_path: str,
    table_path: str,
    arrived_at: datetime | None = None,
) -> DataFrame:
    """Append text files that have not been ingested yet to a lines table and return the table.

    Files are identified by name. If ``arrived_at`` is given (UTC unless timezone-aware), the new
    files form one batch with that arrival time. Otherwise, each file's modification time is used.

    Line ids continue from the table's maximum, ordered by arrival time, file name and position in
    the file. Assigning them sorts only one row per input split; the text itself is written to the
    table without a shuffle.
    """
    table_path = str(table_path)
    files.create_folder(spark, table_path)
    reader = spark.read.schema(LINE_SCHEMA)
    ingested_files, metrics = materialize_with_metrics(
        reader.parquet(table_path)
        .groupBy("file_name")
        .agg(count("*").alias("known_lines"), F.max("line_id").alias("last_line_id")),
        last_line_id=coalesce(F.max("last_line_id"), lit(0)),
    )
    raw_lines = spark.read.text(str(text_path)).select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        _arrival_timestamp(arrived_at),
        source_file_name(),
        "_metadata.file_block_start",
        col("value").alias("line"),
    )
    sort_keys = ["arrived_at", "file_name", "file_block_start", "split"]
    splits = materialize(
        raw_lines.groupBy(*sort_keys).agg(
            count("*").alias("lines"), F.max("position").alias("end")
        )
    )
    _validate_line_counts(splits, ingested_files)

    new_splits = splits.join(ingested_files, "file_name", "anti")
    cumulative_counts = ordered_window(
        new_splits, [], sort_keys, running={"n": "lines"}
    )
    offsets = materialize(cumulative_counts.selectExpr("split", "n - end AS shift"))
    line_id = metrics["last_line_id"] + col("position") + col("shift")
    lines = lookup_join(raw_lines, offsets, "split").select(
        line_id.alias("line_id"), "file_name", "arrived_at", "line"
    )
    lines.write.mode("append").parquet(table_path)
    return reader.parquet(table_path)
