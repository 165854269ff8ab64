"""Streaming file sources and replay of stored tables in arrival order."""

import math
from collections.abc import Iterator

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_seconds
from pyspark.sql.streaming import DataStreamReader

from tallymill.functions.dates import to_instant
from tallymill.plans.sizing import estimated_bytes
from tallymill.sources import files
from tallymill.sources.lines import source_modification_time, source_file_name
from tallymill.sources.tables import SCHEMAS

# Batch size for processing a backlog, which limits how much work is lost on failure.
BATCH_BYTES = 256 * 2**30


def _build_stream_reader(
    spark: SparkSession, batch_bytes: int | None = BATCH_BYTES
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader


def stream_text_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream a directory's text files as rows of ``file_name``, ``arrived_at`` and ``line``."""
    text_df = _build_stream_reader(spark).text(str(input_dir))
    return text_df.select(
        source_file_name(), source_modification_time(), col("value").alias("line")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream a table's existing and new files in order of modification time.

    If ``batch_bytes`` is None, all pending files are read as a single batch.
    """
    reader = _build_stream_reader(spark, batch_bytes).schema(SCHEMAS[name])
    # File sources require a directory or a glob; the braces form a glob that also matches a file.
    return reader.parquet(f"{str(data_dir).rstrip('/')}/{{{name}.parquet}}")


def _with_period(df: DataFrame, arrival_col: str, num_periods: int) -> DataFrame:
    """Add a zero-based ``period`` column by arrival time quantile; equal times share a period."""
    timestamped_df = df.withColumn("second", unix_seconds(to_instant(col(arrival_col))))
    probabilities = [(i + 1) / num_periods for i in range(num_periods)]
    upper_bounds = sorted(
        set(timestamped_df.approxQuantile("second", probabilities, 0.1 / num_periods))
    ) or [0]
    splits = [-math.inf, *(bound + 0.5 for bound in upper_bounds), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="second", outputCol="period"
    ).transform(timestamped_df)
    return bucketed_df.select(*df.columns, col("period").cast("int"))


def replay(
    df: DataFrame, arrival_col: str, staging_dir: str, deliveries: int | None = None
) -> Iterator[DataFrame]:
    """Replay a batch DataFrame as streams ordered by ``arrival_col``, which must be non-null.

    A table's files are unordered, so the rows are staged in consecutive time periods of roughly
    equal size. Yields one streaming DataFrame per period, in order, to pass to ``catch_up``.

    Args:
        staging_dir: a new directory on shared storage for the staged copy.
        deliveries: the number of periods; by default derived from the estimated input size.
    """
    spark = df.sparkSession
    deliveries = deliveries or max(2, math.ceil(estimated_bytes(df) / BATCH_BYTES))
    # Rebalance so that a period's file count depends on its size, not on the number of input tasks.
    rebalanced_df = _with_period(df, arrival_col, deliveries).hint(
        "rebalance", "period"
    )
    rebalanced_df.write.partitionBy("period").parquet(staging_dir)
    partition_dirs = [
        name
        for name in files.list_names(spark, staging_dir)
        if name.startswith("period=")
    ]
    for period in sorted(int(name.removeprefix("period=")) for name in partition_dirs):
        # The braces form a glob, which unlike a plain directory may change across query restarts.
        yield spark.readStream.schema(df.schema).parquet(
            f"{staging_dir}/{{period={period}}}"
        )
