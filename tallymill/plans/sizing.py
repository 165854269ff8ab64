"""Size-based tuning of partition counts, broadcasts and slice sizes."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SLICE_ROWS_SETTING = "spark.tallymill.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

_MIN_BYTES_PER_TASK = 2**20

# Per-row overhead in a broadcast hash table.
_HASHED_ROW_BYTES = 48

# Iterative jobs run many short stages. Below the minimum, scheduling overhead dominates a task;
# above the maximum, its hash table no longer fits comfortably in memory.
_MIN_ITERATION_TASK_ROWS = 25_000
_MAX_ITERATION_TASK_ROWS = 2_000_000


def get_max_slice_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key that a task may receive before the key is salted."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes without scanning rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Estimate the partition count for a stage with a high per-row cost.

    Adaptive execution uses input bytes and would coalesce such a stage into too few partitions.
    This keeps every core busy without using the full shuffle partition count for small inputs.
    """
    spark = dfs[0].sparkSession
    partitions_by_size = sum(map(estimated_bytes, dfs)) // _MIN_BYTES_PER_TASK
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, partitions_by_size),
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative if disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size is within the broadcast threshold."""
    return estimated_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def prevent_oversized_broadcast(
    rows: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Prevent broadcasting Parquet data that fits the threshold only when compressed.

    Spark estimates from file sizes, and runs of similar keys compress extremely well. The row count
    in the Parquet footers better reflects the hash table that the driver would have to build.

    Args:
        source_df: the table that ``rows`` is a subset of. Omit if ``rows`` is a whole table.
    """
    row_count = (rows if source_df is None else source_df).count()
    in_memory_bytes = row_count * (_HASHED_ROW_BYTES + rows._jdf.schema().defaultSize())
    return (
        rows
        if in_memory_bytes <= get_broadcast_threshold(rows.sparkSession)
        else rows.hint("merge")
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    prev_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in prev_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def fixed_partitioning(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Use the same hash partitioning for every shuffle in an iterative job of ``row_count`` rows.

    Adaptive execution would repartition each iteration's output, and checkpoints would lose their
    partitioning. With it disabled, each aggregate is already co-partitioned for the next join.
    Broadcasts are disabled because iteration state grows with the data.
    """
    cores = spark.sparkContext.defaultParallelism
    useful_parallelism = min(cores, math.ceil(row_count / _MIN_ITERATION_TASK_ROWS))
    num_partitions = max(
        1, useful_parallelism, math.ceil(row_count / _MAX_ITERATION_TASK_ROWS)
    )
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(num_partitions),
        # Lets identical iterations reuse generated code and its JIT optimizations.
        "spark.sql.codegen.useIdInClassName": "false",
    }
    with session_settings(spark, settings):
        yield
