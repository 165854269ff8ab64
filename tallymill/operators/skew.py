"""Data skew handling: detect hot keys and split their rows into slices by salting."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    StructType,
)

from tallymill.plans.sizing import (
    get_shuffle_partitions,
    get_max_slice_rows,
    estimate_partition_count,
)
from tallymill.sources.tables import literal_table

# A key is hot only if it exceeds a quarter of the average task load. This guarantees fewer than
# four hot keys per task for any input, which bounds the size of the broadcast hot-key table.
_SLICES_PER_TASK = 4

_ORDER_DEPENDENT_TYPES = (DoubleType, FloatType, BinaryType)


def to_broadcast_table(source_df: DataFrame, rows: Sequence[tuple]) -> DataFrame:
    """Build a broadcast table from a few rows collected from ``source_df`` with ``take``."""
    return broadcast(literal_table(source_df.sparkSession, rows, source_df.schema))


def find_heavy_keys(key_loads: DataFrame) -> tuple[DataFrame | None, float]:
    """Return the keys whose ``_load`` (in rows) is too large for one task, and the slice capacity.

    The DataFrame is None if there are no such keys.
    """
    spark = key_loads.sparkSession
    max_slice_rows = get_max_slice_rows(spark)
    num_slices = _SLICES_PER_TASK * get_shuffle_partitions(spark)
    observation = Observation()
    candidates = key_loads.observe(observation, F.sum("_load").alias("load")).where(
        col("_load") > max_slice_rows
    )
    top_keys = candidates.orderBy(desc("_load")).take(num_slices)
    # Slices are hash partitioned, so keep them small enough for several to share a task.
    capacity = (
        max(max_slice_rows / _SLICES_PER_TASK, observation.get["load"] / num_slices)
        if top_keys
        else max_slice_rows
    )
    heavy_keys = [row for row in top_keys if row["_load"] > capacity]
    return (to_broadcast_table(key_loads, heavy_keys) if heavy_keys else None), capacity


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task, and the number of ``_slices`` each needs.

    Costs one pre-aggregated pass over the key columns. Returns None if there are no hot keys.
    """
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(count("*").alias("_load")), keys, "_load"
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame | None:
    """Like ``find_hot_keys``, but use precomputed row counts per key."""
    hot_keys, capacity = find_heavy_keys(
        key_counts.select(*keys, col(count_col).alias("_load"))
    )
    if hot_keys is None:
        return None
    return hot_keys.select(*keys, slice_count(col("_load") / capacity).alias("_slices"))


def slice_count(required_slices: Column) -> Column:
    """Round up to an integer slice count of at least 1."""
    return greatest(lit(1), ceil(required_slices)).cast("int")


def deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns whose values are stable when a row is recomputed.

    Excludes types that may depend on input order, such as floating-point sums and collected lists.
    """

    def is_deterministic(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_deterministic(field.dataType) for field in data_type)
        return isinstance(data_type, AtomicType) and not isinstance(
            data_type, _ORDER_DEPENDENT_TYPES
        )

    return [field.name for field in df.schema if is_deterministic(field.dataType)]


def assign_salt(columns: Sequence[str], slices_col: str = "_slices") -> Column:
    """Return each row's salt (slice index), or 0 if the slice count is null.

    Duplicate rows are distinguished by their source partition ID. Unlike a random number or a row
    counter, this gives each row the same salt when a task is retried.
    """
    return coalesce(
        pmod(xxhash64(*columns, spark_partition_id()), slices_col).cast("int"), lit(0)
    )


def explode_salts(slices_col: str = "_slices") -> Column:
    """Return a generator that emits one row per salt, or one row if the slice count is null."""
    return explode(sequence(lit(0), coalesce(slices_col, lit(1)) - 1))


def explode_range(df: DataFrame, limit_col: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 1 to ``limit_col``, which must be positive.

    Long ranges are split into slices and repartitioned before they are exploded.
    """
    step = get_max_slice_rows(df.sparkSession)
    slice_starts = df.withColumn(
        "_start", explode(sequence(lit(1), limit_col, lit(step)))
    )
    slice_range = sequence("_start", least(col("_start") + step - 1, limit_col))
    repartitioned_df = slice_starts.repartition(
        estimate_partition_count(df), *slice_starts.columns
    )
    return repartitioned_df.select(*df.columns, explode(slice_range).alias(output_col))


def split_hot_groups(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups that fit in one task and hot groups (None if there are none)."""
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    # Wrap the join keys in a struct for null-safe equality.
    hot_keys = hot_keys.select(struct(*keys).alias("_group"))
    is_hot = struct(*keys) == col("_group")
    return df.join(hot_keys, is_hot, "anti"), df.join(hot_keys, is_hot, "semi")


def apply_per_group(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that expands each key's rows and then aggregates within that key.

    Groups that fit in one task are repartitioned by key first, so their expanded rows are never
    shuffled. Hot groups stay distributed and go through the usual shuffles.
    """
    regular_df, hot_df = split_hot_groups(df, [key])
    result = transform(regular_df.repartition(estimate_partition_count(df), key))
    return result if hot_df is None else result.unionByName(transform(hot_df))
