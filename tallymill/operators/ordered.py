"""Skew-tolerant window functions: row numbers, running sums, totals, lag and lead.

A SQL window sorts each entire group in one task. Here that is done only for groups that fit in a
slice. Larger groups are range-partitioned into consecutive slices; each slice is windowed
independently and then adjusted using a one-row summary of the other slices.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tallymill.operators.skew import split_hot_groups
from tallymill.plans.sizing import get_max_slice_rows, estimate_partition_count
from tallymill.plans.workspace import materialize


@dataclass(frozen=True)
class _WindowOutputs:
    """The window columns to add. Each mapping is from output column name to source column name."""

    number: str | None
    running: Mapping[str, str]
    totals: Mapping[str, str]
    previous: Mapping[str, str]
    following: Mapping[str, str]

    def over(self, window: WindowSpec) -> dict[str, Column]:
        """Build a standard window expression for each output column."""
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        row_number_cols = (
            {self.number: row_number().over(window).cast("bigint")}
            if self.number
            else {}
        )
        return {
            **row_number_cols,
            **{
                name: F.sum(source).over(running_window)
                for name, source in self.running.items()
            },
            **{
                name: F.sum(source).over(full_window)
                for name, source in self.totals.items()
            },
            **{
                name: lag(source).over(window) for name, source in self.previous.items()
            },
            **{
                name: lead(source).over(window)
                for name, source in self.following.items()
            },
        }


def ordered_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    number: str | None = None,
    running: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add window function columns computed over ordered groups of any size.

    The input is read more than once, so materialize it first if it is expensive. Each mapping is
    from output column name to source column name.

    Args:
        keys: the grouping columns; if empty, all rows form one group.
        order_by: the sort order within a group. Tied rows get consecutive positions.
        number: the name of the 1-based row number column, a bigint.
        running: running sums of non-null columns, including the current row.
        totals: sums of non-null columns over the whole group.
        previous: values from the previous row (lag); null in a group's first row.
        following: values from the next row (lead); null in a group's last row.
    """
    outputs = _WindowOutputs(
        number, running or {}, totals or {}, previous or {}, following or {}
    )
    if not keys:
        return _apply_sliced_window(
            df.withColumn("_all", lit(0)), ["_all"], order_by, outputs
        ).drop("_all")
    regular_df, hot_df = split_hot_groups(df, keys)
    result = regular_df.withColumns(
        outputs.over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return (
        result
        if hot_df is None
        else result.unionByName(_apply_sliced_window(hot_df, keys, order_by, outputs))
    )


def sort_with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], number: str
) -> DataFrame:
    """Sort by ``keys`` and ``order_by``, adding a 1-based row number per group as ``number``.

    One range shuffle serves both the sort and the window. Only hot groups are numbered beforehand,
    to split them into slices that the range shuffle can send to different partitions.
    """
    regular_df, hot_df = split_hot_groups(df, keys)
    sliced = regular_df.withColumn("_before", lit(0).cast("bigint"))
    slice_keys = list(keys)
    if hot_df is not None:
        numbered = _apply_sliced_window(
            hot_df, keys, order_by, _WindowOutputs(number, {}, {}, {}, {})
        )
        slice_offset = (
            col(number) - 1 - (col(number) - 1) % get_max_slice_rows(df.sparkSession)
        )
        sliced = sliced.unionByName(
            numbered.withColumn("_before", slice_offset).drop(number)
        )
        slice_keys.append("_before")
    local_row_number = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(*order_by)
    )
    partitioned = sliced.repartitionByRange(*slice_keys).withColumn(
        number, col("_before") + local_row_number
    )
    return partitioned.orderBy(*slice_keys, number).drop("_before")


def _partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``_slice``, identifying a contiguous range of one group, and the ``_position`` within it.

    Spark resamples the range bounds on every execution, so the result is materialized.
    A unique ID comes last in the range key to spread duplicate rows across partitions. Sorting
    before assigning IDs keeps them deterministic when a task is retried.
    """
    partitioned = (
        df.sortWithinPartitions(*keys, *order_by, *df.columns)
        .withColumn("_serial", monotonically_increasing_id())
        .repartitionByRange(estimate_partition_count(df), *keys, *order_by, "_serial")
        .sortWithinPartitions(*keys, *order_by)
    )
    return materialize(
        partitioned.select(
            *df.columns,
            struct(*keys, spark_partition_id().alias("_range")).alias("_slice"),
            monotonically_increasing_id().alias("_position"),
        )
    )


def _compute_slice_carries(
    sliced: DataFrame, keys: Sequence[str], outputs: _WindowOutputs
) -> DataFrame:
    """Compute the offsets, totals and boundary values carried into each slice from the others.

    The result has at most one row per range partition plus one per hot group.
    """
    group_window = Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._range"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count_aggs = {outputs.number: count("*")} if outputs.number else {}
    offset_aggs = {
        **count_aggs,
        **{name: F.sum(source) for name, source in outputs.running.items()},
    }
    slice_aggs = {
        **offset_aggs,
        **{name: F.sum(source) for name, source in outputs.totals.items()},
        **{
            name: max_by(source, "_position")
            for name, source in outputs.previous.items()
        },
        **{
            name: min_by(source, "_position")
            for name, source in outputs.following.items()
        },
    }
    carry_cols = {
        **{
            name: coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in offset_aggs
        },
        **{name: F.sum(name).over(full_window) for name in outputs.totals},
        **{name: lag(name).over(group_window) for name in outputs.previous},
        **{name: lead(name).over(group_window) for name in outputs.following},
    }
    summary = sliced.groupBy("_slice").agg(
        F.min("_position").alias("_first"),
        F.max("_position").alias("_last"),
        *(expr.alias(name) for name, expr in slice_aggs.items()),
    )
    carry = struct(*(expr.alias(name) for name, expr in carry_cols.items()))
    return summary.select("_slice", "_first", "_last", carry.alias("_carry"))


def _apply_sliced_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    outputs: _WindowOutputs,
) -> DataFrame:
    sliced = _partition_by_range(df, keys, order_by)
    local_cols = outputs.over(Window.partitionBy("_slice").orderBy("_position"))
    joined = sliced.withColumns(local_cols).join(
        broadcast(_compute_slice_carries(sliced, keys, outputs)), "_slice"
    )

    def apply_carry(name: str) -> Column:
        carry = col("_carry")[name]
        if name in outputs.totals:
            return carry
        if name in outputs.previous or name in outputs.following:
            boundary_col = "_first" if name in outputs.previous else "_last"
            return when(col("_position") == col(boundary_col), carry).otherwise(
                col(name)
            )
        return carry + col(name)

    return joined.select(
        *df.columns, *(apply_carry(name).alias(name) for name in local_cols)
    )
