"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, when

from tallymill.operators.ordered import ordered_window
from tallymill.plans.workspace import materialize


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute per-group ``value_count``, ``value_sum`` and named quantiles of a non-null column.

    Quantile q is the value at position ``(n - 1) * q`` of the sorted values, with linear
    interpolation. The built-in ``percentile`` holds all of a group's distinct values in one task's
    memory; this uses a distributed histogram instead.
    """
    histogram = materialize(
        df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    )
    cumulative_df = ordered_window(
        histogram,
        keys,
        [value_col],
        running={"_up_to": "_copies"},
        totals={"_size": "_copies"},
    )

    def get_value_at(position: Column) -> Column:
        in_bin = position.between(col("_up_to") - col("_copies"), col("_up_to") - 1)
        return F.max(when(in_bin, col(value_col).cast("double")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("_size") - 1) * fraction
        lower = get_value_at(floor(position))
        upper = get_value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_df.groupBy(*keys).agg(
        F.sum("_copies").alias("value_count"),
        F.sum(col(value_col) * col("_copies")).alias("value_sum"),
        *(
            interpolate_quantile(fraction).alias(name)
            for name, fraction in quantiles.items()
        ),
    )
