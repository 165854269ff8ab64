"""Equi-joins that return the same rows as ``DataFrame.join`` but salt hot keys across many tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it detects skew by input size. These joins also handle an aggregated side and keys whose output
explodes.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, greatest, least, lit

from tallymill.operators.skew import (
    explode_salts,
    find_heavy_keys,
    find_hot_keys_from_counts,
    find_hot_keys,
    assign_salt,
    deterministic_columns,
    slice_count,
)
from tallymill.plans.sizing import (
    fits_broadcast,
    get_shuffle_partitions,
    estimate_partition_count,
)

# Emitting a joined row costs far less than shuffling and sorting an input row.
_PAIRS_PER_SLICE_ROW = 10


def tagged_union(tag_col: str, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, tagging rows with their source. Missing columns become null."""
    tagged = [df.select(lit(tag).alias(tag_col), "*") for tag, df in sources.items()]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)


def _salt_facts(facts: DataFrame, hot_keys: DataFrame, key: str) -> DataFrame:
    return facts.join(hot_keys, key, "left").select(
        *facts.columns, assign_salt(deterministic_columns(facts)).alias("_slice")
    )


def _replicate_dimension(
    dimension: DataFrame, hot_keys: DataFrame, key: str
) -> DataFrame:
    return dimension.join(hot_keys, key, "left").select(
        *dimension.columns, explode_salts().alias("_slice")
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension with a few rows per key.

    Spark broadcasts a dimension under the session's broadcast threshold, so the facts are not
    shuffled. Above the threshold, the facts for each hot key are salted, and only that key's
    dimension rows are replicated for each salt value.

    Args:
        how: ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join; use balanced_join")
    hot_keys = None if fits_broadcast(dimension) else find_hot_keys(facts, [key])
    return _salted_join(facts, dimension, hot_keys, key, how)


def counted_join(
    facts: DataFrame, summary: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join facts to their per-key summary like ``lookup_join``, finding hot keys by ``count_col``.

    Reusing the counts avoids an extra pass over the facts.
    """
    hot_keys = (
        None
        if fits_broadcast(summary)
        else find_hot_keys_from_counts(summary, [key], count_col)
    )
    return _salted_join(facts, summary, hot_keys, key, how)


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    hot_keys: DataFrame | None,
    key: str,
    how: str,
) -> DataFrame:
    if hot_keys is None:
        return facts.join(dimension, key, how)
    joined = _salt_facts(facts, hot_keys, key).join(
        _replicate_dimension(dimension, hot_keys, key), [key, "_slice"], how
    )
    return joined.drop("_slice")


def prefilter_by_keys(large_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Prefilter a large table with a semi join if the keys can be broadcast; else return it as is.

    Spark cannot broadcast the preserved side of an outer or anti join, so it would shuffle the
    whole table to match a few rows. Keys under the broadcast threshold filter it during the scan.
    """
    if not fits_broadcast(keys_df):
        return large_df
    return large_df.join(keys_df, keys_df.columns, "semi").select(*large_df.columns)


def _find_skewed_join_keys(
    left: DataFrame, right: DataFrame, key: str
) -> DataFrame | None:
    """Find keys with too many input or output rows for one task, and each side's slice count."""
    tagged_keys = tagged_union(
        "_side", {"left": left.select(key), "right": right.select(key)}
    )
    key_counts = tagged_keys.groupBy(key).agg(
        count_if(col("_side") == "left").cast("double").alias("_left"),
        count_if(col("_side") == "right").cast("double").alias("_right"),
    )
    left_count = col("_left")
    right_count = col("_right")
    load = greatest(
        left_count, right_count, left_count * right_count / _PAIRS_PER_SLICE_ROW
    )
    hot_keys, max_rows = find_heavy_keys(key_counts.withColumn("_load", load))
    if hot_keys is None:
        return None
    max_pairs = max_rows * _PAIRS_PER_SLICE_ROW

    def compute_num_slices(row_count: Column, other_count: Column) -> Column:
        rows_per_slice = greatest(
            max_pairs / greatest(other_count, lit(1)), lit(math.sqrt(max_pairs))
        )
        return slice_count(row_count / least(rows_per_slice, lit(max_rows)))

    return hot_keys.select(
        key,
        compute_num_slices(left_count, right_count).alias("_left_slices"),
        compute_num_slices(right_count, left_count).alias("_right_slices"),
        (left_count * right_count > 0).alias("_paired"),
    )


def _salt_and_replicate(
    df: DataFrame, hot_keys: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    salted = df.join(hot_keys, key, "left").withColumn(
        f"_{side}_slice", assign_salt(deterministic_columns(df), f"_{side}_slices")
    )
    return salted.select(
        *df.columns,
        f"_{side}_slice",
        explode_salts(f"_{other_side}_slices").alias(f"_{other_side}_slice"),
        coalesce("_paired", lit(False)).alias(f"_{side}_paired"),
    )


def balanced_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Sort-merge join two DataFrames that may both be skewed on the join key.

    Salting both sides splits a hot key into a grid of tiles, with each row pair in exactly one.
    Both sides are read twice, first to count their keys, so materialize expensive inputs beforehand.

    Args:
        how: ``inner``, ``left``, ``right`` or ``full``.
    """
    if how not in ("inner", "left", "right", "full"):
        raise ValueError(f"unsupported join: {how}")
    hot_keys = _find_skewed_join_keys(left, right, key)
    join_keys = [key]
    num_partitions = estimate_partition_count(left, right)
    if hot_keys is not None:
        left = _salt_and_replicate(left, hot_keys, key, "left", "right")
        right = _salt_and_replicate(right, hot_keys, key, "right", "left")
        join_keys += ["_left_slice", "_right_slice"]
        num_partitions = get_shuffle_partitions(left.sparkSession)
    joined = left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys, how
    )
    if hot_keys is None:
        return joined
    # A tile can be empty on one side even though its key has matches in other tiles.
    falsely_unmatched = expr(
        "(_left_paired IS TRUE AND _right_paired IS NULL) OR "
        "(_right_paired IS TRUE AND _left_paired IS NULL)"
    )
    return joined.where(~falsely_unmatched).drop(
        *join_keys[1:], "_left_paired", "_right_paired"
    )


class RepeatedJoin:
    """The large, static side of a join, partitioned and cached for reuse across iterations."""

    def __init__(self, facts: DataFrame, key: str, summed_by: str):
        self._key = key
        self._hot = find_hot_keys(facts, [key])
        self._on = [key]
        if self._hot is not None:
            facts = _salt_facts(facts, self._hot, key)
            self._on.append("_slice")
        self._facts = (
            facts.repartition(*self._on).sortWithinPartitions(summed_by).persist()
        )

    def join(self, state: DataFrame) -> DataFrame:
        """Inner join the facts to ``state``, which has one row per key. Only ``state`` is shuffled."""
        if self._hot is not None:
            state = _replicate_dimension(state, self._hot, self._key)
        return self._facts.join(state.hint("shuffle_hash"), self._on).drop("_slice")

    def release(self) -> None:
        """Unpersist the cached facts."""
        self._facts.unpersist()


@contextmanager
def repeated_join(facts: DataFrame, key: str, summed_by: str) -> Iterator[RepeatedJoin]:
    """Partition the facts by key, salting hot keys, and cache them until the context exits.

    Use it inside ``fixed_partitioning`` and materialize the result before the context exits. Cached
    blocks that are lost with an executor are recomputed from the facts' lineage.

    Args:
        summed_by: the column that the joined rows are grouped by. Sorting the facts by it once
            keeps each iteration's partial aggregation in the CPU cache.
    """
    prepared = RepeatedJoin(facts, key, summed_by)
    try:
        yield prepared
    finally:
        prepared.release()
