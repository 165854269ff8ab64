"""Reproducible stratified sampling with a fixed sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    xxhash64,
)

from tallymill.functions.numbers import uniform_hash
from tallymill.operators.ranking import top_per_group


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``sample_size`` rows per non-null key, uniformly and without replacement.

    Adds a 1-based ``draw_no`` and ``weight``, the number of input rows each sampled row represents.

    Each row gets an exponentially distributed priority derived from its content hash, and the
    lowest values are selected, so the sample is independent of input order and partitioning.
    Duplicate rows need separate priorities, generated as exponential order statistics: among c
    duplicates, the first gets a variate scaled by 1/c, the next adds one scaled by 1/(c - 1), and
    so on. Only the first ``sample_size`` copies are expanded, however many there are.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    candidates = row_counts.select(
        "*",
        xxhash64(lit(seed), *df.columns).alias("_identity"),
        explode(sequence(lit(0), least("_copies", lit(sample_size)) - 1)).alias(
            "_copy"
        ),
    )
    priority = aggregate(
        sequence(lit(0), "_copy"),
        lit(0.0),
        lambda acc, i: acc - log(uniform_hash("_identity", i)) / (col("_copies") - i),
    )
    prioritized_df = candidates.select(*df.columns, priority.alias("_finish"))
    sampled_df = top_per_group(
        prioritized_df, keys, ["_finish", *df.columns], sample_size
    )
    group_size = count("*")
    weights = df.groupBy(*keys).agg(
        (group_size / least(group_size, lit(sample_size))).alias("weight")
    )
    return (
        sampled_df.drop("_finish")
        .withColumnRenamed("place", "draw_no")
        .join(weights, list(keys))
    )
