"""Global top-k, top-k per group, and latest row per key.

Each task reduces its rows before the shuffle, so hot groups cost no more than others.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, max_by, row_number, struct

from tallymill.operators.ordered import ordered_window

# Above this k, there are too many per-task candidates to merge in a single task.
_MAX_MERGED_K = 10_000


def _top_k_by_full_ranking(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    ranked_df = ordered_window(df, keys, order_by, number="place").where(
        col("place") <= k
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def _require_positive(k: int) -> None:
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in sort order, prefixed with the 1-based rank column ``place``.

    End ``order_by`` with a unique column, or tie-breaking depends on the input partitioning.
    """
    _require_positive(k)
    if k > _MAX_MERGED_K:
        return _top_k_by_full_ranking(df, [], order_by, k).select("place", *df.columns)
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("place"), *df.columns)


def top_k_distinct(
    df: DataFrame, order_col: str, tiebreakers: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the ``top_k`` distinct rows by descending non-null ``order_col``.

    Rows below the k-th largest distinct value cannot qualify. Computing that threshold first costs
    a single-column scan and avoids shuffling the whole input just to deduplicate it.
    """
    _require_positive(k)
    threshold = (
        df.select(order_col)
        .distinct()
        .orderBy(desc(order_col))
        .limit(k)
        .agg(F.min(order_col))
        .scalar()
    )
    return top_k(
        df.where(col(order_col) >= threshold).distinct(),
        [desc(order_col), *tiebreakers],
        k,
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, as the keys, ``place`` and the remaining columns."""
    _require_positive(k)
    # Up to this threshold, Spark keeps only k rows per group in each task before the shuffle.
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        top_df = df.withColumn("place", rank).where(col("place") <= k)
    else:
        top_df = _top_k_by_full_ranking(df, keys, order_by, k)
    return top_df.select(
        *keys, "place", *(name for name in df.columns if name not in keys)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str
) -> DataFrame:
    """For each key, return the row with the greatest ``order_col``, which must not be null."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), order_col).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*")
