"""Element counts for array columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode


def count_items(
    df: DataFrame, items: Column, item_col: str, count_col: str, *group_cols: str
) -> DataFrame:
    """Count occurrences of each array element, optionally grouped by ``group_cols``.

    Map-side partial aggregation means a frequent item shuffles only one row per task.

    Args:
        items: the array column to explode.
        item_col: the name of the output element column.
        count_col: the name of the output count column.
    """
    exploded = df.select(*group_cols, explode(items).alias(item_col))
    return exploded.groupBy(*group_cols, item_col).agg(count("*").alias(count_col))
