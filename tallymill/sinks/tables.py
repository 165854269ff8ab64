"""Write plain Parquet tables that any reader can open."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallymill.sources import files


def _write(
    rows: DataFrame, path: str, mode: str, partition_by: str | None
) -> DataFrame:
    if partition_by:
        # Rebalancing writes one file per small partition and splits large ones across tasks.
        writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
    else:
        writer = rows.write
    writer.mode(mode).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def write_table(
    rows: DataFrame, path: str, *, partition_by: str | None = None
) -> DataFrame:
    """Write a new table and read it back. Fail if the path already exists."""
    return _write(rows, str(path), "errorifexists", partition_by)


def write_sorted_table(
    rows: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Write a new table that is globally sorted when its files are read in name order."""
    return write_table(rows.orderBy(*order_by), path)


def append_unseen(
    rows: DataFrame, path: str, serial: str, *, partition_by: str | None = None
) -> DataFrame:
    """Append rows whose unique ``serial`` ID is not yet in the table, and return the full table.

    The append is idempotent, and a retry completes a partial write. IDs increase over time, so
    Parquet min/max statistics let the scan skip older files.
    """
    spark, path = rows.sparkSession, str(path)
    if files.exists(spark, path):
        min_id, max_id = rows.agg(F.min(serial), F.max(serial)).first()
        stored_df = spark.read.schema(rows.schema).parquet(path)
        existing_ids_df = stored_df.where(col(serial).between(min_id, max_id)).select(
            serial
        )
        rows = rows.join(existing_ids_df, serial, "anti").select(*rows.columns)
    return _write(rows, path, "append", partition_by)
