"""Parquet directories bucketed by key, so joins on that key do not shuffle their rows.

Spark reads bucketing metadata only from its catalog. Each directory is therefore registered as an
external table just long enough to write it or plan a scan; dropping the table keeps the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources import files


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tallymill_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _qualify_location(spark: SparkSession, path: str) -> str:
    """Fully qualify the path so the catalog does not resolve it against the warehouse directory."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a new directory with one sorted file per bucket."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, *keys)
        .write.bucketBy(num_buckets, *keys)
        .sortBy(*keys)
    )
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(table_name, "parquet", path=_qualify_location(spark, path))


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a directory written by ``write_bucketed``. The keys and bucket count must match."""
    escaped_path = (
        _qualify_location(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    )
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name).select("*")
