"""Schemas and readers for the tables in a data directory, each stored as ``<name>.parquet``."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Raw text files, one row per line. All columns are non-null, and later lines have a higher line_id.
LINE_SCHEMA = "line_id bigint, file_name string, arrived_at timestamp_ntz, line string"

# Dense matrices, one record per contiguous chunk of a matrix row.
PIECE_SCHEMA = (
    "piece_id bigint, row_idx bigint, first_col bigint, cell_values array<int>"
)

SCHEMAS = {
    "text_lines": LINE_SCHEMA,
    "movie_lines": LINE_SCHEMA,
    "trip_lines": LINE_SCHEMA,
    "video_lines": LINE_SCHEMA,
    "employee_lines": LINE_SCHEMA,
    "relation_lines": LINE_SCHEMA,
    "matrix_lines": LINE_SCHEMA,
    "ratings": (
        "user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "movies": "movie_id bigint, title string, genres string",
    "trip_reports": "region_code string, report_date date, vehicles int, trips int",
    "matrix_cells": "matrix_name string, row_idx bigint, col_idx bigint, cell_value int",
    "dense_a": PIECE_SCHEMA,
    "dense_b": PIECE_SCHEMA,
    "documents": "doc_id bigint, text string, lang string",
    "embeddings": "vec_id bigint, embedding array<float>",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from one data directory."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose exact size is known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
