"""Test helpers for comparing results and building small inputs."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.plans.sizing import SLICE_ROWS_SETTING
from tallymill.sources import files
from tallymill.sources.tables import LINE_SCHEMA, SCHEMAS, literal_table, table_path

FIRST_ARRIVAL = datetime(2024, 1, 8, 6)

LARGE_SCALE_SETTINGS = {
    # Make a few dozen rows exercise the same code paths as billions of rows on a cluster.
    SLICE_ROWS_SETTING: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
    # Results must not depend on these settings.
    "spark.sql.ansi.enabled": "false",
    "spark.sql.session.timeZone": "America/New_York",
}


def connect_duckdb(data_dir):
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(statement).fetchall()


def sql_columns(data_dir, statement):
    """Return the output column names of a SQL statement."""
    return [row[0] for row in run_sql(data_dir, f"DESCRIBE {statement}")]


def _sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_equal(one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-11)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected):
    """Assert that both inputs have the same rows, ignoring order and float rounding error."""
    row_lists = (
        rows.collect() if hasattr(rows, "collect") else rows
        for rows in (actual, expected)
    )
    actual, expected = (sorted(map(tuple, rows), key=_sort_key) for rows in row_lists)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def make_line_rows(*deliveries):
    """Build line table rows from weekly deliveries, each a mapping of file names to lines."""
    rows = []
    for week, delivery in enumerate(deliveries):
        for file_name, lines in delivery.items():
            for line in lines:
                line_id = 2**33 + 3 * len(rows)
                rows.append(
                    (line_id, file_name, FIRST_ARRIVAL + timedelta(weeks=week), line)
                )
    return rows


def make_lines_df(spark, *deliveries):
    """Return the output of ``make_line_rows`` as a DataFrame."""
    return literal_table(spark, make_line_rows(*deliveries), LINE_SCHEMA)


def write_parquet(path, table, rows):
    """Write rows as one Parquet file with the schema of the named table."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables):
    """Create a data directory from a mapping of table names to rows, and return its path."""
    for name, rows in tables.items():
        write_parquet(table_path(data_dir, name), name, rows)
    return str(data_dir)


def make_table_df(spark, table, rows):
    """Create a DataFrame with the schema of the named table."""
    return literal_table(spark, rows, SCHEMAS[table])


def write_files(output_dir, contents):
    """Write text files from a mapping of names to lines, and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, lines in contents.items():
        (output_dir / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(output_dir)


def read_report(report_dir):
    """Return the lines of a text report, reading its part files in name order."""
    text = "".join(
        part.read_bytes().decode() for part in sorted(Path(report_dir).glob("part-*"))
    )
    return text.split("\n")[:-1]


def physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(after_marker=False):
    """Inject a crash just before or after writing a commit marker; expect the block to raise."""
    create_marker = files.create_marker

    def simulate_crash(*args):
        if after_marker:
            create_marker(*args)
        raise SimulatedCrash("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(files, "create_marker", simulate_crash)
        yield
