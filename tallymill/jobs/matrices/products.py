"""Integer matrix multiplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallymill.functions.numbers import to_bigint_exact
from tallymill.functions.text import format_template
from tallymill.jobs.matrices.records import LEFT_MATRIX, RIGHT_MATRIX, parse_cells
from tallymill.operators.dense_product import multiply_pieces
from tallymill.operators.ranking import top_per_group
from tallymill.operators.sparse import (
    POSITION_COLUMNS,
    bounded_multiply,
    multiply,
    times_vector,
)
from tallymill.plans.workspace import materialize_with_metrics
from tallymill.sinks.quarantine import run_with_quarantine
from tallymill.sinks.tables import write_table
from tallymill.sinks.text import TextReport
from tallymill.sources.lines import read_lines

PRODUCT_MATRIX = "matrix_c"


def _multiply_named_matrices(cells: DataFrame) -> DataFrame:
    """Multiply the left and right matrices, building both and their norms in one aggregation."""
    is_left = col("matrix_name") == LEFT_MATRIX
    operand_cells = cells.where(col("matrix_name").isin(LEFT_MATRIX, RIGHT_MATRIX))
    position_cols = (col(name).cast("bigint").alias(name) for name in POSITION_COLUMNS)
    grouped = operand_cells.groupBy(is_left.alias("is_left"), *position_cols)
    operands, norms = materialize_with_metrics(
        grouped.agg(F.sum("cell_value").alias("cell_value")),
        left=expr("sqrt(sum(IF(is_left, pow(cell_value, 2), 0)))"),
        right=expr("sqrt(sum(IF(is_left, 0, pow(cell_value, 2))))"),
    )
    bound = (norms["left"] or 0) * (norms["right"] or 0)
    product = bounded_multiply(
        operands.where("is_left"), operands.where("NOT is_left"), bound
    )
    return product.withColumn("cell_value", to_bigint_exact(col("cell_value")))


def publish_matrix_product(
    lines: DataFrame, output_path: str, *, strict: bool = False
) -> DataFrame:
    """Parse two matrices from the input lines, multiply them and write the product as text."""
    output_line = format_template(
        "{},{},{}\t{}", lit(PRODUCT_MATRIX), "row_idx", "col_idx", "cell_value"
    )
    report = TextReport(output_path, output_line)
    report.check(lines)
    parsed = parse_cells(lines)
    compute_product = partial(_multiply_named_matrices, parsed.accepted)
    return report.publish(
        run_with_quarantine(
            compute_product, parsed.rejected, output_path, strict=strict
        )
    )


def write_matrix_product(
    spark: SparkSession,
    first_path: str,
    second_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Multiply ``matrix_a`` by ``matrix_b``, reading their cells from text files.

    Both paths are read together because cells are assigned to a matrix by name, not by source file.
    Writes ``matrix_c,row,column<tab>value`` lines and fails if the output directory exists.
    Malformed lines are quarantined, or fail the job if ``strict`` is set.
    """
    lines = read_lines(spark, [first_path, second_path])
    return publish_matrix_product(lines, output_path, strict=strict)


def write_dense_product(
    left: DataFrame, right: DataFrame, output_path: str
) -> DataFrame:
    """Multiply two dense matrices stored as row segments, and write the result as a cell table."""
    return write_table(multiply_pieces(left, right), output_path)


def multiply_chain_by_vector(
    left: DataFrame, right: DataFrame, vector: DataFrame
) -> DataFrame:
    """Compute ``y = left * right * vector`` from right to left to avoid a matrix-matrix product."""
    result = times_vector(left, times_vector(right, vector))
    return result.select("row_idx", to_bigint_exact(col("cell_value")).alias("y"))


def get_top_product_entries_per_row(
    left: DataFrame, right: DataFrame, k: int = 3
) -> DataFrame:
    """Return the ``k`` largest non-zero entries in each row of the matrix product."""
    entries = multiply(left, right).where("cell_value <> 0")
    return top_per_group(entries, ["row_idx"], [desc("cell_value"), "col_idx"], k)
