"""Entry points that run the matrix jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.jobs.matrices import products, spectrum
from tallymill.jobs.matrices.records import (
    LEFT_MATRIX,
    RIGHT_MATRIX,
    extract_matrix,
    extract_vector,
)
from tallymill.operators import dense, sparse
from tallymill.plans.workspace import make_temp_path
from tallymill.sources.tables import read_table, read_tables


def _extract_operands(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    return extract_matrix(cells, LEFT_MATRIX), extract_matrix(cells, RIGHT_MATRIX)


def matrix_multiply_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product of the two matrices in the raw input lines and write it as text."""
    lines = read_table(spark, data_dir, "matrix_lines")
    return products.publish_matrix_product(
        lines, make_temp_path(spark, "matrix_product")
    )


def matrix_transpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose the stored left matrix."""
    return sparse.transpose(
        extract_matrix(read_table(spark, data_dir, "matrix_cells"), LEFT_MATRIX)
    )


def matrix_elementwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum, difference and product of the two stored matrices."""
    return sparse.elementwise(
        *_extract_operands(read_table(spark, data_dir, "matrix_cells"))
    )


def matrix_chain_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the product of the two stored matrices by the stored vector."""
    cells = read_table(spark, data_dir, "matrix_cells")
    return products.multiply_chain_by_vector(
        *_extract_operands(cells), extract_vector(cells)
    )


def matrix_product_row_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three largest entries in each row of the product of the two stored matrices."""
    return products.get_top_product_entries_per_row(
        *_extract_operands(read_table(spark, data_dir, "matrix_cells"))
    )


def approx_matrix_product_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms and estimate the cells per row of the matrix product without computing it."""
    return sparse.estimate_product_size(
        *_extract_operands(read_table(spark, data_dir, "matrix_cells"))
    )


def dense_gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``X^T X`` of the embedding matrix ``X``."""
    return dense.gram_matrix(read_table(spark, data_dir, "embeddings"), "embedding")


def dense_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact product of the two stored dense matrices and write it as a table."""
    left, right = read_tables(spark, data_dir, "dense_a", "dense_b")
    return products.write_dense_product(
        left, right, make_temp_path(spark, "dense_product")
    )


def matrix_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest singular values of the stored left matrix and write their vectors."""
    matrix = extract_matrix(read_table(spark, data_dir, "matrix_cells"), LEFT_MATRIX)
    return spectrum.write_singular_vectors(
        matrix, make_temp_path(spark, "singular_vectors")
    )
