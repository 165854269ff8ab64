"""Exact algebra on sparse integer matrices in COO format: ``row_idx``, ``col_idx``, ``cell_value``.

The operators expect one row per position, as produced by ``sum_cells``. A result that overflows 64
bits fails the job, but intermediate terms and partial sums may exceed that range.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    sqrt,
    try_add,
    try_multiply,
    try_subtract,
)

from tallymill.functions.numbers import to_bigint_exact, wide_product, wide_sum
from tallymill.operators.joins import balanced_join, lookup_join
from tallymill.plans.parallel import run_together
from tallymill.plans.workspace import materialize_with_metrics

POSITION_COLUMNS = ("row_idx", "col_idx")

# 2**11 registers give the distinct count a standard error of about 2.3%.
_SKETCH_BITS = 11


def sum_cells(cells: DataFrame) -> DataFrame:
    """Sum the cells at each position, keeping zero sums as explicit entries."""
    return cells.groupBy(
        *(col(name).cast("bigint").alias(name) for name in POSITION_COLUMNS)
    ).agg(F.sum("cell_value").alias("cell_value"))


def transpose(matrix: DataFrame) -> DataFrame:
    """Swap rows and columns without a shuffle."""
    return matrix.selectExpr("col_idx AS row_idx", "row_idx AS col_idx", "cell_value")


def elementwise(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the sum, difference and product at every position present in either matrix."""
    joined_df = left.withColumnRenamed("cell_value", "left").join(
        right.withColumnRenamed("cell_value", "right"), list(POSITION_COLUMNS), "full"
    )
    return joined_df.fillna(0, ["left", "right"]).select(
        *POSITION_COLUMNS,
        to_bigint_exact(try_add("left", "right")).alias("sum_value"),
        to_bigint_exact(try_subtract("left", "right")).alias("difference_value"),
        to_bigint_exact(try_multiply("left", "right")).alias("product_value"),
    )


def _with_norm(matrix: DataFrame) -> tuple[DataFrame, float]:
    norm = sqrt(F.sum(F.pow("cell_value", 2)))
    matrix, metrics = materialize_with_metrics(matrix, norm=norm)
    return matrix, metrics["norm"] or 0.0


def _sum_of_wide_products(left_col: str, right_col: str) -> Column:
    return wide_sum(wide_product(col(left_col), col(right_col)))


def wide_multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the matrix product, using up to 38 digits of precision when needed."""
    (left, left_norm), (right, right_norm) = run_together(
        left.sparkSession, partial(_with_norm, left), partial(_with_norm, right)
    )
    return bounded_multiply(left, right, left_norm * right_norm)


def bounded_multiply(
    left: DataFrame, right: DataFrame, norm_product: float
) -> DataFrame:
    """Like ``wide_multiply``, but for materialized matrices with known Frobenius norms."""
    terms = balanced_join(
        left.selectExpr("row_idx", "col_idx AS inner_idx", "cell_value AS left"),
        right.selectExpr("row_idx AS inner_idx", "col_idx", "cell_value AS right"),
        "inner_idx",
    )
    # By Cauchy-Schwarz, no partial sum exceeds the product of the norms, which nearly always
    # proves that 64-bit arithmetic cannot overflow.
    if norm_product < 2.0**62:
        dot_product = F.sum(col("left").cast("bigint") * col("right"))
    else:
        dot_product = _sum_of_wide_products("left", "right")
    return terms.groupBy(*POSITION_COLUMNS).agg(dot_product.alias("cell_value"))


def multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    """Compute the matrix product, keeping every cell that has a term, even if it sums to 0.

    Terms from a dense column of ``left`` and a dense row of ``right`` are spread over many tasks.
    """
    return wide_multiply(left, right).withColumn(
        "cell_value", to_bigint_exact(col("cell_value"))
    )


def times_vector(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    """Multiply a matrix by a (``row_idx``, ``cell_value``) vector, returning the same columns.

    Every non-empty matrix row yields a value of up to 38 digits, so products can be chained.
    """
    factors = vector.selectExpr("row_idx AS col_idx", "cell_value AS factor")
    terms = lookup_join(matrix, factors, "col_idx", "left").fillna(0, ["factor"])
    dot_product = _sum_of_wide_products("cell_value", "factor")
    return terms.groupBy("row_idx").agg(dot_product.alias("cell_value"))


def estimate_product_size(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the exact ``term_count`` and estimated ``cell_count`` for each row of the product.

    Each row of ``right`` is reduced to a HyperLogLog sketch of its columns, and each row of
    ``left`` merges its matching sketches. Cost scales with input cells rather than product terms.
    """
    row_sketches = right.groupBy("row_idx").agg(
        count("*").alias("terms"),
        hll_sketch_agg("col_idx", _SKETCH_BITS).alias("sketch"),
    )
    sketch_lookup = row_sketches.withColumnRenamed("row_idx", "col_idx")
    joined_df = lookup_join(left.select(*POSITION_COLUMNS), sketch_lookup, "col_idx")
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return joined_df.groupBy("row_idx").agg(
        F.sum("terms").alias("term_count"),
        least(greatest(estimate, F.max("terms")), F.sum("terms")).alias("cell_count"),
    )
