"""Truncated SVD of a sparse matrix by randomized subspace iteration.

A block of a few dozen vectors is multiplied alternately by the matrix and its transpose, and
orthonormalized after each product (Halko, Martinsson and Tropp, 2011). The block stays distributed;
only small square matrices of the block's width are factorized locally.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, desc, expr, lit, sqrt, when

from tallymill.functions.numbers import uniform_hash
from tallymill.operators.dense import principal_axes, times_matrix
from tallymill.operators.joins import RepeatedJoin, repeated_join
from tallymill.plans.parallel import run_together
from tallymill.plans.sizing import fixed_partitioning, get_shuffle_partitions
from tallymill.plans.workspace import checkpoint, materialize_with_count

_EXTRA_RANDOM_VECTORS = 10

# One block row uses about as much task memory as this many plain rows.
_VECTOR_ROW_SIZE_FACTOR = 4

# Values below this fraction of the largest are floating-point noise, beyond the numerical rank.
_RANK_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TruncatedSvd:
    """Singular ``values``, largest first, and their unit vectors as ``index``, ``vector`` rows.

    Element i of each ``vector`` corresponds to the i-th singular value. ``left`` is indexed by
    matrix row and ``right`` by matrix column; missing indices are implicitly zero.
    """

    values: list[float]
    left: DataFrame
    right: DataFrame


def _apply(cells: RepeatedJoin, block: DataFrame, width: int) -> DataFrame:
    sums = ", ".join(f"sum(value * vector[{column}])" for column in range(width))
    grouped_terms = cells.join(block).groupBy(col("target").alias("index"))
    return grouped_terms.agg(expr(f"array({sums})").alias("vector"))


def _top_indices_by_norm(cells: DataFrame, count: int) -> list[Row]:
    """Return (``index``, ``norm``) rows for the ``count`` indices with the largest L2 norms."""
    norms = cells.groupBy("index").agg(sqrt(F.sum(F.pow("value", 2))).alias("norm"))
    return norms.orderBy(desc("norm"), "index").take(count)


def _scaled_basis_vector(index: int, scale: float) -> Column:
    return when(col("index") == index, scale).otherwise(0.0)


def _build_initial_block(
    forward: DataFrame,
    transposed: DataFrame,
    column_join: RepeatedJoin,
    k: int,
    seed: int,
) -> DataFrame:
    """Build initial left vectors from random projections and the highest-norm columns and rows.

    In a sparse matrix, a leading singular vector is often concentrated on one row or column, so it
    is nearly orthogonal to a random vector over millions of indices.
    """
    top_columns, top_rows = run_together(
        forward.sparkSession,
        *(partial(_top_indices_by_norm, cells, k) for cells in (forward, transposed)),
    )
    column_basis = [_scaled_basis_vector(index, 1.0) for index, _ in top_columns]
    row_basis = [_scaled_basis_vector(index, norm) for index, norm in top_rows]
    random_vectors = [
        uniform_hash("index", lit(column), lit(seed)) - 0.5
        for column in range(k + _EXTRA_RANDOM_VECTORS)
    ]
    probes = (
        forward.select("index")
        .distinct()
        .withColumn("vector", array(*random_vectors, *column_basis))
    )
    projection = _apply(column_join, probes, len(random_vectors) + len(column_basis))
    return projection.withColumn("vector", concat("vector", array(*row_basis)))


def _significant_eigenpairs(block: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    values, axes = principal_axes(block, get_shuffle_partitions(block.sparkSession))
    is_significant = values > values[0] * _RANK_TOLERANCE
    return values[is_significant], axes[:, is_significant]


def _has_converged(
    values: np.ndarray, prev_values: np.ndarray, steps: int, k: int, tolerance: float
) -> bool:
    """Check whether the top ``k`` stay within tolerance when extrapolated ``steps`` iterations ahead.

    Estimates increase monotonically, so this also detects smaller values rising into the top ``k``.
    """
    extrapolated = np.sort(
        values + steps * np.abs(values - prev_values[: len(values)])
    )[::-1]
    return bool(np.all(extrapolated[:k] <= values[:k] * (1 + tolerance)))


def truncated_svd(
    matrix: DataFrame,
    k: int,
    *,
    tolerance: float = 0.003,
    max_steps: int = 500,
    seed: int = 0,
) -> TruncatedSvd:
    """Compute the ``k`` largest singular triplets, or fewer if the matrix has lower rank.

    Expects one row per position, as produced by ``sum_cells``. Raises RuntimeError if the values do
    not converge to the relative ``tolerance`` within ``max_steps``.
    """
    cells, cell_count = materialize_with_count(matrix.where("cell_value <> 0"))
    if not cell_count:
        empty_df = cells.selectExpr(
            "row_idx AS index", "CAST(array() AS array<double>) AS vector"
        )
        return TruncatedSvd([], empty_df, empty_df)
    forward = cells.selectExpr(
        "col_idx AS index", "row_idx AS target", "double(cell_value) value"
    )
    transposed = cells.selectExpr(
        "row_idx AS index", "col_idx AS target", "double(cell_value) value"
    )

    with (
        fixed_partitioning(cells.sparkSession, cell_count * _VECTOR_ROW_SIZE_FACTOR),
        repeated_join(forward, "index", "target") as column_join,
        repeated_join(transposed, "index", "target") as row_join,
    ):
        projection = checkpoint(
            _build_initial_block(forward, transposed, column_join, k, seed)
        )
        values, axes = _significant_eigenpairs(projection)
        for step in range(1, max_steps + 1):
            is_left_basis = step % 2 == 1
            basis, prev_values = times_matrix(projection, axes / values), values
            projection = checkpoint(
                _apply(row_join if is_left_basis else column_join, basis, len(values))
            )
            values, axes = _significant_eigenpairs(projection)
            if step > 2 and _has_converged(values, prev_values, step, k, tolerance):
                values, axes = values[:k], axes[:, :k]
                vectors = times_matrix(basis, axes), times_matrix(
                    projection, axes / values
                )
                return TruncatedSvd(
                    values.tolist(), *(vectors if is_left_basis else vectors[::-1])
                )
    raise RuntimeError(f"the singular values did not settle in {max_steps} steps")
