"""Linear algebra on tall-and-skinny dense matrices, stored as one ``vector`` per row."""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tallymill.operators import kernels

_VECTOR_SCHEMA = "vector array<double>"
_INDEXED_VECTOR_SCHEMA = f"index bigint, {_VECTOR_SCHEMA}"

# Maximum number of partitions whose reduced vectors are collected directly to the driver.
_MAX_COLLECTED_FACTORS = 64


def gram_matrix(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute the Gram matrix E'E in coordinate format, where ``vector_col`` holds the rows of E.

    The longest vector determines the size. Null vectors are dropped, and missing, null or
    non-finite elements are treated as 0. Each task multiplies its rows with one BLAS call per
    batch, so it shuffles only one small square matrix regardless of the row count.
    """
    vectors = df.select(col(vector_col).alias("vector")).dropna()
    cells = vectors.mapInArrow(kernels.gram_rows, _INDEXED_VECTOR_SCHEMA).select(
        col("index").cast("int").alias("row_idx"),
        posexplode("vector").alias("col_idx", "part"),
    )
    return cells.groupBy("row_idx", "col_idx").agg(F.sum("part").alias("cell_value"))


def times_matrix(df: DataFrame, matrix: np.ndarray, key: str = "index") -> DataFrame:
    """Right-multiply a tall matrix of ``key`` and ``vector`` rows by a small local matrix."""
    vectors = df.select(key, "vector")
    schema = f"{key} {dict(vectors.dtypes)[key]}, {_VECTOR_SCHEMA}"
    return vectors.mapInArrow(partial(kernels.times_matrix, matrix), schema)


def _tree_reduce(df: DataFrame, num_partitions: int, reducer: Callable) -> np.ndarray:
    """Reduce each partition to a few vectors, then tree-reduce and collect the partial results."""
    reduced = df.select("vector").mapInArrow(reducer, _VECTOR_SCHEMA)
    while num_partitions > _MAX_COLLECTED_FACTORS:
        num_partitions = math.ceil(num_partitions / _MAX_COLLECTED_FACTORS)
        reduced = reduced.repartition(num_partitions).mapInArrow(
            reducer, _VECTOR_SCHEMA
        )
    return np.array([row.vector for row in reduced.collect()], ndmin=2)


def find_extreme_rows(
    df: DataFrame, gram: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Find one extreme row per dimension, such that the other rows are approximate mixtures of them.

    Args:
        gram: the Gram matrix of ``df``, used to whiten it so all directions have equal weight.
        num_partitions: an upper bound on the number of partitions in ``df``.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    is_significant = eigenvalues > kernels.NEGLIGIBLE * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    candidates = _tree_reduce(
        df, num_partitions, partial(kernels.spanning_rows, whitening)
    )
    return kernels.select_extreme_rows(candidates, whitening)


def principal_axes(df: DataFrame, num_partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a tall matrix's singular values (descending) and right singular vectors (as columns).

    The rows are tree-reduced to triangular factors (TSQR). Using the Gram matrix instead would
    square the condition number and lose small singular values when one is very large.

    Args:
        num_partitions: an upper bound on the number of partitions in ``df``.
    """
    stacked_factors = _tree_reduce(df, num_partitions, kernels.triangular_factor)
    _, singular_values, vt = np.linalg.svd(stacked_factors, full_matrices=False)
    return singular_values, vt.T
