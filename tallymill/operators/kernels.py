"""Executor-side NumPy kernels that process the Arrow batches of a Spark partition."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

NEGLIGIBLE = 1e-10

_DESCENT_SWEEPS = 3

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _as_vectors(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _with_vectors(batch: pa.RecordBatch, matrix: np.ndarray) -> pa.RecordBatch:
    return batch.drop_columns("vector").append_column("vector", _as_vectors(matrix))


def gram_rows(batches: Batches) -> Batches:
    """Yield the rows of the partition's Gram matrix; missing or non-finite elements count as 0."""
    gram = np.zeros((0, 0))
    for batch in batches:
        vectors = batch["vector"]
        lengths = pc.list_value_length(vectors).to_numpy()
        width = max(len(gram), lengths.max(initial=0))
        dense = np.zeros((len(vectors), width))
        elements = vectors.flatten().to_numpy(zero_copy_only=False)
        dense[np.arange(width) < lengths[:, None]] = elements
        dense[~np.isfinite(dense)] = 0
        gram = np.pad(gram, (0, width - len(gram))) + dense.T @ dense
    yield pa.record_batch({"index": np.arange(len(gram)), "vector": _as_vectors(gram)})


def triangular_factor(batches: Batches) -> Batches:
    """Yield the rows of R from the QR factorization of the partition's equal-length vectors."""
    factor = None
    for batch in filter(len, batches):
        rows = _as_matrix(batch["vector"])
        factor = np.linalg.qr(
            rows if factor is None else np.vstack([factor, rows]), mode="r"
        )
    if factor is not None:
        yield pa.record_batch({"vector": _as_vectors(factor)})


def select_extreme_rows(rows: np.ndarray, whitening: np.ndarray) -> np.ndarray:
    """Greedily select spanning rows, each the farthest from the span of those already selected."""
    residuals, selected_indices = rows @ whitening, []
    while (norms := np.linalg.norm(residuals, axis=1)).max() > NEGLIGIBLE:
        selected_indices.append(norms.argmax())
        direction = residuals[selected_indices[-1]] / norms.max()
        residuals -= np.outer(residuals @ direction, direction)
    return rows[selected_indices]


def spanning_rows(whitening: np.ndarray, batches: Batches) -> Batches:
    """Reduce the partition's vectors batch by batch with ``select_extreme_rows``."""
    selected_rows = np.empty((0, len(whitening)))
    for batch in filter(len, batches):
        selected_rows = select_extreme_rows(
            np.vstack([selected_rows, _as_matrix(batch["vector"])]), whitening
        )
    yield pa.record_batch({"vector": _as_vectors(selected_rows)})


def times_matrix(matrix: np.ndarray, batches: Batches) -> Batches:
    """Right-multiply each row vector by a small matrix."""
    for batch in filter(len, batches):
        yield _with_vectors(batch, _as_matrix(batch["vector"]) @ matrix)


def nonnegative_solutions(gram: np.ndarray, batches: Batches) -> Batches:
    """Replace each ``vector`` b with an approximate non-negative least squares solution x.

    The unconstrained solution of the normal equations G x = b is clipped at zero and then refined
    by coordinate descent.
    """
    gram_pinv = np.linalg.pinv(gram, rcond=NEGLIGIBLE, hermitian=True)
    for batch in filter(len, batches):
        targets = _as_matrix(batch["vector"])
        solutions = np.maximum(0, targets @ gram_pinv)
        for column in np.tile(np.flatnonzero(gram.diagonal()), _DESCENT_SWEEPS):
            step = (targets[:, column] - solutions @ gram[column]) / gram[
                column, column
            ]
            solutions[:, column] = np.maximum(0, solutions[:, column] + step)
        yield _with_vectors(batch, solutions)
