"""Executor-side kernel for ``multiply_pieces``: exact integer matrix products using BLAS."""

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

PRODUCT_SCHEMA = "row_idx bigint, col_idx bigint, cell_value decimal(38,0)"

# Values are split into digits of this many bits, so a sum of up to 8,192 products of two digits
# fits in the 53 bits that a double represents exactly.
_DIGIT_BITS = 20
MAX_EXACT_SUM_TERMS = 2 ** (53 - 2 * _DIGIT_BITS)

# Each tile adds less than 2**55 to a sum of digit products, so this many cannot overflow an int64.
_TILES_PER_SUM = 2**8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _iter_tile_runs(batches: Batches) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Yield each run of consecutive rows along with its tile key (the first three columns)."""
    for batch in filter(len, batches):
        tile_keys = np.column_stack([column.to_numpy() for column in batch.columns[:3]])
        starts = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *starts.tolist(), len(batch)]):
            yield tile_keys[start].tolist(), batch[start:end]


def _build_factor_matrix(
    pieces: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pieces' non-empty row and column indices and the dense matrix over them."""
    lists = pieces["cell_values"]
    elements = lists.flatten()
    piece_indices = lists.value_parent_indices().to_numpy()
    valid_indices = np.flatnonzero(elements.is_valid().to_numpy(zero_copy_only=False))
    piece_indices = piece_indices[valid_indices]
    sizes = lists.value_lengths().to_numpy()
    col_offsets = pieces["first_col"].to_numpy() - (np.cumsum(sizes) - sizes)
    rows = pa.array(pieces["row_idx"].to_numpy()[piece_indices]).dictionary_encode()
    columns = pa.array(col_offsets[piece_indices] + valid_indices).dictionary_encode()
    matrix = np.zeros((len(rows.dictionary), len(columns.dictionary)), np.int64)
    flat_indices = (
        rows.indices.to_numpy() * np.int64(matrix.shape[1]) + columns.indices.to_numpy()
    )
    np.add.at(
        matrix.reshape(-1),
        flat_indices,
        elements.drop_null().to_numpy().astype(np.int64),
    )
    return rows.dictionary.to_numpy(), columns.dictionary.to_numpy(), matrix


def _split_digits(matrix: np.ndarray) -> list[np.ndarray]:
    """Split a matrix into signed digit matrices, least significant first; small values need one."""
    magnitudes, digits = np.abs(matrix), []
    while not digits or magnitudes.any():
        digits.append(np.copysign(magnitudes & 2**_DIGIT_BITS - 1, matrix))
        magnitudes >>= _DIGIT_BITS
    return digits


def _encode_indices(codes: dict[int, int], indices: np.ndarray) -> list[int]:
    return [codes.setdefault(index, len(codes)) for index in indices.tolist()]


def _sum_of_products(tiles: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Multiply each tile's left and right matrices and sum the products by output position."""
    row_codes, col_codes = {}, {}
    sums = defaultdict(lambda: np.zeros((len(row_codes), len(col_codes)), np.int64))
    for tile in tiles:
        is_left = tile["is_left"].to_numpy(zero_copy_only=False)
        tile_rows, left_inner, left = _build_factor_matrix(tile.filter(is_left))
        right_inner, tile_cols, right = _build_factor_matrix(tile.filter(~is_left))
        _, left_matches, right_matches = np.intersect1d(
            left_inner, right_inner, return_indices=True
        )
        output_indices = np.ix_(
            _encode_indices(row_codes, tile_rows), _encode_indices(col_codes, tile_cols)
        )
        for power, acc in sums.items():
            padding = np.subtract((len(row_codes), len(col_codes)), acc.shape)
            sums[power] = (
                np.pad(acc, [(0, width) for width in padding]) if padding.any() else acc
            )
        right_digits = _split_digits(right[right_matches])
        for left_power, left_digit in enumerate(_split_digits(left[:, left_matches])):
            for power, right_digit in enumerate(right_digits, left_power):
                sums[power][output_indices] += (left_digit @ right_digit).astype(
                    np.int64
                )
    values = sum(
        acc.astype(object) << _DIGIT_BITS * power for power, acc in sums.items()
    )
    cells = {
        "row_idx": np.repeat(np.fromiter(row_codes, np.int64), len(col_codes)),
        "col_idx": np.tile(np.fromiter(col_codes, np.int64), len(row_codes)),
        "cell_value": pa.array(values.ravel(), pa.decimal128(38, 0)),
    }
    return pa.record_batch(cells)


def multiply_tiles(batches: Batches) -> Batches:
    """Yield partial products for each output block. The input must be sorted by tile."""
    tiles = (
        (
            tile_key[:2],
            tile_idx // _TILES_PER_SUM,
            pa.concat_batches([batch for _, batch in runs]),
        )
        for tile_idx, (tile_key, runs) in enumerate(
            groupby(_iter_tile_runs(batches), lambda run: run[0])
        )
    )
    for _, tile_group in groupby(tiles, lambda tile: tile[:2]):
        yield _sum_of_products(batch for *_, batch in tile_group)
