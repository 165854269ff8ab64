"""Burrows-Wheeler transform (BWT), LCP array and suffix array of a string collection.

They are built column by column, following Bauer, Cox and Rosone (2013) and Cox, Garofalo, Rosone
and Sciortino (2016). Each pass takes one more symbol from the end of every string and inserts the
suffix starting at that symbol. A pass reads the previous pass's file sequentially and writes the
next one, recording the symbol occurrences needed to position the next column.

Every string has an end marker that sorts before all symbols, with ties broken by string index. End
markers never count towards a longest common prefix (LCP).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tallymill.llm.arrays import range_minima

END_MARKER = 0

# One row per suffix: its preceding symbol, its LCP with the previous row, and its position.
ROW_DTYPE = np.dtype([("symbol", "<i4"), ("lcp", "<i4"), ("position", "<i4")])

_OPAQUE_ROW_DTYPE = np.dtype((np.void, ROW_DTYPE.itemsize))
_CHUNK_ROWS = 2**15
_UNBOUNDED = np.iinfo(np.int32).max


class _InsertionBatch(NamedTuple):
    """The ``rows`` inserted in one pass, sorted by ``places``, their indices in the output file.

    ``next_lcps`` holds each row's LCP with the following row, and ``firsts`` holds the start offset
    of each row's string.
    """

    places: np.ndarray
    rows: np.ndarray
    next_lcps: np.ndarray
    firsts: np.ndarray


class _SymbolOccurrences(NamedTuple):
    """Rows that contain a tracked symbol, each with the minimum LCP since the previous such row."""

    places: np.ndarray
    symbols: np.ndarray
    least_lcps: np.ndarray


def build_collection_bwt(
    symbols: np.ndarray,
    bounds: np.ndarray,
    scratch_fs: fs.FileSystem,
    chunk_rows: int = _CHUNK_ROWS,
) -> np.ndarray:
    """Return a ``ROW_DTYPE`` record per suffix in sorted order, each string's empty suffix first.

    Args:
        symbols: small positive integers; string ``i`` is ``symbols[bounds[i]:bounds[i + 1]]``.
        scratch_fs: holds temporary files. At most two exist at a time, and all are deleted.
    """

    def build_batch(
        row_indices, positions, lcps, next_lcps, string_starts
    ) -> _InsertionBatch:
        rows = np.empty(len(row_indices), ROW_DTYPE)
        rows["symbol"] = np.where(
            positions > string_starts, preceding[positions], END_MARKER
        )
        rows["lcp"], rows["position"] = lcps, positions
        order = np.argsort(row_indices)
        return _InsertionBatch(
            row_indices[order], rows[order], next_lcps[order], string_starts[order]
        )

    preceding = np.concatenate([[END_MARKER], symbols])
    string_ids = np.arange(len(bounds) - 1)
    zero_lcps = np.zeros(len(bounds) - 1, np.int64)
    batch = build_batch(string_ids, bounds[1:], zero_lcps, zero_lcps, bounds[:-1])
    # Suffix counts by first symbol, which LF mapping uses to locate each symbol's rows.
    bucket_sizes = np.zeros(preceding.max() + 1, np.int64)
    bucket_sizes[END_MARKER] = len(string_ids)
    row_count = 0
    scratch_fs.open_output_stream(f"{row_count}.rows").close()
    while len(batch.places):
        is_active = batch.rows["symbol"] != END_MARKER
        row_indices, rows, _, string_starts = (values[is_active] for values in batch)
        is_tracked = np.zeros(len(bucket_sizes), np.bool_)
        is_tracked[rows["symbol"]] = True
        source_path = f"{row_count}.rows"
        row_count = row_count + len(batch.places)
        with scratch_fs.open_input_stream(source_path) as source:
            with scratch_fs.open_output_stream(f"{row_count}.rows") as sink:
                occurrences = _write(
                    _merged(source, batch, row_count, chunk_rows), sink, is_tracked
                )
        scratch_fs.delete_file(source_path)

        np.add.at(bucket_sizes, rows["symbol"], 1)
        ranks, lcps, next_lcps = _compute_ranks_and_lcps(occurrences, row_indices)
        row_indices = np.cumsum(bucket_sizes)[rows["symbol"] - 1] + ranks
        batch = build_batch(
            row_indices, rows["position"] - 1, lcps, next_lcps, string_starts
        )

    with scratch_fs.open_input_stream(f"{row_count}.rows") as result_file:
        result = np.frombuffer(result_file.read(), ROW_DTYPE)
    scratch_fs.delete_file(f"{row_count}.rows")
    return result


def _merged(
    source: pa.NativeFile, batch: _InsertionBatch, row_count: int, chunk_rows: int
) -> Iterator[np.ndarray]:
    """Merge an insertion batch into the rows of a file, yielding one chunk at a time."""
    for start in range(0, row_count, chunk_rows):
        chunk = np.empty(min(chunk_rows, row_count - start), ROW_DTYPE)
        chunk_bounds = np.array([start, start + len(chunk)])
        inserted = slice(*batch.places.searchsorted(chunk_bounds))
        is_existing = np.ones(len(chunk), np.bool_)
        is_existing[batch.places[inserted] - start] = False
        existing_bytes = source.read_buffer(
            ROW_DTYPE.itemsize * np.count_nonzero(is_existing)
        )
        chunk.view(_OPAQUE_ROW_DTYPE)[is_existing] = np.frombuffer(
            existing_bytes, _OPAQUE_ROW_DTYPE
        )
        chunk[batch.places[inserted] - start] = batch.rows[inserted]
        predecessors = slice(*batch.places.searchsorted(chunk_bounds - 1))
        chunk["lcp"][batch.places[predecessors] + 1 - start] = batch.next_lcps[
            predecessors
        ]
        yield chunk


def _write(
    chunks: Iterator[np.ndarray], sink: pa.NativeFile, is_tracked: np.ndarray
) -> _SymbolOccurrences:
    parts, start, carried_min = [], 0, _UNBOUNDED
    for chunk in chunks:
        sink.write(chunk.view(np.uint8))
        match_indices = np.flatnonzero(is_tracked.take(chunk["symbol"]))
        lcps = np.append(chunk["lcp"], np.int32(_UNBOUNDED))
        min_lcps = np.minimum.reduceat(lcps, np.append(0, match_indices + 1))
        min_lcps[0] = min(min_lcps[0], carried_min)
        parts.append(
            (start + match_indices, chunk["symbol"][match_indices], min_lcps[:-1])
        )
        start = start + len(chunk)
        carried_min = min_lcps[-1]
    return _SymbolOccurrences(*map(np.concatenate, zip(*parts)))


def _compute_ranks_and_lcps(
    occurrences: _SymbolOccurrences, row_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Extend each suffix at ``row_indices`` left by one symbol, and return its rank among suffixes
    with the same first symbol and its LCPs with the previous and next suffixes.
    """
    keys = occurrences.symbols.astype(np.int64) << 32 | np.arange(
        len(occurrences.symbols)
    )
    query_indices = occurrences.places.searchsorted(row_indices)
    symbols = keys[query_indices] >> 32
    sorted_keys = np.concatenate([[-1], np.sort(keys), [np.iinfo(np.int64).max]])
    key_positions = sorted_keys.searchsorted(keys[query_indices])

    adjacent_symbols, adjacent_indices = np.divmod(
        sorted_keys[[key_positions - 1, key_positions + 1]], 2**32
    )
    same_symbol = adjacent_symbols == symbols
    lcps = np.zeros(same_symbol.shape, np.int64)
    starts = np.minimum(query_indices, adjacent_indices)[same_symbol] + 1
    ends = np.maximum(query_indices, adjacent_indices)[same_symbol] + 1
    lcps[same_symbol] = 1 + range_minima(occurrences.least_lcps, starts, ends)
    return key_positions - sorted_keys.searchsorted(symbols << 32), *lcps
