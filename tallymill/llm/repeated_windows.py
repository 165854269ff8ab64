"""Executor-side steps of suffix-array deduplication.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* (minimizer)
is its substring with the smallest rolling hash, so equal windows have equal anchors regardless of
position. A *segment* is a span of text whose windows all share the same anchor.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow import fs

from tallymill.llm.arrays import (
    sizes_to_bounds,
    factorize,
    deterministic_random,
    duplicate_run_mask,
    bounds_to_group_ids,
    build_struct_lists,
    run_start_mask,
    sliding_minimum,
)
from tallymill.llm.collection_bwt import build_collection_bwt
from tallymill.llm.spans import Spans
from tallymill.llm.storage import private_folder
from tallymill.llm.texts import Texts

SEGMENTS_SCHEMA = (
    "segments array<struct<digest: binary, anchor: bigint, "
    "start: int, end: int, reach: int, lead: int, copies: bigint>>"
)
SHARD_COLUMNS = ("anchor", "doc_rank", "text_hash", "start", "lead", "content")
REPEAT_SCHEMA = "doc_rank bigint, text_hash bigint, start bigint, end bigint"

# Each Burrows-Wheeler transform (BWT) symbol is one machine word of text.
SYMBOL_BYTES = 8

_NUMERIC_FIELDS = ("anchor", "start", "end", "reach", "lead", "copies")
_CHUNK_BYTES = 2**16


def _rolling_hashes(codes: np.ndarray, doublings: int) -> np.ndarray:
    """Hash every sequence of ``2 ** doublings`` consecutive bytes."""
    constants = (deterministic_random(256 + doublings) >> 32).astype(np.uint32)
    hashes = constants.take(codes)
    for step, multiplier in enumerate(constants[256:] | 1):
        hashes = hashes[: -(2**step)] * multiplier + hashes[2**step :]
    return hashes


def _iter_anchor_runs(
    codes: np.ndarray, window: int, doublings: int
) -> Iterator[tuple]:
    """Yield, per chunk, the bounds and anchor offsets of runs of windows that share an anchor."""
    start, n_windows = 0, len(codes) - window + 1
    while start < n_windows:
        end = min(start + _CHUNK_BYTES + window, n_windows)
        hashes = _rolling_hashes(codes[start : end + window - 1], doublings)
        packed_keys = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        min_keys = sliding_minimum(packed_keys, window - 2**doublings + 1)
        run_starts = np.flatnonzero(run_start_mask(min_keys))
        # The last run may extend past this chunk, so the next chunk starts with it.
        bounds = (
            start + run_starts
            if end < n_windows
            else np.append(start + run_starts, end)
        )
        yield bounds, start + min_keys[run_starts] % 2**31
        start = bounds[-1]


def _build_segments(
    texts: Texts,
    window: int,
    anchor_bytes: int,
    run_bounds: np.ndarray,
    run_anchors: np.ndarray,
) -> np.ndarray:
    """Return a chunk's segments as matrix columns: text index, digest halves, numeric fields."""
    splits = np.concatenate([run_bounds, texts.bounds, texts.bounds - window + 1])
    splits = np.sort(splits.clip(run_bounds[0], run_bounds[-1]))
    splits = splits[run_start_mask(splits)]
    text_indices = texts.owners(splits[:-1])
    in_bounds = splits[:-1] + window <= texts.bounds[text_indices + 1]
    text_indices = text_indices[in_bounds]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds] + window - 1
    anchors = run_anchors[run_bounds.searchsorted(starts, "right") - 1]

    byte_ranges = zip(starts.tolist(), ends.tolist())
    digests = b"".join(
        xxhash.xxh3_128_digest(texts.data[start:end]) for start, end in byte_ranges
    )
    digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2)
    run_starts = np.flatnonzero(run_start_mask(text_indices, *digest_halves.T))
    copies = np.diff(run_starts, append=len(text_indices))
    anchor_texts = (
        texts.data[pos : pos + anchor_bytes] for pos in anchors[run_starts].tolist()
    )
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, anchor_texts)), np.int64)
    text_starts = texts.bounds[text_indices[run_starts]]
    offsets = [
        starts[run_starts],
        ends[run_starts],
        ends[run_starts + copies - 1],
    ] - text_starts
    anchor_offsets = (anchors - starts)[run_starts]
    return np.array(
        [
            text_indices[run_starts],
            *digest_halves[run_starts].T,
            hashes,
            *offsets,
            anchor_offsets,
            copies,
        ]
    )


def find_segments(window: int, texts: Texts) -> dict:
    """Return each text's segments as ``SEGMENTS_SCHEMA``; ``lead`` is the anchor's relative offset.

    Periodic text produces runs of identical segments. Each run is emitted once, with its length
    in ``copies`` and the end offset of its last segment in ``reach``.
    """
    doublings = (window // 3).bit_length() - 1
    runs = _iter_anchor_runs(texts.codes, window, doublings)
    parts = [
        _build_segments(texts, window, 2**doublings, *chunk_runs) for chunk_runs in runs
    ]
    text_indices, high, low, *numeric_columns = np.hstack(
        [np.empty((3 + len(_NUMERIC_FIELDS), 0), np.int64), *parts]
    )
    digests = Texts(
        np.column_stack([high, low]).tobytes(), 16 * np.arange(len(text_indices) + 1)
    )
    fields = dict(zip(_NUMERIC_FIELDS, numeric_columns))
    return {
        "segments": build_struct_lists(
            text_indices, len(texts), digest=digests.to_arrow(), **fields
        )
    }


def find_repeated_windows(
    contents: list[bytes],
    anchor_offsets: np.ndarray,
    window: int,
    work_fs: fs.FileSystem,
) -> Spans:
    """Find runs of windows that occur more than once in the segments, using their collection BWT.

    Segments are padded to align their anchors to a symbol boundary. Equal windows then split the
    same way: a partial head symbol, whole symbols, and a partial tail symbol. The whole symbols
    group candidates into runs of rows with a sufficient longest common prefix (LCP), and the head
    and tail bytes are then compared within each run.
    """
    sizes = np.array(list(map(len, contents)))
    left_pad = -anchor_offsets % SYMBOL_BYTES
    right_pad = SYMBOL_BYTES - (left_pad + sizes) % SYMBOL_BYTES
    padded = zip(
        map(bytes, left_pad.tolist()), contents, map(bytes, right_pad.tolist())
    )
    symbols = np.frombuffer(b"".join(map(b"".join, padded)), "<u8")
    bounds = sizes_to_bounds((left_pad + sizes + right_pad) // SYMBOL_BYTES)
    rows = build_collection_bwt(factorize(symbols) + 1, bounds, work_fs)[
        len(contents) :
    ]
    symbol_to_segment = bounds_to_group_ids(bounds)

    is_repeated = np.zeros(symbols.nbytes + 1, np.bool_)
    segment_starts = SYMBOL_BYTES * bounds[:-1] + left_pad
    for head_bytes in range(1, SYMBOL_BYTES + 1):
        n_whole_symbols, tail_bytes = divmod(window - head_bytes, SYMBOL_BYTES)
        is_run_start = rows["lcp"] < n_whole_symbols
        is_run_start[0] = True
        is_candidate = duplicate_run_mask(is_run_start)
        run_ids = np.cumsum(is_run_start)[is_candidate]
        positions = rows["position"][is_candidate]
        starts = SYMBOL_BYTES * positions.astype(np.int64) - head_bytes
        segment_ids = symbol_to_segment[positions]
        offsets = starts - segment_starts[segment_ids]
        in_bounds = (offsets >= 0) & (offsets + window <= sizes[segment_ids])
        run_ids = run_ids[in_bounds]
        positions = positions[in_bounds]
        starts = starts[in_bounds]
        heads = symbols[positions - 1] >> 8 * (SYMBOL_BYTES - head_bytes)
        tails = symbols[positions + n_whole_symbols] % 256**tail_bytes
        for partial_symbols in (heads, tails):
            run_ids = factorize(run_ids << 32 | factorize(partial_symbols))
        is_repeated[starts[np.bincount(run_ids)[run_ids] > 1]] = True

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    segment_ids = symbol_to_segment[run_starts // SYMBOL_BYTES]
    return Spans(
        segment_ids,
        run_starts - segment_starts[segment_ids],
        run_ends - 1 + window - segment_starts[segment_ids],
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[list[tuple]]:
    """Group anchor-sorted rows into shards of about ``shard_bytes``, never splitting an anchor."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[n].to_pylist() for n in SHARD_COLUMNS))
    )
    shard, size = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        for row in group:
            shard.append(row)
            size += len(row[-1])
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def repeats_in_shards(
    window: int, shard_bytes: int, work_folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated spans in a partition's segments as offsets into their documents."""
    with private_folder(work_folder) as work_fs:
        for shard in _iter_shards(batches, shard_bytes):
            _, *numeric_columns, contents = zip(*shard)
            doc_ranks, text_hashes, starts, anchor_offsets = np.array(
                numeric_columns, np.int64
            )
            repeats = find_repeated_windows(
                list(contents), anchor_offsets, window, work_fs
            )
            columns = {
                "doc_rank": doc_ranks[repeats.owners],
                "text_hash": text_hashes[repeats.owners],
                "start": starts[repeats.owners] + repeats.starts,
                "end": starts[repeats.owners] + repeats.ends,
            }
            yield pa.record_batch(columns)
