"""Passage-level deduplication using content-defined chunking.

Chunk boundaries are placed at local minima of a rolling gear hash. Each boundary depends only on
the surrounding few dozen bytes and not on earlier boundaries, so a passage produces the same chunks
at any offset, and an insertion changes only the adjacent chunks. Chunks are compared by digest; the
texts themselves are moved only for the final removal step.

Short chunks repeat by chance, so only a long run of duplicate chunks counts as a passage. This also
makes 64-bit digest collisions harmless unless they are adjacent to a real duplicate passage.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline

from tallymill.llm.arrays import (
    factorize,
    deterministic_random,
    concat_ranges,
    build_struct_lists,
    sliding_minimum,
)
from tallymill.llm.spans import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    Spans,
    with_document_key,
    with_findings,
)
from tallymill.llm.storage import settle
from tallymill.llm.texts import Texts, map_text_batches, report
from tallymill.operators.joins import counted_join

# Each step shifts the hash by one bit, so the rolling window is one byte per bit of the hash.
_GEAR_BITS = 16
_GEAR_TABLE = deterministic_random(256).astype(np.uint16)
_NO_CUT = 2**_GEAR_BITS - 1

_MAX_UTF8_CHAR_BYTES = 4
_CHUNKS_SCHEMA = (
    "chunks array<struct<digest: bigint, start: int, size: smallint, again: boolean>>"
)
_DEDUPLICATED_SCHEMA = f"n_bytes bigint, n_shared bigint, n_removed bigint, spans {SPANS_TYPE}, text binary"


@dataclass(frozen=True)
class ChunkingConfig:
    """Content-defined chunking parameters, in UTF-8 bytes.

    Attributes:
        radius: a boundary has the minimum hash within this distance. Chunks average twice this.
        max_chunk: approximate size at which a boundary is forced, for example in periodic text.
        min_passage: minimum length of a run of duplicate chunks. About 100 bytes of a passage go
            undetected because the chunks at either end include some surrounding text.
    """

    radius: int = 16
    max_chunk: int = 96
    min_passage: int = 128

    def __post_init__(self):
        if not (
            1 <= self.radius and 2 * _MAX_UTF8_CHAR_BYTES <= self.max_chunk <= 2**14
        ):
            raise ValueError(
                "the radius must be positive, and max_chunk from 8 to 16384"
            )


def compute_gear_hashes(byte_values: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` after each byte, using window doubling."""
    hashes, width = _GEAR_TABLE.take(byte_values), 1
    while width < _GEAR_BITS:
        hashes[width:] += hashes[:-width] << width
        width *= 2
    return hashes


def find_chunk_bounds(texts: Texts, chunking: ChunkingConfig) -> np.ndarray:
    """Return the chunk boundaries of all texts. Boundaries never split a UTF-8 character."""
    radius = chunking.radius
    max_chunk = chunking.max_chunk
    is_continuation_byte = texts.codes & 0xC0 == 0x80
    # The hash at each position covers the preceding bytes.
    padded_hashes = np.full(len(texts.data) + 2 * radius + 1, _NO_CUT, np.uint16)
    hashes = padded_hashes[radius : -radius - 1]
    hashes[1:] = compute_gear_hashes(texts.codes[:-1])
    hashes[is_continuation_byte] = _NO_CUT
    minima = sliding_minimum(padded_hashes, radius)
    cut_points = np.flatnonzero(
        (hashes < minima[: len(hashes)]) & (hashes <= minima[radius + 1 : -1])
    )
    # Drop cut points near either end of a text, where they would depend on the adjacent text.
    doc_indices = texts.owners(cut_points)
    bytes_before = cut_points - texts.bounds[doc_indices]
    bytes_after = texts.bounds[doc_indices + 1] - cut_points
    cut_points = cut_points[
        (bytes_before >= _GEAR_BITS + radius) & (bytes_after > radius)
    ]

    bounds = np.sort(np.concatenate([cut_points, texts.bounds]))
    forced_counts = np.maximum(np.diff(bounds) - 1, 0) // max_chunk
    forced_bounds = np.repeat(bounds[:-1], forced_counts) + max_chunk * concat_ranges(
        1, forced_counts
    )
    for _ in range(_MAX_UTF8_CHAR_BYTES - 1):
        forced_bounds -= is_continuation_byte[forced_bounds]
    bounds = np.insert(bounds, bounds.searchsorted(forced_bounds), forced_bounds)
    return bounds[np.diff(bounds, prepend=-1) > 0]


def _chunk_texts(chunking: ChunkingConfig, texts: Texts) -> dict:
    bounds = find_chunk_bounds(texts, chunking)
    digests = b"".join(map(xxhash.xxh3_64_digest, Texts(texts.data, bounds)))
    digests = np.frombuffer(digests, np.int64)
    doc_indices = texts.owners(bounds[:-1])
    chunk_ids = factorize(doc_indices << 32 | factorize(digests))
    chunks = build_struct_lists(
        doc_indices,
        len(texts),
        digest=digests,
        start=bounds[:-1] - texts.bounds[doc_indices],
        size=np.diff(bounds),
        again=np.diff(np.maximum.accumulate(chunk_ids), prepend=-1) == 0,
    )
    return {"chunks": chunks}


def _remove_passages(min_passage: int, texts: Texts, repeated: pa.ListArray) -> dict:
    def merge_into_passages(chunks: Spans) -> Spans:
        runs = chunks.merged()
        return runs.where(runs.ends - runs.starts >= min_passage)

    shared_chunks = Spans.from_lists(repeated)
    is_later_copy = repeated.flatten().field("later").to_numpy(zero_copy_only=False)
    removed_spans = merge_into_passages(shared_chunks.where(is_later_copy))
    return {
        "n_bytes": np.diff(texts.bounds),
        "n_shared": merge_into_passages(shared_chunks).totals(len(texts)),
        "n_removed": removed_spans.totals(len(texts)),
        "spans": removed_spans.to_lists(len(texts)),
        "text": removed_spans.cut_from(texts).to_arrow(),
    }


def remove_repeated_chunks(
    documents: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate passages, keeping the first occurrence by ``doc_id`` and position.

    Returns one row per input row: ``n_bytes``; ``n_shared``, the bytes in passages that occur more
    than once; ``n_removed`` and the removed byte ``spans``; and the remaining ``text``.

    Null ids rank last. Tied rows, such as exact duplicates, are not deduplicated against each
    other. Null text is treated as empty, long text is chunked in full, and empty input returns no
    rows.
    """
    documents = with_document_key(documents)
    chunks_col = map_text_batches(partial(_chunk_texts, chunking), _CHUNKS_SCHEMA)[
        "chunks"
    ]
    # Chunking twice is cheaper than materializing a row for every few dozen bytes.
    chunks = documents.select(*DOCUMENT_KEY, inline(chunks_col))
    by_digest = chunks.groupBy("digest")
    digest_stats = by_digest.agg(
        count("*").alias("n"), F.min("doc_rank").alias("first")
    )
    repeated = counted_join(chunks, settle(digest_stats.where("n > 1")), "digest", "n")
    finding = expr("(start, start + size AS end, again OR doc_rank > first AS later)")
    annotated = with_findings(documents, repeated, finding, "left")
    deduplicated = map_text_batches(
        partial(_remove_passages, chunking.min_passage),
        _DEDUPLICATED_SCHEMA,
        "findings",
    )
    return report(annotated, deduplicated).withColumn(
        "text", col("text").cast("string")
    )
