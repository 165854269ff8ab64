"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A single Burrows-Wheeler transform (BWT) of the corpus would run in one task, with one pass per
byte of the longest document. Instead, the corpus is split into overlapping segments so that
identical windows always fall in segments with the same anchor (see ``repeated_windows``), and the
segments are partitioned by anchor:

1. Shuffle segment hashes only. A segment with a unique anchor contains no repeats, and a duplicate
   segment is repeated in full.
2. Where distinct segments share an anchor, fetch one copy of each from its document.
3. Split skewed anchor groups using longer anchors until no group is too large.
4. In each shard, build the multi-string BWT and longest common prefix (LCP) array column by
   column, using files in the shared folder, and extract the repeated windows from them.

Byte matching can miss passages whose words are too short to fill a window, or that differ in case
or line breaks. The same search finds these when each text is encoded as one symbol per word.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, inline, struct

from tallymill.llm import repeated_windows as windows
from tallymill.llm.arrays import build_struct_lists
from tallymill.llm.spans import (
    DOCUMENT_KEY,
    SPANS_TYPE,
    Spans,
    with_document_key,
    with_findings,
)
from tallymill.llm.storage import create_output_folder, settle
from tallymill.llm.texts import Texts, map_text_batches, split_normalised_words, report
from tallymill.operators.joins import counted_join
from tallymill.plans.sizing import estimate_partition_count
from tallymill.plans.workspace import checkpoint, make_temp_path, scratch_scope

WINDOW_BYTES = 400
PASSAGE_WORDS = 50
SHARD_BYTES = 2**21

# Limit each anchor to a fraction of a shard to keep the load balanced across tasks.
_MIN_ANCHORS_PER_SHARD = 16
_SPLIT_FACTOR = 8
_REMAINDER_SCHEMA = f"n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
_REMAINDER_AND_PASSAGES_SCHEMA = (
    f"{_REMAINDER_SCHEMA}, n_shared bigint, passages {SPANS_TYPE}"
)

# Encodes texts as the byte strings to search.
_TextEncoder = Callable[[Texts], Texts]


def _as_bytes(texts: Texts) -> Texts:
    return texts


def _as_word_hashes(texts: Texts) -> Texts:
    words = split_normalised_words(texts)
    return Texts(words.hashes().tobytes(), windows.SYMBOL_BYTES * words.bounds)


def _find_shared_segments(
    documents: DataFrame, read: _TextEncoder, window: int
) -> DataFrame:
    """Return the segments whose anchor occurs more than once."""
    segmented = map_text_batches(
        lambda texts: windows.find_segments(window, read(texts)),
        windows.SEGMENTS_SCHEMA,
    )
    segments = settle(documents.select(*DOCUMENT_KEY, inline(segmented["segments"])))
    anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("n"))
    return settle(
        counted_join(
            segments, settle(anchor_counts.where("n > 1")), "anchor", "n", "semi"
        )
    )


def _separate_duplicate_segments(segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the spans of exact duplicate segments and the distinct candidates left to compare.

    Each candidate's ``rivals`` column counts the distinct segments with its anchor.
    """
    location_cols = [
        name for name in segments.columns if name not in ("anchor", "digest", "copies")
    ]
    distinct = segments.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), F.min(struct(*location_cols)).alias("place")
    )
    distinct = settle(distinct.select("anchor", "digest", "copies", "place.*"))
    duplicate_digests = distinct.where("copies > 1").select("digest", "copies")
    duplicates = counted_join(segments, duplicate_digests, "digest", "copies", "semi")

    anchor_stats = distinct.groupBy("anchor").agg(
        count("*").alias("rivals"), F.min("copies").alias("fewest_copies")
    )
    candidate_anchors = settle(
        anchor_stats.where("rivals > 1 AND fewest_copies = 1").drop("fewest_copies")
    )
    spans = duplicates.select(*DOCUMENT_KEY, "start", col("reach").alias("end"))
    return spans, counted_join(distinct, candidate_anchors, "anchor", "rivals")


def _add_contents(read: _TextEncoder, texts: Texts, segments: pa.ListArray) -> dict:
    spans = Spans.from_lists(segments)
    fields = {
        name: segments.flatten().field(name) for name in segments.type.value_type.names
    }
    contents = pa.array(spans.excerpts(read(texts)), pa.binary())
    return {
        "segments": build_struct_lists(
            spans.owners, len(texts), **fields, content=contents
        )
    }


def _with_contents(
    documents: DataFrame, read: _TextEncoder, segments: DataFrame
) -> DataFrame:
    """Join segments to their documents and add each segment's bytes as ``content``."""
    metadata = segments.select("anchor", "start", "end", "lead", "copies", "rivals")
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in metadata.dtypes)
    schema = f"segments array<struct<{fields}, content: binary>>"
    joined = with_findings(documents, segments, struct(*metadata.columns), "inner")
    loaded_segments = map_text_batches(
        partial(_add_contents, read), schema, "findings"
    )["segments"]
    return joined.select(*DOCUMENT_KEY, inline(loaded_segments))


def _split_segments(segments: DataFrame, window: int, step: int) -> DataFrame:
    """Split segments into chunks of ``step`` windows, anchored on the bytes those windows share.

    Split points are relative to the previous anchor, so identical windows still share an anchor.
    When ``step`` is 1, the anchor is the window itself and distinct segments cannot share it.
    """
    last_window = f"octet_length(content) - {window}"
    chunk_indices = f"sequence((lead - ({last_window})) div {step}, lead div {step})"
    return (
        segments.withColumn("piece", explode(expr(chunk_indices)))
        .withColumn("latest", expr(f"int(lead - piece * {step})"))
        .withColumn("first", expr(f"greatest(0, latest - {step} + 1)"))
        .withColumn("size", expr(f"least({last_window}, latest) - first + {window}"))
        .withColumn(
            "shared", expr(f"substring(content, latest + 1, {window - step + 1})")
        )
        .withColumn("content", expr("substring(content, first + 1, size)"))
        .selectExpr(
            *DOCUMENT_KEY,
            "xxhash64(piece, shared) AS anchor",
            "unhex(sha2(content, 256)) AS digest",
            "start + first + size AS reach",
            "start + first AS start",
            "lead - first AS lead",
            "copies",
            "content",
        )
    )


def _find_repeated_spans(
    documents: DataFrame, read: _TextEncoder, window: int, shard_bytes: int
) -> DataFrame:
    """Return spans covering exactly the repeated windows in keyed documents. Spans may overlap."""
    spark = documents.sparkSession
    within_limit = col("rivals") <= max(
        2, shard_bytes // window // _MIN_ANCHORS_PER_SHARD
    )
    spans, candidates = _separate_duplicate_segments(
        _find_shared_segments(documents, read, window)
    )
    span_dfs = [spans]
    candidate_dfs = []
    step = window
    candidates = settle(_with_contents(documents, read, candidates))
    while step > 1 and not candidates.where(~within_limit).isEmpty():
        step = -(-step // _SPLIT_FACTOR)
        candidate_dfs.append(candidates.where(within_limit))
        spans, candidates = _separate_duplicate_segments(
            _split_segments(candidates.where(~within_limit), window, step)
        )
        span_dfs.append(spans)
        candidates = settle(candidates)

    shard_inputs = [
        df.select(*windows.SHARD_COLUMNS) for df in (*candidate_dfs, candidates)
    ]
    partitioned = reduce(DataFrame.union, shard_inputs).repartition(
        estimate_partition_count(*shard_inputs), "anchor"
    )
    folder = create_output_folder(spark, make_temp_path(spark, "transforms"))
    find_repeats = partial(windows.repeats_in_shards, window, shard_bytes, folder)
    partial_matches = partitioned.sortWithinPartitions("anchor").mapInArrow(
        find_repeats, windows.REPEAT_SCHEMA
    )
    return reduce(DataFrame.union, span_dfs, settle(partial_matches))


def _find_repeated_word_spans(
    documents: DataFrame, n_words: int, shard_bytes: int
) -> DataFrame:
    """Return spans, in word offsets, covering exactly the repeated windows of ``n_words`` words."""
    hash_bytes = windows.SYMBOL_BYTES
    # Trim to word boundaries, since a match can extend into an adjacent word's hash by chance.
    word_offsets = (
        f"(start + {hash_bytes - 1}) div {hash_bytes} AS start",
        f"end div {hash_bytes} AS end",
    )
    with scratch_scope(documents.sparkSession):
        repeats = _find_repeated_spans(
            documents, _as_word_hashes, hash_bytes * n_words, shard_bytes
        )
        return checkpoint(repeats.selectExpr(*DOCUMENT_KEY, *word_offsets))


def _remove_spans(texts: Texts, repeats: Spans) -> dict:
    spans = repeats.merged()
    return {
        "n_bytes": texts.bounds[1:] - texts.bounds[:-1],
        "n_removed": spans.totals(len(texts)),
        "spans": spans.to_lists(len(texts)),
        "kept": spans.cut_from(texts).to_arrow(),
    }


def _summarise_passages(texts: Texts, repeated_words: Spans) -> dict:
    word_spans = repeated_words.merged()
    words = split_normalised_words(texts)
    word_offsets = words.bounds[word_spans.owners]
    byte_offsets = texts.bounds[word_spans.owners]
    starts = (words.ends - np.diff(words.spellings.bounds))[
        word_offsets + word_spans.starts
    ]
    spans = Spans(
        word_spans.owners,
        starts - byte_offsets,
        words.ends[word_offsets + word_spans.ends - 1] - byte_offsets,
    )
    return {
        "n_shared": spans.totals(len(texts)),
        "passages": spans.to_lists(len(texts)),
    }


def _cut_repeats(texts: Texts, repeats: pa.ListArray) -> dict:
    return _remove_spans(texts, Spans.from_lists(repeats))


def _cut_repeats_and_mark_passages(texts: Texts, repeats: pa.ListArray) -> dict:
    spans = Spans.from_lists(repeats)
    is_word_span = repeats.flatten().field("in_words").to_numpy(zero_copy_only=False)
    return _remove_spans(texts, spans.where(~is_word_span)) | _summarise_passages(
        texts, spans.where(is_word_span)
    )


def remove_repeats(
    documents: DataFrame,
    window: int = WINDOW_BYTES,
    shard_bytes: int = SHARD_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every substring of at least ``window`` UTF-8 bytes that is repeated in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross document boundaries. Duplicate rows count as repeats of each other.

    Returns one row per input row, even if its id is null, with ``n_bytes``, ``n_removed``, the
    maximal removed ``spans`` and the remaining bytes in ``kept``, which may contain incomplete
    UTF-8 characters. Null text is treated as empty, long text is not truncated, and empty input
    returns no rows.

    Args:
        shard_bytes: approximate number of segment bytes per BWT.
        passage_words: if set, run a second search for repeated sequences of this many words,
            regardless of word length, ASCII case and separators. This adds the byte spans of the
            maximal ``passages`` and their total byte count, ``n_shared``, without removing any
            more text. Words are compared by 64-bit hash.
    """
    if window < windows.SYMBOL_BYTES:
        raise ValueError(f"a window has at least {windows.SYMBOL_BYTES} bytes")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage has at least one word")
    documents = with_document_key(documents)
    if passage_words is None:
        repeats = _find_repeated_spans(documents, _as_bytes, window, shard_bytes)
        annotated = with_findings(documents, repeats, struct("start", "end"), "left")
        return report(
            annotated, map_text_batches(_cut_repeats, _REMAINDER_SCHEMA, "findings")
        )

    # Run the word search first so its scratch tables are deleted before the byte search starts.
    word_spans = _find_repeated_word_spans(documents, passage_words, shard_bytes)
    byte_spans = _find_repeated_spans(documents, _as_bytes, window, shard_bytes)
    repeats = word_spans.selectExpr("*", "true AS in_words").union(
        byte_spans.selectExpr("*", "false")
    )
    annotated = with_findings(
        documents, repeats, struct("start", "end", "in_words"), "left"
    )
    return report(
        annotated,
        map_text_batches(
            _cut_repeats_and_mark_passages, _REMAINDER_AND_PASSAGES_SCHEMA, "findings"
        ),
    )
