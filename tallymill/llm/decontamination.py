"""Benchmark contamination detection in training documents using suffix arrays.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary
searches it for every suffix of every benchmark item. The documents are never shuffled. The
benchmark is broadcast after a size check; a larger benchmark is searched block by block.

Words are compared as returned by ``split_normalised_words``, and matches never cross document or
item boundaries. A benchmark has the columns ``item_id`` and ``text``. Its ids are reported as
strings, with null as the empty string. Items that share an id count as one, and items without words
never match.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tallymill.llm.arrays import (
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from tallymill.llm.spans import SPANS_TYPE, Spans
from tallymill.llm.storage import broadcast_object, settle
from tallymill.llm.suffix_array import NO_SYMBOL, Matches, SuffixArray
from tallymill.llm.texts import (
    Texts,
    map_text_batches,
    split_normalised_words,
    text_bytes,
    text_slices,
)

WINDOW_WORDS = 10
SHARD_BYTES = 2**21
BLOCK_BYTES = 2**23

_ITEM_OVERHEAD_BYTES = 32
_FINDINGS_SCHEMA = f"n_words bigint, spans {SPANS_TYPE}, item_ids array<string>, longest_match int, longest_start int"
_SUFFIX_MATCHES_SCHEMA = (
    "item_id string, item_word bigint, length bigint, doc_id bigint, doc_word bigint"
)


class _WordSequence:
    """Texts concatenated into one sequence of word ids, with a unique terminator after each."""

    def __init__(self, texts: Texts):
        words = split_normalised_words(texts)
        encoded = words.spellings.to_arrow().dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.word_counts = np.diff(words.bounds)
        self.bounds = sizes_to_bounds(self.word_counts + 1)
        self.owners = bounds_to_group_ids(self.bounds)
        terminators = len(self.vocabulary) + np.arange(len(texts))
        self.symbols = np.insert(
            encoded.indices.to_numpy(), words.bounds[1:], terminators
        )

    def word_numbers(self, positions: np.ndarray) -> np.ndarray:
        """Convert sequence positions to word offsets within their own text."""
        return positions - self.bounds[self.owners[positions]]


class _BenchmarkBlock(_WordSequence):
    """Benchmark items that are searched together."""

    def __init__(self, items: pa.Table):
        super().__init__(Texts.of(items["content"].to_pylist()))
        self.item_ids = items["item_id"].combine_chunks()


class _DocumentShard(_WordSequence):
    """A shard of documents indexed by a suffix array."""

    def __init__(self, texts: Texts):
        super().__init__(texts)
        self.suffixes = SuffixArray(self.symbols)

    def search(self, block: _BenchmarkBlock) -> Iterator[Matches]:
        """Find matches for every suffix of the block's items, in order of increasing length."""
        shard_symbols = pc.index_in(block.vocabulary, self.vocabulary).fill_null(
            NO_SYMBOL
        )
        symbol_map = np.append(shard_symbols.to_numpy(), NO_SYMBOL)
        return self.suffixes.search(symbol_map.take(block.symbols, mode="clip"))


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the items and hash-partition them into blocks of roughly ``block_bytes``."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("content")
    ).distinct()
    item_bytes = (
        octet_length("content") + octet_length("item_id") + _ITEM_OVERHEAD_BYTES
    )
    block_count = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes
    )
    block_id = pmod(xxhash64("item_id", "content"), block_count)
    return [items.where(block_id == i) for i in range(block_count)]


def _broadcast_block(items: DataFrame) -> Broadcast:
    return broadcast_object(items.sparkSession, _BenchmarkBlock(items.toArrow()))


def _search_shard(shared_block: Broadcast, window: int, texts: Texts) -> dict:
    block = shared_block.value
    shard = _DocumentShard(texts)
    suffix_order = shard.suffixes.order
    window_lengths = np.minimum(block.word_counts, window)
    # Ranges for one match length are identical or disjoint, and nest within those for the previous
    # length. The number of lengths that cover a row therefore equals its longest match length.
    coverage_deltas = np.zeros(len(suffix_order) + 1, np.int64)
    hit_lengths = np.zeros(len(suffix_order), np.int64)
    doc_item_pairs = [np.empty(0, np.int64)]
    for length, patterns, low, high in shard.search(block):
        coverage_deltas[low] += 1
        coverage_deltas[high] -= 1
        items = block.owners[patterns]
        is_full_window = window_lengths[items] == length
        if is_full_window.any():
            items, low, high = np.unique(
                [items[is_full_window], low[is_full_window], high[is_full_window]],
                axis=1,
            )
            rows = concat_ranges(low, high - low)
            hit_lengths[rows] = length
            pairs = shard.owners[suffix_order[rows]] << 32 | np.repeat(
                items, high - low
            )
            doc_item_pairs.append(np.unique(pairs))

    rows = np.flatnonzero(hit_lengths)
    lengths = np.where(
        hit_lengths == window, np.cumsum(coverage_deltas)[:-1], hit_lengths
    )[rows]
    doc_indices = shard.owners[suffix_order[rows]]
    starts = shard.word_numbers(suffix_order[rows])
    best = np.lexsort((starts, -lengths, doc_indices))
    best = best[run_start_mask(doc_indices[best])]
    longest = np.zeros((2, len(texts)), np.int64)
    longest[:, doc_indices[best]] = lengths[best], starts[best]
    matched_docs, items = np.divmod(np.unique(np.concatenate(doc_item_pairs)), 2**32)
    item_bounds = np.searchsorted(matched_docs, np.arange(len(texts) + 1))
    return {
        "n_words": shard.word_counts,
        "spans": Spans(doc_indices, starts, starts + lengths)
        .merged()
        .to_lists(len(texts)),
        "item_ids": pa.ListArray.from_arrays(item_bounds, block.item_ids.take(items)),
        "longest_match": longest[0],
        "longest_start": longest[1],
    }


def _search_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with an array of per-block ``findings``."""
    if window < 1:
        raise ValueError("a window has at least one word")

    def search_block(block: Broadcast) -> Column:
        return map_text_batches(
            partial(_search_shard, block, window),
            _FINDINGS_SCHEMA,
            slice_bytes=SHARD_BYTES,
        )

    digest = sha2(text_bytes(), 256).alias("digest")
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    first_findings = array(search_block(_broadcast_block(first_block))).alias(
        "findings"
    )
    results = documents.select(struct("*").alias("row"), digest, first_findings)
    hits = []
    for block in map(_broadcast_block, other_blocks):
        # The explode prevents predicate pushdown from duplicating the search in the filter.
        block_findings = documents.select(
            digest, explode(array(search_block(block))).alias("found")
        )
        hits.append(
            settle(
                block_findings.where("found.longest_match > 0").dropDuplicates(
                    ["digest"]
                )
            )
        )
        block.destroy()
    if not hits:
        return results
    other_findings = (
        reduce(DataFrame.union, hits).groupBy("digest").agg(collect_list("found"))
    )
    joined = results.join(
        settle(other_findings.toDF("digest", "further")), "digest", "left"
    )
    return joined.withColumn(
        "findings", concat("findings", coalesce("further", array()))
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Report where documents match ``window`` consecutive words of an item, or a full shorter item.

    Returns one row per input row, including duplicates and rows with a null id:

    * ``n_words``, and ``n_hit``, the number of words within such matches;
    * ``spans``, the maximal runs of matched words, zero-based and end-exclusive;
    * ``item_ids``, the sorted ids of the matching items;
    * ``longest_match``, the word count of the longest verbatim match, and ``longest_start``, the
      offset of the first match of that length. They are 0 and null if there is no match.

    Null or empty text has no words, and text of any length is searched in full. An empty benchmark
    matches nothing, and empty input returns no rows.
    """
    longest_sql = "array_max(transform(findings, f -> (f.longest_match AS n, -f.longest_start AS at)))"
    results = _search_documents(
        documents.select("doc_id", "text"), benchmark, window, block_bytes
    )
    # With starts and ends sorted separately, a merged span ends where the next start is greater.
    endpoints = results.selectExpr(
        "row.doc_id",
        "findings[0].n_words AS n_words",
        "array_sort(flatten(findings.spans).start) AS starts",
        "array_sort(flatten(findings.spans).end) AS ends",
        "array_sort(array_distinct(flatten(findings.item_ids))) AS item_ids",
        f"{longest_sql} AS longest",
    )
    spans = expr(
        "zip_with(filter(starts, (s, i) -> i = 0 OR s > get(ends, i - 1)), "
        "filter(ends, (e, i) -> i = size(ends) - 1 OR e < get(starts, i + 1)), "
        "(s, e) -> named_struct('start', s, 'end', e))"
    )
    return endpoints.withColumn("spans", spans).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_hit",
        "spans",
        "item_ids",
        "longest.n AS longest_match",
        "IF(longest.n > 0, -longest.at, NULL) AS longest_start",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows in which ``contamination_report`` finds a match, preserving all columns."""
    results = _search_documents(documents, benchmark, window, block_bytes)
    return results.where("array_max(findings.longest_match) = 0").select("row.*")


def _find_partition_longest_matches(
    shared_block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    block = shared_block.value
    lengths, doc_ids, doc_offsets = np.zeros((3, len(block.symbols)), np.int64)
    for batch in batches:
        for rows, texts in text_slices(batch["content"], SHARD_BYTES):
            shard = _DocumentShard(texts)
            shard_doc_ids = batch["doc_id"][rows].to_numpy()
            for length, patterns, low, _ in shard.search(block):
                is_longer = length > lengths[patterns]
                patterns = patterns[is_longer]
                positions = shard.suffixes.order[low[is_longer]]
                lengths[patterns] = length
                doc_ids[patterns] = shard_doc_ids[shard.owners[positions]]
                doc_offsets[patterns] = shard.word_numbers(positions)
    matched_positions = np.flatnonzero(lengths)
    columns = {
        "item_id": block.item_ids.take(block.owners[matched_positions]),
        "item_word": block.word_numbers(matched_positions),
        "length": lengths[matched_positions],
        "doc_id": doc_ids[matched_positions],
        "doc_word": doc_offsets[matched_positions],
    }
    yield pa.record_batch(columns)


def longest_matches(
    documents: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim match in the corpus for each word offset of each benchmark item.

    Returns one row per ``item_id`` and ``item_word`` whose word occurs in the corpus, with the
    ``length`` of the longest match starting there and the ``doc_id`` and ``doc_word`` of one such
    match. Documents with a null id are skipped.
    """
    docs_with_id = documents.where("doc_id IS NOT NULL")
    contents = docs_with_id.select(
        col("doc_id").cast("bigint"), text_bytes().alias("content")
    )
    best_match = F.max(struct("length", "doc_id", "doc_word")).alias("best")
    block_matches = []
    for block in map(_broadcast_block, _split_benchmark(benchmark, block_bytes)):
        partition_matches = contents.mapInArrow(
            partial(_find_partition_longest_matches, block), _SUFFIX_MATCHES_SCHEMA
        )
        block_matches.append(
            settle(partition_matches.groupBy("item_id", "item_word").agg(best_match))
        )
        block.destroy()
    by_item_word = reduce(DataFrame.union, block_matches).groupBy(
        "item_id", "item_word"
    )
    return by_item_word.agg(F.max("best").alias("best")).select(
        "item_id", "item_word", "best.*"
    )
