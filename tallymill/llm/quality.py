"""Filter out repetitive and incompressible text by its Zstandard compression ratio.

The compression ratio of prose falls in a band that depends mostly on its length. Text far below
that band is repetitive, and text far above it is encoded data or noise. Fixed-size chunks are also
checked, because a repetitive half and a random half can average out to a normal ratio.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, floor, log2, percentile_approx, when

from tallymill.llm.arrays import (
    sizes_to_bounds,
    factorize,
    bounds_to_group_ids,
    concat_ranges,
)
from tallymill.llm.spans import Spans
from tallymill.llm.texts import (
    WHITE_SPACE,
    Texts,
    Words,
    map_text_batches,
    report,
    split_words,
)

SYMBOLS = b"#*$%&|<>"

# (text length in bytes, minimum ratio, maximum ratio) for prose in Latin script.
PROSE_BANDS = (
    (64, 0.60, 1.30),
    (256, 0.48, 0.88),
    (1_024, 0.41, 0.74),
    (4_096, 0.34, 0.66),
    (16_384, 0.28, 0.61),
    (65_536, 0.23, 0.58),
    (1_048_576, 0.17, 0.56),
)

_REPEAT_WINDOW = 3
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, bands_failed boolean, "
    "reason string, n_bytes bigint, ratio double, n_chunks bigint, n_repetitive_chunks bigint, "
    "n_incompressible_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Attributes:
        min_words: minimum number of whitespace-separated words.
        max_repeat_percent: maximum percentage of words covered by repeated word trigrams.
        bands: compression ratio limits by text length, interpolated over log length.
        chunk_bytes: chunk size. The last chunk may overlap the previous one, so all are full size.
        max_odd_chunk_share: maximum fraction of chunks outside the band for that size.
        level: the Zstandard level that the bands were measured with.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_BANDS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3
    level: int = 3

    def limits(self, n_bytes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum compression ratios allowed at the given lengths."""
        lengths, min_ratios, max_ratios = np.transpose(self.bands)
        interpolate = partial(np.interp, np.log1p(n_bytes), np.log1p(lengths))
        return interpolate(min_ratios), interpolate(max_ratios)


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    text_indices = bounds_to_group_ids(words.bounds)
    word_ids = factorize(words.spellings.to_arrow())
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - _REPEAT_WINDOW + 1, 0)
    )
    ngram_ids = text_indices[starts]
    for offset in range(_REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids * len(word_ids) + word_ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_indices), np.bool_)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return np.bincount(text_indices[is_covered], minlength=len(words.bounds) - 1)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _chunk_spans(n_bytes: np.ndarray, chunk_bytes: int) -> Spans:
    counts = np.where(n_bytes > chunk_bytes, -(-n_bytes // chunk_bytes), 0)
    text_indices = bounds_to_group_ids(sizes_to_bounds(counts))
    starts = np.minimum(
        concat_ranges(0, counts) * chunk_bytes, n_bytes[text_indices] - chunk_bytes
    )
    return Spans(text_indices, starts, starts + chunk_bytes)


def _compute_metrics(rules: QualityRules, texts: Texts) -> dict:
    words = split_words(texts, WHITE_SPACE)
    n_words = np.diff(words.bounds)
    n_repeated = _count_repeated_words(words)
    compress = zstandard.ZstdCompressor(rules.level, write_content_size=False).compress

    n_bytes = np.diff(texts.bounds)
    ratios = np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )
    min_ratios, max_ratios = rules.limits(n_bytes)
    chunks = _chunk_spans(n_bytes, rules.chunk_bytes)
    compressed_sizes = np.array(
        [len(compress(chunk)) for chunk in chunks.excerpts(texts)]
    )
    min_size, max_size = np.multiply(rules.limits(rules.chunk_bytes), rules.chunk_bytes)
    n_chunks, n_low, n_high = (
        np.bincount(chunks.owners[selector], minlength=len(texts))
        for selector in (
            slice(None),
            compressed_sizes < min_size,
            compressed_sizes > max_size,
        )
    )
    too_many_outliers = n_low + n_high > rules.max_odd_chunk_share * n_chunks

    word_failures = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * n_repeated > rules.max_repeat_percent * n_words,
    }
    band_failures = {
        "repetitive": ratios < min_ratios,
        "incompressible": ratios > max_ratios,
        "repetitive_chunks": too_many_outliers & (n_low >= n_high),
        "incompressible_chunks": too_many_outliers,
    }
    failures = word_failures | band_failures
    reasons = np.select(list(failures.values()), list(failures), "")
    ignored_bytes = WHITE_SPACE + _CONTINUATION_BYTES
    return {
        "n_words": n_words,
        "word_chars": [len(text.translate(None, ignored_bytes)) for text in texts],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": list(map(_count_duplicate_lines, texts)),
        "n_repeat_words": n_repeated,
        "base_failed": np.any(list(word_failures.values()), axis=0),
        "kept": reasons == "",
        "bands_failed": np.any(list(band_failures.values()), axis=0),
        "reason": [reason or None for reason in reasons.tolist()],
        "n_bytes": n_bytes,
        "ratio": ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_low,
        "n_incompressible_chunks": n_high,
    }


def _metrics_column(rules: QualityRules) -> Column:
    return map_text_batches(partial(_compute_metrics, rules), _METRICS_SCHEMA)


def quality_report(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each document's word counts, compression ratios and ``kept`` flag.

    ``base_failed`` flags a failed word count rule, ``bands_failed`` flags a failed compression
    ratio rule, and ``reason`` names the first rule that failed. There is one output row per input
    row, including duplicates and rows with a null id. A null or empty text has no words and a
    ratio of 1, and is rejected as too short. Long texts are not truncated.
    """
    return report(documents, _metrics_column(rules))


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``quality_report`` marks as ``kept``, preserving all columns."""
    return documents.where(_metrics_column(rules)["kept"])


def fit_bands(
    trusted_documents: DataFrame,
    rules: QualityRules = QualityRules(),
    iqr_multiplier: float = 2.5,
    min_documents: int = 20,
) -> QualityRules:
    """Return ``rules`` with bands fitted to trusted documents, e.g. for another script or for code.

    Lengths are bucketed by powers of two. Each bucket's limits lie ``iqr_multiplier`` interquartile
    ranges beyond its quartiles. If no bucket has ``min_documents``, the bands are unchanged.
    """
    ratio = when(~col("base_failed"), col("ratio"))
    buckets = quality_report(trusted_documents, rules).groupBy(floor(log2("n_bytes")))
    bucket_stats = buckets.agg(
        count(ratio).alias("documents"),
        percentile_approx("n_bytes", 0.5),
        percentile_approx(ratio, [0.25, 0.75]),
    )
    eligible_buckets = bucket_stats.where(col("documents") >= min_documents)
    bands = sorted(
        (length, q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1))
        for *_, length, (q1, q3) in eligible_buckets.collect()
    )
    return replace(rules, bands=tuple(bands) or rules.bands)
