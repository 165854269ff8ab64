"""Tests for word metrics against pure Python, and compression bands on synthetic low-quality text."""

import base64
import random
import re
from collections import Counter

from tallymill.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_bands,
    quality_report,
)
from tallymill.llm.queries import compression_quality, read_corpus_table
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    sample_rows,
)


def reference_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated,
        failed,
    )


def generate_base64_text(n_words):
    rng = random.Random(n_words)
    return " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(n_words)
    )


def generate_log_lines(n_lines):
    return "\n".join(f"request-handler-finished-normally {i}" for i in range(n_lines))


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        (1, "a b c\na b c\n \n \na b c \n<d> #é"),
        (2, "a b"),
        (3, "c a b c"),
        (4, "x " * 25 + generate_text(4, 25)),
        (5, "x " * 26 + generate_text(5, 25)),
        (6, generate_text(6, 49)),
        *edge_case_rows(),
    ]
    report_df = quality_report(documents(spark, rows, partitions=1))
    assert to_multiset(report_df.select(report_df.columns[:7])) == to_multiset(
        [reference_quality_metrics(*row) for row in rows]
    )
    assert not report_df.where("base_failed AND kept").count()
    assert quality_report(documents(spark, [])).collect() == []


def test_rejects_low_quality_text_with_expected_reason(spark):
    texts_by_reason = {
        None: generate_text(1, 800),
        "too_short": generate_text(2, 30),
        "repeated_words": "buy cheap now " * 40,
        "repetitive": generate_log_lines(200),
        "incompressible": generate_base64_text(100),
        "repetitive_chunks": f"{generate_log_lines(130)} {generate_base64_text(120)}",
        "incompressible_chunks": f"{generate_text(3, 900)} {generate_log_lines(50)} {generate_base64_text(90)}",
    }
    docs_df = documents(spark, list(enumerate(texts_by_reason.values())))
    assert [
        row.reason for row in quality_report(docs_df).orderBy("doc_id").collect()
    ] == list(texts_by_reason)
    assert drop_low_quality(docs_df).collect() == docs_df.where("doc_id = 0").collect()


def test_compression_limits_depend_on_text_length():
    short_limits = QualityRules().limits(300)
    long_limits = QualityRules().limits(30_000)
    assert (
        long_limits[0] < 0.4 < short_limits[0]
        and long_limits[1] < 0.7 < short_limits[1]
    )


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    result_df = compression_quality(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert to_multiset(result_df.select(result_df.columns[:7])) == to_multiset(
        [reference_quality_metrics(*row) for row in rows]
    )
    labelled_df = result_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert not labelled_df.where("quality = 1 AND NOT base_failed AND NOT kept").count()
    assert labelled_df.where("quality = 0 AND bands_failed").count() > 10


def test_fitted_bands_reject_more_held_out_low_quality_documents(spark, sample_dir):
    tables = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    labelled_df = next(tables).join(next(tables), "doc_id")
    rules = fit_bands(labelled_df.where("quality = 1 AND doc_id % 3 > 0"))
    high_quality_df = labelled_df.where("quality = 1 AND doc_id % 3 = 0")
    low_quality_df = labelled_df.where("quality = 0")
    assert (
        drop_low_quality(high_quality_df, rules).count()
        >= 0.95 * drop_low_quality(high_quality_df).count()
    )
    assert (
        drop_low_quality(low_quality_df, rules).count()
        < drop_low_quality(low_quality_df).count()
    )
    assert fit_bands(documents(spark, [(1, None)])) == QualityRules()
