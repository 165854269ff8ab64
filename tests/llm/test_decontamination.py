"""Tests for benchmark decontamination against a brute-force reference search."""

from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.decontamination import (
    BLOCK_BYTES,
    contamination_report,
    drop_contaminated,
    longest_matches,
)
from tallymill.llm.queries import benchmark_contamination
from tallymill.llm.suffix_array import SuffixArray
from tallymill.sources.tables import literal_table
from tests.helpers import physical_plan
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    plain_words,
    generate_text,
    find_true_runs,
    sample_rows,
    sha256,
)

FIRST, SECOND = (
    plain_words(generate_text(seed, 30)) for seed in ("first item", "second item")
)
BENCHMARK_ITEMS = [
    (2, " ".join(FIRST)),
    (2, " ".join(FIRST)),
    (10, " ".join(FIRST[15:] + SECOND)),
    (3, "Short Item, really"),
    (4, None),
    (5, "..."),
    (None, "item without id"),
    (6, "ha " * 14),
]
ROWS = [
    (1, f"{generate_text(1, 20)} {' -- '.join(FIRST).title()} {generate_text(2, 20)}"),
    (2, " ".join(FIRST[3:12])),
    (3, " ".join(FIRST[3:13])),
    (4, " ".join(FIRST + SECOND)),
    (5, "a SHORT item really; short item. Short item really"),
    (6, "this ends short"),
    (7, "item really begins this, as item without id"),
    (8, "ha " * 40),
    (9, " ".join(FIRST[:12] + ["break"] + SECOND[4:25])),
    (9, " ".join(FIRST[:12] + ["break"] + SECOND[4:25])),
    *edge_case_rows(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return literal_table(spark, items, "item_id bigint, text string")


def reference_contamination(rows, items):
    ngram_index = defaultdict(list)
    for item_id, text in items:
        words = plain_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index[tuple(words[start : start + 10])].append(
                (item_key, words[start:])
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = plain_words(text)
        match_mask = bytearray(len(words))
        item_keys = set()
        longest_match = (0, None)
        for start, size in (
            (start, size) for start in range(len(words)) for size in ngram_sizes
        ):
            ngram = tuple(words[start : start + size])
            for item_key, item_suffix in (
                ngram_index.get(ngram, []) if len(ngram) == size else []
            ):
                match_mask[start : start + size] = [1] * size
                item_keys.add(item_key)
                length = len(
                    commonprefix([item_suffix, words[start : start + len(item_suffix)]])
                )
                longest_match = (
                    (length, start) if length > longest_match[0] else longest_match
                )
        yield doc_id, len(words), sum(match_mask), find_true_runs(match_mask), sorted(
            item_keys
        ), *longest_match


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffixes_are_sorted(symbols):
    symbols = [*symbols, 3]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


@pytest.mark.parametrize(
    "block_bytes", [BLOCK_BYTES, 300], ids=["one block", "several blocks"]
)
def test_report_and_filter_match_reference(spark, block_bytes):
    docs_df = documents(spark, ROWS)
    expected = list(reference_contamination(ROWS, BENCHMARK_ITEMS))
    report_df = contamination_report(docs_df, benchmark(spark), block_bytes=block_bytes)
    assert to_multiset(report_df) == to_multiset(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark), block_bytes=block_bytes)
    assert clean_df.columns == docs_df.columns
    expected_clean = [
        row for row, report_row in zip(ROWS, expected) if not report_row[2]
    ]
    assert to_multiset(clean_df.select("doc_id", "text")) == to_multiset(expected_clean)
    assert [doc_id for doc_id, _ in expected_clean[:3]] == [2, 6, 900]


def test_finds_longest_match_for_every_item_suffix(spark):
    rows, items = ROWS[:10], BENCHMARK_ITEMS[1:4]
    doc_words = {doc_id: plain_words(text) for doc_id, text in rows}
    doc_suffixes = [
        words[start:] for words in doc_words.values() for start in range(len(words))
    ]
    item_words = {str(item_id): plain_words(text) for item_id, text in items}
    matches = longest_matches(
        documents(spark, rows), benchmark(spark, items), 300
    ).collect()
    assert len(matches) == sum(map(len, item_words.values()))
    for item_id, item_offset, length, doc_id, doc_offset in matches:
        item_suffix = item_words[item_id][item_offset:]
        assert length == max(
            len(commonprefix([item_suffix, suffix])) for suffix in doc_suffixes
        )
        assert (
            doc_words[doc_id][doc_offset : doc_offset + length] == item_suffix[:length]
        )


def test_empty_tables(spark):
    assert contamination_report(documents(spark, []), benchmark(spark)).collect() == []
    assert (
        drop_contaminated(documents(spark, ROWS[:4]), benchmark(spark, [])).count() == 4
    )


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    reference_rows = reference_contamination(
        rows, sample_rows(sample_dir, "benchmark", "item_id", "text")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_keys),
            sha256(",".join(item_keys)),
            n_matched > 0,
            *longest_match,
        )
        for doc_id, n_words, n_matched, _, item_keys, *longest_match in reference_rows
    ]
    result_df = benchmark_contamination(spark, sample_dir)
    plan = physical_plan(result_df)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert to_multiset(result_df) == to_multiset(expected)
    assert any(row[5] for row in expected)
