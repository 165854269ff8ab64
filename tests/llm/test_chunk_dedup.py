"""Tests for content-defined chunk stability and for deduplication against a sequential reference."""

import random
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np

from tallymill.llm.chunk_dedup import (
    ChunkingConfig,
    find_chunk_bounds,
    compute_gear_hashes,
    remove_repeated_chunks,
)
from tallymill.llm.queries import chunk_dedup
from tallymill.llm.texts import Texts
from tests.llm.corpora import (
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    find_true_runs,
    sample_rows,
    sha256,
)


def split_into_chunks(text):
    content = (text or "").encode()
    return list(
        Texts(content, find_chunk_bounds(Texts.of([content]), ChunkingConfig()))
    )


def reference_chunk_dedup(rows):
    """Deduplicate documents sequentially in doc_id order, keeping each chunk's first occurrence."""

    def find_passage_spans(chunks, flags):
        byte_mask = b"".join(
            bytes([flag]) * len(chunk) for chunk, flag in zip(chunks, flags)
        )
        return [
            (start, end)
            for start, end in find_true_runs(byte_mask)
            if end - start >= 128
        ]

    def count_bytes(spans):
        return sum(end - start for start, end in spans)

    counts = Counter(chunk for _, text in rows for chunk in split_into_chunks(text))
    first_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        chunks, first_indices = split_into_chunks(text), {}
        is_duplicate = [
            first_doc_ids.setdefault(chunk, doc_id) != doc_id
            or first_indices.setdefault(chunk, i) != i
            for i, chunk in enumerate(chunks)
        ]
        shared_spans = find_passage_spans(
            chunks, [counts[chunk] > 1 for chunk in chunks]
        )
        removed_spans, content = find_passage_spans(chunks, is_duplicate), b"".join(
            chunks
        )
        adjacent_spans = pairwise([(0, 0), *removed_spans, (len(content), 0)])
        deduped = b"".join(
            content[prev_span[1] : next_span[0]]
            for prev_span, next_span in adjacent_spans
        )
        yield doc_id, len(content), count_bytes(shared_spans), count_bytes(
            removed_spans
        ), removed_spans, deduped.decode()


def test_hashes_match_gear_recurrence():
    byte_values = np.frombuffer(generate_text(1, 30).encode(), np.uint8)
    gear_values = [
        int(compute_gear_hashes(byte_values[i : i + 1])[0])
        for i in range(len(byte_values))
    ]
    expected = accumulate(gear_values, lambda acc, x: ((acc << 1) + x) % 2**16)
    assert compute_gear_hashes(byte_values).tolist() == list(expected)


def test_chunks_respect_size_limits_and_utf8_boundaries():
    for text in (generate_text(1, 2_000), "é" * 1_000, "a𝔘" * 500, "ab" * 500):
        chunks = split_into_chunks(text)
        assert "".join(chunk.decode() for chunk in chunks) == text
        assert max(map(len, chunks)) < 100 and len(text.encode()) / len(chunks) > 25


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2, 2_000)
    for offset in range(0, len(text), 997):
        edited_chunks = split_into_chunks(text[:offset] + "inserted" + text[offset:])
        assert len(set(split_into_chunks(text)) - set(edited_chunks)) <= 4


def test_deduplicates_51_word_passages_without_false_positives(spark):
    rng, texts = random.Random(3), []
    for seed in range(100):
        for copy_idx in range(2):
            padding = [
                generate_text(f"{seed} {copy_idx} {side}", rng.randrange(60))
                for side in range(2)
            ]
            texts.append(f" {generate_text(seed, 51)} ".join(padding))
    texts += [
        f"A line that many of the documents start with.\n{generate_text(n, 80)}"
        for n in (101, 102)
    ]
    result = remove_repeated_chunks(documents(spark, list(enumerate(texts)))).collect()
    assert {row.doc_id for row in result if row.n_removed} == set(range(1, 200, 2))
    assert {row.doc_id for row in result if row.n_shared} == set(range(200))


def test_matches_reference_on_edge_cases_and_skewed_chunks(spark, as_if_large):
    rows = [
        (
            n,
            f"{generate_text(n, n)} {generate_text('hot', 80)} {generate_text(n + 100, 30)}",
        )
        for n in range(40)
    ]
    rows += [
        (50, "ha ho " * 300),
        (None, generate_text("hot", 80)),
        (51, generate_text("twice", 90)),
        *edge_case_rows(),
    ]
    assert to_multiset(remove_repeated_chunks(documents(spark, rows))) == to_multiset(
        reference_chunk_dedup(rows)
    )
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    reference_rows = reference_chunk_dedup(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(spans),
            sha256(text),
            n_shared,
            n_shared > 0,
            spans,
        )
        for doc_id, n_bytes, n_shared, n_removed, spans, text in reference_rows
    ]
    assert to_multiset(chunk_dedup(spark, sample_dir)) == to_multiset(expected)
