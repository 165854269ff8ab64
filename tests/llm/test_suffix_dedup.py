"""Tests for the collection BWT against a naive suffix sort, and deduplication against window counts."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tallymill.llm.arrays import sizes_to_bounds
from tallymill.llm.collection_bwt import build_collection_bwt
from tallymill.llm.queries import suffix_array_dedup
from tallymill.llm.repeated_windows import find_segments
from tallymill.llm.storage import private_folder
from tallymill.llm.suffix_dedup import remove_repeats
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


def reference_duplicate_windows(rows, window_size):
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(content):
        return [
            hash(content[i : i + window_size])
            for i in range(len(content) - window_size + 1)
        ]

    counts = Counter(key for _, content in contents for key in hash_windows(content))
    for doc_id, content in contents:
        removal_mask = bytearray(len(content))
        for start, end in find_true_runs(
            counts[key] > 1 for key in hash_windows(content)
        ):
            removal_mask[start : end + window_size - 1] = [1] * (
                end + window_size - 1 - start
            )
        deduped = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        yield doc_id, len(content), sum(removal_mask), find_true_runs(
            removal_mask
        ), deduped


def reference_shared_passages(rows, n_words):
    word_pattern = re.compile(rb"[0-9a-z\x80-\xff]+")
    matches_by_doc = [
        list(word_pattern.finditer((text or "").encode().lower())) for _, text in rows
    ]

    def hash_windows(matches):
        words = tuple(match[0] for match in matches)
        return [hash(words[i : i + n_words]) for i in range(len(words) - n_words + 1)]

    counts = Counter(key for matches in matches_by_doc for key in hash_windows(matches))
    for matches in matches_by_doc:
        shared_mask = bytearray(len(matches))
        for start, end in find_true_runs(
            counts[key] > 1 for key in hash_windows(matches)
        ):
            shared_mask[start : end + n_words - 1] = [1] * (end + n_words - 1 - start)
        spans = [
            (matches[start].start(), matches[end - 1].end())
            for start, end in find_true_runs(shared_mask)
        ]
        yield sum(end - start for start, end in spans), spans


def reference_suffix_dedup(rows, window_size, n_words):
    doc_results = zip(
        reference_duplicate_windows(rows, window_size),
        reference_shared_passages(rows, n_words),
    )
    return [
        (*dedup_fields, *passage_fields) for dedup_fields, passage_fields in doc_results
    ]


@pytest.mark.parametrize("seed", range(12))
def test_bwt_matches_naive_suffix_sort(tmp_path, seed):
    rng = random.Random(seed)
    alphabet = range(1, rng.choice([2, 3, 5, 200]))
    strings = [
        rng.choices(alphabet, k=rng.randrange(25)) for _ in range(rng.randint(1, 12))
    ] * 2
    bounds = sizes_to_bounds(list(map(len, strings)))
    suffixes = sorted(
        (string[start:], string_idx, start)
        for string_idx, string in enumerate(strings)
        for start in range(len(string) + 1)
    )
    expected = [
        (
            [0, *strings[string_idx]][start],
            len(commonprefix([suffix, prev_suffix])),
            bounds[string_idx] + start,
        )
        for (suffix, string_idx, start), (prev_suffix, *_) in zip(
            suffixes, [([],), *suffixes]
        )
    ]
    with private_folder(tmp_path.as_uri()) as scratch_dir:
        symbols = np.array(sum(strings, []), np.int64)
        rows = build_collection_bwt(
            symbols, bounds, scratch_dir, chunk_rows=rng.choice([1, 7, 999])
        )
    assert rows.tolist() == expected
    assert not list(tmp_path.iterdir())


def test_duplicate_removal_at_min_length_boundary(spark):
    passage = generate_text("passage", 400).encode("ascii", "ignore").decode()
    rows = [
        (1, f"[{passage}]"),
        (2, f"({passage[5:404]})"),
        (3, f"({passage[700:1100]})"),
        (4, f"é{passage[1200:1700]}é"),
        (5, f"©{passage[1200:1700]}è"),
        (6, "a" * 400),
        (7, "b" * 401),
        (8, f"{generate_text(8, 50)} {'ha ho ' * 500} {generate_text(9, 50)}"),
        (9, f"{generate_text('own', 100)} | {generate_text('own', 100)}"),
        (10, passage[1750:1950]),
        (11, passage[1950:]),
        *edge_case_rows(),
    ]
    expected = list(reference_duplicate_windows(rows, 400))
    assert [row[2] for row in expected[1:7]] == [0, 400, 502, 502, 0, 401]
    assert to_multiset(remove_repeats(documents(spark, rows))) == to_multiset(expected)


@pytest.mark.parametrize("window", [8, 21])
def test_skewed_anchors_are_split(spark, as_if_large, window):
    rng = random.Random(window)

    def generate_letters(length_limit):
        return "".join(rng.choices("abc", k=rng.randrange(length_limit)))

    shared_text = generate_text("shared", 20)[: window - 2]
    rows = [
        (doc_id, generate_letters(40) + shared_text + generate_letters(40))
        for doc_id in range(90)
    ]
    result_df = remove_repeats(documents(spark, rows), window, shard_bytes=10 * window)
    assert to_multiset(result_df) == to_multiset(
        reference_duplicate_windows(rows, window)
    )


def test_passage_detection_at_min_word_count_boundary(spark):
    words = [f"w{i}é" for i in range(300)]
    rows = [
        (1, " ".join(words)),
        (2, f"one {' '.join(words[:49])} two"),
        (3, f"three {' '.join(words[50:100])} four"),
        (4, "(" + ",\n".join(words[110:165]).replace("w", "W") + ")"),
        (5, " ".join(words[200:230])),
        (6, " ".join(words[230:260])),
        (7, "a " * 50),
        (8, "b " * 51),
        (9, "c" * 401),
        *edge_case_rows(),
    ]
    expected = reference_suffix_dedup(rows, 400, 50)
    assert [row[5] for row in expected[1:9]] == [0, 299, 438, 0, 0, 0, 101, 0]
    assert to_multiset(
        remove_repeats(documents(spark, rows), passage_words=50)
    ) == to_multiset(expected)


@pytest.mark.parametrize("n_words", [1, 6])
def test_passage_detection_with_skewed_anchors(spark, as_if_large, n_words):
    rng = random.Random(n_words)

    def generate_words():
        return " ".join(rng.choices(["a", "bé", "consequently"], k=rng.randrange(8)))

    rows = [
        (doc_id, f"{generate_words()} in all texts {generate_words()} {doc_id}")
        for doc_id in range(90)
    ]
    result_df = remove_repeats(
        documents(spark, rows), shard_bytes=500, passage_words=n_words
    )
    assert to_multiset(result_df) == to_multiset(
        reference_suffix_dedup(rows, 400, n_words)
    )


def test_passage_detection_on_texts_without_words(spark):
    rows = [(1, None), (2, ""), (3, "?!" * 300)]
    result_df = remove_repeats(documents(spark, rows), passage_words=50)
    assert to_multiset(result_df) == to_multiset(reference_suffix_dedup(rows, 400, 50))
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeats(documents(spark, rows), passage_words=0)


def test_query_reports_a_passage_too_short_to_remove(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(51))
    rows = [
        (1, f"one {passage} two"),
        (2, f"three {passage}"),
        (3, generate_text("clean", 200)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = suffix_array_dedup(spark, str(tmp_path))
    counts_df = result_df.select("doc_id", "n_removed", "n_shared", "n_passages")
    assert to_multiset(counts_df) == to_multiset(
        [(1, 0, len(passage), 1), (2, 0, len(passage), 1), (3, 0, 0, 0)]
    )


def test_periodic_text_produces_few_segments():
    (segments,) = find_segments(400, Texts.of([b"a" * 300_000]))["segments"].to_pylist()
    assert len(segments) < 10
    assert sum(segment["copies"] for segment in segments) == 300_000 - 399


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_tables(spark, sample_dir):
    reference_rows = reference_suffix_dedup(
        sample_rows(sample_dir, "documents", "doc_id", "text"), 400, 50
    )
    expected = [
        (*id_and_sizes, len(spans), sha256(deduped), n_shared, len(passages))
        for *id_and_sizes, spans, deduped, n_shared, passages in reference_rows
    ]
    assert to_multiset(suffix_array_dedup(spark, sample_dir)) == to_multiset(expected)
