"""Tests for the NumPy primitives against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm.arrays import range_minima, sliding_minimum
from tallymill.llm.spans import Spans
from tallymill.llm.texts import (
    WHITE_SPACE,
    Texts,
    split_normalised_words,
    split_words,
    text_slices,
)
from tests.llm import corpora

hypothesis_settings = settings(deadline=None, database=None)
texts = st.lists(st.text("aB9 _.\n\x00é𝔘", max_size=30), min_size=1, max_size=6)
numbers = st.lists(st.integers(0, 50), min_size=1, max_size=70)


def group_words_by_text(words):
    decoded_words = [word.decode() for word in words.spellings]
    return [
        decoded_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ]


@hypothesis_settings
@given(texts)
def test_word_splitting_respects_text_boundaries(strings):
    batch = Texts.of([string.encode() for string in strings])
    assert group_words_by_text(split_normalised_words(batch)) == list(
        map(corpora.plain_words, strings)
    )
    expected = [re.findall(r"[^ \t-\r]+", string) for string in strings]
    assert group_words_by_text(split_words(batch, WHITE_SPACE)) == expected


@hypothesis_settings
@given(texts)
def test_word_hashes_are_consistent_and_do_not_collide(strings):
    words = split_normalised_words(
        Texts.of([string.encode() for string in strings * 2])
    )
    pairs = set(zip(words.spellings, words.hashes().tolist()))
    assert len(pairs) == len(set(words.spellings)) == len(set(words.hashes().tolist()))


@hypothesis_settings
@given(texts, st.integers(1, 40))
def test_text_slices_never_split_a_text(strings, max_bytes):
    slices = [
        batch
        for _, batch in text_slices(pa.array(["skipped", *strings])[1:], max_bytes)
    ]
    assert [text.decode() for batch in slices for text in batch] == strings
    assert all(len(batch.data) <= max_bytes or len(batch) == 1 for batch in slices)


@hypothesis_settings
@given(numbers, st.data())
def test_sliding_and_range_minima_match_reference(values, data):
    width = data.draw(st.integers(1, len(values)))
    expected = [min(values[i : i + width]) for i in range(len(values) - width + 1)]
    assert sliding_minimum(np.array(values), width).tolist() == expected
    starts, ends = np.triu_indices(len(values) + 1, 1)
    expected = [min(values[start:end]) for start, end in zip(starts, ends)]
    assert range_minima(np.array(values), starts, ends).tolist() == expected


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 15), st.integers(1, 5))))
def test_spans_are_merged_and_removed_per_text(raw_spans):
    text_indices, starts, sizes = np.array(raw_spans, np.int64).reshape(-1, 3).T
    covered = np.zeros((3, 20), np.uint8)
    for text_idx, start, size in raw_spans:
        covered[text_idx, start : start + size] = 1
    merged = Spans(text_indices, starts, starts + sizes).merged()
    expected = [
        (text_idx, *run)
        for text_idx in range(3)
        for run in corpora.find_true_runs(covered[text_idx])
    ]
    assert list(zip(merged.owners, merged.starts, merged.ends)) == expected
    remaining = merged.cut_from(Texts.of([bytes(range(20))] * 3))
    assert [list(text) for text in remaining] == [
        np.flatnonzero(row == 0).tolist() for row in covered
    ]
