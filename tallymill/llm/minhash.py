"""Word n-grams, their MinHash bands, and exact overlaps between small blocks of n-gram sets."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tallymill.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_bounds,
    deterministic_random,
    mix64,
    bounds_to_group_ids,
    concat_ranges,
    run_start_mask,
)
from tallymill.llm.texts import Texts, split_normalised_words

# A pair's matching bands are stored as a bitmask in a signed 64-bit integer.
MAX_BANDS = 63

_PRODUCT_COLUMNS = 2_048


@dataclass(frozen=True)
class Banding:
    """LSH banding: two sets are candidates if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    @classmethod
    def for_recall(cls, threshold: float, recall: float, most_hashes: int) -> "Banding":
        """Choose the most rows per band that still reach ``recall``, to minimise false positives."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("the threshold and the recall lie between 0 and 1")
        best_banding = None
        for rows in range(1, most_hashes + 1):
            bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
            if bands > MAX_BANDS or bands * rows > most_hashes:
                break
            best_banding = cls(bands, rows)
        if best_banding is None:
            raise ValueError(
                f"{most_hashes} hashes cannot reach that recall at {threshold}"
            )
        return best_banding


def gram_hashes(texts: Texts, gram_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ``gram_words``-word n-gram, and each text's offsets into them.

    A text with fewer words produces one n-gram of all its words, and a text with no words has none.
    """
    words = split_normalised_words(texts)
    word_counts = np.diff(words.bounds)
    pad_width = gram_words - 1
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_width), 0)
    ngrams = np.zeros(len(padded_hashes) - pad_width, np.uint64)
    for offset in range(gram_words):
        ngrams = ngrams * GOLDEN_GAMMA + padded_hashes[offset : offset + len(ngrams)]
    ngram_counts = np.maximum(word_counts - pad_width, word_counts > 0)
    starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
    return mix64(ngrams[concat_ranges(starts, ngram_counts)]), sizes_to_bounds(
        ngram_counts
    )


def gram_sets(texts: Texts, gram_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct ``gram_hashes`` of each text."""
    ngrams, bounds = gram_hashes(texts, gram_words)
    return [
        hashes[run_start_mask(hashes)]
        for hashes in map(np.sort, np.split(ngrams, bounds[1:-1]))
    ]


def band_hashes(ngrams: np.ndarray, starts: np.ndarray, banding: Banding) -> np.ndarray:
    """Return a row of band hashes for each non-empty n-gram segment, given their start offsets."""
    values = (ngrams >> 32).astype(np.uint32) | 1
    multipliers = (deterministic_random(banding.bands * banding.rows) >> 32).astype(
        np.uint32
    ) | 1
    permuted = np.empty_like(values)
    minhashes = [
        np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
        for multiplier in multipliers
    ]
    hashes = deterministic_random(banding.bands)[:, None]
    for row in np.reshape(minhashes, (banding.rows, banding.bands, len(starts))):
        hashes = mix64(hashes + row)
    return np.ascontiguousarray(hashes.T).view(np.int64)


def overlap_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right sets.

    Computed as the product of their incidence matrices, restricted to elements found on both sides.
    """
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        _iter_incidence_blocks(left, shared), _iter_incidence_blocks(right, shared)
    ):
        sizes += (left_block @ right_block.T).astype(np.int64)
    return sizes


def _iter_incidence_blocks(
    sets: Sequence[np.ndarray], elements: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of ``sets`` over sorted ``elements`` in bounded column blocks."""
    values = np.concatenate(sets)
    order = np.argsort(values)
    values = values[order]
    set_ids = bounds_to_group_ids(sizes_to_bounds(list(map(len, sets))))[order]
    for offset in range(0, len(elements), _PRODUCT_COLUMNS):
        block_elements = elements[offset : offset + _PRODUCT_COLUMNS]
        starts = values.searchsorted(block_elements)
        counts = values.searchsorted(block_elements, "right") - starts
        matrix = np.zeros((len(sets), len(block_elements)), np.float32)
        matrix[
            set_ids[concat_ranges(starts, counts)],
            np.repeat(np.arange(len(block_elements)), counts),
        ] = 1
        yield matrix
