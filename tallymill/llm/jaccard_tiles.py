"""Executor-side step of the Jaccard join: verify the candidate pairs in each tile."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallymill.llm.minhash import gram_sets, overlap_sizes
from tallymill.llm.texts import text_slices

Batches = Iterator[pa.RecordBatch]

TILE_COLUMNS = ("home", "low_block", "high_block")
MEMBER_COLUMNS = ("block", "text_id", "core", "copies", "home_bands")
PAIR_SCHEMA = "doc_id bigint, other_id bigint, jaccard double"
LINK_COUNT_SCHEMA = "text_id bigint, root bigint, links bigint"

_BATCH_ROWS = 10_000


class _Member(NamedTuple):
    tile: tuple[int, int, int]
    block: int
    text_id: int
    core: int
    copies: int
    home_bands: int
    bands: np.ndarray
    grams: np.ndarray


class _Links(NamedTuple):
    """Similarity matrix between left and right members, with 0 for unlinked pairs."""

    left: list[_Member]
    right: list[_Member]
    jaccard: np.ndarray


def _members(gram_words: int, batches: Batches) -> Iterator[_Member]:
    for batch in batches:
        for row_slice, texts in text_slices(batch["content"]):
            chunk = batch[row_slice]
            yield from map(
                _Member,
                zip(*(chunk[name].to_pylist() for name in TILE_COLUMNS)),
                *(chunk[name].to_pylist() for name in MEMBER_COLUMNS),
                chunk["bands"].flatten().to_numpy().reshape(len(texts), -1),
                gram_sets(texts, gram_words),
            )


def _attribute_array(members: Sequence[_Member], name: str) -> np.ndarray:
    return np.array([getattr(member, name) for member in members])


def _find_candidate_pairs(left: list[_Member], right: list[_Member]) -> np.ndarray:
    """Return a mask of pairs from different cores whose first matching band maps to this anchor."""
    band_matches = _attribute_array(left, "bands")[:, None] == _attribute_array(
        right, "bands"
    )
    at_anchor = (
        _attribute_array(left, "home_bands")[:, None] >> band_matches.argmax(axis=2) & 1
        == 1
    )
    return (
        band_matches.any(axis=2)
        & at_anchor
        & (_attribute_array(left, "core")[:, None] != _attribute_array(right, "core"))
    )


def _verify_candidates(
    gram_words: int, threshold: float, batches: Batches
) -> Iterator[_Links]:
    for (_, low_block, high_block), members in groupby(
        _members(gram_words, batches), attrgetter("tile")
    ):
        members = list(members)
        left, right = (
            [member for member in members if member.block == block]
            for block in (low_block, high_block)
        )
        if not left or not right:
            continue
        is_candidate = (
            np.triu(_find_candidate_pairs(left, right), 1)
            if low_block == high_block
            else _find_candidate_pairs(left, right)
        )
        rows, columns = np.flatnonzero(is_candidate.any(axis=1)), np.flatnonzero(
            is_candidate.any(axis=0)
        )
        if not len(rows):
            continue
        left, right = [left[row] for row in rows], [right[column] for column in columns]
        left_sets = [member.grams for member in left]
        right_sets = [member.grams for member in right]
        intersection_sizes = overlap_sizes(left_sets, right_sets)
        size_sums = np.add.outer(list(map(len, left_sets)), list(map(len, right_sets)))
        jaccard = intersection_sizes / (size_sums - intersection_sizes)
        yield _Links(
            left,
            right,
            jaccard * (is_candidate[rows][:, columns] & (jaccard >= threshold)),
        )


def _iter_linked_pairs(links: _Links) -> Iterator[tuple]:
    for row, column in np.argwhere(links.jaccard).tolist():
        pair_ids = sorted((links.left[row].text_id, links.right[column].text_id))
        yield *pair_ids, links.jaccard[row, column]


def _count_links(links: _Links) -> Iterator[tuple]:
    """Yield each linked text's id, smallest connected id in the tile, and linked document count."""
    members = links.left + links.right
    text_ids, nodes = np.unique(
        _attribute_array(members, "text_id"), return_inverse=True
    )
    rows, columns = np.nonzero(links.jaccard)
    sources = np.concatenate([rows, columns + len(links.left)])
    targets = np.roll(sources, len(rows))
    counts = np.bincount(
        nodes[sources], _attribute_array(members, "copies")[targets], len(text_ids)
    )
    sources, targets = nodes[sources], nodes[targets]
    roots = np.arange(len(text_ids))
    while (roots[sources] != roots[targets]).any():
        np.minimum.at(roots, sources, roots[targets])
        roots = roots[roots]
    records = np.transpose([text_ids, text_ids[roots], counts.astype(np.int64)])
    yield from records[counts > 0].tolist()


def _to_record_batches(rows: Iterator[tuple], column_names: list[str]) -> Batches:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(pa.array, zip(*chunk))), column_names)


def list_pairs(gram_words: int, threshold: float, batches: Batches) -> Batches:
    """Return the linked pairs in each tile. Input rows must be sorted by tile."""
    rows = (
        row
        for links in _verify_candidates(gram_words, threshold, batches)
        for row in _iter_linked_pairs(links)
    )
    return _to_record_batches(rows, ["doc_id", "other_id", "jaccard"])


def tally_links(gram_words: int, threshold: float, batches: Batches) -> Batches:
    """Like ``list_pairs``, but return one row per linked member instead of one per pair."""
    rows = (
        row
        for links in _verify_candidates(gram_words, threshold, batches)
        for row in _count_links(links)
    )
    return _to_record_batches(rows, ["text_id", "root", "links"])
