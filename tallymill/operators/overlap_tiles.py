"""Executor-side kernels for ``item_overlaps``: bundle item lists by tile and compute overlaps."""

import sys
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, np.ndarray]

OVERLAP_SCHEMA = "item bigint, other_item bigint, common bigint, dot double"

# A bundle concatenates the item lists of many groups, one array per side. List sizes and weights
# are repetitive, so they are compressed.
BUNDLE_SCHEMA = (
    "tile bigint, one_block boolean, item array<{0}>, sizes binary, weights binary, "
    "other_item array<{0}>, other_sizes binary, other_weights binary"
)

_STEP_ENTRIES = 2**21
_STEP_TERMS = 2**17

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tile_index(
    block: int | np.ndarray, other_block: int | np.ndarray
) -> int | np.ndarray:
    """Return the contiguous, 0-based index of the tile for ``block <= other_block``."""
    return other_block * (other_block + 1) // 2 + block


def _run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal non-negative keys, plus the final end offset."""
    return np.append(np.flatnonzero(np.diff(keys, prepend=-1)), len(keys))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _split_by_key(batch: pa.RecordBatch, keys: np.ndarray) -> Batches:
    return (batch[start:end] for start, end in pairwise(_run_bounds(keys).tolist()))


def _compress_segments(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Compress each segment of ``values``, prefixing it with its uncompressed size in bytes."""
    codec = pa.Codec("zstd")
    segments = (values[start:end] for start, end in pairwise(bounds.tolist()))
    blobs = [
        s.nbytes.to_bytes(8, "little") + codec.compress(s, asbytes=True)
        for s in segments
    ]
    return pa.array(blobs, pa.binary())


def _decompress_segments(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    codec, buffer = pa.Codec("zstd"), bytearray()
    for blob in blobs.to_pylist():
        buffer += codec.decompress(
            blob[8:], int.from_bytes(blob[:8], "little"), asbytes=True
        )
    return np.frombuffer(buffer, dtype)


def _bundle_by_tile(paired: pa.RecordBatch) -> pa.RecordBatch:
    """Combine rows that each hold a pair of group parts into one bundle per tile."""
    block = paired["block"].to_numpy()
    other_block = paired["other_block"].to_numpy()
    tiles = tile_index(block, other_block)
    order = np.argsort(tiles, kind="stable")
    bounds = _run_bounds(tiles[order])
    first_indices = order[bounds[:-1]]
    columns = {
        "tile": tiles[first_indices],
        "one_block": block[first_indices] == other_block[first_indices],
    }
    for prefix in ("", "other_"):
        items = paired[f"{prefix}item"].take(order)
        offsets = items.offsets.to_numpy()
        weights = pa.nulls(len(first_indices), pa.binary())
        if "weight" in paired.schema.names:
            flat_weights = paired[f"{prefix}weight"].take(order).flatten().to_numpy()
            weights = _compress_segments(flat_weights, offsets[bounds])
        columns |= {
            f"{prefix}item": pa.ListArray.from_arrays(offsets[bounds], items.flatten()),
            f"{prefix}sizes": _compress_segments(np.diff(offsets), bounds),
            f"{prefix}weights": weights,
        }
    return pa.record_batch(columns)


def _pair_group_parts(groups: pa.RecordBatch, blocks: int) -> pa.RecordBatch:
    """Split each group into parts by block and return a row per pair of parts, self-pairs included."""
    row_indices = np.repeat(np.arange(len(groups)), _list_lengths(groups["block"]))
    part_keys = row_indices * blocks + groups["block"].flatten().to_numpy()
    order = np.argsort(part_keys)
    bounds = _run_bounds(part_keys[order])
    group, block = np.divmod(part_keys[order[bounds[:-1]]], blocks)
    part_indices = np.arange(len(group))
    # Skip the self-pair of a single-item part, since it contains no item pairs.
    pair_starts = part_indices + (np.diff(bounds) == 1)
    pair_counts = group.searchsorted(group, "right") - pair_starts
    left_idx = np.repeat(part_indices, pair_counts)
    right_idx = _concat_ranges(pair_starts, pair_counts)
    columns = {"block": block[left_idx], "other_block": block[right_idx]}
    for name in set(groups.schema.names) - {"block"}:
        values = groups[name].flatten().take(order)
        parts = pa.ListArray.from_arrays(bounds.astype(np.int32), values)
        columns |= {name: parts.take(left_idx), f"other_{name}": parts.take(right_idx)}
    return pa.record_batch(columns)


def bundle_groups(blocks: int, batches: Batches) -> Batches:
    """Build bundles from rows that each hold an entire group of two or more items."""
    for batch in batches:
        sizes = _list_lengths(batch["item"])
        for groups in _split_by_key(
            batch, np.cumsum(sizes * np.minimum(sizes, blocks)) // _STEP_ENTRIES
        ):
            yield _bundle_by_tile(_pair_group_parts(groups, blocks))


def bundle_parts(batches: Batches) -> Batches:
    """Build bundles from rows that each hold a pair of parts from one group."""
    for batch in batches:
        sizes = _list_lengths(batch["item"]) + _list_lengths(batch["other_item"])
        yield from map(
            _bundle_by_tile, _split_by_key(batch, np.cumsum(sizes) // _STEP_ENTRIES)
        )


def _side(bundles: pa.Table, prefix: str, item_attrs: Columns) -> Columns:
    """Unpack one side's entries, ordered by ``group``; ``item`` is an index into ``item_attrs``."""
    sizes = _decompress_segments(bundles[f"{prefix}sizes"], np.int32)
    item_indices = pc.index_in(
        pc.list_flatten(bundles[f"{prefix}item"]), pa.array(item_attrs["item"])
    )
    is_matched = item_indices.is_valid().to_numpy()
    entries = {
        "group": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[is_matched],
        "item": item_indices.drop_null().to_numpy(),
    }
    if not bundles["weights"].null_count:
        entries["weight"] = _decompress_segments(
            bundles[f"{prefix}weights"], np.float64
        )[is_matched]
    if "norm" in item_attrs:
        entries["weight"] = (
            entries.get("weight", 1.0) / item_attrs["norm"][entries["item"]]
        )
    return entries


def _aggregate_and_filter_pairs(
    pair_keys: np.ndarray,
    products: np.ndarray | None,
    item_attrs: Columns,
    min_common: int,
) -> Columns:
    """Sum terms per item pair and keep the pairs that share at least ``min_common`` groups."""
    if products is None:
        pair_keys = np.sort(pair_keys)
    else:
        order = np.argsort(pair_keys)
        pair_keys = pair_keys[order]
        products = products[order]
    bounds = _run_bounds(pair_keys)
    starts = bounds[:-1]
    common_counts = np.diff(bounds)
    dot = (
        common_counts.astype(np.float64)
        if products is None
        else np.add.reduceat(products, starts)
    )
    left_idx = pair_keys[starts] >> 32
    right_idx = pair_keys[starts] & (2**32 - 1)
    for name in sorted(item_attrs):
        if name.startswith("aside_"):
            extra_products = item_attrs[name][left_idx] * item_attrs[name][right_idx]
            common_counts += ~np.isnan(extra_products)
            dot += np.where(np.isnan(extra_products), 0, extra_products)
    qualifying_idx = np.flatnonzero(common_counts >= min_common)
    return {
        "item": item_attrs["item"][left_idx[qualifying_idx]].astype(np.int64),
        "other_item": item_attrs["item"][right_idx[qualifying_idx]].astype(np.int64),
        "common": common_counts[qualifying_idx],
        "dot": dot[qualifying_idx],
    }


def _iter_tile_pairs(tile: pa.Table, min_common: int) -> Iterator[Columns]:
    """Yield a tile's qualifying pairs in chunks, so memory scales with its lists, not its pairs.

    Each group contributes one term per pair in the Cartesian product of its two lists.
    """
    is_bundle = tile["sizes"].is_valid()
    bundles = tile.filter(is_bundle)
    items = tile.filter(pc.invert(is_bundle))
    if not len(bundles) or not len(items):
        return
    attr_names = [
        name
        for name in tile.schema.names
        if name.startswith(("item", "norm", "aside_"))
    ]
    item_attrs = {name: pc.list_flatten(items[name]).to_numpy() for name in attr_names}
    left = _side(bundles, "", item_attrs)
    right = _side(bundles, "other_", item_attrs)
    sizes = np.bincount(right["group"], minlength=left["group"].max(initial=0) + 1)
    starts = np.cumsum(sizes) - sizes

    item_order = np.argsort(left["item"])
    item_bounds = np.append(0, np.cumsum(np.bincount(left["item"])))
    chunk_ids = (
        np.cumsum(np.bincount(left["item"], sizes[left["group"]])) // _STEP_TERMS
    )
    for start, end in pairwise(item_bounds[_run_bounds(chunk_ids)]):
        groups = left["group"][item_order[start:end]]
        left_idx = np.repeat(item_order[start:end], sizes[groups])
        right_idx = _concat_ranges(starts[groups], sizes[groups])
        if bundles["one_block"][0].as_py():
            ascending_idx = np.flatnonzero(
                left["item"][left_idx] < right["item"][right_idx]
            )
            left_idx = left_idx[ascending_idx]
            right_idx = right_idx[ascending_idx]
        pair_keys = (
            left["item"][left_idx].astype(np.int64) << 32 | right["item"][right_idx]
        )
        products = (
            left["weight"][left_idx] * right["weight"][right_idx]
            if "weight" in left
            else None
        )
        yield _aggregate_and_filter_pairs(pair_keys, products, item_attrs, min_common)


def _iter_tiles(min_common: int, batches: Batches) -> Iterator[Iterator[Columns]]:
    runs = (
        run
        for batch in batches
        for run in _split_by_key(batch, batch["tile"].to_numpy())
    )
    for _, tile_batches in groupby(runs, lambda run: run["tile"][0].as_py()):
        yield _iter_tile_pairs(pa.Table.from_batches(tile_batches), min_common)


def all_pairs(min_common: int, batches: Batches) -> Batches:
    """Yield all pairs that meet ``min_common``, smaller item first, from rows sorted by tile."""
    for tile in _iter_tiles(min_common, batches):
        for pairs in tile:
            min_items, max_items = np.sort([pairs["item"], pairs["other_item"]], axis=0)
            yield pa.record_batch(pairs | {"item": min_items, "other_item": max_items})


def _select_top_k_pairs(chunks: list[Columns], k: int, decimals: int) -> Columns:
    pairs = {
        name: np.concatenate([chunk[name] for chunk in chunks]) for name in chunks[0]
    }
    order = np.lexsort(
        (pairs["other_item"], -np.rint(pairs["dot"] * 10**decimals), pairs["item"])
    )
    items = pairs["item"][order]
    top_k_idx = order[np.arange(len(order)) - items.searchsorted(items) < k]
    return {name: values[top_k_idx] for name, values in pairs.items()}


def best_pairs(min_common: int, k: int, decimals: int, batches: Batches) -> Batches:
    """Yield each item's top ``k`` pairs per tile, ranked by rounded dot product.

    Pairs must meet ``min_common`` and are considered in both directions.
    """
    for tile in _iter_tiles(min_common, batches):
        chunks, remaining_capacity = [], _STEP_TERMS
        for pairs in tile:
            if remaining_capacity < 0:
                chunks = [_select_top_k_pairs(chunks, k, decimals)]
                remaining_capacity = max(_STEP_TERMS, len(chunks[0]["item"]))
            chunks += [
                pairs,
                pairs | {"item": pairs["other_item"], "other_item": pairs["item"]},
            ]
            remaining_capacity -= len(pairs["item"])
        if chunks:
            yield pa.record_batch(_select_top_k_pairs(chunks, k, decimals))
