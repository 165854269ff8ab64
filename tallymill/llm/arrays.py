"""Small NumPy building blocks for the steps that run inside tasks."""

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def deterministic_random(count: int) -> np.ndarray:
    """Random-looking 64-bit values that are the same on every machine and in every run."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive groups of these sizes start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the group that each element between the bounds belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and sizes, one after another."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Which elements differ from the one before them in one of the keys."""
    differs = np.zeros(len(keys[0]), np.bool_)
    differs[:1] = True
    for key in keys:
        differs[1:] |= key[1:] != key[:-1]
    return differs


def duplicate_run_mask(is_start: np.ndarray) -> np.ndarray:
    """Which elements are in a run of two or more, given which ones start a run."""
    alone = is_start.copy()
    alone[:-1] &= is_start[1:]
    return ~alone


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in the order in which they first appear."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """The minimum of each non-empty range of the values."""
    minima = values[starts]
    pending = np.flatnonzero(ends - starts > 1)
    width = 1
    while len(pending):
        values = np.minimum(values[:-width], values[width:])
        width *= 2
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        pending = pending[ends[pending] - starts[pending] > 2 * width]
    return minima


def build_struct_lists(
    owners: np.ndarray, count: int, /, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """A list of records for each of ``count`` owners, from records that are sorted by owner."""
    bounds = np.searchsorted(owners, np.arange(count + 1)).astype(np.int32)
    records = pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )
    return pa.ListArray.from_arrays(bounds, records)
