"""Per-shard suffix array with vectorised binary search for multiple patterns."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallymill.llm.arrays import duplicate_run_mask, run_start_mask

NO_SYMBOL = -1


class Matches(NamedTuple):
    """Pattern suffixes that match suffix array rows ``low:high`` on the first ``length`` symbols."""

    length: int
    patterns: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array of a sequence, stored in ``order``. The last symbol must be a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self._symbols = symbols
        self.order = np.arange(len(symbols))
        # Prefix doubling: each iteration sorts only the suffixes whose ranks are still tied.
        ranks = symbols.astype(np.int64)
        tied = self.order.copy()
        step = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = ranks[suffixes] << 32 | ranks.take(suffixes + step, mode="clip")
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            is_run_start = run_start_mask(keys[sort_order])
            ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
            tied = tied[duplicate_run_mask(is_run_start)]
            step = 2 * step

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Search for every suffix of the patterns. Each pattern must end in ``NO_SYMBOL``.

        Yields the matches for each prefix length, starting at 1, until no matches remain.
        """
        active = np.flatnonzero(patterns != NO_SYMBOL)
        low = np.zeros_like(active)
        high = np.full_like(active, len(self.order))
        length = 0
        while len(active):
            targets = patterns[active + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            found = low < high
            active = active[found]
            low = low[found]
            high = high[found]
            length = length + 1
            yield Matches(length, active, low, high)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return the lower bound of each target in its range, comparing symbols at ``depth``.

        The suffixes in each range must share their first ``depth`` symbols.
        """
        low, high = low.copy(), high.copy()
        pending = np.flatnonzero(low < high)
        while len(pending):
            middle = (low[pending] + high[pending]) // 2
            is_below = self._symbols[self.order[middle] + depth] < targets[pending]
            low[pending[is_below]] = middle[is_below] + 1
            high[pending[~is_below]] = middle[~is_below]
            pending = pending[low[pending] < high[pending]]
        return low
