"""A suffix array over one shard of token ids, with vectorized multi-pattern search."""

from __future__ import annotations

import numpy as np

from showlake.llm.arrays import changes, expand_ranges

NO_MATCH = -1


class SuffixArray:
    """The sorted suffixes of ``tokens``, which must be non-negative and end with a unique sentinel."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        self.order = _sort_suffixes(tokens)
        self._preceding = tokens[self.order - 1]
        self._stretches = np.append(
            np.flatnonzero(changes(self._preceding)), len(tokens)
        )

    def longest_matches(self, query: np.ndarray, min_lengths: np.ndarray) -> np.ndarray:
        """Return all maximal matches as rows of (start in ``query``, start in the tokens, length).

        A match starting at ``query[i]`` needs at least ``min_lengths[i]`` tokens. ``query`` must end with ``NO_MATCH``,
        which matches no token. Each query suffix narrows its suffix array range by binary search, one token at a time;
        entries that drop out of the range match exactly the tokens consumed so far.
        """
        starts = np.flatnonzero(query != NO_MATCH)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.tokens))
        matches = [np.empty((0, 3), dtype=np.int64)]
        length = 0
        while len(starts):
            targets = query[starts + length]
            next_low = self._first_at_least(targets, length, low, high)
            next_high = self._first_at_least(targets + 1, length, next_low, high)
            for begin, end in ((low, next_low), (next_high, high)):
                completed = np.flatnonzero(
                    (begin < end) & (min_lengths[starts] <= length)
                )
                if len(completed):
                    range_ids, positions = self._not_preceded_by(
                        query[starts[completed] - 1], begin[completed], end[completed]
                    )
                    matches.append(
                        np.column_stack(
                            [
                                starts[completed][range_ids],
                                positions,
                                np.full(len(positions), length),
                            ]
                        )
                    )
            is_active = next_low < next_high
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1
        return np.concatenate(matches)

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Return each target's lower bound at offset ``depth``, in a range of suffixes that match up to that offset."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def _not_preceded_by(
        self, token: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (range index, token position) for the suffixes in each range not preceded by that range's ``token``.

        The other suffixes are part of longer matches. They are skipped one run at a time, so even for a word repeated
        a million times, the cost is bounded by the number of reported matches.
        """
        first_runs = np.searchsorted(self._stretches, begin, side="right") - 1
        range_ids, run_ids = expand_ranges(
            first_runs, np.searchsorted(self._stretches, end) - first_runs
        )
        segment_starts = np.maximum(self._stretches[run_ids], begin[range_ids])
        sizes = (
            np.minimum(self._stretches[run_ids + 1], end[range_ids]) - segment_starts
        )
        segment_ids, suffix_ranks = expand_ranges(
            segment_starts,
            np.where(self._preceding[segment_starts] == token[range_ids], 0, sizes),
        )
        return range_ids[segment_ids], self.order[suffix_ranks]


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by Larsson-Sadakane prefix doubling. Each pass sorts only the suffixes that are still tied."""
    order = np.argsort(tokens)
    ranks = np.empty_like(order)
    tied = np.arange(len(tokens))
    keys, prefix_length = tokens[order], 1
    while True:
        is_group_start = changes(keys)
        ranks[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = ranks[suffixes] * len(tokens) + ranks[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )
