"""An FM-index over passages of integer symbols, with matching statistics computed by backward search.

Instead of the passages, the index stores their Burrows-Wheeler transform in an entropy-compressed wavelet tree
(Ferragina and Manzini, 2000). A match is an interval of suffix array rows. When a match cannot be extended to the
left, it is shortened on the right by moving to the enclosing LCP interval (Ohlebusch, Gog and Kügel, 2010).
The LCP intervals and the first occurrence of each are stored in uncompressed arrays.
"""

from __future__ import annotations

import numpy as np

from headroom.llm.wavelet_tree import WaveletTree

SEPARATOR = 0


class FmIndex:
    """An index of passages encoded as the symbols 1, 2, 3 and so on, each passage terminated by `SEPARATOR`."""

    def __init__(self, text: np.ndarray) -> None:
        suffix_array, self._common = _build_suffix_and_lcp_arrays(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self._enclosing = _enclosing_lcp_intervals(self._common)
        self._first = _first_occurrences(suffix_array, self._common, self._enclosing)

    def earlier_matches(self, text: np.ndarray) -> np.ndarray:
        """Return the matching statistics of each position against earlier positions. ``text`` is the indexed text.

        Each value is the length of the longest substring that starts at that position and also at an earlier one.
        Occurrences may overlap but never cross a separator. All passages are searched together, from right to left.
        """
        lengths = np.zeros(len(text), np.int32)
        positions = np.flatnonzero(text == SEPARATOR) - 1
        intervals, match_lengths = np.repeat(
            [[0], [len(text)]], len(positions), axis=1
        ), np.zeros(len(positions), np.int32)
        while len(active := np.flatnonzero(text.take(positions) != SEPARATOR)):
            positions, intervals, match_lengths = (
                array.take(active, axis=-1)
                for array in (positions, intervals, match_lengths)
            )
            extended = self._prepend(text.take(positions), intervals)
            first_positions = self._first.take(
                _interval_ids(self._common, extended), mode="clip"
            )
            found = (extended[1] - extended[0] > 1) & (first_positions < positions)

            depths = self._common.take(intervals)
            enclosing = self._enclosing.take(
                np.where(depths[0] > depths[1], *intervals), axis=1
            )
            resolved = found | (match_lengths == 0)
            intervals, match_lengths = np.where(found, extended, enclosing), np.where(
                found, match_lengths + 1, depths.max(axis=0)
            )
            lengths[positions] = match_lengths
            positions = positions - resolved
        return lengths

    def _prepend(self, symbols: np.ndarray, intervals: np.ndarray) -> np.ndarray:
        """Run one backward search step, returning the interval of each match extended to the left by its symbol."""
        return self.transform.smaller.take(symbols) + self.transform.rank(
            symbols, intervals
        )


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array, with one entry per row boundary.

    Each separator is treated as a unique symbol, so the longest passage bounds the number of doubling rounds.
    """
    is_separator = text == SEPARATOR
    keys = np.where(
        is_separator, np.cumsum(is_separator), text.astype(np.int64) + len(text)
    )
    ranks = []
    while True:
        suffix_array = keys.argsort()
        sorted_ranks = np.cumsum(
            np.diff(keys.take(suffix_array), prepend=0) != 0, dtype=np.int32
        )
        if sorted_ranks[-1] == len(text):
            break
        rank = np.empty(len(text), np.int32)
        offset = 1 << len(ranks)
        rank[suffix_array] = sorted_ranks
        ranks.append(rank)
        keys = rank.astype(np.int64) << 32
        keys[:-offset] |= rank[offset:]

    lcp = np.zeros(len(text) - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        lcp += (
            rank.take(suffix_array[:-1] + lcp) == rank.take(suffix_array[1:] + lcp)
        ) << len(ranks)
    return suffix_array.astype(np.int32), np.pad(lcp, 1).astype(
        np.min_scalar_type(lcp.max())
    )


def _enclosing_lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the indices of each LCP entry's previous and next smaller values, or the full range if the entry is 0."""
    bounds = np.arange(len(lcp), dtype=np.int32) + np.array([[-1], [1]], np.int32)
    for nearest in bounds:
        unresolved = np.flatnonzero(lcp)
        while len(
            unresolved := unresolved[
                lcp.take(nearest.take(unresolved)) >= lcp.take(unresolved)
            ]
        ):
            nearest[unresolved] = nearest.take(nearest.take(unresolved))
    bounds[:, lcp == 0] = [[0], [len(lcp) - 1]]
    return bounds


def _interval_ids(lcp: np.ndarray, intervals: np.ndarray) -> np.ndarray:
    """Return a unique ID for each multi-row LCP interval: the index of either its first or its last row."""
    depths = lcp.take(intervals)
    return np.where(depths[0] > depths[1], intervals[0], intervals[1] - 1)


def _first_occurrences(
    suffix_array: np.ndarray, lcp: np.ndarray, enclosing: np.ndarray
) -> np.ndarray:
    """Return the smallest text position in each LCP interval, indexed by `_interval_ids`."""
    intervals = enclosing.compress(lcp > 0, axis=1)
    bounds_by_id = np.zeros((2, len(suffix_array)), np.int32)
    bounds_by_id[:, _interval_ids(lcp, intervals)] = intervals
    # Sparse-table range minimum query: two windows of the largest power of two that fits in an interval cover it.
    powers = np.frexp(bounds_by_id[1] - bounds_by_id[0])[1] - 1
    first_positions = np.zeros_like(suffix_array)
    window_min = suffix_array
    for power in range(1, powers.max() + 1):
        half = 1 << (power - 1)
        ids = np.flatnonzero(powers == power)
        window_min = np.minimum(window_min[:-half], window_min[half:])
        first_positions[ids] = np.minimum(
            window_min[bounds_by_id[0, ids]],
            window_min[bounds_by_id[1, ids] - 2 * half],
        )
    return first_positions
