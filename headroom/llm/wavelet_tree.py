"""Wavelet tree that stores an integer sequence in space close to its entropy and supports rank queries."""

from __future__ import annotations

import numpy as np

_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)
_LEAF = -1


class RankBitVector:
    """Packed bit vector with a cumulative popcount for each 64-bit word."""

    def __init__(self, bits: np.ndarray) -> None:
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._before = np.cumsum(popcounts, dtype=np.uint32) - popcounts
        self.nbytes = self._words.nbytes + self._before.nbytes

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & _LOW_BIT_MASKS.take(positions & 63)
        )


class WaveletTree:
    """Weight-balanced wavelet tree over a sequence that contains every symbol from 0 to k - 1, for some k >= 2.

    Each node splits its symbol range by total frequency rather than at the midpoint, and stores one bit per occurrence
    to indicate its child. Frequent symbols therefore have short paths and take few bits.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self.smaller = np.append(0, np.cumsum(np.bincount(symbols)))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        n_nodes = 1
        levels = []
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            splits = self._halve(low, high)
            is_right = symbols >= np.repeat(splits.astype(symbols.dtype), sizes)
            # The next level stores all left children before all right children, which keeps each node contiguous.
            low = np.append(low, splits)
            high = np.append(splits, high)
            is_internal = high - low > 1
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, _LEAF)
                .reshape(2, -1)
                .T
            )
            levels.append((is_right, sizes, splits, children.ravel()))
            in_internal_node = np.repeat(
                is_internal, self.smaller[high] - self.smaller[low]
            )
            symbols = np.append(
                symbols.compress(~is_right), symbols.compress(is_right)
            ).compress(in_internal_node)
            low = low[is_internal]
            high = high[is_internal]
            n_nodes = n_nodes + is_internal.sum()
        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.bits = RankBitVector(bits)
        self._offsets = np.cumsum(sizes) - sizes
        self._ones_at_offset = self.bits.ones_before(self._offsets).astype(np.int64)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of ``symbols[i]`` before each of ``positions[:, i]`` in one vectorized tree traversal."""
        ranks, pending, nodes = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), np.int64),
        )
        while len(pending):
            ones = self.bits.ones_before(
                self._offsets.take(nodes) + positions
            ) - self._ones_at_offset.take(nodes)
            is_right = symbols >= self._splits.take(nodes)
            positions, nodes = np.where(
                is_right, ones, positions - ones
            ), self._children.take(2 * nodes + is_right)
            if len(done := np.flatnonzero(nodes == _LEAF)):
                ranks[:, pending.take(done)] = positions.take(done, axis=1)
                active = np.flatnonzero(nodes != _LEAF)
                pending, nodes, symbols, positions = (
                    arr.take(active, axis=-1)
                    for arr in (pending, nodes, symbols, positions)
                )
        return ranks

    def _halve(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the split point (the first symbol of the right child) for each half-open symbol range."""
        midpoint = (self.smaller[low] + self.smaller[high]) // 2
        upper = self.smaller.searchsorted(midpoint)
        nearest = upper - (
            midpoint - self.smaller[upper - 1] < self.smaller[upper] - midpoint
        )
        return np.clip(nearest, low + 1, high - 1)
