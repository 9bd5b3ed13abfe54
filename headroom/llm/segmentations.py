"""Segmentation lattices and forward-backward sums for unigram language model tokenization (Kudo, 2018)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

# A lattice needs one iteration per byte of its longest word, so longer words are processed in chunks of this size.
CHUNK_BYTES = 512


class PieceTrie:
    """A trie of reversed pieces, stored as a transition table for vectorized backward matching of many words."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        self.numbers = {piece: piece_id for piece_id, piece in enumerate(pieces)}
        self.longest = max(map(len, pieces))
        suffixes = {piece[start:] for piece in pieces for start in range(len(piece))}
        internal = {suffix[1:] for suffix in suffixes}
        # Node 0 is the dead state and node 1 is the root. Leaves come last and need no row in the table.
        labels = [None, *sorted(internal), *sorted(suffixes - internal)]
        node_ids = {label: node_id for node_id, label in enumerate(labels)}
        self.child = np.zeros((len(internal) + 1, 256), np.int32)
        for suffix in suffixes:
            self.child[node_ids[suffix[1:]], suffix[0]] = node_ids[suffix]
        self.piece_at = np.full(len(labels), -1, np.int32)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))


class _ArcGroup(NamedTuple):
    """Arcs of the same length that end at the same offset in different words."""

    ends: np.ndarray
    length: int
    pieces: np.ndarray


class Lattice:
    """The segmentation lattice of a batch of words, with a node per byte boundary and an arc per matching piece."""

    def __init__(self, words: Sequence[bytes], trie: PieceTrie) -> None:
        self._lengths = np.fromiter(map(len, words), np.int64, len(words))
        self._last = np.cumsum(self._lengths + 1) - 1
        self._first = self._last - self._lengths
        self._arcs: list[_ArcGroup] = []
        prev_byte = np.frombuffer(b"\0".join([b"", *words]), np.uint8)
        self._n_nodes = len(prev_byte)
        active_words = np.arange(len(words))
        for offset in range(1, self._lengths.max(initial=0) + 1):
            active_words = active_words[self._lengths[active_words] >= offset]
            ends = self._first[active_words] + offset
            states = np.ones(len(active_words), np.int32)
            for length in range(1, offset + 1):
                states = trie.child.take(
                    states * 256 + prev_byte.take(ends - (length - 1))
                )
                pieces = trie.piece_at.take(states)
                matched = np.flatnonzero(pieces >= 0)
                active = np.flatnonzero((states > 0) & (states < len(trie.child)))
                self._arcs.append(
                    _ArcGroup(ends.take(matched), length, pieces.take(matched))
                )
                ends = ends.take(active)
                states = states.take(active)
                if not len(ends):
                    break

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood over all segmentations, for every column of piece log probabilities."""
        return self._forward(log_probabilities)[self._last]

    def log_likelihoods_without_last(
        self, log_probabilities: np.ndarray, n_bytes: int
    ) -> np.ndarray:
        """Return the `log_likelihoods` of each word with 0 to ``n_bytes`` trailing bytes removed."""
        return self._forward(log_probabilities).take(
            self._last[:, None] - np.arange(n_bytes + 1), axis=0, mode="clip"
        )

    def expected_counts(
        self, log_probabilities: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by word frequency."""
        forward = self._forward(log_probabilities)
        backward = np.full(self._n_nodes, -np.inf)
        backward[self._last] = np.log(frequencies) - forward[self._last]
        counts = np.zeros(len(log_probabilities))
        for ends, length, pieces in reversed(self._arcs):
            suffix_scores = log_probabilities[pieces] + backward[ends]
            backward[ends - length] = np.logaddexp(
                backward[ends - length], suffix_scores
            )
            np.add.at(counts, pieces, np.exp(forward[ends - length] + suffix_scores))
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        # Every byte is a piece, so the first arc into a node always has length 1.
        forward = np.zeros(
            (self._n_nodes, *log_probabilities.shape[1:]), log_probabilities.dtype
        )
        for ends, length, pieces in self._arcs:
            scores = forward.take(ends - length, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            forward[ends] = (
                scores
                if length == 1
                else np.logaddexp(forward.take(ends, axis=0), scores)
            )
        return forward


def word_log_likelihoods(
    words: Sequence[bytes],
    trie: PieceTrie,
    log_probabilities: np.ndarray,
    lattice_bytes: int,
) -> np.ndarray:
    """Return `Lattice.log_likelihoods` for words of any length, in batches of about ``lattice_bytes``."""
    is_long = np.fromiter(map(len, words), np.int64, len(words)) > CHUNK_BYTES
    likelihoods = np.empty((len(words), log_probabilities.shape[1]))
    lattices = (
        Lattice(batch, trie)
        for batch in _batch_words(list(compress(words, ~is_long)), lattice_bytes)
    )
    likelihoods[~is_long] = np.vstack(
        [lattice.log_likelihoods(log_probabilities) for lattice in lattices]
    )
    if is_long.any():
        likelihoods[is_long] = list(
            _chunked_log_likelihoods(
                list(compress(words, is_long)), trie, log_probabilities, lattice_bytes
            )
        )
    return likelihoods


class _WordChunk(NamedTuple):
    """A chunk of a long word, ending at the offset ``cut``.

    Every segmentation enters the chunk at one of the offsets in ``entries`` and leaves through one of ``bridges``.
    A bridge is the ``(start, end, piece_id)`` of a piece that covers the first byte after the chunk boundary.
    """

    entries: list[int]
    cut: int
    bridges: list[tuple[int, int, int]]


def _split_word(word: bytes, trie: PieceTrie) -> Iterator[_WordChunk]:
    entries, max_length = [0], trie.longest
    step = max(CHUNK_BYTES, max_length)
    for cut in range((len(word) - 1) % step, len(word), step):
        starts = range(max(cut - max_length + 1, 0), cut + 1)
        spans = (
            (start, end)
            for start in starts
            for end in range(cut + 1, min(start + max_length, len(word)) + 1)
        )
        bridges = [
            (*span, piece)
            for span in spans
            if (piece := trie.numbers.get(word[slice(*span)])) is not None
        ]
        yield _WordChunk(entries, cut, bridges)
        entries = sorted({end for _, end, _ in bridges})


def _chunked_log_likelihoods(
    words: list[bytes],
    trie: PieceTrie,
    log_probabilities: np.ndarray,
    lattice_bytes: int,
) -> Iterator[np.ndarray]:
    """Batch-score every chunk from each entry offset, then propagate the forward scores across chunk boundaries."""
    word_chunks = [list(_split_word(word, trie)) for word in words]
    parts = [
        word[entry : chunk.cut]
        for word, chunks in zip(words, word_chunks)
        for chunk in chunks
        for entry in chunk.entries
    ]
    lattices = (Lattice(batch, trie) for batch in _batch_words(parts, lattice_bytes))
    tails = (
        tail
        for lattice in lattices
        for tail in lattice.log_likelihoods_without_last(
            log_probabilities, trie.longest
        )
    )
    for chunks in word_chunks:
        forward = {0: np.zeros(log_probabilities.shape[1])}
        for entries, cut, bridges in chunks:
            previous, forward = forward, {}
            for entry, tail in zip(entries, tails):
                for start, end, piece in bridges:
                    scores = (
                        previous[entry] + tail[cut - start] + log_probabilities[piece]
                        if start >= entry
                        else -np.inf
                    )
                    forward[end] = np.logaddexp(forward.get(end, -np.inf), scores)
        yield from forward.values()


def _batch_words(words: list[bytes], max_bytes: int) -> Iterator[list[bytes]]:
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))
    boundaries = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return (
        words[start:stop]
        for start, stop in zip([0, *boundaries], [*boundaries, len(words)])
    )
