"""Wavelet tree and FM-index queries match a naive scan of the indexed text."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.llm.fm_index import SEPARATOR, FmIndex
from headroom.llm.wavelet_tree import WaveletTree


def to_dense_ranks(symbols) -> np.ndarray:
    return np.unique(symbols, return_inverse=True)[1].astype(np.int32)


def longest_earlier_match(text: np.ndarray, position: int) -> int:
    def match_length(start: int) -> int:
        length = 0
        while text[position + length] == text[start + length] != SEPARATOR:
            length += 1
        return length

    return max(map(match_length, range(position)), default=0)


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40), min_size=2, max_size=200).filter(
        lambda symbols: len(set(symbols)) > 1
    )
)
def test_rank_matches_prefix_counts(symbols):
    sequence = to_dense_ranks(symbols)
    alphabet = np.unique(sequence)
    positions = np.arange(len(sequence) + 1)
    prefix_counts = np.vstack(
        [np.zeros_like(alphabet), np.cumsum(sequence[:, None] == alphabet, axis=0)]
    )
    assert (
        WaveletTree(sequence).rank(
            alphabet, np.repeat(positions[:, None], len(alphabet), axis=1)
        )
        == prefix_counts
    ).all()


def test_skewed_sequence_compresses_to_near_entropy():
    sequence = to_dense_ranks(np.random.default_rng(0).zipf(1.5, 100_000))
    probabilities = np.bincount(sequence) / len(sequence)
    entropy = -(probabilities * np.log2(probabilities)).sum()
    counter_overhead_factor = 1.5
    assert entropy + 1 < np.log2(len(probabilities)) / 2
    assert 8 * WaveletTree(sequence).bits.nbytes < counter_overhead_factor * (
        entropy + 1
    ) * len(sequence)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=25), min_size=1, max_size=6
    )
)
def test_matching_statistics_match_brute_force(passages):
    text = to_dense_ranks(
        [symbol for passage in passages for symbol in (*passage, SEPARATOR)]
    )
    expected = [longest_earlier_match(text, position) for position in range(len(text))]
    assert FmIndex(text).earlier_matches(text).tolist() == expected
