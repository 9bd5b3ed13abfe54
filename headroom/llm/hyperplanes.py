"""Random-hyperplane LSH signatures for cosine similarity (Charikar, 2002).

Each bit records which side of a hyperplane a vector lies on, so two vectors differ in a bit with probability
angle / pi. Each hash table samples a few of the bits, so one fixed-size signature determines a vector's bucket in any
number of tables, as well as the first table in which two vectors collide.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa

from headroom.llm.matrices import vectors_to_matrix, valid_vector_lengths

SIGNATURE_WORDS = 4
SIGNATURE_BITS = 64 * SIGNATURE_WORDS

# Share of the false negative budget allocated to the Hamming distance prefilter. The hash tables get the rest.
PREFILTER_MISS_SHARE = 0.1


@dataclass(frozen=True)
class LshTables:
    """One row of `SIGNATURE_WORDS` bit masks per hash table, and the maximum Hamming distance of a candidate pair."""

    masks: np.ndarray
    max_distance: int

    @classmethod
    def for_cosine(
        cls, cosine: float, miss_probability: float, n_bits: int, seed: int
    ) -> LshTables:
        """Sample the fewest tables of ``n_bits`` that miss a pair at this cosine with at most ``miss_probability``."""
        p_flip = math.acos(cosine) / math.pi
        distances = range(SIGNATURE_BITS + 1)
        distance_pmf = np.array(
            [
                math.comb(SIGNATURE_BITS, d)
                * p_flip**d
                * (1 - p_flip) ** (SIGNATURE_BITS - d)
                for d in distances
            ]
        )
        max_distance = (
            int(
                (
                    np.cumsum(distance_pmf[::-1])
                    > PREFILTER_MISS_SHARE * miss_probability
                ).sum()
            )
            - 1
        )
        p_table_miss = np.array(
            [
                1
                - math.comb(SIGNATURE_BITS - d, n_bits)
                / math.comb(SIGNATURE_BITS, n_bits)
                for d in range(max_distance + 1)
            ]
        )
        miss_budget = miss_probability - distance_pmf[len(p_table_miss) :].sum()
        n_tables = next(
            n
            for n in count(1)
            if distance_pmf[: len(p_table_miss)] @ p_table_miss**n <= miss_budget
        )
        sampled_bits = np.random.default_rng(seed).permuted(
            np.tile(np.arange(SIGNATURE_BITS) < n_bits, (n_tables, 1)), axis=1
        )
        return cls(_pack_bits(sampled_bits), max_distance)

    def candidates(
        self, table_id: int, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row pairs from two slices of a bucket that are within ``max_distance`` and share no earlier bucket."""
        distances = np.zeros((len(left), len(right)), np.int16)
        for left_word, right_word in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            distances += np.bitwise_count(left_word[:, None] ^ right_word)
        rows, columns = np.nonzero(distances <= self.max_distance)
        for mask in self.masks[:table_id]:
            if not len(rows):
                break
            no_collision = ((left & mask)[rows] != (right & mask)[columns]).any(axis=1)
            rows = rows[no_collision]
            columns = columns[no_collision]
        return rows, columns


def compute_signatures(seed: int, vectors: pa.ListArray) -> np.ma.MaskedArray:
    """Return `SIGNATURE_WORDS` longs per vector, masked if it is null, empty, zero or has a null or non-finite entry."""
    lengths = valid_vector_lengths(vectors)
    signatures = np.ma.masked_all((len(vectors), SIGNATURE_WORDS), np.int64)
    for length in np.unique(lengths[lengths > 0]).tolist():
        matrix = rescale_rows(vectors_to_matrix(vectors, lengths == length, length))
        is_nonzero = matrix.any(axis=1)
        sign_bits = matrix[is_nonzero] @ _random_hyperplanes(seed, length) >= 0
        signatures[np.flatnonzero(lengths == length)[is_nonzero]] = _pack_bits(
            sign_bits
        )
    return signatures


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to a magnitude near 1 by a power of two, which is exact, so squares do not overflow or underflow."""
    matrix = matrix.astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@lru_cache(maxsize=4)
def _random_hyperplanes(seed: int, length: int) -> np.ndarray:
    return np.random.default_rng([seed, length]).standard_normal(
        (length, SIGNATURE_BITS)
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.int64)
