"""Word shingling, weighted MinHash and LSH banding for weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np
import xxhash

# Sample shingles in batches so that the intermediate matrices fit in the CPU cache.
SHINGLES_PER_BATCH = 256

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def count_shingles(text: str, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of a text's lowercase word shingles, and their counts.

    A text with fewer than ``shingle_size`` words, including an empty text, is padded to a single shingle.
    """
    words = text.lower().encode().split()
    words += [b""] * (shingle_size - len(words))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n_shingles = len(words) - shingle_size + 1
    return np.unique(
        _combine_hashes([hashes[i : i + n_shingles] for i in range(shingle_size)]),
        return_counts=True,
    )


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return the weighted MinHash signature of a weighted set.

    Two signatures match at each position with probability equal to the weighted Jaccard similarity of their sets.
    Uses improved consistent weighted sampling (Ioffe, 2010). The random variables are derived from the shingle
    hashes, so every task draws the same values for a given shingle.
    """
    seeds = _mix_bits(
        np.arange(1, 2 * n_samples + 1, dtype=np.uint64) * _GOLDEN
    ).reshape(2, 1, n_samples)
    signature = np.zeros(n_samples, np.uint64)
    min_scores = np.full(n_samples, np.inf)
    cols = np.arange(n_samples)
    for start in range(0, len(shingles), SHINGLES_PER_BATCH):
        batch = shingles[start : start + SHINGLES_PER_BATCH].view(np.uint64)
        log_weights = np.log(
            weights[start : start + SHINGLES_PER_BATCH, None], dtype=np.float32
        )
        bits_a, bits_b = _mix_bits(batch[:, None] ^ seeds)
        (u1, u2, offset, _), (u3, u4) = _bits_to_uniforms(
            bits_a, np.uint16
        ), _bits_to_uniforms(bits_b, np.uint32)
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)
        level = np.floor(log_weights / step + offset)
        scores = np.log(scale) - step * (level - offset + 1)
        min_idx = scores.argmin(axis=0)
        candidates = (
            batch[min_idx]
            + level[min_idx, cols].astype(np.int64).view(np.uint64) * _GOLDEN
        )
        signature = np.where(scores[min_idx, cols] < min_scores, candidates, signature)
        min_scores = np.minimum(min_scores, scores[min_idx, cols])
    return _mix_bits(signature)


def lsh_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each band of a signature, together with its band index, into an LSH bucket key."""
    return _combine_hashes(
        [np.arange(n_bands, dtype=np.uint64), *signature.reshape(-1, n_bands)]
    )


def weighted_intersection(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> int:
    """Sum the minimum weight of each shingle shared by two sorted, non-empty sets."""
    indices = other_shingles.searchsorted(shingles)
    is_shared = other_shingles.take(indices, mode="clip") == shingles
    return int(
        np.minimum(weights, other_weights.take(indices, mode="clip")).dot(is_shared)
    )


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    combined = columns[0]
    for column in columns[1:]:
        combined = combined * _GOLDEN + column
    return combined.view(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def _bits_to_uniforms(bits: np.ndarray, dtype: type) -> np.ndarray:
    """Split each 64-bit word of a matrix into ``dtype`` parts and return one matrix of uniforms in (0, 1) per part."""
    parts = np.moveaxis(bits.view(dtype).reshape(*bits.shape, -1), -1, 0).astype(
        np.float32, order="C"
    )
    return (parts + np.float32(0.5)) * np.float32(
        (1 - 2**-20) / (np.iinfo(dtype).max + 1)
    )
