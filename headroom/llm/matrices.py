"""Conversions between vector columns and NumPy matrices, and a compact block encoding for fast repeated reads."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from headroom.llm.tasks import Columns, records_to_columns

BLOCK_SCHEMA = "dimension int, n_vectors int, base double, kind string, entries binary"

# Sized so that a block fits in the CPU cache during matrix multiplication.
BLOCK_ENTRIES = 1 << 14


def valid_vector_lengths(vectors: pa.ListArray) -> np.ndarray:
    """Return each vector's length, or 0 if it is null or has a null, NaN or infinite entry."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy().copy()
    invalid_indices = np.flatnonzero(
        ~np.isfinite(vectors.flatten().to_numpy(zero_copy_only=False))
    )
    lengths[np.cumsum(lengths).searchsorted(invalid_indices, side="right")] = 0
    return lengths


def vectors_to_matrix(
    vectors: pa.ListArray, mask: np.ndarray, dimension: int
) -> np.ndarray:
    """Stack the vectors selected by ``mask`` into a matrix. Each must have length ``dimension``."""
    return vectors.filter(mask).flatten().to_numpy().reshape(mask.sum(), dimension)


def matrix_to_vectors(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Return a vector column with the matrix rows where ``mask`` is true and nulls elsewhere."""
    offsets = np.append(0, np.cumsum(mask) * matrix.shape[1]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=pa.array(~mask))


def pack_blocks(portion: pa.RecordBatch) -> Columns:
    """Pack the finite, non-empty vectors of a single-column batch into blocks, grouped by dimension."""
    (vectors,), blocks = portion.columns, []
    lengths = valid_vector_lengths(vectors)
    for dimension in np.unique(lengths[lengths > 0]).tolist():
        matrix = vectors_to_matrix(vectors, lengths == dimension, dimension)
        block_rows = max(BLOCK_ENTRIES // dimension, 1)
        for block in np.split(matrix, range(block_rows, len(matrix), block_rows)):
            blocks.append((dimension, len(block), *_encode_block(block)))
    return records_to_columns("dimension n_vectors base kind entries", blocks)


def unpack_blocks(portion: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Losslessly decode the output of `pack_blocks`, yielding one float64 matrix per block."""
    for dimension, _, base, dtype, entries in zip(*portion.to_pydict().values()):
        yield np.add(np.frombuffer(entries, dtype), base, dtype=float).reshape(
            -1, dimension
        )


def _encode_block(block: np.ndarray) -> tuple[float, str, bytes]:
    """Encode a block in the smallest lossless dtype: offset uint8 for quantized values, then float32, then float64."""
    with np.errstate(over="ignore", invalid="ignore"):
        for base, dtype in ((float(block.min()), "<u1"), (0.0, "<f4")):
            entries = (block - base).astype(dtype)
            if (np.add(entries, base, dtype=float) == block).all():
                return base, dtype, entries.tobytes()
    return 0.0, "<f8", block.astype("<f8").tobytes()
