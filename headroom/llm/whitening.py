"""PCA whitening: center embeddings, project them onto their principal components and scale to unit variance.

The covariance matrix is never materialized. Vectors are packed into blocks and staged in shared storage once. Each
iteration of `headroom.llm.bidiagonal` is then a shuffle-free pass over the blocks that returns a small vector per task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from headroom.errors import InputError
from headroom.llm.bidiagonal import truncated_svd
from headroom.llm.matrices import (
    BLOCK_SCHEMA,
    vectors_to_matrix,
    matrix_to_vectors,
    valid_vector_lengths,
    pack_blocks,
    unpack_blocks,
)
from headroom.llm.tasks import Columns, map_batches, sum_batches, with_arrow_columns
from headroom.sources.scratch import staged

# Target number of matrix entries per task, and maximum number of tasks per cluster core, in each pass.
TASK_ENTRIES, TASKS_PER_CORE = 4 << 20, 4


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    Attributes:
        n_vectors: Number of training vectors.
        sums: Per-dimension sums of the training vectors.
        drift: Rounding error correction for the mean, ``sums / n_vectors``. Matters for vectors far from the origin.
        total_variance: Trace of the population covariance matrix (divisor ``n_vectors``).
        variances: Largest eigenvalues of the covariance matrix, in descending order.
        components: Corresponding unit eigenvectors as rows, signed so that the largest-magnitude entry is positive.
        identity_error: Maximum absolute difference between the whitened vectors' covariance and the identity matrix.
    """

    n_vectors: int
    sums: np.ndarray
    drift: np.ndarray
    total_variance: float
    variances: np.ndarray
    components: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return (
            (vectors - self.sums / self.n_vectors - self.drift)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def deviations(self, vectors: np.ndarray) -> np.ma.MaskedArray:
        """Return each integer-valued row's exact squared distance from the mean, multiplied by ``n_vectors`` squared.

        Results are masked if the row or the sums are not integers, the sums may have lost precision, or int64 overflows.
        """
        with np.errstate(over="ignore", invalid="ignore"):
            diffs = self.n_vectors * vectors - self.sums
            is_exact = (
                (vectors % 1 == 0) & (self.sums % 1 == 0) & (np.abs(self.sums) < 2**52)
            )
            totals = (diffs.astype(np.int64) ** 2).sum(axis=1)
            return np.ma.masked_where(
                ~is_exact.all(axis=1) | ((diffs**2).sum(axis=1) > 1e19) | (totals < 0),
                totals,
            )


def fit_whitening(
    embeddings_df: DataFrame, n_components: int = 16, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on the vectors in ``column``. Duplicate rows each count toward the fit.

    The dimension is the most common vector length, with ties going to the larger one. Vectors of any other length are
    excluded, as are those that are null, empty or contain a null or non-finite entry. Zero-variance directions cannot
    be scaled and are dropped, so the model may have fewer than ``n_components`` components, and has none for empty
    input or a single vector. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    Other columns are ignored.
    """
    if n_components < 1:
        raise InputError("n_components must be at least 1")
    spark = embeddings_df.sparkSession
    vectors_df = embeddings_df.select(col(column).cast("array<double>"))
    with staged(
        spark, map_batches(vectors_df, pack_blocks, BLOCK_SCHEMA), "blocks"
    ) as staged_df:
        counts_df = staged_df.groupBy("dimension").agg(
            F.sum("n_vectors").alias("n_vectors")
        )
        dimension, n_vectors = counts_df.orderBy(
            desc("n_vectors"), desc("dimension")
        ).first() or (0, 0)
        if not n_vectors:
            return WhiteningModel(
                0, np.zeros(0), np.zeros(0), 0.0, np.zeros(0), np.zeros((0, 0)), 0.0
            )
        n_tasks = min(
            dimension * n_vectors // TASK_ENTRIES + 2,
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        blocks_df = staged_df.filter(f"dimension = {dimension}").coalesce(n_tasks)
        return _fit_model(partial(_sum_over_blocks, blocks_df), n_vectors, n_components)


def whiten(
    embeddings_df: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace ``whitened``: each vector's projection onto the components, in standard deviations.

    Quantized embeddings also get `WhiteningModel.deviations` as ``deviation``, which ranks outliers without rounding
    error. Both columns are null for vectors that `fit_whitening` would exclude. This is a row-wise transformation with
    no shuffle: duplicate rows are preserved, other columns pass through, and empty input gives empty output.
    """
    dimension = len(model.sums)
    model_bc = embeddings_df.sparkSession.sparkContext.broadcast(model)

    def whiten_batch(vectors: pa.ListArray) -> Columns:
        is_valid = (valid_vector_lengths(vectors) == dimension) & (dimension > 0)
        matrix = vectors_to_matrix(vectors, is_valid, dimension)
        deviations = np.ma.masked_all(len(vectors), np.int64)
        whitened, deviations[is_valid] = model_bc.value.apply(
            matrix
        ), model_bc.value.deviations(matrix)
        return {
            "whitened": matrix_to_vectors(whitened, is_valid),
            "deviation": deviations,
        }

    inputs = [col(column).cast("array<double>")]
    return with_arrow_columns(
        embeddings_df, inputs, whiten_batch, "whitened array<double>, deviation long"
    )


def _fit_model(
    sum_blocks: Callable[[Callable], np.ndarray], n_vectors: int, n_components: int
) -> WhiteningModel:
    """Fit the model using ``sum_blocks``, which applies a function to every block of rows and sums the results."""
    sums = sum_blocks(lambda block: block.sum(axis=0))
    mean = sums / n_vectors
    drift, mean_sq = (
        sum_blocks(
            lambda block: np.stack([block - mean, (block - mean) ** 2]).sum(axis=1)
        )
        / n_vectors
    )
    total_variance = float(np.maximum(mean_sq - drift**2, 0).sum())

    def multiply_block(vector: np.ndarray, block: np.ndarray) -> np.ndarray:
        centered = block - mean - drift
        projection = centered @ vector
        return np.append(projection @ projection, projection @ centered)

    def compute_products(vector: np.ndarray) -> tuple[float, np.ndarray]:
        totals = sum_blocks(partial(multiply_block, vector))
        return totals[0], totals[1:]

    eigenvalues, components = truncated_svd(
        compute_products, len(mean), n_vectors * total_variance, n_components
    )
    components *= np.sign(
        np.take_along_axis(
            components, np.abs(components).argmax(axis=1)[:, None], axis=1
        )
    )
    model = WhiteningModel(
        n_vectors,
        sums,
        drift,
        total_variance,
        eigenvalues / n_vectors,
        components,
        identity_error=np.nan,
    )

    def compute_moment_sums(block: np.ndarray) -> np.ndarray:
        whitened = model.apply(block)
        return np.vstack([whitened.sum(axis=0), whitened.T @ whitened])

    moments = sum_blocks(compute_moment_sums) / n_vectors
    covariance = moments[1:] - np.outer(moments[0], moments[0])
    return replace(
        model,
        identity_error=float(
            np.abs(covariance - np.eye(len(components))).max(initial=0)
        ),
    )


def _sum_over_blocks(
    blocks: DataFrame, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    return sum_batches(blocks, lambda batch: sum(map(term, unpack_blocks(batch))))
