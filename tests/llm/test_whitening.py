"""Tests that bidiagonalisation matches a dense decomposition and that whitened vectors have identity covariance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from headroom.errors import InputError
from headroom.llm.bidiagonal import truncated_svd
from headroom.llm.matrices import pack_blocks, unpack_blocks
from headroom.llm.whitening import fit_whitening, whiten
from tests.llm.support import collect_by_id, with_conflicting_columns

SPECTRA = {
    "flat": np.linspace(9, 8, 40),
    "falling fast": 0.5 ** np.arange(40),
    "repeated values": np.repeat([5, 3, 2, 1], 10),
    "a tie at the top": np.append([7, 7], np.linspace(6, 0.1, 38)),
    "rank three": np.append([3, 2, 1], np.zeros(37)),
    "half of full rank": np.append(np.linspace(2, 1, 20), np.zeros(20)),
    "zero": np.zeros(40),
}


def decompose(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray, int]:
    input_vectors = []

    def compute_products(vector: np.ndarray) -> tuple[float, np.ndarray]:
        input_vectors.append(vector)
        left = matrix @ vector
        return left @ left, left @ matrix

    return *truncated_svd(
        compute_products, matrix.shape[1], (matrix**2).sum(), n_components
    ), len(input_vectors)


def make_matrix_with_spectrum(singular_values: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(1)
    left, right = (
        np.linalg.qr(rng.standard_normal((n_rows, len(singular_values))))[0]
        for n_rows in (300, len(singular_values))
    )
    return left * singular_values @ right


def create_embeddings_df(spark, vectors, element_type: str = "double"):
    return spark.createDataFrame(
        list(enumerate(vectors)), f"vec_id long, embedding array<{element_type}>"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_components_are_eigenvectors_of_largest_eigenvalues(name):
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    expected = SPECTRA[name][:12] ** 2.0
    eigenvalues, components, _ = decompose(matrix, 12)
    assert eigenvalues == pytest.approx(expected[expected > 0], rel=1e-8)
    assert np.allclose(
        components @ components.T, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
    )
    assert np.allclose(
        components @ matrix.T @ matrix,
        eigenvalues[:, None] * components,
        rtol=0,
        atol=1e-12 * expected[0],
    )


def test_fast_decaying_spectrum_converges_in_few_passes():
    assert decompose(make_matrix_with_spectrum(0.7 ** np.arange(200)), 4)[2] < 20


@pytest.mark.parametrize(
    ("step", "kind"), [(1, "<u1"), (0.5, "<f4"), (0.1, "<f8"), (1e300, "<f8")]
)
def test_blocks_use_narrowest_lossless_dtype(step, kind):
    matrix = 1e6 + step * np.random.default_rng(0).integers(0, 256, (700, 50))
    blocks = pack_blocks(
        pa.record_batch({"vector": [None, *matrix.tolist(), [None], [np.inf]]})
    )
    assert (
        set(blocks["kind"]) == {kind}
        and (np.vstack(list(unpack_blocks(pa.record_batch(blocks)))) == matrix).all()
    )


def test_whitening_matches_dense_decomposition_for_vectors_with_large_offset(spark):
    points = np.rint(
        np.random.default_rng(2).standard_normal((400, 10)) * np.linspace(90, 20, 10)
    ).astype(np.int64)
    embeddings_df = create_embeddings_df(spark, (points + 10**12).tolist(), "long")
    model = fit_whitening(embeddings_df, n_components=6)
    result_pdf = whiten(embeddings_df, model).orderBy("vec_id").toPandas()

    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(points.T, bias=True))
    whitened = np.stack(result_pdf.whitened)
    expected = ((points - points.mean(axis=0)) @ eigenvectors / np.sqrt(eigenvalues))[
        :, :-7:-1
    ]
    assert np.allclose(
        whitened, expected * np.sign(expected[0] * whitened[0]), rtol=0, atol=1e-11
    )
    assert (
        result_pdf.deviation.tolist()
        == ((400 * points - points.sum(axis=0)) ** 2).sum(axis=1).tolist()
    )
    assert (
        model.explained
        == pytest.approx(eigenvalues[:-7:-1] / eigenvalues.sum(), rel=1e-12)
        and model.identity_error < 1e-12
    )
    assert model.deviations(
        1e12 + np.array([[0.5] * 10, [1e7] * 10, [1e6] * 10])
    ).mask.tolist() == [True, True, False]


def test_handles_constant_dimensions_invalid_vectors_duplicates_and_conflicting_columns(
    spark,
):
    valid_vectors = [
        [1.0, 5.0, 0.0],
        [-1.0, 5.0, 0.0],
        [0.0, 5.0, 3.0],
        [0.0, 5.0, -3.0],
    ] * 2
    invalid_vectors = [
        [],
        [1.0],
        [0.5] * 50_000,
        None,
        [1.0, None, 1.0],
        [np.nan, 0.0, 0.0],
        [0.0, 0.0, -np.inf],
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, [*valid_vectors, *invalid_vectors]),
        "whitened",
        "vector",
    )
    model = fit_whitening(embeddings_df)
    assert (model.n_vectors, model.variances.tolist()) == (8, pytest.approx([4.5, 0.5]))
    assert np.allclose(model.components, [[0, 0, 1], [1, 0, 0]])
    rows_by_id = collect_by_id(whiten(embeddings_df, model), "vec_id")
    assert (
        rows_by_id[0].whitened == rows_by_id[4].whitened == pytest.approx([0, 2**0.5])
    )
    assert [
        (rows_by_id[vec_id].whitened, rows_by_id[vec_id].vector)
        for vec_id in range(8, 15)
    ] == [(None, "clash")] * 7


@pytest.mark.parametrize(
    "vectors",
    [[], [None, []], [[0.25, 0.5]] * 3],
    ids=["no rows", "no vectors", "one point"],
)
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    rows = whiten(embeddings_df, fit_whitening(embeddings_df)).collect()
    assert [row.whitened for row in rows] == [
        [] if vector else None for vector in vectors
    ]


def test_rejects_zero_components(spark):
    with pytest.raises(InputError):
        fit_whitening(create_embeddings_df(spark, []), n_components=0)
