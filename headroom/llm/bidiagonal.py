"""Truncated SVD of a tall matrix X by Golub-Kahan-Lanczos bidiagonalisation (Golub and Kahan, 1965).

    alpha[j] u[j] = X v[j] - beta[j - 1] u[j - 1]        beta[j] v[j + 1] = X^T u[j] - alpha[j] v[j]

A left vector u has one entry per row of X, so it is never materialized. It is represented by a short coefficient vector
w with u = X w, from which each task computes its part of u and X^T u. Each iteration is one stateless pass over X.

The coefficients would grow without bound in the null space of X. As in damped least squares, X is therefore augmented
with the rows of a small multiple of the identity. This preserves the right singular vectors and shifts the squared
singular values by a known constant.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps w to (u^T u, X^T u), where u = X w.
MatVecFn = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Damping term and rounding error tolerance, both relative to the squared Frobenius norm.
DAMPING, NOISE = 1e-3, 1e-14


def truncated_svd(
    matvec: MatVecFn, n_columns: int, total_energy: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest non-zero squared singular values and their right singular vectors as rows.

    ``total_energy`` is the squared Frobenius norm of X. Iteration stops once the requested vectors have converged to
    within rounding error and the residual energy is too small to contain a larger singular value. This takes at most
    ``n_columns`` iterations.
    """
    damping = DAMPING * total_energy
    rng = np.random.default_rng(0)
    right_basis, left_coefs, xtu_rows = (np.zeros((0, n_columns)) for _ in range(3))
    alphas = []
    betas = []
    residual_energy = total_energy
    if not total_energy:
        return np.zeros(0), right_basis

    v = w = _normalize(rng.standard_normal(n_columns))
    while True:
        utu, xtu = matvec(w)
        utu = utu + damping * w @ w
        xtu = xtu + damping * w
        # Reorthogonalize without materializing u: its inner product with an earlier left vector X w' is (X^T u) . w'.
        projections = left_coefs @ xtu
        alphas.append(np.sqrt(utu - projections @ projections))
        right_basis = np.vstack([right_basis, v])
        left_coefs = np.vstack(
            [left_coefs, (w - projections @ left_coefs) / alphas[-1]]
        )
        xtu_rows = np.vstack([xtu_rows, (xtu - projections @ xtu_rows) / alphas[-1]])
        residual_energy -= alphas[-1] ** 2 + (betas[-1] ** 2 if betas else 0) - damping

        residual = _orthogonalize(right_basis, xtu_rows[-1] - alphas[-1] * v)
        beta = np.linalg.norm(residual)
        bidiag_u, sigma, bidiag_vt = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        sigma_sq = (sigma**2 - damping)[:k]
        errors = (beta * sigma * np.abs(bidiag_u[-1]))[:k]
        has_converged = (
            len(sigma_sq) == k
            and errors.max() <= NOISE * total_energy
            and residual_energy <= sigma_sq[-1]
        )
        is_invariant = beta * alphas[-1] <= NOISE * total_energy
        if (
            has_converged
            or (is_invariant and residual_energy <= NOISE * total_energy)
            or len(right_basis) == n_columns
        ):
            is_nonzero = sigma_sq > 100 * NOISE * total_energy
            return sigma_sq[is_nonzero], (bidiag_vt[:k] @ right_basis)[is_nonzero]

        if is_invariant:
            # The Krylov subspace is invariant, but repeated singular values may lie outside it. Restart randomly.
            beta = 0.0
            residual = _orthogonalize(right_basis, rng.standard_normal(n_columns))
        betas.append(beta)
        v = _normalize(residual)
        w = v - beta * left_coefs[-1]


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Orthogonalize a vector against orthonormal rows. Two Gram-Schmidt passes suffice for numerical stability."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
