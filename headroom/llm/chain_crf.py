"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into one feature matrix with a row per item. The dynamic programming passes are vectorized
across all sequences and advance one position at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ChainCrf:
    """CRF parameters: emission weights (feature by label) and transition weights (label by next label)."""

    emission: np.ndarray
    transition: np.ndarray

    def viterbi(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for every sequence. Ties are broken by the lowest label."""
        best_scores = features @ self.emission
        backpointers = np.zeros(best_scores.shape, np.int8)
        rows_by_position = _row_indices_by_position(lengths)
        for rows in rows_by_position:
            path_scores = best_scores[rows - 1, :, None] + self.transition
            backpointers[rows] = path_scores.argmax(axis=1)
            best_scores[rows] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for rows in reversed(rows_by_position):
            labels[rows - 1] = backpointers[rows, labels[rows]]
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-item label marginals and expected transition counts with the forward-backward algorithm."""
        scores = features @ self.emission
        exp_emission = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transition = np.exp(self.transition)
        forward = _normalize_rows(exp_emission)
        backward = np.ones_like(exp_emission)
        counts = np.zeros_like(exp_transition)
        rows_by_position = _row_indices_by_position(lengths)
        for rows in rows_by_position:
            forward[rows] = _normalize_rows(
                (forward[rows - 1] @ exp_transition) * exp_emission[rows]
            )
        for rows in reversed(rows_by_position):
            weighted_backward = exp_emission[rows] * backward[rows]
            backward[rows - 1] = _normalize_rows(weighted_backward @ exp_transition.T)
            pair_scores = (
                forward[rows - 1, :, None]
                * exp_transition
                * weighted_backward[:, None, :]
            )
            counts += (pair_scores / pair_scores.sum(axis=(1, 2), keepdims=True)).sum(
                axis=0
            )
        return _normalize_rows(forward * backward), counts


def fit_chain_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_labels: int,
    l2: float = 0.1,
    n_iter: int = 150,
) -> ChainCrf:
    """Fit a CRF by maximising the L2-regularized conditional likelihood with Rprop. Empty input gives zero weights."""
    n_features = features.shape[1]
    one_hot = np.eye(n_labels)[labels]
    next_rows = np.concatenate([np.empty(0, int), *_row_indices_by_position(lengths)])
    observed = np.vstack(
        [features.T @ one_hot, one_hot[next_rows - 1].T @ one_hot[next_rows]]
    )
    weights = np.zeros_like(observed)
    step_size = np.full_like(observed, 0.1)
    prev_sign = np.zeros_like(observed)
    for _ in range(n_iter):
        marginals, transition_counts = ChainCrf(
            weights[:n_features], weights[n_features:]
        ).expectations(features, lengths)
        grad_sign = np.sign(
            observed
            - np.vstack([features.T @ marginals, transition_counts])
            - l2 * weights
        )
        sign_flipped = grad_sign * prev_sign < 0
        step_size = np.minimum(
            step_size
            * np.select([sign_flipped, grad_sign == prev_sign], [0.5, 1.2], 1.0),
            1.0,
        )
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        weights += prev_sign * step_size
    return ChainCrf(weights[:n_features], weights[n_features:])


def _row_indices_by_position(lengths: np.ndarray) -> list[np.ndarray]:
    """Return row indices grouped by position within the sequence, starting from the second position."""
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    positions = np.arange(1, lengths.max(initial=0))
    active_counts = np.searchsorted(-lengths[order], -positions)
    return [
        starts[:count] + position for position, count in zip(positions, active_counts)
    ]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
