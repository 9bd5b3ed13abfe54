"""Ridge and logistic regression on a few feature columns, with an L2 penalty on the unscaled weights.

Each iteration is one aggregation that returns a small matrix, regardless of the row count. Spark ML is not used
because it rescales the ridge penalty by the target's standard deviation, and its logistic solver needs several
times as many iterations to reach a less accurate solution.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

MAX_NEWTON_ITERATIONS = 100

# Newton's method converges quadratically, so the error after a step this small is negligible.
CONVERGENCE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def sql(self) -> str:
        """Return the SQL expression that scores a row."""
        terms = "".join(
            f" + {weight}D * {name}" for name, weight in self.weights.items()
        )
        return f"({self.intercept}D{terms})"


def fit_ridge(
    df: DataFrame, features: Sequence[str], label_col: str, penalty: float
) -> LinearModel | None:
    """Minimize the mean squared error plus ``penalty`` times the squared weights. Return None for empty input."""
    columns = [*features, label_col]
    row_count, means, covariances = df.selectExpr(
        "count(*)",
        _sql_array(f"avg({name})" for name in columns),
        _sql_array(
            _sql_array(f"covar_pop({feature}, {name})" for name in columns)
            for feature in features
        ),
    ).first()
    if row_count == 0:
        return None
    means = np.array(means)
    covariances = np.array(covariances)
    weights = np.linalg.solve(
        covariances[:, :-1] + penalty * np.eye(len(features)), covariances[:, -1]
    )
    return _to_linear_model(features, np.r_[means[-1] - means[:-1] @ weights, weights])


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, penalty: float
) -> LinearModel:
    """Fit a log-odds model that minimizes the mean log loss plus ``penalty`` times the squared weights.

    ``label_col`` is a boolean column that must contain both classes. ``df`` is scanned once per iteration.
    """
    penalty_hessian = np.diag([0.0, *[2 * penalty] * len(features)])
    best_coefs = np.zeros(len(penalty_hessian))
    step = np.zeros(len(penalty_hessian))
    best_loss = np.inf
    for _ in range(MAX_NEWTON_ITERATIONS):
        trial_coefs = best_coefs + step
        loss, gradient, hessian = _log_loss_with_derivatives(
            df, _to_linear_model(features, trial_coefs), label_col
        )
        loss += trial_coefs @ penalty_hessian @ trial_coefs / 2
        if loss > best_loss + 1e-12:
            step /= 2
            continue
        best_coefs, best_loss = trial_coefs, loss
        step = -np.linalg.solve(
            hessian + penalty_hessian, gradient + penalty_hessian @ trial_coefs
        )
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return _to_linear_model(features, best_coefs + step)
    raise ArithmeticError(
        f"the logistic regression did not converge in {MAX_NEWTON_ITERATIONS} passes"
    )


def _log_loss_with_derivatives(
    df: DataFrame, model: LinearModel, label_col: str
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the model's mean log loss, gradient and Hessian, with the intercept at index 0."""
    regressors = ["1", *model.weights]
    scored = df.selectExpr(
        "*", f"{model.sql()} AS _odds", "1 / (1 + exp(-_odds)) AS _chance"
    )
    loss, gradient, hessian = scored.selectExpr(
        f"avg(greatest(IF({label_col}, -_odds, _odds), 0) + log1p(exp(-abs(_odds))))",
        _sql_array(
            f"avg((_chance - int({label_col})) * {name})" for name in regressors
        ),
        _sql_array(
            _sql_array(
                f"avg(_chance * (1 - _chance) * {min(a, b)} * {max(a, b)})"
                for b in regressors
            )
            for a in regressors
        ),
    ).first()
    return loss, np.array(gradient), np.array(hessian)


def _to_linear_model(features: Sequence[str], coefficients: np.ndarray) -> LinearModel:
    intercept, *weights = coefficients.tolist()
    return LinearModel(intercept, dict(zip(features, weights)))


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
