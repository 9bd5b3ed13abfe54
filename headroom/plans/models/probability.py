"""Logistic regression for the probability that a live overdraft defaults within the outcome period."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from headroom.functions.credit import UTILIZATION_CAP, clip_sql
from headroom.operators.regression import LinearModel, fit_logistic
from headroom.plans.bureau.ratings import RATINGS
from headroom.plans.models.store import ModelStore

FEATURES = {
    "utilization": clip_sql("avg_utilization_0m", UTILIZATION_CAP),
    "log_limit": "ln(1 + limit_amount)",
    "years_on_book": "days_on_book / 365",
    "rating_rank": f"coalesce((array_position(array{RATINGS}, rating) - 1) / {len(RATINGS) - 1}, 0)",
    "unrated": "double(rating IS NULL)",
}

# L2 regularization strength, relative to the mean log loss.
L2_PENALTY = 0.005


def examples(live_overdrafts: DataFrame) -> DataFrame:
    """Return the features and the ``defaulted`` label for each live overdraft."""
    return live_overdrafts.selectExpr(
        "user_id",
        "defaulted",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit(examples_df: DataFrame, store: ModelStore) -> None:
    """Fit and save the model. If all labels are the same, save only the default rate."""
    default_rate = examples_df.selectExpr("avg(double(defaulted))").first()[0] or 0.0
    log_odds = (
        asdict(fit_logistic(examples_df, list(FEATURES), "defaulted", L2_PENALTY))
        if 0 < default_rate < 1
        else None
    )
    store.save({"default_rate": default_rate, "log_odds": log_odds})


def predict(examples_df: DataFrame, store: ModelStore) -> DataFrame:
    """Score examples with the saved model."""
    parameters, _ = store.load()
    probability_expr = f"{parameters['default_rate']}D"
    if parameters["log_odds"]:
        probability_expr = (
            f"1 / (1 + exp(-{LinearModel(**parameters['log_odds']).sql()}))"
        )
    return examples_df.selectExpr(
        "user_id", "defaulted", f"{probability_expr} AS probability"
    )
