"""Predict the conversion factor from features available at the reference date.

Models are trained on defaults before a cutoff date and evaluated out of time on later ones, mirroring production use.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.functions.credit import FACTOR_CAP, UTILIZATION_CAP, clip_sql
from headroom.operators.regression import LinearModel, fit_ridge
from headroom.plans.models.store import ModelStore
from headroom.plans.repayment.agreements import PLAIN_OVERDRAFT

FEATURES = {
    "utilization": clip_sql("avg_utilization_0m", UTILIZATION_CAP),
    "log_limit": "ln(1 + abs(limit_amount))",
    "years_to_default": "datediff(default_date, date(reference_date)) / 365",
    "on_plan": f"double(product != '{PLAIN_OVERDRAFT}')",
}

RIDGE_PENALTY = 0.01


def examples(dataset: DataFrame, test_from: date) -> DataFrame:
    """Return each user's features and capped ``target``; ``is_train`` marks defaults before ``test_from``."""
    return dataset.selectExpr(
        "user_id",
        f"default_date < DATE '{test_from}' AS is_train",
        f"{clip_sql('conversion_factor', FACTOR_CAP)} AS target",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def fit_mean(rows: DataFrame, store: ModelStore) -> None:
    """Fit and save the baseline model, which always predicts the training mean."""
    mean = rows.filter("is_train").selectExpr("avg(target)").first()[0]
    store.save({"linear": None if mean is None else asdict(LinearModel(mean, {}))})


def fit_linear(rows: DataFrame, store: ModelStore) -> None:
    """Fit and save a ridge regression model."""
    linear_model = fit_ridge(
        rows.filter("is_train"), list(FEATURES), "target", RIDGE_PENALTY
    )
    store.save({"linear": linear_model and asdict(linear_model)})


def fit_challenger(rows: DataFrame, store: ModelStore) -> None:
    """Fit and save a ridge regression model plus a random forest trained on its residuals.

    Each tree uses all training rows and predicts the mean residual per leaf, so the training error cannot
    exceed that of the linear model alone. Shallow trees and large leaves limit overfitting.
    """
    train_df = rows.filter("is_train")
    linear_model = fit_ridge(train_df, list(FEATURES), "target", RIDGE_PENALTY)
    if linear_model is None:
        store.save({"linear": None})
        return
    forest = RandomForestRegressor(
        labelCol="residual",
        predictionCol="correction",
        numTrees=16,
        maxDepth=4,
        maxBins=64,
        minInstancesPerNode=25,
        featureSubsetStrategy="3",
        bootstrap=False,
        seed=0,
    )
    residuals = _assemble_features(
        train_df.selectExpr("*", f"target - {linear_model.sql()} AS residual")
    )
    store.save({"linear": asdict(linear_model)}, forest.fit(residuals))


def predict(rows: DataFrame, store: ModelStore) -> DataFrame:
    """Score examples with the saved model. Predictions are null if the model had no training rows."""
    parameters, forest_path = store.load()
    prediction_expr = (
        LinearModel(**parameters["linear"]).sql()
        if parameters["linear"]
        else "double(NULL)"
    )
    if forest_path:
        rows = RandomForestRegressionModel.load(forest_path).transform(
            _assemble_features(rows)
        )
        prediction_expr = clip_sql(f"{prediction_expr} + correction", FACTOR_CAP)
    return rows.selectExpr(
        "user_id", "is_train", "target", f"{prediction_expr} AS prediction"
    )


def compute_prediction_errors(predictions: DataFrame) -> DataFrame:
    """Compute error metrics for the training and test sets. A negative bias means risk is underestimated."""
    return predictions.groupBy("is_train").agg(
        F.expr("count(*) AS user_count"),
        F.expr("avg(pow(prediction - target, 2)) AS mean_squared_error"),
        F.expr("avg(abs(prediction - target)) AS mean_absolute_error"),
        F.expr("avg(prediction - target) AS bias"),
    )


def _assemble_features(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        rows
    )
