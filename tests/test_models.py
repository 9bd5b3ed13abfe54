"""Test models against NumPy reference fits, on holdout data, and with insufficient training data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from headroom.plans.models import exposure, factor, probability, queries, segments
from headroom.plans.models.store import ModelStore
from tests.support import compute_expected, create_df, on, to_sorted_rows


def by_user(table) -> pd.DataFrame:
    return table.to_pandas().set_index("user_id").sort_index()


def fit_ridge_with_numpy(source_dir: str) -> pd.DataFrame:
    """Fit the linear factor model as ordinary least squares with one extra row per penalized weight."""
    data = by_user(compute_expected(source_dir, "conversion_dataset"))
    default_dates = pd.to_datetime(data.default_date)
    features = np.column_stack(
        [
            np.ones(len(data)),
            data.avg_utilization_0m.clip(0, 2),
            np.log1p(data.limit_amount.abs()),
            (default_dates - data.reference_date.dt.floor("D")).dt.days / 365,
            data["product"] != "OD",
        ]
    )
    is_train = default_dates < "2024-01-01"
    target = data.conversion_factor.clip(0, 2)
    penalty = np.sqrt(0.01 * is_train.sum()) * np.eye(5)[1:]
    weights = np.linalg.lstsq(
        np.vstack([features[is_train], penalty]), np.r_[target[is_train], np.zeros(4)]
    )[0]
    return pd.DataFrame(
        {"is_train": is_train, "target": target, "prediction": features @ weights}
    )


@pytest.fixture
def model(spark, tmp_path) -> ModelStore:
    return ModelStore(spark, str(tmp_path))


def test_linear_model_matches_numpy_ridge(spark, odd_dir):
    pd.testing.assert_frame_equal(
        by_user(queries.factor_regression(spark, odd_dir).toArrow()),
        fit_ridge_with_numpy(odd_dir),
        atol=1e-9,
        rtol=0,
    )


def test_challenger_outperforms_linear_model_on_train_and_holdout(spark, data_root):
    def compute_mse_by_split(predictions: pd.DataFrame) -> pd.Series:
        return (
            ((predictions.prediction - predictions.target) ** 2)
            .groupby(predictions.is_train)
            .mean()
        )

    source_dir = f"{data_root}/sf0.1"
    challenger = by_user(queries.factor_nonlinear_model(spark, source_dir).toArrow())
    assert challenger.prediction.between(0, 2).all()
    assert (
        compute_mse_by_split(challenger)
        < compute_mse_by_split(fit_ridge_with_numpy(source_dir))
    ).tolist() == [True, True]


def test_model_comparison_reports_in_time_and_out_of_time_metrics(spark, odd_dir):
    report = (
        queries.factor_model_comparison(spark, odd_dir)
        .toArrow()
        .to_pandas()
        .set_index(["model", "is_train"])
    )
    linear = fit_ridge_with_numpy(odd_dir)
    for name, prediction in (
        ("linear", linear.prediction),
        ("mean", linear.target[linear.is_train].mean()),
    ):
        for is_train, errors in (prediction - linear.target).groupby(linear.is_train):
            expected = [
                len(errors),
                (errors**2).mean(),
                errors.abs().mean(),
                errors.mean(),
            ]
            assert report.loc[name, is_train].tolist() == pytest.approx(
                expected, abs=1e-9
            )
    assert (
        report.mean_squared_error["challenger", True]
        <= report.mean_squared_error["linear", True]
    )


@pytest.mark.parametrize(
    "fit", [factor.fit_mean, factor.fit_linear, factor.fit_challenger]
)
@pytest.mark.parametrize(("is_train", "prediction"), [(False, None), (True, 0.5)])
def test_factor_models_handle_zero_or_one_training_row(
    spark, model, fit, is_train, prediction
):
    ddl = "user_id string, is_train boolean, target double, " + ", ".join(
        f"{name} double" for name in factor.FEATURES
    )
    df = create_df(
        spark,
        ddl,
        [
            ("a", is_train, 0.5, 1.0, 2.0, 1.0, 0.0),
            ("b", False, 2.0, 0.0, 9.0, 0.5, 1.0),
        ],
    )
    fit(df, model)
    assert (
        to_sorted_rows(factor.predict(df, model).select("prediction"))
        == [(prediction,)] * 2
    )


def test_default_probability_matches_numpy_logistic_regression(spark, data_root):
    source_dir = f"{data_root}/sf0.01"
    predictions = by_user(queries.default_probability(spark, source_dir).toArrow())
    active_users = by_user(compute_expected(source_dir, "inference_dataset"))
    labels = active_users.index.isin(
        compute_expected(source_dir, "default_snapshot")["user_id"].to_pylist()
    )
    features = np.column_stack(
        [
            np.ones(len(active_users)),
            active_users.avg_utilization_0m.clip(0, 2),
            np.log1p(active_users.limit_amount),
            active_users.days_on_book / 365,
            [
                (ord(rating) - ord("A")) / 15
                for rating in active_users.rating.fillna("A")
            ],
            active_users.rating.isna(),
        ]
    )
    weights = np.zeros(6)
    penalty = np.diag([0, *[0.01] * 5])
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        gradient = features.T @ (probs - labels) / len(active_users) + penalty @ weights
        weights -= np.linalg.solve(
            features.T * probs * (1 - probs) @ features / len(active_users) + penalty,
            gradient,
        )

    assert predictions.defaulted.tolist() == labels.tolist()
    np.testing.assert_allclose(predictions.probability, probs, rtol=0, atol=1e-8)


@pytest.mark.parametrize("outcomes", [[], [False, False], [True]])
def test_single_class_training_data_predicts_that_class(spark, model, outcomes):
    ddl = "user_id string, defaulted boolean, " + ", ".join(
        f"{name} double" for name in probability.FEATURES
    )
    df = create_df(spark, ddl, [("a", outcome, *[1.0] * 5) for outcome in outcomes])
    probability.fit(df, model)
    assert to_sorted_rows(probability.predict(df, model)) == [
        ("a", outcome, float(outcome)) for outcome in outcomes
    ]


def test_forecast_is_null_without_historical_defaults(spark, model):
    ddl = "user_id string, default_date date, limit_amount double, balance double, conversion_factor double"
    df = create_df(spark, ddl, [("a", on("2025-01-01"), 100.0, 99.0, 1.0)])
    exposure.fit_pooled_factors(df, on("2024-09-30"), model)
    assert to_sorted_rows(exposure.forecast_exposure(df, model)) == [
        ("a", 6, 100.0, 99.0, None, None)
    ]


def test_segments_are_converged_k_means_clusters(spark, odd_dir, tmp_path):
    users = by_user(
        queries.usage_segments(spark, odd_dir, folder=str(tmp_path)).toArrow()
    )
    positions = compute_expected(odd_dir, "usable_positions").to_pandas()
    utilization = (
        (positions.owed / positions.granted)
        .astype(float)
        .clip(0, 2)
        .groupby(positions.user_id)
    )
    over_limit = (positions.owed > positions.granted).groupby(positions.user_id)
    points = users[list(segments.FEATURES)].to_numpy()
    np.testing.assert_allclose(
        points,
        np.column_stack([utilization.mean(), utilization.max(), over_limit.mean()]),
    )

    centroids = users.groupby("segment").mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.mean_utilization.is_monotonic_increasing
    )
    distances = np.linalg.norm(points[:, None] - centroids.to_numpy(), axis=2)
    assert (
        distances[np.arange(len(users)), users.segment] <= distances.min(axis=1) + 0.001
    ).all()
    np.testing.assert_allclose(
        ModelStore(spark, str(tmp_path)).load()[0]["centres"], centroids, atol=0.001
    )


@pytest.mark.parametrize("distinct", [1, 3, 5])
def test_rare_points_get_separate_segments_in_skewed_data(spark, model, distinct):
    points = [(0.0, 0.0, 0.0)] * 2000 + [
        (step / 10_000, 0.0, 0.0) for step in range(1, distinct)
    ]
    users_df = create_df(
        spark, ", ".join(f"{name} double" for name in segments.FEATURES), points
    )
    segments.fit(users_df, 5, model)
    assert to_sorted_rows(
        segments.assign_segments(users_df, model).select("segment").distinct()
    ) == [(n,) for n in range(distinct)]
