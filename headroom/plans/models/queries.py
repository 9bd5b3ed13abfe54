"""Entry points for models. Each saves its fitted model to ``folder`` and reloads it for scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy, Settings
from headroom.operators.joins import union_all
from headroom.plans.conversion.study import ConversionStudy
from headroom.plans.datasets.live import LIVE_TABLES, build_live_overdrafts
from headroom.plans.defaults.snapshot import find_defaults
from headroom.plans.models import exposure, factor, loss, probability, segments
from headroom.plans.models.store import ModelStore
from headroom.plans.positions.daily import load_positions
from headroom.sources.catalog import Sources
from headroom.sources.outputs import publish
from headroom.sources.scratch import materialize, create_scratch_folder

TEST_FROM = date(2024, 1, 1)


def factor_regression(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Fit a linear conversion factor model on defaults before ``test_from`` and score all defaults.

    One row per user in the dataset. Users who default on or after ``test_from`` form the test set.
    """
    examples_df = _build_factor_examples(spark, data_dir, policy, test_from)
    store = _open_model_store(spark, folder)
    factor.fit_linear(examples_df, store)
    return factor.predict(examples_df, store)


def factor_nonlinear_model(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Fit a challenger model that can capture the factor's discontinuity near the limit, and score all defaults.

    Uses the same rows, features and train/test split as `factor_regression`.
    """
    examples_df = _build_factor_examples(spark, data_dir, policy, test_from)
    store = _open_model_store(spark, folder)
    factor.fit_challenger(examples_df, store)
    return factor.predict(examples_df, store)


def factor_model_comparison(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Report in-sample and out-of-time errors for the mean baseline, linear and challenger models.

    One row per model and train/test split. Use the test rows for model selection.
    """
    examples_df = _build_factor_examples(spark, data_dir, policy, test_from)
    fit_functions = {
        "mean": factor.fit_mean,
        "linear": factor.fit_linear,
        "challenger": factor.fit_challenger,
    }

    def fit_and_evaluate(name: str) -> DataFrame:
        store = _open_model_store(spark, folder and f"{folder}/{name}")
        fit_functions[name](examples_df, store)
        return factor.compute_prediction_errors(
            factor.predict(examples_df, store)
        ).selectExpr(f"'{name}' AS model", "*")

    return union_all(fit_and_evaluate(name) for name in fit_functions)


def exposure_forecast(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Forecast each live overdraft's exposure at default and write the forecasts to the inference folder."""
    settings = Settings(
        data_dir, folder or create_scratch_folder(spark, "forecast"), policy
    )
    study = ConversionStudy.from_sources(Sources(spark, data_dir), policy)
    store = ModelStore(spark, settings.resolve("models/pooled_factors"))
    exposure.fit_pooled_factors(study.dataset(), policy.as_of, store)
    forecasts = exposure.forecast_exposure(
        build_live_overdrafts(study.sources, study.defaults, policy), store
    )
    return publish(
        forecasts,
        settings.resolve(f"{settings.modes['inference'].processed}/exposure_forecast"),
    )


def exposure_backtest(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Backtest the exposure forecasts against the actual EAD of users who defaulted after the as-of date.

    One row per utilization band. These defaults are not used to fit the factors, and are included even if they are
    ineligible for the modelling dataset.
    """
    study = ConversionStudy.from_sources(Sources(spark, data_dir), policy)
    store = _open_model_store(spark, folder)
    exposure.fit_pooled_factors(study.dataset(), policy.as_of, store)
    forecasts = exposure.forecast_exposure(
        build_live_overdrafts(study.sources, study.defaults, policy), store
    )
    return exposure.compute_forecast_errors(forecasts, study.exposures())


def default_probability(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Fit the one-year default probability model and score the overdrafts that are live at the as-of date."""
    sources = Sources(spark, data_dir)
    store = _open_model_store(spark, folder)
    sources.require(*LIVE_TABLES)
    live_overdrafts = build_live_overdrafts(
        sources, find_defaults(sources, policy), policy
    )
    examples_df = materialize(probability.examples(live_overdrafts), "examples")
    probability.fit(examples_df, store)
    return probability.predict(examples_df, store)


def expected_loss(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    folder: str | None = None,
) -> DataFrame:
    """Compute each live overdraft's one-year expected loss and write the result to the inference folder.

    Expected loss is the product of `default_probability`, `exposure_forecast` and the historical loss given default.
    """
    settings = Settings(
        data_dir, folder or create_scratch_folder(spark, "loss"), policy
    )
    study = ConversionStudy.from_sources(Sources(spark, data_dir), policy)
    dataset = materialize(study.dataset(), "dataset")
    live_overdrafts = materialize(
        build_live_overdrafts(study.sources, study.defaults, policy), "live"
    )
    factor_store, probability_store = (
        ModelStore(spark, settings.resolve(f"models/{name}"))
        for name in ("pooled_factors", "default")
    )
    exposure.fit_pooled_factors(dataset, policy.as_of, factor_store)
    examples_df = probability.examples(live_overdrafts)
    probability.fit(examples_df, probability_store)
    lgd = loss.loss_rate(dataset, study.sources["ledger_txn"], policy.as_of)
    losses = loss.compute_expected_losses(
        probability.predict(examples_df, probability_store),
        exposure.forecast_exposure(live_overdrafts, factor_store),
        lgd,
    )
    return publish(
        losses,
        settings.resolve(f"{settings.modes['inference'].processed}/expected_loss"),
    )


def usage_segments(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    count: int = 5,
    positions: str | None = None,
) -> DataFrame:
    """Cluster users into segments, ordered from light to heavy overdraft usage.

    One row per user with at least one usable position.
    """
    features = segments.build_usage_features(load_positions(spark, data_dir, positions))
    user_features = materialize(
        features if positions else segments.sort_deterministically(features), "usage"
    )
    store = _open_model_store(spark, folder)
    segments.fit(user_features, count, store)
    return segments.assign_segments(user_features, store)


def _build_factor_examples(
    spark: SparkSession, data_dir: str, policy: Policy, test_from: date
) -> DataFrame:
    dataset = ConversionStudy.from_sources(Sources(spark, data_dir), policy).dataset()
    return materialize(factor.examples(dataset, test_from), "examples")


def _open_model_store(spark: SparkSession, folder: str | None) -> ModelStore:
    return ModelStore(spark, folder or create_scratch_folder(spark, "model"))
