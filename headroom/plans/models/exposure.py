"""Forecast exposure at default (EAD) for live overdrafts from pooled historical conversion factors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.credit import FACTOR_CAP, TOP_BAND, utilization_band
from headroom.plans.models.store import ModelStore


def fit_pooled_factors(dataset: DataFrame, as_of: date, store: ModelStore) -> None:
    """Compute and save the mean capped conversion factor per utilization band, using defaults up to ``as_of``.

    A band without defaults falls back to the overall mean.
    """
    capped_mean_expr = f"avg(least(conversion_factor, {FACTOR_CAP}D))"
    band_mean_exprs = (
        f"coalesce({capped_mean_expr} FILTER (WHERE band = {band}), {capped_mean_expr})"
        for band in range(1, TOP_BAND + 1)
    )
    observed_defaults = dataset.filter(f"default_date <= DATE '{as_of}'")
    factors = (
        observed_defaults.withColumn(
            "band", utilization_band("balance", "limit_amount")
        )
        .selectExpr(*band_mean_exprs)
        .first()
    )
    store.save({"factor_by_band": list(factors)})


def forecast_exposure(live_overdrafts: DataFrame, store: ModelStore) -> DataFrame:
    """Forecast EAD from the saved factors by inverting the conversion factor formula."""
    parameters, _ = store.load()
    factor_literals = ", ".join(
        "double(NULL)" if mean is None else f"{mean}D"
        for mean in parameters["factor_by_band"]
    )
    return live_overdrafts.withColumn(
        "band", utilization_band("balance", "limit_amount")
    ).selectExpr(
        "user_id",
        "band",
        "limit_amount",
        "balance",
        f"element_at(array({factor_literals}), band) AS pooled_factor",
        f"""CASE WHEN pooled_factor IS NULL THEN NULL
                 WHEN band = {TOP_BAND} THEN greatest(balance, pooled_factor * limit_amount)
                 ELSE balance + pooled_factor * (limit_amount - balance) END AS forecast_ead""",
    )


def compute_forecast_errors(forecasts: DataFrame, exposures: DataFrame) -> DataFrame:
    """Compare forecast and actual EAD per utilization band for users who later defaulted.

    If a user held several products at default, the last in the order OD, RP_0, RP_1, RP_2 is used, because the
    debt has been transferred to it.
    """
    actual_ead = exposures.groupBy("user_id").agg(expr("max_by(ead, product) AS ead"))
    return (
        forecasts.join(actual_ead, "user_id")
        .groupBy("band")
        .agg(
            expr("count(*) AS user_count"),
            expr("avg(balance) AS mean_balance"),
            expr("avg(forecast_ead) AS mean_forecast"),
            expr("avg(ead) AS mean_ead"),
            expr("avg(abs(forecast_ead - ead)) AS mean_absolute_error"),
        )
    )
