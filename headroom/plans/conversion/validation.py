"""Validation of the study's assumptions: reference date sensitivity, factor pooling and post-default runoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from headroom.config import Policy
from headroom.functions.credit import (
    FACTOR_CAP,
    conversion_factor,
    near_limit_sql,
    utilization_band,
)
from headroom.functions.money import cents, total_euros
from headroom.plans.positions.daily import usable_positions
from headroom.plans.positions.lookup import PositionLookup
from headroom.plans.repayment.agreements import LOAN_BACKED_PLANS
from headroom.plans.repayment.balances import with_total_debt


def drawdown_before_default(
    positions: PositionLookup, defaults: DataFrame, policy: Policy
) -> DataFrame:
    """Compute the pooled utilization for each day of the look-back period, by default reason."""
    is_near_limit = near_limit_sql(
        "max_amount_cents", "balance_cents", policy.near_limit_share
    )
    lookback_start = f"default_date - {policy.lookback_days:d}"
    return (
        usable_positions(positions.between(defaults, lookback_start, "default_date"))
        .groupBy(
            "default_reason",
            expr("datediff(default_date, position_date) AS days_before"),
        )
        .agg(
            expr("count(*) AS user_count"),
            expr("sum(balance_cents) / sum(max_amount_cents) AS utilization"),
            expr(f"count_if({is_near_limit}) AS near_limit_count"),
        )
    )


def factors_at_horizons(
    dataset: DataFrame,
    positions: PositionLookup,
    policy: Policy,
    horizons: Sequence[int],
) -> DataFrame:
    """Recompute each user's factor with the reference date set to each of ``horizons`` days before default."""
    lookup_keys = dataset.select(
        "user_id",
        "default_date",
        cents("ead").alias("ead_cents"),
        expr(f"{_explode_offsets(horizons)} AS horizon_days"),
    ).selectExpr("*", "default_date - horizon_days AS position_date")
    factor = conversion_factor(
        "max_amount_cents", "balance_cents", "ead_cents", policy.near_limit_share
    )
    return (
        usable_positions(positions.on(lookup_keys))
        .withColumn("conversion_factor", factor)
        .selectExpr(
            "user_id",
            "horizon_days",
            "max_amount_cents / 100 AS limit_amount",
            "balance_cents / 100 AS balance",
            "ead_cents / 100 AS ead",
            "conversion_factor",
        )
    )


def factors_by_near_limit_share(
    dataset: DataFrame, shares: Sequence[float]
) -> DataFrame:
    """Recompute the factors for each near-limit share and compare them with the dataset's baseline factors."""
    cents_columns = {
        "limit_cents": cents("limit_amount"),
        "balance_cents": cents("balance"),
        "ead_cents": cents("ead"),
    }
    scenarios = (
        struct(
            lit(float(share)).alias("near_limit_share"),
            expr(near_limit_sql("limit_cents", "balance_cents", share)).alias(
                "is_near"
            ),
            conversion_factor("limit_cents", "balance_cents", "ead_cents", share).alias(
                "factor"
            ),
        )
        for share in sorted(set(shares))
    )
    return (
        dataset.withColumns(cents_columns)
        .select("conversion_factor", inline(array(*scenarios)))
        .groupBy("near_limit_share")
        .agg(
            expr("count_if(is_near) AS near_limit_count"),
            expr("count_if(factor != conversion_factor) AS changed_count"),
            expr(f"count_if(factor > {FACTOR_CAP}) AS outlier_count"),
            expr("avg(factor) AS mean_factor"),
            expr("max(factor) AS max_factor"),
        )
    )


def compute_runoff(
    dataset: DataFrame, plan_spans: DataFrame, policy: Policy, offsets: Sequence[int]
) -> DataFrame:
    """Compare the exposure at default of loan-backed plans with their remaining debt ``offsets`` days later.

    A user with no loan on that day counts as zero debt; observations with unknown debt are excluded.
    """
    observations = (
        dataset.filter(f"product IN {LOAN_BACKED_PLANS} AND ead > 0")
        .selectExpr(
            "user_id",
            "product",
            "default_date",
            "ead",
            f"{_explode_offsets(offsets)} AS days_after",
        )
        .filter(f"default_date + days_after <= DATE '{policy.last_day}'")
    )
    debts = with_total_debt(
        plan_spans, observations, "default_date + days_after"
    ).selectExpr("user_id", "days_after", "debt", "debt IS NULL AS unknown")
    return (
        observations.join(debts, ["user_id", "days_after"], "left")
        .filter("unknown IS NOT TRUE")
        .withColumns(
            {"ead_cents": cents("ead"), "debt_cents": cents("coalesce(debt, 0)")}
        )
        .groupBy("product", "days_after")
        .agg(
            expr("count(*) AS user_count"),
            total_euros("ead_cents").alias("total_ead"),
            total_euros("debt_cents").alias("total_remaining"),
        )
        .selectExpr(
            "*", "double(total_remaining) / double(total_ead) AS remaining_share"
        )
    )


def backtest_pooled_factors(dataset: DataFrame) -> DataFrame:
    """Compare each year's mean capped factor per utilization band with the pooled mean of all prior years."""
    prior_years_window = "OVER (PARTITION BY band ORDER BY default_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        dataset.groupBy(
            utilization_band("balance", "limit_amount").alias("band"),
            expr("year(default_date) AS default_year"),
        )
        .agg(
            expr("count(*) AS user_count"),
            expr(f"sum(least(conversion_factor, {FACTOR_CAP}D)) AS total"),
        )
        .selectExpr(
            "band",
            "default_year",
            "user_count",
            "total / user_count AS realized_factor",
            f"coalesce(sum(user_count) {prior_years_window}, 0) AS history_count",
            f"sum(total) {prior_years_window} / sum(user_count) {prior_years_window} AS estimated_factor",
        )
    )


def _explode_offsets(offsets: Sequence[int]) -> str:
    return (
        f"explode(array({', '.join(f'{offset:d}' for offset in sorted(set(offsets)))}))"
    )
