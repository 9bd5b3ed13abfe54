"""Entry points for daily positions. ``positions`` may point to the table maintained by `daily_positions`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.plans.limits.history import LIMIT_TABLES
from headroom.plans.limits.timeline import build_booked_limits
from headroom.plans.positions import snapshots
from headroom.plans.positions.daily import (
    PositionTable,
    load_positions,
    load_user_histories,
)
from headroom.sources.catalog import Sources
from headroom.sources.scratch import create_scratch_folder


def daily_limit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the limit on every daily snapshot against the limit history, per user and month.

    The dataset takes its limits from the history and its balances from the snapshots, so the two should agree.
    """
    sources = Sources(spark, data_dir)
    sources.require("daily_overdraft", *LIMIT_TABLES)
    booked_limits = build_booked_limits(sources)
    return snapshots.reconcile_limits(
        snapshots.with_booked_limit(sources["daily_overdraft"], booked_limits)
    )


def approx_utilization_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate utilization percentiles for each month.

    Uses the raw snapshots without deduplication. The relative rank error is at most 0.1%.
    """
    return snapshots.estimate_utilization_percentiles(
        _load_snapshots(spark, data_dir), percentiles
    )


def approx_drawn_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users in debt for each month and its trailing twelve months.

    The standard error is below 1%.
    """
    return snapshots.estimate_drawn_users(_load_snapshots(spark, data_dir))


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return Sources(spark, data_dir)["daily_overdraft"]
