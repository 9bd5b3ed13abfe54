"""Jobs on the raw daily snapshots, including duplicates and restatements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import month_start
from headroom.operators.distribution import approximate_percentiles
from headroom.operators.point_in_time import point_in_time_join
from headroom.plans.positions.daily import BALANCE_CENTS, GRANTED_CENTS, IS_USABLE

# 2^14 registers give a standard error of 0.8% in at most 16 KB per month.
HLL_PRECISION = 14


def with_booked_limit(
    daily_overdraft: DataFrame, booked_limits: DataFrame
) -> DataFrame:
    """Add ``limit_cents`` from the limit history as of each daily snapshot's ``end_time``, or null if there is none."""
    return point_in_time_join(
        daily_overdraft.filter("timeframe = 'day'"),
        booked_limits,
        "user_id",
        "end_time",
        "limit_cents",
    )


def reconcile_limits(snapshots: DataFrame) -> DataFrame:
    """Count limit mismatches per user and month in the output of `with_booked_limit`."""
    limit_diff = f"abs({GRANTED_CENTS} - limit_cents)"
    return snapshots.groupBy("user_id", month_start("end_time")).agg(
        expr("count(*) AS day_rows"),
        expr("count_if(limit_cents IS NULL) AS uncovered_rows"),
        expr(f"count_if({limit_diff} > 0) AS differing_rows"),
        expr(f"max({limit_diff}) AS max_gap_cents"),
    )


def find_limit_breaches(snapshots: DataFrame) -> DataFrame:
    """Return the distinct users and days whose balance exceeds the limit added by `with_booked_limit`."""
    breaches = snapshots.filter(f"{BALANCE_CENTS} > limit_cents")
    return breaches.selectExpr("user_id", "date(end_time) AS breach_date").distinct()


def estimate_utilization_percentiles(
    daily_overdraft: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate utilization percentiles for each month."""
    usable = daily_overdraft.filter(f"timeframe = 'day' AND {IS_USABLE}")
    utilization = usable.select(
        month_start("end_time"),
        expr(f"{BALANCE_CENTS} / max_amount_cents AS utilization"),
    )
    return approximate_percentiles(
        utilization, ["month_start"], "utilization", percentiles
    )


def estimate_drawn_users(daily_overdraft: DataFrame) -> DataFrame:
    """Estimate the number of distinct users in debt for each month and its trailing twelve months.

    Builds one HyperLogLog sketch per month and unions twelve of them for the yearly estimate.
    """
    return (
        daily_overdraft.filter("timeframe = 'day' AND outstanding_balance_eur > 0")
        .groupBy(month_start("end_time"))
        .agg(expr(f"hll_sketch_agg(xxhash64(user_id), {HLL_PRECISION}) AS users"))
        .selectExpr("*", "explode(sequence(0, 11)) AS months_later")
        .groupBy(expr("add_months(month_start, months_later) AS month_start"))
        .agg(
            expr(
                "max(IF(months_later = 0, hll_sketch_estimate(users), NULL)) AS month_users"
            ),
            expr("hll_sketch_estimate(hll_union_agg(users)) AS year_users"),
        )
        .filter("month_users IS NOT NULL")
    )
