"""Reports on defaults. The ``defaults`` argument always has one row per defaulted user."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.dates import month_start
from headroom.operators.frames import group_by_with_empty_groups
from headroom.plans.defaults.snapshot import (
    TRIGGER_DATES,
    compute_all_trigger_dates,
    with_default_columns,
)
from headroom.sources.catalog import Sources


def count_monthly_reasons(defaults: DataFrame) -> DataFrame:
    """Count defaults per month and reason, with each reason's monthly share and running total."""
    return (
        defaults.groupBy(month_start("default_date"), "default_reason")
        .agg(expr("count(*) AS user_count"))
        .selectExpr(
            "*",
            "user_count / sum(user_count) OVER (PARTITION BY month_start) AS month_share",
            "sum(user_count) OVER (PARTITION BY default_reason ORDER BY month_start) AS running_count",
        )
    )


def compute_trigger_overlap(defaults: DataFrame) -> DataFrame:
    """For each pair of triggers, count the users who have both and compare the trigger dates."""
    pairs = list(combinations(TRIGGER_DATES, 2))
    stack_args = ", ".join(f"'{a}', '{b}', datediff({b}, {a})" for a, b in pairs)
    overlaps = defaults.selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (trigger_a, trigger_b, gap)"
    ).dropna()
    return group_by_with_empty_groups(overlaps, ["trigger_a", "trigger_b"], pairs).agg(
        expr("count(gap) AS both_count"),
        expr("count_if(gap > 0) AS a_first_count"),
        expr("count_if(gap = 0) AS same_day_count"),
        expr("avg(gap) AS mean_gap_days"),
    )


def compute_threshold_sensitivity(
    sources: Sources, policy: Policy, thresholds: Sequence[int]
) -> DataFrame:
    """Compare defaults under each days-past-due threshold with the policy baseline, reading the sources once."""
    dpd_by_column = {f"reached_{dpd}": dpd for dpd in thresholds}
    trigger_dates = compute_all_trigger_dates(
        sources, policy, {"dpd_90_date": policy.dpd_threshold, **dpd_by_column}
    )
    stack_args = ", ".join(f"{dpd}, {column}" for column, dpd in dpd_by_column.items())
    scenarios = with_default_columns(trigger_dates).selectExpr(
        *(column for column in TRIGGER_DATES if column != "dpd_90_date"),
        "default_date AS policy_date",
        f"stack({len(dpd_by_column)}, {stack_args}) AS (dpd_threshold, dpd_90_date)",
    )
    return group_by_with_empty_groups(
        with_default_columns(scenarios),
        ["dpd_threshold"],
        [(dpd,) for dpd in thresholds],
    ).agg(
        expr("count(default_date) AS default_count"),
        expr("count_if(default_reason = 'dpd_90_date') AS dpd_reason_count"),
        expr(
            "count_if(default_date IS NOT NULL AND policy_date IS NULL) AS added_count"
        ),
        expr(
            "count_if(default_date IS NULL AND policy_date IS NOT NULL) AS removed_count"
        ),
        expr("count_if(default_date != policy_date) AS moved_count"),
    )


def compute_vintage_curves(
    borrowers: DataFrame, defaults: DataFrame, policy: Policy
) -> DataFrame:
    """Return each monthly origination cohort's cumulative default rate at every age up to the cutoff."""

    def age_months_expr(date_expr: str) -> str:
        return f"(year({date_expr}) - year(cohort_month)) * 12 + month({date_expr}) - month(cohort_month)"

    cutoff = f"DATE '{policy.cutoff}'"
    return (
        borrowers.filter(f"date(creation_date) <= {cutoff}")
        .selectExpr("user_id", "trunc(date(creation_date), 'MM') AS cohort_month")
        .join(defaults.select("user_id", "default_date"), "user_id", "left")
        .groupBy(
            "cohort_month", expr(f"{age_months_expr('default_date')} AS default_age")
        )
        .agg(expr("count(*) AS users"))
        .selectExpr(
            "*", f"explode(sequence(0, {age_months_expr(cutoff)})) AS age_months"
        )
        .groupBy("cohort_month", "age_months")
        .agg(
            expr("sum(users) AS cohort_size"),
            expr("sum(IF(default_age <= age_months, users, 0)) AS default_count"),
        )
        .selectExpr("*", "default_count / cohort_size AS default_rate")
    )
