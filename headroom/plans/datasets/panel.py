"""The development panel: every overdraft that was live at a month end, with its outcome over the following year."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    explode,
    expr,
    last_day,
    lit,
    sequence,
    when,
)

from headroom.errors import InputError
from headroom.functions.credit import conversion_factor
from headroom.functions.dates import ONE_MICROSECOND
from headroom.functions.money import cents
from headroom.operators.ranking import first_per_group
from headroom.plans.bureau.ratings import LATEST_FIRST, filter_valid_scores
from headroom.plans.conversion.study import ConversionStudy
from headroom.plans.datasets.live import DRAWN_CENTS, LIMIT_CENTS, is_live
from headroom.plans.limits.history import find_borrowers
from headroom.plans.limits.timeline import build_booked_limits
from headroom.plans.positions.daily import get_positions_for_days


def month_ends(start_date: date, end_date: date, as_of: date) -> list[date]:
    """List the month ends from ``start_date`` to ``end_date`` inclusive. ``end_date`` must not be after ``as_of``."""
    if end_date > as_of:
        raise InputError(
            f"outcomes are known only for month ends through the as-of date {as_of}, not {end_date}"
        )
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    if not (cohort_dates := [day for day in days if (day + timedelta(1)).day == 1]):
        raise InputError(f"no month ends from {start_date} through {end_date}")
    return cohort_dates


def build_panel(study: ConversionStudy, cohort_dates: list[date]) -> DataFrame:
    """Build the panel of live overdrafts at consecutive `month_ends`, labelled with the study's defaults.

    Each log is read once for all months and reduced to at most one row per user and month before any join.
    """
    sources, policy = study.sources, study.policy
    users = (
        find_borrowers(sources)
        .select("user_id", "creation_date", "is_excluded")
        .join(study.defaults, "user_id", "left")
        .join(
            study.dataset().select("user_id", cents("ead").alias("ead_cents")),
            "user_id",
            "left",
        )
        .join(
            _build_rating_histories(sources["bureau_log"], cohort_dates),
            "user_id",
            "left",
        )
    )
    positions = get_positions_for_days(sources["daily_overdraft"], cohort_dates).filter(
        "od_enabled_flag = 1"
    )
    horizon = (
        f"add_months(month_end, {12 * policy.outcome_years:d}) + {policy.grace_days:d}"
    )
    factor = conversion_factor(
        LIMIT_CENTS, DRAWN_CENTS, "ead_cents", policy.near_limit_share
    )
    return (
        _explode_month_ends(build_booked_limits(sources, "enabled"), cohort_dates)
        .join(users, "user_id")
        .join(
            positions.withColumnRenamed("position_date", "month_end"),
            ["user_id", "month_end"],
            "left",
        )
        .filter(is_live("month_end"))
        .withColumn("defaulted", expr(f"(default_date <= {horizon}) IS TRUE"))
        .withColumn(
            "conversion_factor",
            when(expr("defaulted AND ead_cents IS NOT NULL"), factor),
        )
        .selectExpr(
            "month_end",
            "user_id",
            f"{LIMIT_CENTS} / 100 AS limit_amount",
            f"{DRAWN_CENTS} / 100 AS balance",
            "datediff(month_end, date(creation_date)) AS days_on_book",
            "array_max(filter(ratings, known -> known.since <= month_end)).rating AS rating",
            "defaulted",
            "IF(defaulted, datediff(default_date, month_end), NULL) AS days_to_default",
            "IF(defaulted, ead_cents / 100, NULL) AS ead",
            "conversion_factor",
        )
    )


def _explode_month_ends(intervals: DataFrame, cohort_dates: list[date]) -> DataFrame:
    """Explode each interval into one row per ``month_end`` whose last instant falls within it."""

    def month_index_sql(timestamp: str) -> str:
        return f"(year({timestamp}) - {cohort_dates[0].year}) * 12 + month({timestamp}) - {cohort_dates[0].month}"

    month_ranges = intervals.selectExpr(
        "*",
        f"greatest({month_index_sql('valid_from')}, 0) AS first_month",
        f"least({month_index_sql(f'valid_to + {ONE_MICROSECOND}')}, {len(cohort_dates)}) - 1 AS last_month",
    ).filter("first_month <= last_month")
    exploded_df = month_ranges.withColumn(
        "month", explode(sequence("first_month", "last_month"))
    )
    return exploded_df.withColumn(
        "month_end", last_day(add_months(lit(cohort_dates[0]), col("month")))
    )


def _build_rating_histories(
    bureau_log: DataFrame, cohort_dates: list[date]
) -> DataFrame:
    """Collect each user's latest rating per month into ``ratings``, with ``since`` as its effective month end."""
    since_expr = (
        f"greatest(last_day(date(requested_on)), DATE '{cohort_dates[0]}') AS since"
    )
    scores = (
        filter_valid_scores(bureau_log)
        .selectExpr("*", since_expr)
        .filter(f"since <= DATE '{cohort_dates[-1]}'")
    )
    latest_per_month = first_per_group(scores, ["user_id", "since"], LATEST_FIRST)
    return latest_per_month.groupBy("user_id").agg(
        expr("collect_list(struct(since, rating)) AS ratings")
    )
