"""Daily debt on loan accounts. A revision is effective on a day if it covers midnight at the start of that day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.dates import first_full_day_from
from headroom.operators.joins import lookup_join
from headroom.operators.spans import (
    clip_spans,
    explode_days,
    aggregate_overlapping_spans,
)

BALANCE_COMPONENTS = (
    "principal_balance",
    "interest_balance",
    "interest_from_arrears_balance",
    "fees_balance",
    "penalty_balance",
)


def build_revision_spans(revisions: DataFrame, policy: Policy) -> DataFrame:
    """Return each revision's effective date range and its ``debt``, which is null if any component is null."""
    spans = revisions.filter("user_id IS NOT NULL").select(
        "user_id",
        "encoded_key",
        first_full_day_from("rev_timestamp").alias("first_day"),
        expr("date(end_timestamp) AS last_day"),
        expr(f"{' + '.join(BALANCE_COMPONENTS)} AS debt"),
    )
    return clip_spans(spans, policy.calendar_start, policy.last_day)


def compute_daily_debt(spans: DataFrame) -> DataFrame:
    """Return each user's total debt per day, or null if every revision effective that day has a null debt.

    Totals are aggregated at change points and only then exploded into days, so daily rows are never shuffled.
    """
    segments = aggregate_overlapping_spans(
        spans, ["user_id"], debt="coalesce(debt, 0)", known="int(debt IS NOT NULL)"
    )
    total_expr = (
        "IF(known > 0, CAST(debt AS DECIMAL(18,2)), NULL) AS outstanding_balance_eur"
    )
    daily_debt = explode_days(
        segments.selectExpr("user_id", "first_day", "last_day", total_expr),
        "balance_date",
    )
    return daily_debt.select("user_id", "balance_date", "outstanding_balance_eur")


def join_revision_debts(spans: DataFrame, requests: DataFrame, day: str) -> DataFrame:
    """Join ``requests`` (a few rows per user) to the ``debt`` of each revision effective on their ``day``."""
    return lookup_join(spans, requests, ["user_id"]).filter(
        f"{day} BETWEEN first_day AND last_day"
    )


def with_total_debt(spans: DataFrame, requests: DataFrame, day: str) -> DataFrame:
    """Add the user's total ``debt`` on ``day`` to ``requests`` (a few distinct rows per user).

    Rows with no revision effective on their day are dropped.
    """
    revision_debts = join_revision_debts(spans, requests, day)
    return revision_debts.groupBy(*requests.columns).agg(
        expr("CAST(sum(debt) AS DECIMAL(18,2)) AS debt")
    )


def find_overlapping_revisions(spans: DataFrame) -> DataFrame:
    """Return the loans with two or more revisions effective on the same day, which double-counts their debt."""
    return (
        aggregate_overlapping_spans(spans, ["user_id", "encoded_key"])
        .filter("depth > 1")
        .groupBy("user_id", "encoded_key")
        .agg(
            expr("sum(datediff(last_day, first_day) + 1) AS doubled_days"),
            expr("min(first_day) AS first_day"),
            expr("max(last_day) AS last_day"),
            expr("max(depth) AS max_revisions"),
        )
    )
