"""Audits of the limit history: rows dropped in the migration, coverage gaps and monthly limit changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import ONE_MICROSECOND, month_start
from headroom.functions.money import total_euros
from headroom.operators.neighbours import HistorySpec, with_lag_lead
from headroom.plans.limits.history import LIMIT_TABLES, get_primary_changes
from headroom.sources.catalog import Sources


def audit_migration(sources: Sources) -> DataFrame:
    """Return each user's counts of rows kept and dropped at cutover, and the change in limit amount across it."""
    sources.require(*LIMIT_TABLES)
    primary_stats = (
        get_primary_changes(sources["limit_history"])
        .groupBy("user_id")
        .agg(
            expr("min(rev_timestamp) AS cut_over"),
            expr("count(*) AS primary_rows"),
            expr(
                "min_by(max_amount_cents, struct(rev_timestamp, seq)) AS first_amount"
            ),
        )
    )
    users = primary_stats.join(
        sources["bank_users"].select("user_id", "user_created"), "user_id", "outer"
    )
    pre_cutover_filter = "FILTER (WHERE rev_timestamp < cut_over)"
    legacy_stats = (
        sources["limit_history_legacy"]
        .join(users, "user_created")
        .groupBy("user_id")
        .agg(
            expr("count(*) AS legacy_rows"),
            expr(f"count(*) {pre_cutover_filter} AS kept_rows"),
            expr(
                f"max_by(max_amount_cents, struct(rev_timestamp, seq)) {pre_cutover_filter} AS last_amount"
            ),
        )
    )
    return primary_stats.join(legacy_stats, "user_id", "outer").selectExpr(
        "user_id",
        "cut_over",
        "coalesce(primary_rows, 0) AS primary_rows",
        "coalesce(kept_rows, 0) AS legacy_kept",
        "coalesce(legacy_rows - kept_rows, 0) AS legacy_dropped",
        "first_amount - last_amount AS amount_step_cents",
    )


def find_coverage_gaps(timeline: DataFrame) -> DataFrame:
    """Return the time ranges within each user's history that no validity interval covers.

    Primary intervals are contiguous, so they are collapsed into one span per user.
    """
    spans = timeline.groupBy(
        "user_id", expr("IF(origin = 'legacy', rev_timestamp, NULL) AS span")
    ).agg(expr("min(rev_timestamp) AS opens"), expr("max(end_timestamp) AS closes"))
    return (
        with_lag_lead(spans, HistorySpec(["user_id"], "opens", values=["opens"]))
        .selectExpr(
            "user_id",
            f"closes + {ONE_MICROSECOND} AS gap_start",
            f"next_opens - {ONE_MICROSECOND} AS gap_end",
        )
        .filter("gap_start <= gap_end")
    )


def summarize_monthly_changes(timeline: DataFrame) -> DataFrame:
    """Count limit openings, increases, cuts and withdrawals per month, with their net change in euros."""
    change_type = expr(
        """
        CASE WHEN old_cents = 0 THEN 'opened' WHEN limit_cents = 0 THEN 'withdrawn'
             WHEN limit_cents > old_cents THEN 'increased' ELSE 'cut' END AS change_type"""
    )
    return (
        timeline.selectExpr("*", "coalesce(previous_limit_cents, 0) AS old_cents")
        .filter("limit_cents != old_cents")
        .groupBy(month_start("rev_timestamp"), change_type)
        .agg(
            expr("count(*) AS change_count"),
            expr("count(DISTINCT user_id) AS user_count"),
            total_euros("limit_cents - old_cents").alias("net_change"),
        )
    )
