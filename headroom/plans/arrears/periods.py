"""Arrears periods at daily granularity. A day is included if the period covers its last microsecond."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.dates import last_full_day_until
from headroom.operators.spans import clip_spans, explode_days, sessionize_spans


def build_arrears_periods(arrears: DataFrame, policy: Policy) -> DataFrame:
    """Return each record's date span clipped to the policy calendar; ``began`` keeps the unclipped start date."""
    spans = arrears.select(
        "user_id",
        expr("date(start_in_arrears) AS began"),
        expr("date(start_in_arrears) AS first_day"),
        last_full_day_until("end_in_arrears").alias("last_day"),
    )
    return clip_spans(spans, policy.calendar_start, policy.last_day)


def build_daily_dpd(periods: DataFrame) -> DataFrame:
    """Return one row per period and day, with the days past due (DPD)."""
    daily_df = explode_days(periods, "arrears_date")
    return daily_df.selectExpr(
        "user_id", "arrears_date", "datediff(arrears_date, began) + 1 AS dpd"
    )


def merge_spells(periods: DataFrame) -> DataFrame:
    """Merge each user's overlapping and adjacent periods into spells, and compute the gap until the next spell."""
    longest_periods = (
        periods.filter("user_id IS NOT NULL")
        .groupBy("user_id", "first_day")
        .agg(expr("max(last_day) AS last_day"))
    )
    next_start = "lead(spell_start) OVER (PARTITION BY user_id ORDER BY run_no)"
    return (
        sessionize_spans(
            longest_periods, ["user_id"], "first_day", "last_day", max_gap="1"
        )
        .groupBy("user_id", "run_no")
        .agg(expr("min(first_day) AS spell_start"), expr("max(last_day) AS spell_end"))
        .selectExpr(
            "user_id",
            "run_no AS spell_no",
            "spell_start",
            "spell_end",
            "datediff(spell_end, spell_start) + 1 AS spell_days",
            f"datediff({next_start}, spell_end) - 1 AS clear_days",
        )
    )
