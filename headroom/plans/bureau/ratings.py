"""Credit bureau rating history. Valid ratings range from A (best) to P; any other value is ignored."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.neighbours import (
    HistorySpec,
    with_lag_lead,
    resolve_timestamp_ties,
)
from headroom.operators.ranking import first_per_group
from headroom.plans.bureau.evidence import IS_FIRST_BUREAU, IS_SECOND_BUREAU

RATINGS = tuple("ABCDEFGHIJKLMNOP")
LATEST_FIRST = "requested_on DESC, log_id DESC"


def get_latest_ratings(bureau_log: DataFrame, as_of_date: date) -> DataFrame:
    """Return each user's latest ``rating`` from any bureau on or before ``as_of_date``."""
    scores = filter_valid_scores(bureau_log).filter(
        f"date(requested_on) <= DATE '{as_of_date}'"
    )
    return first_per_group(scores, ["user_id"], LATEST_FIRST).select(
        "user_id", "rating"
    )


def build_transition_matrix(bureau_log: DataFrame) -> DataFrame:
    """Count transitions between a user's consecutive ratings per bureau, and their share of each ``from_rating``."""
    bureau_expr = f"CASE WHEN {IS_FIRST_BUREAU} THEN 'BUREAU1' WHEN {IS_SECOND_BUREAU} THEN 'BUREAU2' END AS bureau"
    scores = (
        filter_valid_scores(bureau_log)
        .selectExpr("user_id", bureau_expr, "requested_on", "log_id", "rating")
        .filter("bureau IS NOT NULL")
        .distinct()
    )
    history_spec = HistorySpec(
        ["user_id", "bureau"], "requested_on", values=["rating"], tie="log_id"
    )
    from_rating_total = "sum(transition_count) OVER (PARTITION BY bureau, from_rating)"
    return (
        with_lag_lead(resolve_timestamp_ties(scores, history_spec), history_spec)
        .filter("next_rating IS NOT NULL")
        .groupBy(
            "bureau", expr("rating AS from_rating"), expr("next_rating AS to_rating")
        )
        .agg(expr("count(*) AS transition_count"))
        .selectExpr("*", f"transition_count / {from_rating_total} AS from_share")
    )


def filter_valid_scores(bureau_log: DataFrame) -> DataFrame:
    """Return the score records with a non-null user ID and request time, and a rating in `RATINGS`."""
    not_null_condition = "user_id IS NOT NULL AND requested_on IS NOT NULL"
    return bureau_log.filter(
        f"kind = 'score' AND rating IN {RATINGS} AND {not_null_condition}"
    )
