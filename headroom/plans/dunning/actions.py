"""Dunning actions from the v1 and v2 action logs, and the escalation stages they map to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import month_start
from headroom.sources.catalog import Sources

# Dunning stages. Each value is the name of the column that holds the date a user first reached the stage.
REMINDER = "dunning_second_reminder_date"
DOWNGRADE = "dunning_downgrade_date"
CLOSURE = "dunning_closure_date"
STAGES = (REMINDER, DOWNGRADE, CLOSURE)

# Status values (status feed) and action names (action logs) that map to each stage.
STAGE_STATUSES = {
    REMINDER: ("BO_2nd_Official_Notice", "BO_2nd_Official_Notice_OD"),
    DOWNGRADE: ("BO_Revocation_Premium",),
    CLOSURE: ("Account_closed", "BO_Account_Closure"),
}
STAGE_ACTIONS = {
    REMINDER: (
        "SECOND_OFFICIAL_NOTIFICATION",
        "SEND_SECOND_OFFICIAL_REMINDER_EMAIL",
        "SECOND_OFFICIAL_REMINDER",
    ),
    DOWNGRADE: ("SEND_USER_DOWNGRADE_EMAIL",),
    CLOSURE: ("SEND_CLOSURE_EMAIL", "ACCOUNT_CLOSED_EMAIL"),
}


def map_to_stage(column: str, stages: Mapping[str, Sequence[str]]) -> Column:
    """Map a status or action name to its ``stage``, or to null if there is no match."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{stage}'"
        for stage, names in stages.items()
        for name in names
    )
    return expr(f"CASE {column} {when_clauses} END AS stage")


def get_account_owners(bank_users: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``user_id`` and ``account_id``."""
    return bank_users.selectExpr(
        "user_id", "explode(array_distinct(accounts.account_id)) AS account_id"
    )


def get_v1_actions(sources: Sources) -> DataFrame:
    """Return the v1 actions, which are logged per user, with action names looked up in the code book."""
    action_codes = sources["code_book"].filter("kind = 'action'")
    actions = (
        sources["collection_log"]
        .filter("feed = 'action'")
        .join(action_codes, "code_id")
    )
    return actions.selectExpr(
        "user_id",
        "created AS created_at",
        "dunning_process_id",
        "code_name AS action_name",
        "1 AS log_version",
    )


def get_v2_actions(sources: Sources) -> DataFrame:
    """Return the v2 tasks, which are logged per account, truncated to the day and named after their process step."""
    code_book = sources["code_book"]
    steps = code_book.filter("kind = 'step'").selectExpr(
        "code_id AS parent_id", "code_name AS step_name"
    )
    tasks = code_book.filter("kind = 'task'").join(steps, "parent_id")
    return (
        sources["collection_log"]
        .filter("feed = 'action_v2'")
        .drop("user_id")
        .join(tasks, "code_id")
        .join(get_account_owners(sources["bank_users"]), "account_id")
        .selectExpr(
            "user_id",
            "CAST(date(created) AS TIMESTAMP_NTZ) AS created_at",
            "dunning_process_id",
            "replace(step_name, ' ', '_') AS action_name",
            "2 AS log_version",
        )
    )


def unify_actions(sources: Sources) -> DataFrame:
    """Union the v1 and v2 actions, deduplicating v2 steps that ran several tasks on the same day."""
    sources.require("bank_users", "collection_log", "code_book")
    return get_v1_actions(sources).unionByName(get_v2_actions(sources).distinct())


def get_stage_events(sources: Sources) -> DataFrame:
    """Return ``user_id``, ``created`` and ``stage`` for every status and action that maps to a stage."""
    statuses = sources["collection_log"].filter("feed = 'status'")
    actions = get_v1_actions(sources).unionByName(get_v2_actions(sources))
    return (
        statuses.select("user_id", "created", map_to_stage("status", STAGE_STATUSES))
        .union(
            actions.select(
                "user_id", "created_at", map_to_stage("action_name", STAGE_ACTIONS)
            )
        )
        .filter("stage IS NOT NULL")
    )


def build_funnel(actions: DataFrame) -> DataFrame:
    """Count the dunning processes that start in each month, and how many of them reach each stage."""
    processes = (
        actions.dropna(subset=["user_id", "dunning_process_id", "created_at"])
        .select("*", map_to_stage("action_name", STAGE_ACTIONS))
        .groupBy("user_id", "dunning_process_id")
        .agg(
            expr("min(date(created_at)) AS started"),
            *(
                expr(f"min(IF(stage = '{stage}', date(created_at), NULL)) AS {stage}")
                for stage in STAGES
            ),
        )
    )
    return processes.groupBy(month_start("started")).agg(
        expr("count(*) AS process_count"),
        expr(f"count({REMINDER}) AS reminder_count"),
        expr(f"count({DOWNGRADE}) AS downgrade_count"),
        expr(f"count({CLOSURE}) AS closure_count"),
        expr(f"avg(datediff({CLOSURE}, started)) AS mean_days_to_closure"),
    )
