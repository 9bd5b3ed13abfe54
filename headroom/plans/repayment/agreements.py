"""Repayment plans of three types: manual (RP_0), set up in the collections system (RP_1), or a loan (RP_2)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.functions.dates import OPEN_END_TIMESTAMP
from headroom.operators.joins import build_key_filter, skew_safe_join
from headroom.sources.catalog import Sources

PLAN_TABLES = ("bank_users", "collection_log", "code_book", "loan_history")

PLAIN_OVERDRAFT = "OD"
PLANS = ("RP_0", "RP_1", "RP_2")

# Under these plans the debt has moved from the overdraft to a loan account.
LOAN_BACKED_PLANS = ("RP_1", "RP_2")


def get_plan_loans(sources: Sources) -> DataFrame:
    """Return the revisions of all repayment-plan loans."""
    plan_codes = sources["code_book"].filter(
        "kind = 'loan' AND product = 'repayment_plans'"
    )
    return build_key_filter(
        plan_codes.selectExpr("code_name AS loan_name"), "loan_name"
    )(sources["loan_history"])


def get_plan_records(sources: Sources, tracker: DataFrame) -> DataFrame:
    """Return ``user_id``, ``product`` and ``creation_date`` for every plan record. A plan may appear more than once.

    ``tracker`` holds the published manual plans, of which only each user's earliest is used.
    """
    manual_plans = (
        tracker.groupBy("user_id")
        .agg(expr("min(date(creation_date)) AS first_day"))
        .selectExpr(
            "user_id",
            "'RP_0' AS product",
            "CAST(first_day AS TIMESTAMP_NTZ) AS creation_date",
        )
    )
    system_plans = (
        sources["collection_log"]
        .filter("feed = 'plan'")
        .selectExpr(
            "user_id",
            "'RP_1' AS product",
            "CAST(date(created) AS TIMESTAMP_NTZ) AS creation_date",
        )
    )
    current_keys = "zip_with(accounts.is_current, accounts.client_key, (current, key) -> IF(current, key, NULL))"
    account_holders = sources["bank_users"].selectExpr(
        "user_id", f"explode(array_distinct({current_keys})) AS account_holder_key"
    )
    loan_plans = (
        get_plan_loans(sources)
        .filter(f"end_timestamp = {OPEN_END_TIMESTAMP}")
        .select("account_holder_key", "creation_date")
        .distinct()
        .join(account_holders, "account_holder_key")
        .selectExpr("user_id", "'RP_2' AS product", "creation_date")
    )
    return (
        manual_plans.unionByName(system_plans)
        .unionByName(loan_plans)
        .filter("user_id IS NOT NULL")
    )


def tag_products(overdrafts: DataFrame, plans: DataFrame) -> DataFrame:
    """Left-join overdrafts to their user's plans, adding ``product`` (``OD`` if unmatched) and ``rp_creation_date``."""
    plans = plans.withColumnRenamed("creation_date", "rp_creation_date")
    return skew_safe_join(overdrafts, plans, ["user_id"], "left").selectExpr(
        *overdrafts.columns,
        f"coalesce(product, '{PLAIN_OVERDRAFT}') AS product",
        "rp_creation_date",
    )
