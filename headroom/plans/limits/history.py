"""Unified limit history per user, built from the primary and legacy systems.

Users were migrated individually, and the legacy system kept writing for a while afterwards.
A user's first primary row marks their cutover; only legacy rows from before it are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from headroom.operators.joins import lookup_join, union_all
from headroom.sources.catalog import Sources

LIMIT_TABLES = ("bank_users", "limit_history", "limit_history_legacy")

# Array with one element per account: its key if it is a current account, else null. No accounts yields [null].
INSTRUMENTS = """IF(size(accounts.account_type) > 0,
    zip_with(accounts.account_type, accounts.encoded_key, (kind, key) -> IF(kind = 'CURRENT_ACCOUNT', key, NULL)),
    array(string(NULL)))"""

# Effective limit of a history row in cents: 0 if the overdraft is disabled or the amount is null.
EFFECTIVE_LIMIT = "IF(enabled = 1, coalesce(max_amount_cents, 0), 0)"


def get_primary_changes(limit_history: DataFrame) -> DataFrame:
    """Return the primary system's rows with a non-null user and timestamp, in the unified history schema."""
    return limit_history.filter(
        "user_id IS NOT NULL AND created IS NOT NULL"
    ).selectExpr(
        "user_id",
        "'primary' AS origin",
        "seq",
        "created AS rev_timestamp",
        "CAST(NULL AS TIMESTAMP_NTZ) AS end_timestamp",
        "IF(status = 'ENABLED', 1, 0) AS enabled",
        "amount_cents AS max_amount_cents",
        "user_amount_cents",
        "potential_amount_cents",
    )


def get_legacy_before_cutover(
    sources: Sources, primary: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the pre-cutover legacy rows for the users in ``primary``, in the same schema.

    The legacy system identifies users only by their sign-up timestamp, so that is the join key. ``extra_cols``
    lists additional user-level columns of ``primary`` to propagate to the legacy rows.
    """
    # bank_users has one row per user, so a union attaches it in the same shuffle that computes the cutover.
    sign_ups = sources["bank_users"].select("user_id", "user_created")
    cutovers = (
        union_all([primary, sign_ups])
        .groupBy("user_id")
        .agg(
            expr("min(rev_timestamp) AS cut_over"),
            *(F.max(name).alias(name) for name in ("user_created", *extra_cols)),
        )
    )
    legacy = sources["limit_history_legacy"].selectExpr(
        "*",
        "'legacy' AS origin",
        "potential_max_amount_cents AS potential_amount_cents",
    )
    return (
        lookup_join(legacy, cutovers, ["user_created"])
        .filter("rev_timestamp < cut_over")
        .selectExpr(*primary.columns)
    )


def unify_history(sources: Sources) -> DataFrame:
    """Union all primary rows with the legacy rows from before each user's cutover."""
    sources.require(*LIMIT_TABLES)
    primary = get_primary_changes(sources["limit_history"])
    return primary.unionByName(get_legacy_before_cutover(sources, primary))


def explode_instruments(df: DataFrame, bank_users: DataFrame) -> DataFrame:
    """Explode each row into one row per account of its user, adding ``instrument_id`` and ``is_last_instrument``."""
    return (
        lookup_join(df, bank_users.select("user_id", "accounts"), ["user_id"], "left")
        .selectExpr(*df.columns, f"sort_array({INSTRUMENTS}, false) AS instruments")
        .selectExpr(
            *df.columns, "posexplode(instruments) AS (places_from_last, instrument_id)"
        )
        .selectExpr(
            *df.columns, "instrument_id", "places_from_last = 0 AS is_last_instrument"
        )
    )


def find_borrowers(sources: Sources) -> DataFrame:
    """Return one row per user whose overdraft was ever enabled.

    ``creation_date`` is when it was first enabled. The other columns come from ``bank_users`` and are null
    for unmatched users. Both history tables are pre-aggregated to one row per user before any join.
    """
    sources.require(*LIMIT_TABLES)
    primary = (
        get_primary_changes(sources["limit_history"])
        .groupBy("user_id")
        .agg(
            expr("min(rev_timestamp) AS cut_over"),
            expr("min(IF(enabled = 1, rev_timestamp, NULL)) AS first_primary"),
        )
    )
    legacy = (
        sources["limit_history_legacy"]
        .filter("enabled = 1")
        .groupBy("user_created")
        .agg(expr("min(rev_timestamp) AS first_legacy"))
    )
    users = sources["bank_users"]
    return (
        lookup_join(
            primary.join(users, "user_id", "left"), legacy, ["user_created"], "left"
        )
        .selectExpr(
            *users.columns,
            "IF(first_legacy < cut_over, first_legacy, first_primary) AS creation_date",
        )
        .filter("creation_date IS NOT NULL")
    )


def explode_borrower_instruments(borrowers: DataFrame) -> DataFrame:
    """Explode each borrower into one row per distinct instrument, adding ``instrument_id``."""
    return borrowers.selectExpr(
        "*", f"explode(array_distinct({INSTRUMENTS})) AS instrument_id"
    )
