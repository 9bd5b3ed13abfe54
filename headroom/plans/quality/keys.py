"""Referential integrity and key skew checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from headroom.operators.joins import union_all
from headroom.sources.catalog import Sources

# Each entry is (child table, foreign key column, referenced entity type).
FOREIGN_KEYS = (
    ("limit_history", "user_id", "user"),
    ("daily_overdraft", "user_id", "user"),
    ("collection_log", "user_id", "user"),
    ("collection_log", "account_id", "account"),
    ("arrears", "user_id", "user"),
    ("loan_history", "user_id", "user"),
    ("loan_history", "account_holder_key", "client"),
    ("loan_history", "loan_name", "loan_name"),
    ("ledger_txn", "user_id", "user"),
    ("ledger_txn", "parent_account_key", "loan"),
    ("bureau_log", "user_id", "user"),
)

USER_LOGS = (
    "daily_overdraft",
    "limit_history",
    "collection_log",
    "bureau_log",
    "arrears",
)


def find_orphans(sources: Sources) -> DataFrame:
    """Return every foreign key value that has no parent record, with its table, column and row count.

    Each column is aggregated to its distinct keys before a single anti-join. Until then, rows identify their foreign
    key by its index in `FOREIGN_KEYS`, which is cheaper to group by than three strings.
    """
    sources.require("bank_users", "code_book", *(table for table, _, _ in FOREIGN_KEYS))
    key_values = union_all(
        sources[table].selectExpr(f"{index} AS number", f"{column} AS key_value")
        for index, (table, column, _) in enumerate(FOREIGN_KEYS)
    )
    table_expr, column_expr, kind_expr = (
        f"array{names}[number]" for names in zip(*FOREIGN_KEYS)
    )
    return (
        key_values.filter("key_value IS NOT NULL")
        .groupBy("number", "key_value")
        .agg(expr("count(*) AS row_count"))
        .selectExpr(
            "*",
            f"{table_expr} AS table_name",
            f"{column_expr} AS column_name",
            f"{kind_expr} AS kind",
        )
        .join(_get_parent_keys(sources), ["kind", "key_value"], "left_anti")
        .select("table_name", "column_name", "key_value", "row_count")
    )


def find_heavy_users(
    sources: Sources, min_share: float, tables: Sequence[str] = USER_LOGS
) -> DataFrame:
    """Return the users who account for at least ``min_share`` of a table's rows with a non-null ``user_id``.

    The counts are exact. With map-side partial aggregation, a skewed user adds only one shuffled row per task.
    """
    sources.require(*tables)
    user_ids = union_all(
        sources[name].selectExpr(f"'{name}' AS table_name", "user_id")
        for name in tables
    )
    counts = (
        user_ids.filter("user_id IS NOT NULL")
        .groupBy("table_name", "user_id")
        .agg(expr("count(*) AS held"))
    )
    totals = counts.groupBy("table_name").agg(expr("sum(held) AS total_rows"))
    # The totals have one row per table, so they are safe to broadcast.
    return (
        counts.join(broadcast(totals), "table_name")
        .filter(f"held >= {min_share}BD * total_rows")
        .selectExpr("table_name", "user_id", "total_rows", "held AS estimated_rows")
    )


def _get_parent_keys(sources: Sources) -> DataFrame:
    users = sources["bank_users"]
    loan_codes = sources["code_book"].filter("kind = 'loan'")
    parents = {
        "user": (users, "user_id"),
        "account": (users, "explode(accounts.account_id)"),
        "client": (users, "explode(accounts.client_key)"),
        "loan_name": (loan_codes, "code_name"),
        "loan": (sources["loan_history"], "encoded_key"),
    }
    return union_all(
        table.selectExpr(f"'{kind}' AS kind", f"{key} AS key_value")
        for kind, (table, key) in parents.items()
    ).distinct()
