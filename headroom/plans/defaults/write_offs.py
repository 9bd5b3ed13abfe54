"""Write-offs on borrowers' overdrafts and loans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy
from headroom.functions.dates import OPEN_END_TIMESTAMP
from headroom.functions.text import format_as_uuid
from headroom.operators.joins import lookup_join
from headroom.sources.catalog import Sources

# Loan products whose write-off counts as a default, mapped to their report labels.
CREDIT_PRODUCTS = {
    "consumer_credit": "Credit",
    "installment_loans": "TBIL",
    "repayment_plans": "RP_PHASE2",
}


def get_overdraft_bookings(ledger_txn: DataFrame) -> DataFrame:
    """Return overdraft ledger entries with a ``day`` column. Write-offs are positive and recoveries negative."""
    return ledger_txn.filter("book = 'overdraft'").selectExpr(
        "*", "date(entry_date) AS day"
    )


def net_overdraft_write_offs(
    ledger_txn: DataFrame, borrowers: DataFrame, policy: Policy
) -> DataFrame:
    """Return the borrowers whose write-offs exceed their recoveries, with the last booking date of either type."""
    daily_totals = (
        get_overdraft_bookings(ledger_txn)
        .groupBy("user_id", "day")
        .agg(
            expr("bool_or(closure_type = 'AML') AS for_aml"),
            expr("bool_or(closure_type = 'DUNNING') AS for_dunning"),
            expr("max(entry_date) AS last_entry"),
            expr("sum(eur_value) AS amount"),
        )
    )
    return (
        daily_totals.join(borrowers, "user_id")
        .filter(f"day BETWEEN date(creation_date) AND DATE '{policy.cutoff}'")
        .groupBy("user_id")
        .agg(
            expr(
                "IF(bool_or(for_aml), 'AML', IF(bool_or(for_dunning), 'DUNNING', 'OTHER')) AS closure_type"
            ),
            expr("max(last_entry) AS write_off_dt"),
            expr("CAST(-sum(amount) AS DECIMAL(18,2)) AS net_value"),
        )
        .filter("net_value < 0")
    )


def find_written_off_loans(sources: Sources, policy: Policy) -> DataFrame:
    """Return each user's written-off loans with the latest unreversed write-off up to 00:00 on the cutoff date."""
    when_clauses = " ".join(
        f"WHEN '{product}' THEN '{label}'" for product, label in CREDIT_PRODUCTS.items()
    )
    products = (
        sources["code_book"]
        .filter(f"kind = 'loan' AND product IN {tuple(CREDIT_PRODUCTS)}")
        .selectExpr(
            "code_name AS loan_name",
            f"CASE product {when_clauses} END AS credit_product",
        )
    )
    loans = (
        sources["loan_history"]
        .filter(
            f"end_timestamp = {OPEN_END_TIMESTAMP} AND account_state = 'CLOSED_WRITTEN_OFF'"
        )
        .join(products, "loan_name")
        .selectExpr("encoded_key", "account_holder_key AS client_key", "credit_product")
        .distinct()
    )
    latest_write_offs = (
        sources["ledger_txn"]
        .filter(
            f"""book = 'loan' AND txn_type = 'WRITE_OFF' AND reversal_transaction_key IS NULL
                   AND entry_date <= TIMESTAMP_NTZ '{policy.cutoff}'"""
        )
        .groupBy(expr("parent_account_key AS encoded_key"))
        .agg(expr("max(entry_date) AS write_off_dt"))
    )
    account_holders = sources["bank_users"].selectExpr(
        "user_id", "explode(array_distinct(accounts.client_key)) AS client_key"
    )
    return (
        loans.join(latest_write_offs, "encoded_key")
        .join(account_holders, "client_key")
        .drop("client_key")
    )


def find_borrower_loan_write_offs(
    sources: Sources, borrowers: DataFrame, policy: Policy
) -> DataFrame:
    """Return loans written off on or after the borrower's origination, with the main account's closure details."""
    return (
        lookup_join(
            find_written_off_loans(sources, policy).distinct(), borrowers, ["user_id"]
        )
        .filter("date(write_off_dt) >= date(creation_date)")
        .withColumn("encoded_key_old_format", format_as_uuid("encoded_key"))
        .selectExpr(
            "user_id",
            "encoded_key",
            "credit_product",
            "encoded_key_old_format",
            "write_off_dt",
            "write_off_closure.rp_phase_1_user",
            "write_off_closure.suspicious_closure",
            "write_off_closure.missing_closure_on",
            "write_off_closure.closure_type AS main_account_closure_type",
            "write_off_closure.write_off_dt AS main_account_write_off_dt",
        )
    )
