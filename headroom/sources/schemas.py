"""Declared schemas of the source tables, and schema compatibility checks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

SCHEMAS = {
    "bank_users": """
        user_id string, user_created timestamp_ntz,
        accounts array<struct<account_id: string, client_key: string, encoded_key: string,
                              is_current: boolean, account_type: string>>,
        is_eligible boolean, closed_at timestamp_ntz,
        write_off_closure struct<rp_phase_1_user: boolean, suspicious_closure: boolean,
                                 missing_closure_on: boolean, closure_type: string, write_off_dt: date>,
        is_excluded boolean, is_watched boolean, preferred_limit decimal(18,2)""",
    "limit_history": """
        seq bigint, user_id string, created timestamp_ntz, status string,
        amount_cents bigint, user_amount_cents bigint, potential_amount_cents bigint""",
    "limit_history_legacy": """
        seq bigint, user_created timestamp_ntz, rev_timestamp timestamp_ntz, end_timestamp timestamp_ntz,
        enabled int, max_amount_cents bigint, user_amount_cents bigint, potential_max_amount_cents bigint""",
    "daily_overdraft": """
        user_id string, end_time timestamp_ntz, timeframe string, od_enabled_flag int,
        max_amount_cents bigint, outstanding_balance_eur decimal(18,2), loaded_at timestamp_ntz""",
    "collection_log": """
        log_id bigint, feed string, user_id string, account_id string, created timestamp_ntz,
        dunning_process_id bigint, code_id bigint, status string""",
    "code_book": "code_id bigint, kind string, code_name string, parent_id bigint, product string",
    "insolvency": """
        case_id bigint, origin_date timestamp_ntz,
        parties array<struct<customer_id: string, party_type: string, created: timestamp_ntz>>""",
    "arrears": "user_id string, start_in_arrears timestamp_ntz, end_in_arrears timestamp_ntz",
    "loan_history": """
        encoded_key string, user_id string, account_holder_key string, loan_name string,
        account_state string, creation_date timestamp_ntz,
        principal_balance decimal(18,2), interest_balance decimal(18,2),
        interest_from_arrears_balance decimal(18,2), fees_balance decimal(18,2),
        penalty_balance decimal(18,2), rev_timestamp timestamp_ntz, end_timestamp timestamp_ntz""",
    "ledger_txn": """
        txn_id bigint, book string, parent_account_key string, user_id string, txn_type string,
        closure_type string, reversal_transaction_key string, entry_date timestamp_ntz,
        eur_value decimal(18,2)""",
    "bureau_log": """
        log_id bigint, kind string, user_id string, requested_on timestamp_ntz, provider string,
        rating string, feature_code string, feature_json string""",
    "plan_tracker": "line_no bigint, csv_record string",
}

# Supported partition columns of the daily snapshots, each mapped to its SQL expression over the date of ``end_time``.
DAY_PARTITION_EXPRS = {"end_date": "{day}", "end_month": "trunc({day}, 'MM')"}


def find_schema_mismatches(
    actual: StructType, expected: Iterable[StructField]
) -> list[str]:
    """Return a message for each missing column or type mismatch. Extra columns and nested fields are allowed."""
    mismatches = []
    for field in expected:
        if field.name not in actual.names:
            mismatches.append(f"{field.name} is missing")
        elif not _is_compatible_type(
            actual_type := actual[field.name].dataType, field.dataType
        ):
            mismatches.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return mismatches


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return all(
            f.name in actual.names
            and _is_compatible_type(actual[f.name].dataType, f.dataType)
            for f in expected
        )
    return actual == expected
