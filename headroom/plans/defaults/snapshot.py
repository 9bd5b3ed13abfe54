"""Snapshot of each borrower's first default date and the trigger that caused it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headroom.config import Policy
from headroom.errors import InputError
from headroom.plans.defaults import triggers
from headroom.plans.limits.history import INSTRUMENTS, LIMIT_TABLES, find_borrowers
from headroom.session import run_in_parallel
from headroom.sources.catalog import Sources
from headroom.sources.scratch import materialize
from headroom.sources.tables import KeyedTable, VersionedTable

DEFAULT_TABLES = (
    *LIMIT_TABLES,
    "collection_log",
    "code_book",
    "insolvency",
    "arrears",
    "loan_history",
    "ledger_txn",
    "bureau_log",
)

# Trigger date columns in priority order: if several match the default date, the first listed is the reason.
INTERNAL_DATES = (
    "dunning_second_reminder_date",
    "dunning_downgrade_date",
    "dunning_closure_date",
    "write_off_date",
    "dpd_90_date",
    "insolvency_date",
    "notice_date",
)
BUREAU_DATES = ("bureau1_date", "bureau2_date")
TRIGGER_DATES = (*INTERNAL_DATES, *BUREAU_DATES)


def compute_all_trigger_dates(
    sources: Sources, policy: Policy, thresholds: dict[str, int] | None = None
) -> DataFrame:
    """Return the nine trigger dates and ``instrument_count`` for every borrower with at least one trigger date."""
    sources.require(*DEFAULT_TABLES)
    all_triggers = [
        triggers.build_dunning_trigger(sources),
        triggers.build_write_off_trigger(sources, policy),
        triggers.build_past_due_trigger(sources, policy, thresholds),
        triggers.build_insolvency_trigger(sources, policy),
        triggers.build_cancellation_trigger(sources, policy),
        triggers.build_double_evidence_trigger(sources),
        triggers.build_worst_rating_trigger(sources),
    ]
    borrowers = find_borrowers(sources).selectExpr(
        "*", f"size(array_distinct({INSTRUMENTS})) AS instruments"
    )
    return triggers.compute_trigger_dates(
        all_triggers, borrowers, policy, "max(instruments) AS instrument_count"
    )


def with_default_columns(trigger_dates: DataFrame) -> DataFrame:
    """Add ``internal_default_date``, ``default_date`` and ``default_reason`` to the trigger dates.

    Users used to be able to sign up with a negative bureau entry, so internal triggers take precedence even
    when a bureau date is earlier. Bureau dates are only a fallback.
    """
    when_clauses = " ".join(
        f"WHEN {column} THEN '{column}'" for column in TRIGGER_DATES
    )
    return trigger_dates.selectExpr(
        "*",
        f"least({', '.join(INTERNAL_DATES)}) AS internal_default_date",
        f"coalesce(internal_default_date, least({', '.join(BUREAU_DATES)})) AS default_date",
        f"CASE default_date {when_clauses} END AS default_reason",
    )


def find_defaults(sources: Sources, policy: Policy) -> DataFrame:
    """Return one row per defaulted user, in the snapshot schema."""
    return with_default_columns(
        compute_all_trigger_dates(sources, policy).drop("instrument_count")
    )


def materialize_defaults(sources: Sources, policy: Policy) -> DataFrame:
    """Materialize each defaulted user's default date and reason, so a job can reuse them without recomputing."""
    defaults = find_defaults(sources, policy).selectExpr(
        "user_id", "default_date", "default_reason"
    )
    return materialize(defaults, "defaults")


def build_snapshot(sources: Sources, policy: Policy) -> DataFrame:
    """Return the published snapshot, which repeats a user's row for each of their instruments."""
    trigger_dates = compute_all_trigger_dates(sources, policy)
    exploded = trigger_dates.selectExpr(
        "explode(array_repeat(user_id, instrument_count)) AS user_id", *TRIGGER_DATES
    )
    return with_default_columns(exploded)


def save_snapshot(
    table: VersionedTable, sources: Sources, policy: Policy, **note: object
) -> None:
    """Overwrite the stored snapshot, recording its cutoff and source file fingerprint in the table metadata."""
    sources.require(*DEFAULT_TABLES)
    tasks = (
        lambda: sources.fingerprint(*DEFAULT_TABLES),
        lambda: build_snapshot(sources, policy),
    )
    fingerprint, snapshot = run_in_parallel(sources.spark, lambda task: task(), tasks)
    table.replace(snapshot, cutoff=str(policy.cutoff), files=fingerprint, **note)


def validate_snapshot(table: VersionedTable, fingerprint: int, policy: Policy) -> None:
    """Raise ``InputError`` if the snapshot's cutoff precedes the as-of date or its source fingerprint differs."""
    metadata = table.note()
    if metadata.get("cutoff", "") < str(policy.as_of):
        raise InputError(
            f"{table.path} ends on {metadata.get('cutoff')}, before {policy.as_of}; rebuild it"
        )
    if metadata["files"] != fingerprint:
        raise InputError(
            f"the source files have changed since {table.path} was built; rebuild it"
        )


def upsert_defaults(table: KeyedTable, defaults: DataFrame) -> DataFrame:
    """Sync a table keyed by user with ``defaults``, and return the change for each user.

    Only inserts, updates and deletes are written, and they are committed atomically.
    """
    old = table.read().selectExpr("user_id", "struct(*) AS old")
    new = defaults.selectExpr("user_id", "struct(*) AS new")
    change_type = """CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'
                          WHEN old <=> new THEN 'same' ELSE 'update' END AS change_type"""
    changes = materialize(
        old.join(new, "user_id", "outer").selectExpr("*", change_type), "changes"
    )
    table.upsert(
        changes.filter("change_type IN ('insert', 'update')").select("new.*"),
        removed=changes.filter("change_type = 'delete'"),
    )
    return changes.selectExpr(
        "user_id",
        "change_type",
        "old.default_date AS old_default_date",
        "new.default_date AS new_default_date",
        "old.default_reason AS old_default_reason",
        "new.default_reason AS new_default_reason",
    )
