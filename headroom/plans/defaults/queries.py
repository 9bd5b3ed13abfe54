"""Entry points for default detection and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.operators.frames import cast_to_string
from headroom.plans.defaults import reports, triggers
from headroom.plans.defaults.snapshot import (
    upsert_defaults,
    build_snapshot,
    find_defaults,
    save_snapshot,
)
from headroom.plans.defaults.write_offs import (
    find_borrower_loan_write_offs,
    net_overdraft_write_offs,
)
from headroom.plans.limits.history import LIMIT_TABLES, find_borrowers
from headroom.sources.catalog import Sources
from headroom.sources.named import CatalogTable
from headroom.sources.outputs import publish
from headroom.sources.scratch import create_scratch_folder
from headroom.sources.tables import KeyedTable

LOAN_TABLES = ("code_book", "loan_history", "ledger_txn")


def default_snapshot(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    as_of: date | None = None,
    target: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Rebuild the snapshot table of defaulted borrowers: nine trigger dates, the default date and its reason.

    ``as_of`` overrides the policy's date. The table at ``target`` stays readable until the new one is complete.
    If ``name`` is given, the table is also registered in the session catalog so it can be queried with SQL.
    """
    table = CatalogTable(spark, target or create_scratch_folder(spark, "snapshot"))
    save_snapshot(table, Sources(spark, data_dir), policy.but(as_of=as_of))
    return table.register(name) if name else table.read()


def default_snapshot_as_text(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    target: str | None = None,
) -> DataFrame:
    """Export the default snapshot as Parquet with all columns cast to string, as warehouse consumers expect."""
    snapshot = build_snapshot(Sources(spark, data_dir), policy)
    return publish(
        cast_to_string(snapshot),
        target or f"{create_scratch_folder(spark, 'export')}/default_snapshot",
    )


def default_snapshot_upsert(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    target: str | None = None,
    first_as_of: date = date(2023, 9, 30),
) -> DataFrame:
    """Upsert the defaults as of the policy's date into the stored table, and return the change for each user.

    If the table does not exist, it is first initialized as of ``first_as_of``.
    """
    sources = Sources(spark, data_dir)
    table = KeyedTable(
        spark, target or create_scratch_folder(spark, "defaults"), ["user_id"]
    )
    if not table.exists():
        table.replace(find_defaults(sources, policy.but(as_of=first_as_of)))
    return upsert_defaults(table, find_defaults(sources, policy))


def dunning_dates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date each borrower first reached each dunning stage: second reminder, downgrade and closure.

    One row per borrower who reached any stage between their origination and the cutoff.
    """
    sources, borrowers = _open(spark, data_dir, "collection_log", "code_book")
    return triggers.compute_trigger_dates(
        [triggers.build_dunning_trigger(sources)], borrowers, policy
    )


def first_insolvency(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the start date of the first insolvency case against each borrower.

    Only includes cases between origination and the cutoff in which the borrower is a respondent.
    """
    sources, borrowers = _open(spark, data_dir, "insolvency")
    return triggers.compute_trigger_dates(
        [triggers.build_insolvency_trigger(sources, policy)], borrowers, policy
    )


def first_write_off(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date of each borrower's first overdraft or loan write-off.

    A write-off is dated by its last booking. This trigger catches defaults that no other trigger recorded.
    """
    sources, borrowers = _open(spark, data_dir, *LOAN_TABLES)
    return triggers.compute_trigger_dates(
        [triggers.build_write_off_trigger(sources, policy)], borrowers, policy
    )


def first_dpd_90(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date each borrower first reached the policy's days-past-due threshold (90 by default).

    Each arrears period is evaluated separately and must reach the threshold between origination and the cutoff.
    """
    sources, borrowers = _open(spark, data_dir, "arrears")
    return triggers.compute_trigger_dates(
        [triggers.build_past_due_trigger(sources, policy)], borrowers, policy
    )


def first_notice(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date of each eligible borrower's first instalment loan cancellation notice."""
    sources, borrowers = _open(spark, data_dir, "collection_log", "code_book")
    return triggers.compute_trigger_dates(
        [triggers.build_cancellation_trigger(sources, policy)], borrowers, policy
    )


def bureau_double_trigger(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each borrower's earliest date with both a bad rating and a hard negative feature from bureau 1.

    Requiring both prevents a single incorrect entry from triggering a default. Withdrawn features are ignored.
    """
    sources, borrowers = _open(spark, data_dir, "bureau_log")
    return triggers.compute_trigger_dates(
        [triggers.build_double_evidence_trigger(sources)], borrowers, policy
    )


def bureau_rating_trigger(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date each borrower first received bureau 2's worst rating."""
    sources, borrowers = _open(spark, data_dir, "bureau_log")
    return triggers.compute_trigger_dates(
        [triggers.build_worst_rating_trigger(sources)], borrowers, policy
    )


def overdraft_write_offs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return borrowers with a net overdraft loss, along with the last booking date and the closure type."""
    sources, borrowers = _open(spark, data_dir, "ledger_txn")
    return net_overdraft_write_offs(sources["ledger_txn"], borrowers, policy)


def credit_write_offs(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return borrowers' written-off loans with their product and the main account's closure details.

    One row per borrower, loan and product. A loan is attributed to every user who shares its holder's client key.
    """
    sources, borrowers = _open(spark, data_dir, *LOAN_TABLES)
    return find_borrower_loan_write_offs(sources, borrowers, policy)


def default_reason_counts(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the number of defaults per month and reason.

    Each user is counted once, regardless of how many instruments they have.
    """
    return reports.count_monthly_reasons(
        find_defaults(Sources(spark, data_dir), policy)
    )


def trigger_overlap(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report which triggers fire for the same users, and which trigger in each pair tends to fire first.

    One row for each of the 36 pairs. A trigger that never fires first adds little to the definition of default.
    """
    return reports.compute_trigger_overlap(
        find_defaults(Sources(spark, data_dir), policy)
    )


def dpd_threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    thresholds: Sequence[int] = (30, 60, 90, 180),
) -> DataFrame:
    """Report how many defaults would be added, removed or redated under alternative days-past-due thresholds.

    One row per threshold, with the policy's threshold as the baseline.
    """
    return reports.compute_threshold_sensitivity(
        Sources(spark, data_dir), policy, thresholds
    )


def vintage_default_curves(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the cumulative default rate of each monthly origination cohort by age.

    One row per cohort and month of age up to the cutoff, so that cohorts can be compared at the same age.
    """
    sources = Sources(spark, data_dir)
    defaults = find_defaults(sources, policy)
    return reports.compute_vintage_curves(find_borrowers(sources), defaults, policy)


def _open(
    spark: SparkSession, data_dir: str, *required_tables: str
) -> tuple[Sources, DataFrame]:
    sources = Sources(spark, data_dir)
    sources.require(*LIMIT_TABLES, *required_tables)
    return sources, find_borrowers(sources)
