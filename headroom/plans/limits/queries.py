"""Entry points for the limit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.operators.joins import merge_frames
from headroom.plans.limits.audits import (
    audit_migration,
    find_coverage_gaps,
    summarize_monthly_changes,
)
from headroom.plans.limits.history import (
    LIMIT_TABLES,
    find_borrowers,
    explode_instruments,
    explode_borrower_instruments,
    unify_history,
)
from headroom.plans.limits.incremental import IntervalStore
from headroom.plans.limits.timeline import (
    build_instrument_limits,
    build_limit_timeline,
    find_overdraft_openings,
    to_scaled_intervals,
)
from headroom.sources.catalog import Sources
from headroom.sources.scratch import create_scratch_folder


def unified_limit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the legacy and primary limit logs, switching systems at each user's cutover.

    One row per retained source row and user, with its ``origin``. Users absent from the primary system are excluded.
    """
    return unify_history(Sources(spark, data_dir))


def limit_changes_by_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per limit change and account of the affected user.

    Overdrafts apply only to current accounts, so ``instrument_id`` is null for other account types.
    """
    sources = Sources(spark, data_dir)
    return explode_instruments(
        unify_history(sources), sources["bank_users"]
    ).selectExpr(
        "user_id",
        "instrument_id",
        "origin",
        "seq",
        "rev_timestamp",
        "end_timestamp",
        "enabled",
        "max_amount_cents",
    )


def originations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date each overdraft was first enabled, per user and instrument.

    Default triggers before this date are ignored.
    """
    borrowers = find_borrowers(Sources(spark, data_dir))
    return explode_borrower_instruments(borrowers).select(
        "user_id", "instrument_id", "creation_date"
    )


def limit_intervals(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    *,
    primary_scale: int | None = None,
) -> DataFrame:
    """Return each user's granted, user-selected and offered limits as validity intervals.

    ``primary_scale`` overrides the policy's scale factor (default 100) for primary-system amounts.
    """
    policy = policy.but(primary_scale=primary_scale)
    return to_scaled_intervals(
        build_limit_timeline(Sources(spark, data_dir)), policy.primary_scale
    )


def enabled_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective limit in euros as validity intervals per user and instrument.

    A disabled or unknown limit is 0. Both interval bounds are inclusive.
    """
    sources = Sources(spark, data_dir)
    return build_instrument_limits(build_limit_timeline(sources), sources["bank_users"])


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per user, which rows the system migration retained and whether the amount jumped at cutover.

    One row per user present in either system. Users without a cutover are excluded from all other jobs.
    """
    return audit_migration(Sources(spark, data_dir))


def limit_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps in limit histories, where a point-in-time lookup would find no limit.

    One row per gap, with its first and last microsecond. A user whose reference date falls in a gap is dropped from
    the dataset.
    """
    return find_coverage_gaps(build_limit_timeline(Sources(spark, data_dir)))


def origination_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile overdraft origination dates between the default snapshot and the modelling dataset.

    The snapshot counts every enabling change, the dataset only those that took effect. One row per user and
    instrument, including null instruments, with an ``outcome`` of same, later or snapshot_only.
    """
    sources = Sources(spark, data_dir)
    join_keys = ["user_id", "instrument_id"]
    origination_dfs = [
        explode_borrower_instruments(find_borrowers(sources)).select(
            *join_keys, "creation_date"
        ),
        find_overdraft_openings(sources),
    ]
    return merge_frames(
        origination_dfs, join_keys, "outer", null_keys_match=True
    ).selectExpr(
        *join_keys,
        "creation_date_x AS snapshot_creation_date",
        "creation_date_y AS dataset_creation_date",
        """CASE WHEN creation_date_y IS NULL THEN 'snapshot_only'
                WHEN creation_date_y = creation_date_x THEN 'same' ELSE 'later' END AS outcome""",
    )


def limit_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many limits were opened, raised, cut and withdrawn each month, and by how much.

    One row per month and change type. Rows that leave the limit unchanged are not counted.
    """
    return summarize_monthly_changes(build_limit_timeline(Sources(spark, data_dir)))
