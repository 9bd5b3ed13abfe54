"""Entry points for repayment plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.plans.limits.history import LIMIT_TABLES
from headroom.plans.limits.timeline import find_overdraft_openings
from headroom.plans.repayment.agreements import (
    PLAN_TABLES,
    get_plan_loans,
    get_plan_records,
    tag_products,
)
from headroom.plans.repayment.balances import (
    compute_daily_debt,
    find_overlapping_revisions,
    build_revision_spans,
)
from headroom.plans.repayment.tracker import (
    filter_valid_rows,
    parse_tracker,
    publish_tracker,
)
from headroom.sources.catalog import Sources
from headroom.sources.outputs import ParquetOutput
from headroom.sources.scratch import materialize, create_scratch_folder
from headroom.sources.sheet import read_sheet


def plan_tracker_ingest(
    spark: SparkSession,
    data_dir: str | None = None,
    sheet: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Publish the manual plans to ``folder``, quarantine malformed records, and return every record's parse result.

    Records are read from ``sheet``, a CSV file with a header, if given, and otherwise from the source table.
    """
    records = (
        read_sheet(spark, sheet) if sheet else Sources(spark, data_dir)["plan_tracker"]
    )
    parsed = materialize(parse_tracker(records), "records")
    folder = folder or create_scratch_folder(spark, "tracker")
    publish_tracker(
        parsed,
        ParquetOutput(spark, f"{folder}/published"),
        ParquetOutput(spark, f"{folder}/quarantine"),
    )
    return parsed.drop("csv_record")


def repayment_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every user's repayment plans from the tracker, the collections system and the loan book.

    Returns one row per user, plan type and date.
    """
    return _get_distinct_plans(Sources(spark, data_dir))


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each overdraft with its user's repayment plans, or as a plain overdraft if there are none.

    Returns one row per user, instrument and plan. The product determines where the exposure at default is looked up.
    """
    sources = Sources(spark, data_dir)
    sources.require(*LIMIT_TABLES, *PLAN_TABLES, "plan_tracker")
    overdrafts = find_overdraft_openings(sources)
    return tag_products(overdrafts, _get_distinct_plans(sources))


def plan_balances(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each user's daily debt on repayment-plan loans.

    Debt sums principal, interest, fees and penalties. Revisions are not deduplicated; see `doubled_loan_revisions`.
    """
    return compute_daily_debt(
        build_revision_spans(get_plan_loans(Sources(spark, data_dir)), policy)
    )


def doubled_loan_revisions(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find loans whose debt is double-counted on some days. Their users are candidates for the exclusion list."""
    return find_overlapping_revisions(
        build_revision_spans(Sources(spark, data_dir)["loan_history"], policy)
    )


def _get_distinct_plans(sources: Sources) -> DataFrame:
    sources.require(*PLAN_TABLES, "plan_tracker")
    return get_plan_records(
        sources, filter_valid_rows(parse_tracker(sources["plan_tracker"]))
    ).distinct()
