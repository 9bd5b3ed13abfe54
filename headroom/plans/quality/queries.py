"""Entry points for source data quality checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.operators.joins import union_all
from headroom.plans.quality.faults import (
    VALIDATION_RULES,
    count_validation_errors,
    find_invalid_rows,
    small_tasks,
)
from headroom.plans.quality.files import audit_files
from headroom.plans.quality.keys import find_heavy_users, find_orphans
from headroom.session import copy_session, run_in_parallel
from headroom.sources.catalog import Sources
from headroom.sources.footers import literal_path
from headroom.sources.outputs import ParquetOutput
from headroom.sources.schemas import SCHEMAS
from headroom.sources.scratch import materialize, create_scratch_folder


def source_validation(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Count each source's duplicate and invalid rows, and write the invalid ones to ``<quarantine>/<table>``."""
    session = copy_session(spark)
    sources = Sources(session, data_dir)
    sources.require(*VALIDATION_RULES)
    quarantine = quarantine or create_scratch_folder(spark, "quarantine")
    with small_tasks(session, [sources[name] for name in VALIDATION_RULES]):
        counts = union_all(
            count_validation_errors(name, sources[name], rule)
            for name, rule in VALIDATION_RULES.items()
        )
        report = materialize(counts, "faults")
    invalid_counts = dict(report.select("table_name", "bad_rows").collect())

    def quarantine_invalid_rows(name: str) -> None:
        # Skip rescanning a clean table, but still clear its previous quarantine output.
        candidates = (
            sources[name] if invalid_counts[name] else sources[name].filter("false")
        )
        ParquetOutput(spark, f"{quarantine}/{name}").replace(
            find_invalid_rows(candidates, VALIDATION_RULES[name])
        )

    run_in_parallel(spark, quarantine_invalid_rows, VALIDATION_RULES)
    # Re-read the report so that it is bound to the caller's session.
    return spark.read.schema(report.schema).parquet(
        *map(literal_path, report.inputFiles())
    )


def source_file_audit(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(SCHEMAS)
) -> DataFrame:
    """List every source file with its missing or mistyped columns or, if valid, its row count and all-null columns.

    Other jobs fail on a table with an invalid file. This job reports all files that need to be redelivered.
    """
    sources = Sources(spark, data_dir)
    return union_all(
        run_in_parallel(spark, lambda table: audit_files(sources, table), tables)
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users, accounts, clients, loans and loan names that are referenced but have no parent record.

    Returns one row per table, column and key. Joins on these keys silently drop rows.
    """
    return find_orphans(Sources(spark, data_dir))


def heavy_users(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Detect pooled and technical users by their disproportionate share of a log table's rows.

    Returns one row per table and user with at least ``share`` of the table's rows.
    """
    return find_heavy_users(Sources(spark, data_dir), share)
