"""Row-level validation for missing owner keys, missing timestamps, and intervals that end before they start."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2


class ValidationRule(NamedTuple):
    """A table's owner columns (at least one must be non-null) and its timestamp, or start and end, columns."""

    owners: tuple[str, ...]
    times: tuple[str, ...]

    def faults(self) -> dict[str, str]:
        """Return the SQL predicate for each validation error, keyed by error name."""
        return {
            "no_owner": " AND ".join(f"{column} IS NULL" for column in self.owners),
            "no_time": " OR ".join(f"{column} IS NULL" for column in self.times),
            "inverted": (
                f"{self.times[-1]} < {self.times[0]}"
                if len(self.times) > 1
                else "false"
            ),
        }

    def any_fault(self) -> str:
        """Return a SQL predicate that matches rows with at least one validation error."""
        return " OR ".join(f"({condition})" for condition in self.faults().values())


VALIDATION_RULES = {
    "limit_history": ValidationRule(("user_id",), ("created",)),
    "limit_history_legacy": ValidationRule(
        ("user_created",), ("rev_timestamp", "end_timestamp")
    ),
    "daily_overdraft": ValidationRule(("user_id",), ("end_time",)),
    "collection_log": ValidationRule(("user_id", "account_id"), ("created",)),
    "arrears": ValidationRule(("user_id",), ("start_in_arrears", "end_in_arrears")),
    "loan_history": ValidationRule(("user_id",), ("rev_timestamp", "end_timestamp")),
    "ledger_txn": ValidationRule(("user_id", "parent_account_key"), ("entry_date",)),
    "bureau_log": ValidationRule(("user_id",), ("requested_on",)),
}

# Columns that can be kilobytes long. Duplicate detection shuffles their SHA-256 hash instead of the value.
LARGE_COLUMNS = ("feature_json",)

# To detect duplicates, a task holds all its distinct rows in memory, at roughly 25 times their Parquet size.
BYTES_PER_TASK = 4 << 20


def find_invalid_rows(table: DataFrame, rule: ValidationRule) -> DataFrame:
    """Return the rows that fail validation, with their error names in a ``faults`` array."""
    error_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in rule.faults().items()
    )
    return table.filter(rule.any_fault()).selectExpr(
        "*", f"array_compact(array({error_exprs})) AS faults"
    )


@contextmanager
def small_tasks(session: SparkSession, tables: Iterable[DataFrame]) -> Iterator[None]:
    """Temporarily size a session's scan and aggregation tasks to about `BYTES_PER_TASK`, or one row group.

    Shuffles get at least one partition per input split of the largest table; AQE coalesces them for smaller tables.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    partitions_key = "spark.sql.shuffle.partitions"
    original_conf = {key: session.conf.get(key) for key in (*size_keys, partitions_key)}
    try:
        for key in size_keys:
            session.conf.set(key, BYTES_PER_TASK)
        session.conf.set(
            partitions_key,
            max(
                int(original_conf[partitions_key]),
                *(table.rdd.getNumPartitions() for table in tables),
            ),
        )
        yield
    finally:
        for key, value in original_conf.items():
            session.conf.set(key, value)


def count_validation_errors(
    table_name: str, table: DataFrame, rule: ValidationRule
) -> DataFrame:
    """Return a one-row summary with a table's counts of rows, exact duplicates and validation errors."""
    error_conditions = {**rule.faults(), "bad_rows": rule.any_fault()}
    return (
        table.groupBy(
            *(
                sha2(column, 256) if column in LARGE_COLUMNS else column
                for column in table.columns
            )
        )
        .agg(expr("count(*) AS copies"))
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(copies), 0) AS total_rows",
            "coalesce(sum(copies - 1), 0) AS repeated_rows",
            *(
                f"coalesce(sum(IF({condition}, copies, 0)), 0) AS {name}"
                for name, condition in error_conditions.items()
            ),
        )
    )
