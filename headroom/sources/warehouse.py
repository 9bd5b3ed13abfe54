"""Extract source tables and query results from the warehouse to Parquet."""

from __future__ import annotations

import logging
import os
import re
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, from_json, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from headroom.errors import InputError
from headroom.operators.joins import union_all
from headroom.session import run_in_parallel
from headroom.sources.catalog import Sources
from headroom.sources.ranges import build_range_predicates, to_jdbc_literal
from headroom.sources.schemas import DAY_PARTITION_EXPRS, SCHEMAS
from headroom.sources.scratch import create_scratch_folder

logger = logging.getLogger(__name__)

# The column used to range-partition each large table for parallel JDBC reads.
SPLIT_COLUMNS = {
    "bank_users": "user_created",
    "limit_history": "seq",
    "limit_history_legacy": "seq",
    "daily_overdraft": "loaded_at",
    "collection_log": "log_id",
    "insolvency": "case_id",
    "arrears": "start_in_arrears",
    "loan_history": "rev_timestamp",
    "ledger_txn": "txn_id",
    "bureau_log": "log_id",
    "plan_tracker": "line_no",
}

# Together with the number of connections per relation, this limits the load on the warehouse.
MAX_CONCURRENT_RELATIONS = 4

CHECKSUM_MODULUS = 2**62

# The partition column of daily snapshots that are extracted by month.
MONTH_COLUMN = "end_month"


class Warehouse(Protocol):
    """Interface for reading source tables by name, in full or above a watermark, and running SQL over them."""

    spark: SparkSession

    def __getitem__(self, name: str) -> DataFrame: ...

    def beyond(self, name: str, column: str, watermark: object) -> DataFrame: ...

    def sql(self, query: str) -> DataFrame: ...


class JdbcWarehouse:
    """A database that executors read over JDBC, in range partitions of roughly equal size, one per connection.

    Credentials come from the ``WAREHOUSE_USER`` and ``WAREHOUSE_PASSWORD`` environment variables, which keeps
    them out of config files and URLs. Array and struct columns are expected as JSON strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        connections: int = 16,
        environment: Mapping[str, str] = os.environ,
    ) -> None:
        missing = [
            name
            for name in ("WAREHOUSE_USER", "WAREHOUSE_PASSWORD")
            if name not in environment
        ]
        if missing:
            raise InputError(f"the environment lacks {' and '.join(missing)}")
        self.spark = spark
        self.url = url
        self.connections = connections
        self._properties = {
            "user": environment["WAREHOUSE_USER"],
            "password": environment["WAREHOUSE_PASSWORD"],
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
        }

    def __getitem__(self, name: str) -> DataFrame:
        return _select_declared_columns(self._read(name, SPLIT_COLUMNS.get(name)), name)

    def beyond(self, name: str, column: str, watermark: object) -> DataFrame:
        """Read the rows whose ``column`` exceeds a numeric or timestamp watermark, filtering in the database."""
        subquery = f'(SELECT * FROM {name} WHERE "{column}" > {to_jdbc_literal(watermark)}) newer'
        return _select_declared_columns(self._read(subquery, column), name)

    def sql(self, query: str, split_by: str | None = None) -> DataFrame:
        """Run a query in the database, using its native SQL dialect.

        ``split_by``, or else a ``-- split by: <column>`` line in the query, names the numeric, date or timestamp
        column used to partition the read.
        """
        if split_by is None and (
            match := re.search(r"^-- split by: (\w+)\s*$", query, re.MULTILINE)
        ):
            split_by = match[1]
        if split_by is None:
            logger.warning(
                "a query names no column to split by, so its whole result passes through one task"
            )
        return self._read(f"(\n{query.strip().rstrip(';')}\n) pulled", split_by)

    def _read(self, relation: str, split_by: str | None) -> DataFrame:
        predicates = (
            build_range_predicates(
                self._ask, relation, f'"{split_by}"', self.connections
            )
            if split_by
            else None
        )
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._properties
        )

    def _ask(self, query: str) -> list:
        return self.spark.read.jdbc(
            self.url, f"({query}) asked", properties=self._properties
        ).collect()


def open_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Open a warehouse from a ``jdbc:`` URL, or from a folder of tables unloaded as Parquet."""
    return (
        JdbcWarehouse(spark, location)
        if location.startswith("jdbc:")
        else Sources(spark, location)
    )


def extract(
    warehouse: Warehouse,
    folder: str,
    tables: Sequence[str] = tuple(SCHEMAS),
    sql_files: Sequence[str] = (),
    by_month: bool = False,
) -> DataFrame:
    """Copy tables and the results of SQL files to ``<folder>/<name>.parquet``, where `Sources` reads them.

    An extract is an immutable snapshot of the warehouse, so each one needs a new folder and never overwrites.
    Returns a manifest of what was written: ``relation``, ``row_count``, and an order-independent ``checksum``
    of the rows, which shows whether a table changed between two extracts.
    ``by_month`` partitions the daily snapshots by month, so that lookups can use partition pruning.
    """
    queries = {
        Path(file).stem: Path(file).read_text(encoding="utf-8") for file in sql_files
    }
    names = [*tables, *queries]
    if not names or len(set(names)) < len(tables) + len(sql_files):
        raise ValueError(
            f"an extract needs at least one relation, and no name twice: {names}"
        )

    def extract_relation(name: str) -> DataFrame:
        df = (
            warehouse.sql(queries[name])
            if name in queries
            else warehouse[name].drop(*DAY_PARTITION_EXPRS)
        )
        path = f"{folder}/{name}.parquet"
        if by_month and name == "daily_overdraft" and not df.isEmpty():
            repartition_by_month(df).write.parquet(path, partitionBy=MONTH_COLUMN)
        else:
            df.write.parquet(path)
        written_df = warehouse.spark.read.schema(df.schema).parquet(path)
        return written_df.select(
            lit(name).alias("relation"),
            expr("count(*) AS row_count"),
            checksum(df.columns),
        )

    return union_all(
        run_in_parallel(
            warehouse.spark, extract_relation, names, at_once=MAX_CONCURRENT_RELATIONS
        )
    )


def extract_warehouse(
    spark: SparkSession,
    location: str,
    folder: str | None = None,
    tables: Sequence[str] = tuple(SCHEMAS),
    sql_files: Sequence[str] = (),
    by_month: bool = False,
) -> DataFrame:
    """Extract from the warehouse at ``location`` into ``folder``, and return the manifest."""
    folder = folder or create_scratch_folder(spark, "extract")
    return extract(open_warehouse(spark, location), folder, tables, sql_files, by_month)


def checksum(columns: Sequence[str]) -> Column:
    """Return the sum of the row hashes. Partial checksums add up to the total checksum, modulo `CHECKSUM_MODULUS`."""
    row_hash = xxhash64(*(f"`{name}`" for name in columns)).cast("decimal(20,0)")
    return (
        pmod(coalesce(F.sum(row_hash), lit(0)), lit(CHECKSUM_MODULUS))
        .cast("long")
        .alias("checksum")
    )


def repartition_by_month(snapshots_df: DataFrame) -> DataFrame:
    """Add `MONTH_COLUMN` to daily snapshots and rebalance by it, so each partition gets a few well-sized files."""
    month = expr(DAY_PARTITION_EXPRS[MONTH_COLUMN].format(day="date(end_time)"))
    return snapshots_df.withColumn(MONTH_COLUMN, month).hint("rebalance", MONTH_COLUMN)


def _select_declared_columns(df: DataFrame, name: str) -> DataFrame:
    columns = [
        (
            from_json(field.name, field.dataType).alias(field.name)
            if isinstance(field.dataType, (ArrayType, StructType))
            else col(field.name).cast(field.dataType).alias(field.name)
        )
        for field in StructType.fromDDL(SCHEMAS[name])
    ]
    return df.select(*columns)
