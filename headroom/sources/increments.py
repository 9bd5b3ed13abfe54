"""Incremental extraction of the warehouse's append-only logs into raw tables, using a high-water mark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import IntegralType, StructType, TimestampNTZType

from headroom.errors import InputError
from headroom.operators.frames import create_local_df
from headroom.session import run_in_parallel
from headroom.sources.files import SharedPath
from headroom.sources.outputs import ParquetOutput
from headroom.sources.schemas import SCHEMAS
from headroom.sources.warehouse import (
    CHECKSUM_MODULUS,
    MONTH_COLUMN,
    MAX_CONCURRENT_RELATIONS,
    Warehouse,
    checksum,
    repartition_by_month,
)

# The monotonically increasing column of each log.
WATERMARK_COLUMNS = {
    "limit_history": "seq",
    "limit_history_legacy": "seq",
    "daily_overdraft": "loaded_at",
    "collection_log": "log_id",
    "ledger_txn": "txn_id",
    "bureau_log": "log_id",
}

RUN_LOG_SCHEMA = "relation string, run_no int, fetched_rows long, high_water_mark long, row_count long, checksum long"

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)


class IncrementalRawTable:
    """An incrementally loaded copy of a relation at ``<folder>/<relation>.parquet``, where `Sources` reads it.

    Each run writes its rows and the new watermark to one partition, which is committed by a rename once complete.
    A failed run therefore leaves the table unchanged and is safe to retry. Concurrent writers are not supported.

    The watermark column must be a non-null integer or timestamp (tracked as microseconds since the epoch). The source
    must be append-only, with no late-arriving rows at or below an earlier watermark; otherwise use a full extract.
    ``by_month`` also partitions the daily snapshots by month, so that lookups can prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        relation: str,
        mark_column: str,
        by_month: bool = False,
    ) -> None:
        column_types = {
            field.name: field.dataType
            for field in StructType.fromDDL(SCHEMAS[relation])
        }
        if not isinstance(
            column_types.get(mark_column), (IntegralType, TimestampNTZType)
        ):
            raise InputError(
                f"{relation} has no whole number or timestamp called {mark_column!r}"
            )
        self.spark = spark
        self.relation = relation
        self.mark_column = mark_column
        self.path = f"{folder}/{relation}.parquet"
        self._partition = (
            MONTH_COLUMN if by_month and relation == "daily_overdraft" else None
        )
        self._columns = list(column_types)
        self._is_timed = isinstance(column_types[mark_column], TimestampNTZType)

    def last_run(self) -> dict[str, Any]:
        """Return the last completed run's log entry (see `RUN_LOG_SCHEMA`). ``run_no`` is 0 before the first run."""
        latest_run_path = SharedPath(self.spark, f"{self.path}/run_no=*").last_match()
        if latest_run_path is None:
            return {"run_no": 0, "high_water_mark": None, "row_count": 0, "checksum": 0}
        metadata = ParquetOutput(self.spark, latest_run_path).note()
        if metadata.pop("mark_column") != self.mark_column:
            raise InputError(
                f"{self.path} was not extracted by {self.mark_column}; start a new copy"
            )
        if metadata.pop("partition") != self._partition:
            raise InputError(
                f"{self.path} must be extracted by month either in every run or in none"
            )
        return metadata

    def catch_up(self, warehouse: Warehouse) -> dict[str, Any]:
        """Append rows above the watermark and return the new `last_run`, without rereading earlier rows."""
        prev_run = self.last_run()
        observation = Observation()
        if not prev_run["run_no"] and any(
            not name.startswith("_")
            for name in SharedPath(self.spark, self.path).names()
        ):
            raise InputError(
                f"{self.path} holds files but no high-water mark; choose another folder"
            )
        if prev_run["high_water_mark"] is None:
            df = warehouse[self.relation]
        else:
            df = warehouse.beyond(
                self.relation,
                self.mark_column,
                self._value_of(prev_run["high_water_mark"]),
            )
        df = df.select(self._columns)
        # Collect metrics in the write stage, after any shuffle, where Spark counts a retried task only once.
        observed_df = (repartition_by_month(df) if self._partition else df).observe(
            observation,
            count("*").alias("rows"),
            count(self.mark_column).alias("marked_rows"),
            F.max(self.mark_column).cast("string").alias("mark"),
            checksum(self._columns),
        )
        output = ParquetOutput(
            self.spark, f"{self.path}/run_no={prev_run['run_no'] + 1:08d}"
        )
        output.promote(
            output.draft(
                observed_df,
                lambda: self._log_entry(prev_run, observation.get),
                self._partition,
            )
        )
        return self.last_run()

    def _log_entry(
        self, prev_run: Mapping[str, Any], metrics: Mapping[str, Any]
    ) -> dict[str, Any]:
        if metrics["marked_rows"] < metrics["rows"]:
            raise InputError(
                f"{self.relation} has rows without {self.mark_column}, which later runs would miss"
            )
        return {
            "relation": self.relation,
            "run_no": prev_run["run_no"] + 1,
            "fetched_rows": metrics["rows"],
            "high_water_mark": (
                self._mark_of(metrics["mark"])
                if metrics["rows"]
                else prev_run["high_water_mark"]
            ),
            "row_count": prev_run["row_count"] + metrics["rows"],
            "checksum": (prev_run["checksum"] + metrics["checksum"]) % CHECKSUM_MODULUS,
            "mark_column": self.mark_column,
            "partition": self._partition,
        }

    def _mark_of(self, text: str) -> int:
        return (
            (datetime.fromisoformat(text) - _EPOCH) // _MICROSECOND
            if self._is_timed
            else int(text)
        )

    def _value_of(self, watermark: int) -> int | datetime:
        return _EPOCH + watermark * _MICROSECOND if self._is_timed else watermark


def extract_increments(
    warehouse: Warehouse,
    folder: str,
    watermark_columns: Mapping[str, str] = WATERMARK_COLUMNS,
    by_month: bool = False,
) -> DataFrame:
    """Create or update each relation's `IncrementalRawTable` and return one `RUN_LOG_SCHEMA` row per relation.

    ``row_count`` and ``checksum`` cover the whole table and match those of a full extract taken at the same time.
    """
    spark = warehouse.spark
    tables = [
        IncrementalRawTable(spark, folder, relation, column, by_month)
        for relation, column in watermark_columns.items()
    ]
    runs = run_in_parallel(
        spark,
        lambda table: table.catch_up(warehouse),
        tables,
        at_once=MAX_CONCURRENT_RELATIONS,
    )
    return create_local_df(spark, RUN_LOG_SCHEMA, (run.values() for run in runs))
