"""Versioned tables with atomic writes, for data that is upserted or read while being overwritten.

Spark's overwrite mode deletes the old files before it writes the new ones, so an interrupted job would leave
no table. Here every write goes to a new folder under ``<table>/data``, and is then committed by a numbered
metadata record in ``<table>/versions`` that lists the table's folders. Nothing is ever deleted or renamed
in bulk. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    expr,
    from_json,
    get,
    lit,
    struct,
    trunc,
)
from pyspark.sql.types import StructType

from headroom.operators.frames import estimate_num_partitions, num_partitions_for_count
from headroom.operators.joins import lookup_join
from headroom.sources.files import SharedPath
from headroom.sources.scratch import staged

logger = logging.getLogger(__name__)

# Number of small writes that triggers compaction, so that streaming writes do not degrade read performance.
FOLD_EVERY = 16

# In a file sorted by day every key recurs daily. If Parquet's dictionary overflows, keys fall back to plain encoding.
DICTIONARY_BYTES = 16 << 20


class VersionLog:
    """Commit log of a stored table or model. The highest-numbered record is the current version."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def latest(self) -> dict[str, Any]:
        """Return the current version record, or an empty dict if nothing has been committed."""
        latest_path = SharedPath(
            self.spark, f"{self.path}/versions/*.json"
        ).last_match()
        return (
            json.loads(SharedPath(self.spark, latest_path).read_text())
            if latest_path
            else {}
        )

    def publish(self, previous: dict[str, Any], **record: Any) -> None:
        """Commit a record as the version after ``previous``; fail if another job has already committed that version."""
        version_number = previous.get("number", 0) + 1
        payload = json.dumps({**record, "number": version_number}, indent=1)
        SharedPath(
            self.spark, f"{self.path}/versions/{version_number:010d}.json"
        ).publish_text(payload)
        logger.info("published version %d of %s", version_number, self.path)

    @staticmethod
    def new_folder() -> str:
        """Return a unique data folder path, relative to the table root."""
        return f"data/{uuid.uuid4().hex}"


class VersionedTable:
    """A table that is overwritten atomically.

    Keyword arguments of a write are stored as that version's commit metadata (see `note`), for example the
    run or the micro-batch that wrote it.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_rows_per_file: int | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self._options = (
            {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        )
        self._versions = VersionLog(spark, path)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._versions.latest())

    def note(self) -> dict[str, Any]:
        """Return the metadata of the latest commit, or an empty dict if there is none."""
        return self._versions.latest().get("note", {})

    def read(self) -> DataFrame:
        """Return a snapshot of the current version; later writes do not affect the returned DataFrame."""
        version = self._current()
        df = self._scan(version, version["folders"])
        if "upserted_by" not in version:
            return df
        return _keep_latest_writes(
            df, self._scan(version, version["folders"][1:]), version["upserted_by"]
        )

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``df``."""
        self._publish(self._versions.latest(), df, [self._write(df)], note)

    def folders(self) -> list[str]:
        """List the Parquet folders of the current version, for readers other than Spark."""
        return [f"{self.path}/{folder}" for folder in self._current()["folders"]]

    def unused_folders(self) -> list[str]:
        """List the folders of superseded versions and uncommitted writes. Expire them only while no job is writing."""
        referenced = {
            folder.split("/")[1]
            for folder in self._versions.latest().get("folders", [])
        }
        existing = SharedPath(self.spark, f"{self.path}/data").names()
        return [
            f"{self.path}/data/{name}" for name in existing if name not in referenced
        ]

    def _current(self) -> dict[str, Any]:
        version = self._versions.latest()
        if not version:
            raise FileNotFoundError(f"no table has been stored at {self.path}")
        return version

    def _scan(self, version: dict[str, Any], folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(StructType.fromJson(version["schema"])).parquet(
            *paths
        )

    def _write(self, df: DataFrame, partition_by: str | None = None) -> str:
        folder = self._versions.new_folder()
        df.write.options(**self._options).parquet(
            f"{self.path}/{folder}", partitionBy=partition_by
        )
        return folder

    def _publish(
        self,
        previous: dict[str, Any],
        df: DataFrame,
        folders: list[str],
        note: dict,
        **extra: Any,
    ) -> None:
        self._versions.publish(
            previous, folders=folders, note=note, schema=df.schema.jsonValue(), **extra
        )


class AppendOnlyTable(VersionedTable):
    """An append-only table. Its folders are compacted, `FOLD_EVERY` at a time, and then never rewritten."""

    def append(self, df: DataFrame, **note: Any) -> None:
        """Append rows to the table, creating it if it does not exist."""
        version = self._versions.latest()
        folders = version.get("folders", [])
        num_compacted = version.get("merged", 0)
        if len(folders) - num_compacted + 1 >= FOLD_EVERY:
            df = (
                self._scan(version, folders[num_compacted:])
                .unionByName(df)
                .hint("rebalance")
            )
            folders = folders[:num_compacted]
            num_compacted = num_compacted + 1
        self._publish(
            version, df, [*folders, self._write(df)], note, merged=num_compacted
        )


class DailyTable(VersionedTable):
    """A large table that supports overwriting individual days of a non-null date column.

    Each write is partitioned by month to avoid small files. The version record maps each day to the write that
    contains it. Within a month, files are range-partitioned by ``keys`` and span all days.
    """

    def __init__(
        self, spark: SparkSession, path: str, date_column: str, keys: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.date_column = date_column
        self.keys = list(keys)
        self._options["parquet.dictionary.page.size"] = DICTIONARY_BYTES

    def replace(self, df: DataFrame, **note: Any) -> None:
        """Overwrite the table with ``df``."""
        partitioned_df = self._laid_out(df, estimate_num_partitions(df))
        self._rewrite(
            {**self._versions.latest(), "days": {}},
            partitioned_df,
            self._days_of(df),
            note,
        )

    def merge(
        self, incoming_df: DataFrame, resolve: Callable[[DataFrame], DataFrame]
    ) -> list[date]:
        """Rewrite the days present in ``incoming_df``, and return those days.

        ``resolve`` receives the existing and incoming rows of those days, with a ``month`` column, and returns the rows
        to keep. Its input is already partitioned for the write, so grouping by month, day and keys needs no shuffle.
        """
        version = self._versions.latest()
        observation = Observation()
        # Collect the row count and days during the staging write. The struct stops collect_set dropping a null day.
        distinct_days = collect_set(struct(self.date_column))
        incoming_df = incoming_df.observe(
            observation, F.count("*").alias("rows"), distinct_days.alias("days")
        )
        with staged(self.spark, incoming_df, "delivery", **self._options) as df:
            count, days = observation.get["rows"], sorted(
                day for (day,) in observation.get["days"]
            )
            if version:
                existing_df = self.read_days(days)
                df, count = existing_df.unionByName(df), count + existing_df.count()
            self._rewrite(
                version,
                resolve(
                    self._laid_out(df, num_partitions_for_count(self.spark, count))
                ),
                days,
            )
        return days

    def read(self) -> DataFrame:
        """Return a snapshot of the current version; later writes do not affect the returned DataFrame."""
        version = self._current()
        return self._read_placed(version, version["days"])

    def read_days(self, days: Sequence[date]) -> DataFrame:
        """Return the rows of the given days, scanning only the folders that contain them."""
        version = self._current()
        locations = version["days"]
        return self._read_placed(
            version, {day: locations[day] for day in map(str, days) if day in locations}
        )

    def _read_placed(
        self, version: dict[str, Any], locations: dict[str, list]
    ) -> DataFrame:
        """Read each day from its ``[write number, folder]`` location. A folder may hold stale rows for other days."""
        df = self._scan(version, sorted({folder for _, folder in locations.values()}))
        if not locations:
            return df.drop("_write_no")
        start, end = (
            date.fromisoformat(day) for day in (min(locations), max(locations))
        )
        date_range = (
            str(start + timedelta(offset)) for offset in range((end - start).days + 1)
        )
        write_nos = from_json(
            lit(json.dumps([locations.get(day, [None])[0] for day in date_range])),
            "array<int>",
        )
        is_current = col("_write_no") == get(
            write_nos, datediff(self.date_column, lit(start))
        )
        return df.filter(col(self.date_column).between(start, end) & is_current).drop(
            "_write_no"
        )

    def _days_of(self, df: DataFrame) -> list[date]:
        return sorted(
            day for (day,) in df.select(self.date_column).distinct().collect()
        )

    def _with_month(self, df: DataFrame) -> DataFrame:
        return (
            df
            if "month" in df.columns
            else df.withColumn("month", trunc(self.date_column, "MM"))
        )

    def _laid_out(self, df: DataFrame, num_partitions: int) -> DataFrame:
        with_month_df = self._with_month(df.drop("month"))
        return with_month_df.repartitionByRange(
            num_partitions, "month", *self.keys, self.date_column
        )

    def _rewrite(
        self,
        version: dict[str, Any],
        df: DataFrame,
        days: list[date],
        note: dict | None = None,
    ) -> None:
        write_no = version.get("number", 0)
        df = df.withColumn("_write_no", lit(write_no))
        folder = self._write(
            self._with_month(df).sortWithinPartitions("month", self.date_column),
            "month",
        )
        written_dirs = SharedPath(self.spark, f"{self.path}/{folder}").names()
        month_dirs = {str(day): f"month={day.replace(day=1)}" for day in days}
        locations = {
            day: location
            for day, location in version.get("days", {}).items()
            if day not in month_dirs
        }
        locations |= {
            day: [write_no, f"{folder}/{month}"]
            for day, month in month_dirs.items()
            if month in written_dirs
        }
        folders = sorted({folder for _, folder in locations.values()})
        self._publish(version, df.drop("month"), folders, note or {}, days=locations)


class KeyedTable(VersionedTable):
    """A merge-on-read table for updates spread across the key space: an upsert writes only the changes.

    Keys must be non-null. A key may have several rows, which an upsert replaces together. Reads return the latest
    write of each key, and after `FOLD_EVERY` upserts the table is compacted into a single folder.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, **note: Any
    ) -> None:
        """Replace the rows of every key in ``df``, and delete the keys in ``removed`` that are not in ``df``."""
        version = self._versions.latest()
        if not version:
            self.replace(df, **note)
            return
        write_no_expr = f"{len(version['folders'])} AS _write_no"
        changes_df = df.selectExpr("*", write_no_expr, "false AS _removed")
        if removed is not None:
            tombstones_df = removed.selectExpr(
                *self.key, write_no_expr, "true AS _removed"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._publish(
            version,
            changes_df,
            [*version["folders"], self._write(changes_df)],
            note,
            upserted_by=self.key,
        )
        if len(version["folders"]) >= FOLD_EVERY:
            self.replace(self.read(), **note)


def _keep_latest_writes(
    df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Keep the rows of each key's latest upsert, or its base rows (null ``_write_no``) if it was never upserted."""
    latest_df = changes_df.groupBy(*key).agg(expr("max(_write_no) AS _newest"))
    current_df = lookup_join(df, latest_df, key, "left").filter(
        "_write_no <=> _newest AND _removed IS NOT TRUE"
    )
    return current_df.selectExpr(
        *(name for name in df.columns if name not in ("_write_no", "_removed"))
    )
