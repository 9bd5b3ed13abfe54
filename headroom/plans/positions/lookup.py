"""Position lookups by user and date, backed by the raw snapshots or a bucketed table."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, greatest, struct, unix_millis

from headroom.errors import InputError
from headroom.plans.positions.daily import (
    PRECEDENCE,
    day_rows,
    explode_months,
    lookup_positions_between,
    lookup_positions_on,
    deduplicate_snapshots_by_month,
)
from headroom.sources.catalog import Sources
from headroom.sources.files import list_data_files, summarize_files
from headroom.sources.named import BucketedTable

# Target bytes of source snapshots per bucket, and the maximum bucket count that Spark allows.
# Each bucket is sorted by a single task, which needs roughly 40 times the target size.
BUCKET_BYTES, MOST_BUCKETS = 8 << 20, 100_000


class PositionLookup(Protocol):
    """Looks up positions for the rows of ``requests`` (a few per ``user_id``), keeping their other columns."""

    def on(self, requests: DataFrame) -> DataFrame:
        """Return the position, if any, for each distinct ``user_id`` and ``position_date``."""

    def between(self, requests: DataFrame, first_day: str, last_day: str) -> DataFrame:
        """Return each requested user's positions between two SQL date expressions, inclusive."""


class SnapshotLookup:
    """Looks up positions in raw snapshots. Needs no setup, but shuffles and deduplicates candidates on every call."""

    def __init__(self, sources: Sources) -> None:
        self._sources = sources

    def on(self, requests: DataFrame) -> DataFrame:
        """Return the position, if any, for each distinct ``user_id`` and ``position_date``."""
        return lookup_positions_on(self._sources["daily_overdraft"], requests)

    def between(self, requests: DataFrame, first_day: str, last_day: str) -> DataFrame:
        """Return each requested user's positions between two SQL date expressions, inclusive."""
        return lookup_positions_between(
            self._sources["daily_overdraft"], requests, first_day, last_day
        )


class BucketedPositionLookup(BucketedTable):
    """All positions, bucketed and sorted by user and month, so that lookups of any size avoid shuffling the table.

    Including the month in the key spreads the skewed pooled user across buckets and caps matches per key at 31.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, ["user_id", "_month"], then_by=["position_date"])

    def refresh(self, sources: Sources) -> None:
        """Sync the table with the snapshot files.

        If files were only added, the refresh is incremental and only those are read and shuffled. The table is fully
        rebuilt if a previously loaded file has changed, or if the data has outgrown the bucket count.
        """
        if "daily_overdraft" in sources.given:
            raise InputError(
                "positions by user follow the files of a source folder, and cannot follow a DataFrame"
            )
        files = list_data_files(self.spark, sources.path("daily_overdraft"))
        metadata = self.note()
        fingerprint, n_bytes, latest_mtime = summarize_files(files)
        if metadata.get("files") == fingerprint:
            return
        # Open the source after listing its files, so that no file is recorded as loaded without being read.
        snapshots = Sources(self.spark, sources.folder)["daily_overdraft"]
        required_buckets = min(n_bytes // BUCKET_BYTES + 1, MOST_BUCKETS)
        loaded_files = files.filter(col("modified") <= metadata.get("newest"))
        if required_buckets <= 2 * self.n_buckets() and summarize_files(
            loaded_files
        ).fingerprint == metadata.get("files"):
            new_snapshots = snapshots.filter(
                unix_millis("_metadata.file_modification_time") > metadata["newest"]
            )
            updates = deduplicate_snapshots_by_month(
                day_rows(new_snapshots), self.n_buckets()
            )
            self.rewrite(
                lambda existing: self._merged(existing, updates),
                files=fingerprint,
                newest=latest_mtime,
            )
        else:
            n_buckets = max(
                required_buckets, self.spark.sparkContext.defaultParallelism
            )
            positions = deduplicate_snapshots_by_month(day_rows(snapshots), n_buckets)
            self.replace(positions, n_buckets, files=fingerprint, newest=latest_mtime)

    def on(self, requests: DataFrame) -> DataFrame:
        """Return the position, if any, for each distinct ``user_id`` and ``position_date``."""
        # An equality predicate would make the day a third join key, and Spark would shuffle the table by all three.
        return self.between(
            requests.withColumnRenamed("position_date", "_day"), "_day", "_day"
        ).drop("_day")

    def between(self, requests: DataFrame, first_day: str, last_day: str) -> DataFrame:
        """Return each requested user's positions between two SQL date expressions, inclusive."""
        request_months = requests.selectExpr(
            "*", f"{explode_months(first_day, last_day)} AS _month"
        )
        candidates = self.read().join(request_months, self.keys)
        return candidates.filter(
            f"position_date BETWEEN {first_day} AND {last_day}"
        ).drop("_month")

    def _merged(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Merge updates into the existing positions, keeping the highest `PRECEDENCE` for each user and day."""
        old, new = (
            df.select(
                *self.keys,
                col("position_date").alias(f"{side}_day"),
                struct(*PRECEDENCE).alias(side),
            )
            for side, df in (("old", existing), ("new", updates))
        )
        join_condition = [
            *(old[key] == new[key] for key in self.keys),
            expr("old_day BETWEEN new_day AND new_day"),
        ]
        merged = old.join(new, join_condition, "outer").select(
            *(coalesce(old[key], new[key]).alias(key) for key in self.keys),
            coalesce("old_day", "new_day").alias("position_date"),
            *(greatest("old", "new")[name].alias(name) for name in PRECEDENCE),
        )
        return merged.select(existing.columns)


def open_lookup(sources: Sources, table_path: str | None = None) -> PositionLookup:
    """Return the refreshed `BucketedPositionLookup` at ``table_path``, or a `SnapshotLookup` if no path is given."""
    if table_path is None:
        return SnapshotLookup(sources)
    table = BucketedPositionLookup(sources.spark, table_path)
    table.refresh(sources)
    return table
