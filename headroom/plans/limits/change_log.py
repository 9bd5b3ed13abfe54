"""Change log of ingested limit changes, organized so that each batch reads only the history it can affect.

To recompute a user's history from a given timestamp, a job needs all later changes and the one in effect just
before, which may be years old. Changes are therefore stored by when they were superseded, not when they were made:

- ``latest`` holds each user's latest change, which is the only state needed to process in-order changes.
- ``superseded`` holds the rest, each with an ``ended_by`` date by which a later change had replaced it. That date
  increases across batches, so Parquet min/max statistics can skip everything that ended before a backdated change.
  It is a date because Spark does not use those statistics for ``TIMESTAMP_NTZ`` columns.

A backdated change can only end its predecessor sooner, so ``ended_by`` stays a valid upper bound and is never updated.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from headroom.operators.joins import bloom_prefilter, lookup_join, union_all
from headroom.operators.ranking import first_per_group
from headroom.sources.scratch import staged
from headroom.sources.tables import KeyedTable, AppendOnlyTable

_USER = ["user_id"]
_LAST_FIRST = "created DESC, seq DESC"


class ChangeLog:
    """The ``limit_history`` rows ingested so far, stored in ``folder``. A row that is logged twice counts once."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.latest = KeyedTable(spark, f"{folder}/latest", _USER)
        self.superseded = AppendOnlyTable(spark, f"{folder}/superseded")

    @contextmanager
    def record(self, batch: DataFrame) -> Iterator[DataFrame]:
        """Write a batch to the log and yield the part of the history that must be recomputed.

        For each user in the batch, this is every change from their earliest incoming one onward, plus the preceding
        change, flagged ``is_anchor``. This avoids reprocessing a pooled user's long history with every batch.
        Rows with a null ``user_id`` or ``created`` are ignored. After a failure at any point, retry the same batch.
        """
        batch = batch.filter("user_id IS NOT NULL AND created IS NOT NULL")
        with staged(self.spark, self._with_latest(batch), "delivery") as recent_changes:
            user_bounds = recent_changes.groupBy(*_USER).agg(
                expr("min(created) FILTER (WHERE is_new) AS since"),
                expr("max(created) FILTER (WHERE NOT is_new) AS known_until"),
                expr("max(struct(created, seq)) AS last"),
            )
            recent_changes = lookup_join(recent_changes, user_bounds, _USER)
            history = union_all([recent_changes, *self._reached_back_to(user_bounds)])
            history = history.selectExpr(*batch.columns, "created < since AS is_anchor")
            anchors = first_per_group(history.filter("is_anchor"), _USER, _LAST_FIRST)
            with staged(
                self.spark,
                history.filter("NOT is_anchor").unionByName(anchors),
                "changes",
            ) as affected:
                self._file(recent_changes, batch.columns)
                yield affected

    def superseded_since(self, day: date) -> DataFrame:
        """Return the changes that may have been superseded on or after ``day``, skipping older files."""
        return self.superseded.read().filter(f"ended_by >= DATE '{day}'")

    def _with_latest(self, batch: DataFrame) -> DataFrame:
        """Union the batch with its users' latest logged changes. Other users are filtered out before any shuffle."""
        incoming = batch.withColumn("is_new", lit(True))
        if not self.latest.exists():
            return incoming
        users = batch.select(*_USER).distinct()
        existing = lookup_join(
            bloom_prefilter(self.latest.read(), users, _USER), users, _USER, "left_semi"
        )
        return incoming.unionByName(existing.withColumn("is_new", lit(False)))

    def _reached_back_to(self, user_bounds: DataFrame) -> list[DataFrame]:
        """Return the superseded changes that backdated changes can affect, or an empty list if none is backdated."""
        backdated_users = user_bounds.filter("since <= known_until").select(
            *_USER, "since"
        )
        (earliest_date,) = backdated_users.selectExpr("date(min(since))").first()
        if earliest_date is None:
            return []
        candidates = bloom_prefilter(
            self.superseded_since(earliest_date), backdated_users, _USER
        )
        return [
            lookup_join(candidates, backdated_users, _USER).filter(
                "ended_by >= date(since)"
            )
        ]

    def _file(self, recent_changes: DataFrame, columns: list[str]) -> None:
        """Append to ``superseded`` before upserting ``latest``, so a failure between the writes loses no changes."""
        is_latest = expr("struct(created, seq) = last")
        newly_superseded = recent_changes.filter(~is_latest).selectExpr(
            *columns, "date(last.created) AS ended_by"
        )
        self.superseded.append(newly_superseded.sortWithinPartitions("ended_by"))
        self.latest.upsert(
            first_per_group(
                recent_changes.filter(is_latest), _USER, _LAST_FIRST
            ).select(*columns)
        )
