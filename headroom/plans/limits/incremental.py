"""Incremental updates of the limit interval history, including back-dated changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import DEFAULT_POLICY
from headroom.plans.limits.change_log import ChangeLog
from headroom.plans.limits.timeline import build_limit_timeline, to_scaled_intervals
from headroom.sources.catalog import Sources
from headroom.sources.tables import KeyedTable


class IntervalStore:
    """Interval history stored in ``folder``. Each batch rewrites only the intervals it may affect."""

    def __init__(
        self,
        sources: Sources,
        folder: str,
        primary_scale: int = DEFAULT_POLICY.primary_scale,
    ) -> None:
        self.sources = sources
        self.primary_scale = primary_scale
        self.changes = ChangeLog(sources.spark, f"{folder}/changes")
        self.intervals = KeyedTable(
            sources.spark, f"{folder}/intervals", ["user_id", "rev_timestamp"]
        )

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of ``limit_history`` rows. Idempotent: previously ingested rows have no effect.

        A user without an anchor row has a new cutover, so their legacy intervals are deleted and recomputed.
        """
        with self.changes.record(batch) as affected_changes:
            anchor_flags = affected_changes.groupBy("user_id").agg(
                expr("bool_or(is_anchor) AS anchored")
            )
            new_cutover_users = self.sources["bank_users"].join(
                anchor_flags.filter("NOT anchored"), "user_id", "left_semi"
            )
            timeline = build_limit_timeline(
                self.sources.replacing(
                    limit_history=affected_changes, bank_users=new_cutover_users
                )
            )
            stale_legacy_rows = self.sources["limit_history_legacy"].join(
                new_cutover_users, "user_created"
            )
            self.intervals.upsert(
                to_scaled_intervals(timeline, self.primary_scale),
                removed=stale_legacy_rows,
            )
