"""Streaming jobs that consume ``limit_history``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from headroom.plans.limits.change_log import ChangeLog
from headroom.plans.limits.history import EFFECTIVE_LIMIT, get_primary_changes
from headroom.plans.limits.timeline import find_primary_increases
from headroom.sources.tables import KeyedTable
from headroom.streaming.job import StreamJob


class CurrentLimits(StreamJob):
    """Maintains each user's latest limit. The state store holds one row per user."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/limits", ["user_id"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Track the latest change by event time, so that a backdated change never overwrites a newer one."""
        change_struct = f"struct(rev_timestamp AS changed_at, seq, enabled, {EFFECTIVE_LIMIT} AS limit_cents)"
        return (
            get_primary_changes(stream_df)
            .groupBy("user_id")
            .agg(expr(f"max({change_struct}) AS last"))
            .selectExpr(
                "user_id",
                "last.seq",
                "last.changed_at",
                "last.enabled",
                "last.limit_cents",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the users who had a change in the batch."""
        self.table.upsert(batch_df)


class LimitIncreases(StreamJob):
    """Maintains a table of all limit increases.

    A backdated change can insert, update or retract an increase anywhere in a user's history. That history may be
    too large for one state store entry, so the changes are stored in a table and processed by the batch logic.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.changes = ChangeLog(spark, f"{folder}/changes")
        self.table = KeyedTable(
            spark, f"{folder}/increases", ["user_id", "increase_date"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the affected timestamps: upsert those that are now increases, and delete the rest."""
        with self.changes.record(batch_df) as affected_df:
            recomputed_keys_df = affected_df.filter("NOT is_anchor").selectExpr(
                "user_id", "created AS increase_date"
            )
            self.table.upsert(
                find_primary_increases(get_primary_changes(affected_df)),
                removed=recomputed_keys_df,
            )
