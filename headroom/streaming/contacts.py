"""Sessionize a ``collection_log`` stream into contact episodes per user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.spans import sessionize_spans
from headroom.plans.dunning.actions import get_account_owners
from headroom.sources.catalog import Sources
from headroom.sources.scratch import staged
from headroom.sources.tables import KeyedTable
from headroom.streaming.job import StreamJob


class ContactEpisodes(StreamJob):
    """Maintains each user's episodes: sessions of dunning actions with gaps of at most ``gap_days``.

    Spark's session windows are finalized by a watermark, after which a late action could no longer merge
    two sessions. This job merges new actions with the user's stored episodes instead.
    """

    def __init__(self, sources: Sources, folder: str, gap_days: int = 30) -> None:
        if gap_days < 1:
            raise ValueError("quiet_days must be at least 1")
        super().__init__(sources.spark, folder)
        self.quiet_days = gap_days
        self.owners = get_account_owners(sources["bank_users"])
        self.table = KeyedTable(self.spark, f"{folder}/episodes", ["user_id"])

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate actions by ``log_id``, no matter how often or how late they are redelivered."""
        actions_df = stream_df.filter(
            "feed IN ('action', 'action_v2') AND created IS NOT NULL"
        )
        return actions_df.selectExpr(
            "log_id", "feed", "user_id", "account_id", "created"
        ).dropDuplicates(["log_id"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the actions into their users' episodes, unless this batch has already been committed."""
        # The batch must be read exactly once, even if it is skipped, for its IDs to reach the state store.
        with staged(self.spark, batch_df, "actions") as actions_df:
            if self.table.note().get("batch_id") != batch_id:
                self.table.upsert(self._episodes(actions_df), batch_id=batch_id)

    def _episodes(self, actions_df: DataFrame) -> DataFrame:
        """Return all episodes of the users in ``actions_df``. Actions are pre-aggregated into one span per day."""
        by_user_df = actions_df.filter("feed = 'action' AND user_id IS NOT NULL")
        by_account_df = (
            actions_df.filter("feed = 'action_v2'")
            .drop("user_id")
            .join(self.owners, "account_id")
        )
        events_df = by_user_df.unionByName(by_account_df).selectExpr(
            "user_id",
            "date(created) AS day",
            "created AS first_at",
            "created AS last_at",
            "1L AS event_count",
        )
        spans_df = _merged(events_df, "day")
        if self.table.exists():
            spans_df = spans_df.unionByName(
                self.table.read().join(spans_df, "user_id", "left_semi")
            )
        sessions_df = sessionize_spans(
            spans_df,
            ["user_id"],
            "first_at",
            "last_at",
            f"INTERVAL {self.quiet_days:d} DAYS",
        )
        return _merged(sessions_df, "run_no")


def _merged(spans_df: DataFrame, group_column: str) -> DataFrame:
    return (
        spans_df.groupBy("user_id", group_column)
        .agg(
            expr("min(first_at) AS first_at"),
            expr("max(last_at) AS last_at"),
            expr("sum(event_count) AS event_count"),
        )
        .drop(group_column)
    )
