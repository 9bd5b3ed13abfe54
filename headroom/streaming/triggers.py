"""Streaming jobs that evaluate credit default triggers as their events arrive."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame

from headroom.config import Policy
from headroom.plans.bureau.evidence import find_double_evidence_days
from headroom.plans.defaults.triggers import (
    Trigger,
    build_dunning_trigger,
    build_trigger_from_days,
    compute_trigger_dates,
)
from headroom.plans.limits.history import find_borrowers
from headroom.sources.catalog import Sources
from headroom.sources.scratch import materialize, staged
from headroom.sources.tables import KeyedTable
from headroom.streaming.job import StreamJob


class TriggerDates(StreamJob):
    """Maintains each borrower's earliest dates for one trigger, using the same rules as the batch job.

    A stored date can only move earlier, so late and duplicate events need no special handling. The set of
    borrowers is fixed when the job is initialized.
    """

    def __init__(self, sources: Sources, folder: str, policy: Policy) -> None:
        super().__init__(sources.spark, folder)
        self.sources = sources
        self.policy = policy
        self.borrowers = materialize(
            find_borrowers(sources).select("user_id", "creation_date"), "borrowers"
        )
        self.table = KeyedTable(self.spark, f"{folder}/dates", ["user_id"])

    @abstractmethod
    def trigger(self, batch_df: DataFrame) -> Trigger:
        """Build the trigger from the events of one micro-batch."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the users for whom the batch has a new or an earlier date."""
        trigger = self.trigger(batch_df)
        dates_df = compute_trigger_dates([trigger], self.borrowers, self.policy)
        if self.table.exists():
            existing_df = self.table.read().selectExpr("user_id", "struct(*) AS stored")
            earliest_exprs = {
                column: f"least({column}, stored.{column})" for column in trigger.dates
            }
            dates_df = (
                dates_df.join(existing_df, "user_id", "left")
                .filter(
                    " OR ".join(
                        f"NOT {expr} <=> stored.{column}"
                        for column, expr in earliest_exprs.items()
                    )
                )
                .selectExpr(
                    "user_id",
                    *(f"{expr} AS {column}" for column, expr in earliest_exprs.items()),
                )
            )
        self.table.upsert(dates_df)


class DunningDates(TriggerDates):
    """Tracks the first date of each dunning stage from a ``collection_log`` stream."""

    def trigger(self, batch_df: DataFrame) -> Trigger:
        """Build the dunning trigger from the batch's rows."""
        return build_dunning_trigger(self.sources.replacing(collection_log=batch_df))


class BureauTrigger(TriggerDates):
    """Tracks the first day with both a bad score and a hard feature from a ``bureau_log`` stream."""

    def updates(self, stream_df: DataFrame) -> DataFrame:
        """Buffer the bad score or hard feature in the state store until the other one arrives."""
        return find_double_evidence_days(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the few matched days before upserting, as Spark cannot estimate a stateful operator's output size."""
        with staged(self.spark, batch_df, "evidence") as evidence_days_df:
            super().apply(evidence_days_df, batch_id)

    def trigger(self, batch_df: DataFrame) -> Trigger:
        """Build the trigger from the days that have both kinds of evidence as of this batch."""
        return build_trigger_from_days(batch_df, "bureau1_date")
