"""Entry points that backfill each streaming job by replaying its source table in several batches.

When rerun with the same ``folder``, a backfill resumes where it stopped and ingests any new source files.
To consume a live feed, call the job's ``start`` with a folder read by `headroom.sources.deliveries.read_landing`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.sources.catalog import Sources
from headroom.sources.scratch import create_scratch_folder
from headroom.streaming.contacts import ContactEpisodes
from headroom.streaming.limits import CurrentLimits, LimitIncreases
from headroom.streaming.triggers import BureauTrigger, DunningDates


def _folder(spark: SparkSession, folder: str | None) -> str:
    return folder or create_scratch_folder(spark, "stream")
