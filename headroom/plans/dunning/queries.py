"""Entry points for dunning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.plans.dunning.actions import build_funnel, unify_actions
from headroom.sources.catalog import Sources


def action_log_unified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's dunning actions from the v1 and v2 logs in a common schema.

    Rows with an unknown code or account are dropped.
    """
    return unify_actions(Sources(spark, data_dir))


def dunning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's dunning processes reach each stage, and the mean days to closure.

    One row per process start month. A process may span both log versions and may skip stages.
    """
    return build_funnel(unify_actions(Sources(spark, data_dir)))
