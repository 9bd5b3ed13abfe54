"""Entry points for connected borrowers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.plans.defaults.snapshot import materialize_defaults
from headroom.plans.network.links import group_users, find_nearest_defaults
from headroom.sources.catalog import Sources


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users who are transitively connected by shared client keys or joint insolvency cases.

    One row per user. A user without links forms a singleton group.
    """
    return group_users(Sources(spark, data_dir))


def default_contagion(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the number of hops to the nearest defaulted user, for each user connected to one.

    Defaulted users are their own nearest default, at 0 hops.
    """
    sources = Sources(spark, data_dir)
    return find_nearest_defaults(sources, materialize_defaults(sources, policy))
