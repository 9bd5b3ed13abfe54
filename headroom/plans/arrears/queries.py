"""Entry points for arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.plans.arrears.periods import (
    build_arrears_periods,
    build_daily_dpd,
    merge_spells,
)
from headroom.plans.arrears.rolls import count_monthly_rolls, project_defaults
from headroom.plans.limits.history import LIMIT_TABLES, find_borrowers
from headroom.sources.catalog import Sources


def days_past_due(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Expand each arrears record into a daily series of days past due.

    One row per record and calendar day. Overlapping records each keep their own series.
    """
    return build_daily_dpd(
        build_arrears_periods(Sources(spark, data_dir)["arrears"], policy)
    )


def arrears_spells(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """List each user's continuous arrears spells and the number of days until the next spell.

    The source stores a spell as several overlapping versions; they are merged so that each day counts once.
    """
    return merge_spells(
        build_arrears_periods(Sources(spark, data_dir)["arrears"], policy)
    )


def roll_rates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report the share of borrowers who move between delinquency buckets each month.

    One row per month end and pair of buckets. Closed and defaulted borrowers stay in the population.
    """
    sources = Sources(spark, data_dir)
    sources.require("arrears", *LIMIT_TABLES)
    return count_monthly_rolls(
        build_arrears_periods(sources["arrears"], policy),
        find_borrowers(sources),
        policy,
    )


def delinquency_projection(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Project the probability of reaching 90 days past due within three years from the observed roll rates.

    One row per starting bucket and horizon in months. Monthly transitions are assumed to be independent.
    """
    return project_defaults(roll_rates(spark, data_dir, policy))
