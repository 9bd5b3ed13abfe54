"""Entry points for bureau data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headroom.plans.bureau.features import parse_feature_fields
from headroom.plans.bureau.ratings import build_transition_matrix
from headroom.sources.catalog import Sources


def bureau_feature_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the bureau's JSON feature records into typed columns, flagging malformed records.

    One row per record; repeated deliveries are deduplicated.
    """
    return parse_feature_fields(Sources(spark, data_dir)["bureau_log"])


def rating_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency of transitions between consecutive ratings for each bureau.

    One row per bureau and pair of ratings; an unchanged rating also counts as a transition.
    """
    return build_transition_matrix(Sources(spark, data_dir)["bureau_log"])
