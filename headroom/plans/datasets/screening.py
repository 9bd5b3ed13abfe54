"""Univariate screening of candidate risk drivers before they are used in a model."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headroom.operators.concordance import rank_correlation
from headroom.operators.frames import group_by_with_empty_groups

_NUMERIC_DRIVERS = (
    "limit_amount",
    "avg_utilization_0m",
    "avg_utilization_3m",
    "avg_utilization_12m",
    "over_limit_days",
    "arrears_days",
    "max_dpd",
    "dunning_processes",
)

# Maps each driver to the numeric SQL expression used to rank it.
DRIVERS = {**{name: name for name in _NUMERIC_DRIVERS}, "rating": "ascii(rating)"}

# Mathematically equal ratios can differ by floating-point error. Round to this precision so they rank as ties.
DECIMALS = 9


def screen_drivers(
    features: DataFrame, drivers: Mapping[str, str] = DRIVERS
) -> DataFrame:
    """Compute each driver's non-null and missing counts and its rank correlation with ``conversion_factor``.

    ``features`` should already be materialized.
    """
    stack_args = ", ".join(
        f"'{name}', round(double({expr}), {DECIMALS})" for name, expr in drivers.items()
    )
    unpivoted_df = features.selectExpr(
        f"stack({len(drivers)}, {stack_args}) AS (driver, value)",
        f"round(conversion_factor, {DECIMALS}) AS factor",
    )
    counts_df = group_by_with_empty_groups(
        unpivoted_df, ["driver"], list(zip(drivers))
    ).agg(
        F.expr("count(value) AS user_count"),
        F.expr("count(factor) - count(value) AS missing_count"),
    )
    metrics_df = counts_df.join(
        rank_correlation(unpivoted_df, "driver", "value", "factor"), "driver", "left"
    )
    return metrics_df.withColumns(
        {name: F.round(name, DECIMALS) for name in ("spearman", "somers_d")}
    )
