"""Distribution statistics for a numeric column: histogram, kernel density, percentiles and exact median.

All functions except `approximate_percentiles` scan their input twice, so pass a materialized DataFrame.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from headroom.operators.joins import lookup_join

# The percentile sketch has a relative rank error of at most 1 / accuracy.
SKETCH_ACCURACY = 10_000

DENSITY_EPSILON = 1e-12


def histogram(
    df: DataFrame,
    column: str,
    bins: int = 30,
    keys: Sequence[str] = (),
    edge_tolerance: float = 0.0,
) -> DataFrame:
    """Count each group's values in equal-width bins between its minimum and maximum, including empty bins.

    Each bin includes its lower edge and values up to ``edge_tolerance`` below it. The last bin also includes its upper
    edge. If all values are equal, the range is widened by 0.5 on each side. Null keys form their own group.
    Returns the keys, ``bin_no``, ``bin_low``, ``bin_high`` and ``row_count``.
    """
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    values_df = _with_group_stats(
        df, column, keys, low=f"min(value) - {padding}", high=f"max(value) + {padding}"
    )
    bin_no = F.expr(
        f"int(least(width_bucket(value + {edge_tolerance}D, low, high, {bins}), {bins})) AS bin_no"
    )
    return (
        values_df.groupBy(*keys, "low", "high", bin_no)
        .count()
        .groupBy(*keys, "low", "high")
        .agg(F.expr("map_from_entries(collect_list(struct(bin_no, count))) AS counts"))
        .selectExpr("*", f"explode(sequence(1, {bins})) AS bin_no")
        .selectExpr(
            *keys,
            "bin_no",
            f"{_grid_point('bin_no - 1', bins)} AS bin_low",
            f"{_grid_point('bin_no', bins)} AS bin_high",
            "coalesce(try_element_at(counts, bin_no), 0) AS row_count",
        )
        .orderBy(*keys, "bin_no")
    )


def kernel_density(
    df: DataFrame, column: str, n_points: int = 200, keys: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each group's Gaussian kernel density at ``n_points`` evenly spaced points from its minimum to maximum.

    The bandwidth follows Scott's rule. Every value contributes to every point, but map-side aggregation means only
    ``n_points`` rows per group and task are shuffled. Groups with fewer than two distinct values are omitted.
    """
    scott_bandwidth = "std(value) * pow(count(*), -0.2D)"
    values_df = _with_group_stats(
        df, column, keys, low="min(value)", high="max(value)", bandwidth=scott_bandwidth
    )
    kernel = f"exp(-pow((x - value) / bandwidth, 2) / 2) / (bandwidth * {math.sqrt(2 * math.pi)}D)"
    return (
        values_df.filter("low < high")
        .selectExpr("*", f"explode(sequence(1, {n_points})) AS point_no")
        .selectExpr("*", f"{_grid_point('point_no - 1', n_points - 1)} AS x")
        .groupBy(*keys, "point_no", "x")
        .agg(F.expr(f"avg({kernel}) AS density"))
        .selectExpr(
            *keys,
            "point_no",
            "x",
            f"IF(density < {DENSITY_EPSILON}D, 0D, density) AS density",
        )
        .orderBy(*keys, "point_no")
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percentiles: Sequence[int],
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate percentiles per group in one pass, with a mergeable sketch of bounded size.

    Returns the keys, ``percentile``, the exact ``value_count`` and ``estimate``. The estimate is an actual value
    from the group, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stack_args = ", ".join(
        f"{percentile}, estimates[{index}]"
        for index, percentile in enumerate(percentiles)
    )
    return (
        df.groupBy(*keys)
        .agg(
            F.expr(f"count({column}) AS value_count"),
            F.expr(
                f"percentile_approx({column}, array({quantiles}), {accuracy}) AS estimates"
            ),
        )
        .selectExpr(
            *keys,
            "value_count",
            f"stack({len(percentiles)}, {stack_args}) AS (percentile, estimate)",
        )
        .select(*keys, "percentile", "value_count", "estimate")
    )


def exact_median(
    df: DataFrame, keys: Sequence[str], column: str, accuracy: int = SKETCH_ACCURACY
) -> DataFrame:
    """Return each group's exact ``median``, averaging the two middle values if the count is even.

    Spark's built-in median collects all of a group's values in one task. To avoid that, a percentile sketch first
    finds lower and upper bounds on the median. Values outside them are only counted, and the few inside are sorted.
    """
    values_df = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    margin = 3 / accuracy
    bounds_expr = (
        f"percentile_approx(value, array({0.5 - margin}D, {0.5 + margin}D), {accuracy})"
    )
    # In a small group the margin is less than one rank, so skip the bounds and keep all values.
    bounds_df = values_df.groupBy(*keys).agg(
        F.expr(f"IF(count(*) > {accuracy}, {bounds_expr}, NULL) AS bracket")
    )
    clamped = F.expr("""
        CASE WHEN value < bracket[0] THEN double('-Infinity')
             WHEN value > bracket[1] THEN double('Infinity')
             ELSE value END AS value""")
    partition_by = f"PARTITION BY {', '.join(keys)}"
    return (
        lookup_join(values_df, bounds_df, keys)
        .groupBy(*keys, clamped)
        .agg(F.expr("count(*) AS copies"))
        .selectExpr(
            "*",
            f"sum(copies) OVER ({partition_by} ORDER BY value) AS upto",
            f"sum(copies) OVER ({partition_by}) AS total",
        )
        .filter("2 * (upto - copies) <= total AND total <= 2 * upto")
        .groupBy(*keys)
        .agg(F.expr("avg(value) AS median"))
    )


def _with_group_stats(
    df: DataFrame, column: str, keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the keys and each non-null ``value``, with the given per-group aggregates added as columns."""
    values_df = df.selectExpr(*keys, f"double({column}) AS value").filter(
        "value IS NOT NULL"
    )
    aggregates = [F.expr(expr).alias(name) for name, expr in agg_exprs.items()]
    if not keys:
        global_stats = values_df.agg(*aggregates).first()
        return values_df.withColumns(
            {name: lit(global_stats[name]).cast("double") for name in agg_exprs}
        )
    values_df = values_df.withColumn("_group", struct(*keys))
    return lookup_join(
        values_df, values_df.groupBy("_group").agg(*aggregates), ["_group"]
    ).drop("_group")


def _grid_point(step_expr: str, n_steps: int) -> str:
    return f"IF({step_expr} = {n_steps}, high, low + ({step_expr}) * ((high - low) / {n_steps}))"
