"""Exact rank correlation (Spearman's correlation and Somers' D) without enumerating pairs.

Both metrics use a row's centered rank within a group (the ``lead`` column): the number of rows with a smaller value
minus the number with a greater value. This is twice its average rank after centering, so Spearman's correlation is
the Pearson correlation of the centered ranks of x and y.

For Somers' D, the distinct x values are dense-ranked, and each pair of rows with different x is assigned to the
highest bit in which their dense ranks differ. Among rows that share the prefix above a bit, summing the centered
y ranks of those with the bit set gives concordant minus discordant pairs for that bit, because pairs in which both
rows have it set cancel out. This takes O(n log n) work for n rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from headroom.operators.joins import lookup_join
from headroom.operators.ranking import with_running_totals
from headroom.sources.scratch import materialize

# Values are ranked in buckets: either SLICES_PER_FACTOR buckets per factor of e, or one per 2**SLICE_BITS dense ranks.
SLICES_PER_FACTOR, SLICE_BITS = 4096, 16


def rank_correlation(df: DataFrame, key: str, x: str, y: str) -> DataFrame:
    """Compute rank correlations of numeric columns ``x`` and ``y`` per ``key``, skipping rows where any of them is null.

    ``spearman`` assigns ties their average rank and is null if either column is constant. ``somers_d`` averages over
    all pairs with different ``y``, scoring 1 if concordant, -1 if discordant and 0 if tied on ``x``. It is null if
    there are no such pairs.
    """
    points_df = df.selectExpr(key, f"double({x}) AS x", f"double({y}) AS y").dropna()
    counts_df = ranked_df = materialize(
        points_df.groupBy(key, "x", "y").agg(count("*").alias("weight")), "cells"
    )
    for axis in ("x", "y"):
        ranked_df = lookup_join(ranked_df, _ranks(counts_df, key, axis), [key, axis])
    ranked_df = materialize(ranked_df.drop("x", "y"), "ranks")

    moments_df = ranked_df.groupBy(key).agg(
        _exact_sum("x_lead * y_lead").alias("xy"),
        _exact_sum("x_lead * x_lead").alias("xx"),
        _exact_sum("y_lead * y_lead").alias("yy"),
        (_exact_sum("y_others") / 2).alias("pairs"),
    )
    return moments_df.join(_concordance_scores(ranked_df, key), key, "left").selectExpr(
        key,
        "try_divide(xy, sqrt(xx * yy)) AS spearman",
        "try_divide(coalesce(score, 0), pairs) AS somers_d",
    )


def _ranks(counts_df: DataFrame, key: str, axis: str) -> DataFrame:
    """Return each distinct value's zero-based dense rank, its key's maximum, its centered rank and untied row count."""
    values_df = counts_df.groupBy(key, axis).agg(
        F.sum("weight").alias("weight"), lit(1).alias("values")
    )
    bucket_expr = (
        f"bigint(signum({axis}) * rint(log1p(abs({axis})) * {SLICES_PER_FACTOR}))"
    )
    return _with_centered_rank(
        values_df, [key], axis, bucket_expr, "values"
    ).selectExpr(
        key,
        axis,
        f"values_before AS {axis}_no",
        f"values_total - 1 AS {axis}_last_no",
        f"lead AS {axis}_lead",
        f"weight_total - weight AS {axis}_others",
    )


def _concordance_scores(ranked_df: DataFrame, key: str) -> DataFrame:
    """Return ``score`` per key: the number of concordant pairs minus the number of discordant pairs."""
    exploded_df = ranked_df.withColumn(
        "bit", expr("explode(sequence(0, length(bin(x_last_no)) - 1))")
    )
    grouped_df = exploded_df.groupBy(
        key, "bit", expr("shiftright(x_no, bit + 1) AS upper_bits"), "y_no"
    ).agg(
        F.sum("weight").alias("weight"),
        expr("sum(weight * getbit(x_no, bit)) AS with_bit"),
    )
    centered_df = _with_centered_rank(
        grouped_df,
        [key, "bit", "upper_bits"],
        "y_no",
        f"shiftright(y_no, {SLICE_BITS})",
    )
    return centered_df.groupBy(key).agg(
        _exact_sum("lead", weight="with_bit").alias("score")
    )


def _with_centered_rank(
    df: DataFrame, keys: Sequence[str], order: str, bucket_expr: str, *extra_cols: str
) -> DataFrame:
    totals_df = with_running_totals(
        df, keys, order, bucket_expr, ["weight", *extra_cols]
    )
    return totals_df.withColumn(
        "lead", expr("2 * weight_before + weight - weight_total")
    )


def _exact_sum(value_expr: str, weight: str = "weight") -> Column:
    return expr(f"double(sum(CAST({weight} AS DECIMAL(19, 0)) * {value_expr}))")
