"""Profiling of the modelling dataset: data quality checks, time to default and conversion factor distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count_if, datediff, expr, lit

from headroom.functions.credit import FACTOR_CAP
from headroom.functions.dates import first_full_day_from
from headroom.functions.money import cents, total_euros
from headroom.operators.distribution import (
    approximate_percentiles,
    kernel_density,
    exact_median,
    histogram,
)
from headroom.operators.frames import group_by_with_empty_groups
from headroom.operators.joins import union_all
from headroom.operators.ranking import head_and_tail

# Data quality checks, as conditions that flag a row. ``copy_no`` is the row number within each user.
CHECKS = {
    "high_factor": "conversion_factor > 50",
    "manual_plan_zero_ead": "product = 'RP_0' AND ead = 0",
    "zero_limit": "limit_amount = 0",
    "loan_plan": "product = 'RP_2' AND limit_amount != 0",
    "zero_ead_with_balance": "ead = 0 AND balance > 0",
    "not_paid_down": "limit_amount != 0 AND balance <= ead",
    "reference_after_default": "reference_date > CAST(default_date AS TIMESTAMP_NTZ)",
    "high_limit": "limit_amount > 10000",
    "repeated_user": "copy_no > 1",
}
_DUPLICATE_RANK = "row_number() OVER (PARTITION BY user_id ORDER BY reference_date, conversion_factor) AS copy_no"

# Buckets of full days from the reference date to default, mapped to their inclusive upper bounds.
TIME_BUCKETS = {"<=5": 5, "6-90": 90, "91-179": 179, "180-365": 365, ">365": None}

ALL = "ALL"

# The checks that are reported per user group.
GROUP_CHECKS = ("high_factor", "loan_plan")

# Factors are ratios of round amounts, so they often fall on a bin edge, up to floating-point error.
EDGE_TOLERANCE = 1e-9


def find_violations(
    dataset: DataFrame, checks: Mapping[str, str] = CHECKS
) -> DataFrame:
    """Return one row per input row and violated check, identified by ``check_name``."""
    check_exprs = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    return dataset.selectExpr("*", _DUPLICATE_RANK).selectExpr(
        "*", f"explode(array_compact(array({check_exprs}))) AS check_name"
    )


def count_violations(
    dataset: DataFrame, checks: Mapping[str, str] = CHECKS
) -> DataFrame:
    """Return the violation count and maximum violating factor per check, including checks with no violations."""
    return group_by_with_empty_groups(
        find_violations(dataset, checks), ["check_name"], [(name,) for name in checks]
    ).agg(
        expr("count(copy_no) AS hit_count"),
        expr("max(conversion_factor) AS max_factor"),
    )


def observe_checks(dataset: DataFrame, observation: Observation) -> DataFrame:
    """Return the rows unchanged, with an observation that collects the `count_violations` metrics on the first action.

    The metrics are ``row_count``, plus ``<name>_hits`` and ``<name>_max_factor`` for each check.
    """
    count_exprs = (
        f"count_if({condition}) AS {name}_hits" for name, condition in CHECKS.items()
    )
    max_exprs = (
        f"max(IF({condition}, conversion_factor, NULL)) AS {name}_max_factor"
        for name, condition in CHECKS.items()
    )
    metrics = map(expr, ("count(*) AS row_count", *count_exprs, *max_exprs))
    return (
        dataset.selectExpr("*", _DUPLICATE_RANK)
        .observe(observation, *metrics)
        .drop("copy_no")
    )


def sample_violations(
    dataset: DataFrame, count: int, checks: Mapping[str, str] = CHECKS
) -> DataFrame:
    """Return the first and last ``count`` violations per check, ordered by user ID and numbered within the check."""
    return head_and_tail(
        find_violations(dataset, checks), ["check_name"], "user_id", count, "hit_no"
    ).selectExpr(
        "check_name",
        "user_id",
        "bigint(hit_no) AS hit_no",
        "product",
        "limit_amount",
        "balance",
        "ead",
        "conversion_factor",
    )


def with_time_bucket(dataset: DataFrame) -> DataFrame:
    """Add ``days_to_default`` (full days from the reference date) and its ``bucket_no`` and ``diff_bucket``."""
    bounds_exceeded = " + ".join(
        f"int(days_to_default > {bound})"
        for bound in TIME_BUCKETS.values()
        if bound is not None
    )
    days_to_default = datediff("default_date", first_full_day_from("reference_date"))
    return dataset.withColumn("days_to_default", days_to_default).selectExpr(
        "*",
        f"1 + {bounds_exceeded} AS bucket_no",
        f"element_at(array{tuple(TIME_BUCKETS)}, bucket_no) AS diff_bucket",
    )


def count_time_buckets(dataset: DataFrame) -> DataFrame:
    """Count the rows in each time bucket, including empty buckets."""
    buckets = list(enumerate(TIME_BUCKETS, start=1))
    grouped = group_by_with_empty_groups(
        with_time_bucket(dataset), ["bucket_no", "diff_bucket"], buckets
    )
    return grouped.agg(expr("count(days_to_default) AS user_count")).orderBy(
        "bucket_no"
    )


def summarize_factors(dataset: DataFrame) -> DataFrame:
    """Summarize factors and exposure by product and default reason, with subtotals and a grand total.

    ``dataset`` should be materialized.
    """
    keys = ["product", "default_reason"]
    grouping_sets = f"product, default_reason, product, '{ALL}', '{ALL}', default_reason, '{ALL}', '{ALL}'"
    stacked = dataset.withColumn("ead_cents", cents("ead")).selectExpr(
        f"stack(4, {grouping_sets}) AS (product, default_reason)",
        "conversion_factor",
        "ead_cents",
    )
    totals = stacked.groupBy(*keys).agg(
        expr("count(*) AS user_count"),
        expr("count_if(conversion_factor = 0) AS zero_count"),
        expr("avg(conversion_factor) AS mean_factor"),
        expr("max(conversion_factor) AS max_factor"),
        total_euros("ead_cents").alias("total_ead"),
    )
    return totals.join(
        exact_median(stacked, keys, "conversion_factor"), keys
    ).selectExpr(
        *keys,
        "user_count",
        "zero_count",
        "mean_factor",
        "median AS median_factor",
        "max_factor",
        "total_ead",
    )


def profile_groups(dataset: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the factor histogram, density curve and `GROUP_CHECKS` counts for each value of each column.

    ``dataset`` should be materialized.
    """
    keys = ["group_column", "group_label"]
    stack_args = ", ".join(f"'{name}', string(`{name}`)" for name in columns)
    stacked = dataset.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS ({', '.join(keys)})",
        "conversion_factor",
        *(f"{CHECKS[name]} AS {name}" for name in GROUP_CHECKS),
    )
    inliers = stacked.filter(f"conversion_factor <= {FACTOR_CAP}")
    bin_counts = histogram(
        inliers, "conversion_factor", keys=keys, edge_tolerance=EDGE_TOLERANCE
    )
    violation_counts = stacked.groupBy(*keys).agg(
        *(count_if(name).alias(name) for name in GROUP_CHECKS)
    )
    series = [
        bin_counts.toDF(*keys, "point_no", "x", "x_end", "user_count").withColumn(
            "series", lit("histogram")
        ),
        kernel_density(inliers, "conversion_factor", keys=keys).withColumn(
            "series", lit("density")
        ),
        violation_counts.unpivot(
            keys, list(GROUP_CHECKS), "series", "user_count"
        ).withColumn("point_no", lit(1)),
    ]
    return union_all(series).select(
        *keys, "series", "point_no", "x", "x_end", "user_count", "density"
    )


def factor_percentiles(dataset: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute approximate conversion factor percentiles per product and overall."""
    factors = dataset.selectExpr(
        f"explode(array(product, '{ALL}')) AS product", "conversion_factor"
    )
    return approximate_percentiles(
        factors, ["product"], "conversion_factor", percentiles
    )
