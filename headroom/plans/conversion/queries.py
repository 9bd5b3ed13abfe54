"""Entry points for the steps of the conversion study and for reports on its dataset.

``by_user`` is an optional directory that stores the positions bucketed by user, so that lookups avoid a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headroom.config import DEFAULT_POLICY, Policy
from headroom.functions.credit import FACTOR_CAP
from headroom.operators.distribution import kernel_density, histogram
from headroom.operators.ranking import head_and_tail
from headroom.plans.conversion import profile, validation
from headroom.plans.conversion.study import ConversionStudy, find_reference_candidates
from headroom.plans.defaults.snapshot import materialize_defaults
from headroom.plans.limits.timeline import build_limit_timeline
from headroom.plans.positions.lookup import open_lookup
from headroom.plans.repayment.agreements import get_plan_loans
from headroom.plans.repayment.balances import build_revision_spans
from headroom.sources.catalog import Sources
from headroom.sources.scratch import materialize


def last_limit_increase(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the date of each defaulted user's last limit increase within the look-back period.

    A factor measured from before an increase would count use of the new limit as a drawdown on the old one.
    """
    sources = Sources(spark, data_dir)
    candidates = find_reference_candidates(
        build_limit_timeline(sources, materialize_defaults(sources, policy)), policy
    )
    return candidates.filter("increase_date IS NOT NULL").select(
        "user_id", "increase_date"
    )


def reference_dates(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each defaulted user's reference date and the products held at default.

    One row per user and plan. A plan that started after the default is classified as a plain overdraft.
    """
    return _create_study(spark, data_dir, policy).products()


def limits_at_reference(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each defaulted user's limit and balance at their reference date.

    One row per interval that covers the date: usually one, two on an interval boundary, and none in a gap.
    """
    amount_exprs = (
        "limit_cents / 100 AS limit_amount",
        "balance_cents / 100 AS balance",
    )
    limits = _create_study(spark, data_dir, policy).limits
    return limits.selectExpr(
        "user_id", "reference_date", "rev_timestamp", *amount_exprs
    ).distinct()


def exposure_at_default(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each defaulted user's exposure at default (EAD) for every product they held.

    Overdraft debt falls back to the previous day, while loan-backed plans use only the default date. Missing debt is
    treated as 0.
    """
    return _create_study(spark, data_dir, policy).exposures()


def dataset_attrition(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report whether each defaulted user is kept in the modelling dataset, or which rule drops them."""
    return _create_study(spark, data_dir, policy).attrition()


def repeated_users(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the rows dropped when deduplicating by user, alongside the factor of the retained row.

    A large difference indicates a user for whom analysts may want to set a preferred limit.
    """
    return _create_study(spark, data_dir, policy).runners_up()


def time_to_default(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each user's full days from reference date to default and their time bucket, for drill-down."""
    with_buckets = profile.with_time_bucket(
        _create_study(spark, data_dir, policy).dataset()
    )
    return with_buckets.select(
        "user_id",
        "reference_date",
        "default_date",
        "days_to_default",
        "bucket_no",
        "diff_bucket",
    )


def time_to_default_buckets(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the dataset's users in each time-to-default bucket.

    Users observed only days before their default had little time to draw down, which lowers the factors.
    """
    return profile.count_time_buckets(_create_study(spark, data_dir, policy).dataset())


def anomaly_checks(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the dataset rows that violate each data quality check.

    One row per check in `profile.CHECKS`; zero limits and duplicate users must never occur.
    """
    return profile.count_violations(_create_study(spark, data_dir, policy).dataset())


def anomaly_samples(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, count: int = 50
) -> DataFrame:
    """Return the first and last ``count`` rows that violate each data quality check, for manual review."""
    return profile.sample_violations(
        materialize(_create_study(spark, data_dir, policy).dataset(), "dataset"), count
    )


def product_samples(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, count: int = 50
) -> DataFrame:
    """Return the first and last ``count`` dataset rows for each product, as a preview."""
    dataset = materialize(_create_study(spark, data_dir, policy).dataset(), "dataset")
    return head_and_tail(dataset, ["product"], "user_id", count, "row_no").select(
        *dataset.columns, "row_no"
    )


def factor_histogram(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, bins: int = 30
) -> DataFrame:
    """Return the histogram of conversion factors, excluding outliers."""
    bin_counts = histogram(
        _load_factors_without_outliers(spark, data_dir, policy),
        "conversion_factor",
        bins,
    )
    return bin_counts.withColumnRenamed("row_count", "user_count")


def factor_density(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    points: int = 200,
) -> DataFrame:
    """Return the kernel density estimate of conversion factors, excluding outliers."""
    return kernel_density(
        _load_factors_without_outliers(spark, data_dir, policy),
        "conversion_factor",
        points,
    )


def factor_profile_by_group(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    columns: Sequence[str] = ("product", "default_reason"),
    labels: DataFrame | None = None,
) -> DataFrame:
    """Profile the factors of each user group with a histogram, a density curve and two data quality checks.

    The dataset is grouped by each of ``columns`` separately. ``labels`` can supply extra grouping columns, with one
    row per ``user_id``; unmatched users fall into the null group.
    """
    dataset = _create_study(spark, data_dir, policy).dataset()
    if labels is not None:
        dataset = dataset.join(labels, "user_id", "left")
    return profile.profile_groups(materialize(dataset, "dataset"), columns)


def factor_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Report conversion factors and exposure by product and default reason, with subtotals.

    ``ALL`` marks a column that is rolled up in that row. Medians and totals are exact.
    """
    return profile.summarize_factors(
        materialize(_create_study(spark, data_dir, policy).dataset(), "dataset")
    )


def approx_factor_quantiles(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of the conversion factor per product, as a basis for outlier caps."""
    return profile.factor_percentiles(
        _create_study(spark, data_dir, policy).dataset(), percentiles
    )


def utilization_before_default(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    by_user: str | None = None,
) -> DataFrame:
    """Report daily limit utilization in the period leading up to default.

    One row per default reason and number of days before the default.
    """
    sources = Sources(spark, data_dir)
    return validation.drawdown_before_default(
        open_lookup(sources, by_user), materialize_defaults(sources, policy), policy
    )


def factor_by_horizon(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    horizons: Sequence[int] = (30, 90, 180, 270, 365),
    by_user: str | None = None,
) -> DataFrame:
    """Return each user's conversion factor at fixed horizons, to show its sensitivity to the reference date.

    One row per user and horizon with a usable position.
    """
    study = ConversionStudy.from_sources(Sources(spark, data_dir), policy, by_user)
    dataset = materialize(
        study.dataset().select("user_id", "default_date", "ead"), "dataset"
    )
    return validation.factors_at_horizons(dataset, study.positions, policy, horizons)


def near_limit_sensitivity(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    shares: Sequence[float] = (0, 0.025, 0.05, 0.1, 0.2),
) -> DataFrame:
    """Report the sensitivity of the factors and outlier counts to the near-limit threshold."""
    return validation.factors_by_near_limit_share(
        _create_study(spark, data_dir, policy).dataset(), shares
    )


def plan_runoff(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    offsets: Sequence[int] = (30, 90, 180, 365),
) -> DataFrame:
    """Report how fast the exposure on repayment plans is paid down after the default.

    One row per loan-backed plan type and number of days after the default.
    """
    study = _create_study(spark, data_dir, policy)
    plan_spans = build_revision_spans(get_plan_loans(study.sources), policy)
    return validation.compute_runoff(
        materialize(study.dataset(), "dataset"), plan_spans, policy, offsets
    )


def pooled_factor_backtest(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Backtest the pooled factors of prior years against each year's realized factors.

    One row per utilization band and year of default.
    """
    return validation.backtest_pooled_factors(
        _create_study(spark, data_dir, policy).dataset()
    )


def _create_study(
    spark: SparkSession, data_dir: str, policy: Policy
) -> ConversionStudy:
    return ConversionStudy.from_sources(Sources(spark, data_dir), policy)


def _load_factors_without_outliers(
    spark: SparkSession, data_dir: str, policy: Policy
) -> DataFrame:
    factors = (
        _create_study(spark, data_dir, policy).dataset().select("conversion_factor")
    )
    return materialize(factors.filter(f"conversion_factor <= {FACTOR_CAP}"), "factors")
