"""Monthly roll rates between delinquency buckets, and the default probabilities projected from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.config import Policy

# Delinquency bucket -> minimum days past due. The last bucket means the borrower is in default.
BUCKETS = {"current": 0, "1-29": 1, "30-59": 30, "60-89": 60, "90+": 90}


def count_monthly_rolls(
    periods: DataFrame, borrowers: DataFrame, policy: Policy
) -> DataFrame:
    """Count borrowers by their bucket transition between consecutive month ends.

    Most borrowers are current in most months, so this avoids building a row per user and month. A per-cohort
    baseline counts all borrowers as staying current, and corrections are applied only for months in arrears.
    """
    last_month = _month_index(f"DATE '{policy.last_day}' + 1") + " - 2"
    cohorts = borrowers.selectExpr(
        "user_id", f"{_month_index('creation_date')} AS cohort"
    )
    first_month = (
        f"""greatest(cohort, {_month_index(f"DATE '{policy.calendar_start}'")})"""
    )
    baseline = (
        cohorts.filter(f"{first_month} <= {last_month}")
        .groupBy("cohort")
        .agg(expr("count(*) AS users"))
        .selectExpr(
            f"explode(sequence({first_month}, {last_month})) AS month",
            "'current' AS from_bucket",
            "'current' AS to_bucket",
            "users",
        )
    )
    transition_deltas = f"{_dpd_bucket('from_dpd')}, {_dpd_bucket('to_dpd')}, 1L, 'current', 'current', -1L"
    corrections = (
        _month_end_dpd(periods)
        .join(cohorts, "user_id")
        .filter(f"month BETWEEN {first_month} AND {last_month}")
        .selectExpr(
            "month", f"stack(2, {transition_deltas}) AS (from_bucket, to_bucket, users)"
        )
    )
    return (
        baseline.unionByName(corrections)
        .groupBy(
            expr(f"{_month_end('month')} AS month_end"), "from_bucket", "to_bucket"
        )
        .agg(expr("sum(users) AS user_count"))
        .filter("user_count > 0")
        .selectExpr(
            "*",
            "user_count / sum(user_count) OVER (PARTITION BY month_end, from_bucket) AS roll_rate",
        )
    )


def project_defaults(rolls: DataFrame, months: int = 36) -> DataFrame:
    """Return the cumulative default probability for each non-default bucket at horizons of 1 to ``months`` months.

    The pooled roll rates form a Markov chain with the last bucket as its absorbing state. The rolls are aggregated
    into a single row holding the transition matrix, which is applied once per month of each horizon.
    """
    *start_buckets, default_bucket = BUCKETS

    def build_transition_row(from_bucket: str) -> str:
        total = f"sum(IF(from_bucket = '{from_bucket}', user_count, NULL))"
        counts = (
            f"sum(IF(from_bucket = '{from_bucket}' AND to_bucket = '{to_bucket}', user_count, 0))"
            for to_bucket in BUCKETS
        )
        return f"array({', '.join(f'coalesce({count} / {total}, 0D)' for count in counts)})"

    absorbing_vector = f"array({', '.join('1D' if bucket == default_bucket else '0D' for bucket in BUCKETS)})"
    markov_step = """transform(matrix, moves ->
        least(aggregate(zip_with(moves, risks, (move, risk) -> move * risk), 0D, (a, b) -> a + b), 1D))"""
    stack_args = ", ".join(
        f"'{bucket}', risks[{index}]" for index, bucket in enumerate(start_buckets)
    )
    return (
        rolls.selectExpr(
            f"array({', '.join(map(build_transition_row, start_buckets))}, {absorbing_vector}) AS matrix"
        )
        .selectExpr("matrix", f"explode(sequence(1, {months})) AS horizon_months")
        .selectExpr(
            "horizon_months",
            f"aggregate(sequence(1, horizon_months), {absorbing_vector}, (risks, month) -> {markov_step}) AS risks",
        )
        .selectExpr(
            "horizon_months",
            f"stack({len(start_buckets)}, {stack_args}) AS (start_bucket, probability)",
        )
        .select("start_bucket", "horizon_months", "probability")
    )


def _month_end_dpd(periods: DataFrame) -> DataFrame:
    """Return each user's days past due at consecutive month ends, where at least one of the two is nonzero."""
    first_month = _month_index("first_day")
    last_month = _month_index("last_day + 1") + " - 1"
    dpd = f"datediff({_month_end('covered')}, began) + 1"
    return (
        periods.filter(f"{first_month} <= {last_month}")
        .selectExpr(
            "user_id",
            "began",
            f"explode(sequence({first_month}, {last_month})) AS covered",
        )
        .selectExpr(
            "user_id",
            f"stack(2, covered, {dpd}, 0, covered - 1, 0, {dpd}) AS (month, now, next)",
        )
        .groupBy("user_id", "month")
        .agg(expr("max(now) AS from_dpd"), expr("max(next) AS to_dpd"))
    )


def _dpd_bucket(dpd: str) -> str:
    cases = " ".join(
        f"WHEN {dpd} >= {min_dpd} THEN '{name}'"
        for name, min_dpd in reversed(BUCKETS.items())
    )
    return f"CASE {cases} END"


def _month_index(date_expr: str) -> str:
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def _month_end(month_index: str) -> str:
    return f"last_day(make_date(int({month_index} DIV 12), {month_index} % 12 + 1, 1))"
