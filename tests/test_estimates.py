"""Tests that sketch-based queries stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from headroom.plans.conversion.queries import approx_factor_quantiles
from headroom.plans.positions.queries import (
    approx_drawn_users,
    approx_utilization_quantiles,
)
from tests.support import compute_expected, to_sorted_rows, run_sql

RANK_ERROR = 0.005


def assert_percentiles(result_df, groups: dict, percentiles: list[int]):
    estimates = {
        (group, percentile): (count, estimate)
        for group, percentile, count, estimate in to_sorted_rows(result_df)
    }
    assert set(estimates) == {
        (group, percentile) for group in groups for percentile in percentiles
    }
    for (group, percentile), (count, estimate) in estimates.items():
        values = np.asarray(groups[group])
        assert count == len(values) and estimate in values
        assert (values < estimate).mean() <= percentile / 100 + RANK_ERROR
        assert (values <= estimate).mean() >= percentile / 100 - RANK_ERROR


@pytest.fixture(params=["odd", "sf0.1"])
def folder(request, odd_dir, data_root) -> str:
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def test_utilization_percentiles_are_within_rank_error(spark, folder):
    monthly_table = run_sql(
        folder,
        """SELECT date_trunc('month', end_time)::DATE, list((outstanding_balance_eur * 100)::BIGINT / max_amount_cents)
           FROM daily_overdraft
           WHERE timeframe = 'day' AND od_enabled_flag = 1 AND max_amount_cents > 0
             AND outstanding_balance_eur IS NOT NULL
           GROUP BY ALL""",
    )
    groups = dict(zip(monthly_table[0].to_pylist(), monthly_table[1].to_numpy()))
    assert_percentiles(
        approx_utilization_quantiles(spark, folder), groups, [10, 50, 90, 99]
    )


def test_conversion_factor_percentiles_are_within_rank_error(spark, odd_dir):
    dataset = compute_expected(odd_dir, "conversion_dataset").to_pandas()
    groups = {
        "ALL": dataset.conversion_factor,
        **dict(list(dataset.groupby("product").conversion_factor)),
    }
    assert_percentiles(
        approx_factor_quantiles(spark, odd_dir), groups, [5, 25, 50, 75, 95, 99]
    )


def test_drawn_user_counts_are_within_tolerance(spark, folder):
    monthly_table = run_sql(
        folder,
        """SELECT year(end_time) * 12 + month(end_time), list(DISTINCT user_id)
           FROM daily_overdraft WHERE timeframe = 'day' AND outstanding_balance_eur > 0 GROUP BY ALL""",
    )
    users_by_month = dict(
        zip(monthly_table[0].to_pylist(), monthly_table[1].to_pylist())
    )
    estimates = {
        day.year * 12 + day.month: counts
        for day, *counts in to_sorted_rows(approx_drawn_users(spark, folder))
    }
    assert set(estimates) == set(users_by_month)
    for month, counts in estimates.items():
        trailing_year_users = {
            user
            for m in range(month - 11, month + 1)
            for user in users_by_month.get(m, ())
        }
        assert counts == pytest.approx(
            [len(users_by_month[month]), len(trailing_year_users)], rel=0.05, abs=2
        )
