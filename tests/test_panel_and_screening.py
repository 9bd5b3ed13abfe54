"""Test the cohort panel against hand-computed rows and driver screening rank metrics against brute force."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from headroom import Policy
from headroom.errors import InputError
from headroom.operators import concordance
from headroom.plans.datasets.queries import cohort_panel
from headroom.plans.datasets.screening import screen_drivers
from tests.support import (
    assert_same_rows,
    balance,
    make_limit_change,
    create_df,
    on,
    make_worst_rating,
    write_tables,
)


def test_cohort_panel_matches_hand_computed_rows(spark, tmp_path):
    """User "late" defaults on the last day of the February 2024 outcome window; "early" within the panel period."""
    source_dir = write_tables(
        tmp_path / "in",
        limit_history=[
            make_limit_change(1, "late", "2024-01-31 23:59:59.999999", 100000),
            make_limit_change(2, "late", "2024-04-01", 200000),
            make_limit_change(3, "early", "2023-12-01", 50000),
            make_limit_change(4, "paused", "2024-02-01", 30000),
            make_limit_change(
                5, "paused", "2024-03-31 23:59:59.999999", 30000, "DISABLED"
            ),
        ],
        bureau_log=[
            make_worst_rating(1, "late", "2025-03-03"),
            make_worst_rating(2, "early", "2024-02-29"),
            {**make_worst_rating(3, "late", "2020-01-01"), "rating": "C"},
            {**make_worst_rating(4, "late", "2024-03-01"), "rating": "B"},
        ],
        daily_overdraft=[
            balance("late", "2024-02-29", 200),
            balance("late", "2025-03-03", 600),
        ],
    )
    date_range = {
        "first_month_end": on("2024-01-31"),
        "last_month_end": on("2024-04-30"),
    }
    expected = [
        (on("2024-01-31"), "early", 500.0, 0.0, 61, None, True, 29, 0.0, 0.0),
        (on("2024-01-31"), "late", 1000.0, 0.0, 0, "C", False, None, None, None),
        (on("2024-02-29"), "late", 1000.0, 200.0, 29, "C", True, 368, 600.0, 0.5),
        (on("2024-02-29"), "paused", 300.0, 0.0, 28, None, False, None, None, None),
        (on("2024-03-31"), "late", 1000.0, 0.0, 60, "B", True, 337, 600.0, 0.6),
        (on("2024-04-30"), "late", 2000.0, 0.0, 90, "B", True, 307, 600.0, 0.3),
    ]
    assert_same_rows(
        cohort_panel(spark, source_dir, **date_range, output=f"{tmp_path}/out"),
        expected,
    )
    assert len(pd.read_parquet(tmp_path / "out/training/processed/cohort_panel")) == 6


@pytest.mark.parametrize(
    ("first", "last"), [("2024-03-01", "2024-03-30"), ("2024-03-31", "2024-10-31")]
)
def test_cohort_panel_rejects_range_without_month_ends_or_outcomes(spark, first, last):
    with pytest.raises(InputError, match="month ends"):
        cohort_panel(
            spark,
            "/absent",
            Policy(),
            first_month_end=on(first),
            last_month_end=on(last),
        )


def compute_metrics_brute_force(
    points: list[tuple],
) -> tuple[float | None, float | None]:
    points = [point for point in points if None not in point]
    pair_scores = [
        np.sign(x1 - x2) * np.sign(y1 - y2)
        for (x1, y1), (x2, y2) in combinations(points, 2)
        if y1 != y2
    ]
    spearman = pd.DataFrame(points).rank().corr()[0][1]
    return None if np.isnan(spearman) else float(spearman), (
        float(np.mean(pair_scores)) if pair_scores else None
    )


def test_rank_correlation_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(concordance, "SLICES_PER_FACTOR", 2)
    monkeypatch.setattr(concordance, "SLICE_BITS", 3)
    rng = random.Random(1)
    groups = {
        "continuous": [
            (x := rng.gauss(0, 100), x + rng.gauss(0, 80)) for _ in range(300)
        ],
        "mostly tied": [
            (float(rng.randrange(5)), rng.choice([0.0, -0.0, 0.0, 1.0, None]))
            for _ in range(200)
        ],
        "reversed": [(float(x), -1e300 * x) for x in range(17)],
        "flat x": [(1.0, 1.0), (1.0, 2.0)],
        "flat y": [(1.0, 1.0), (2.0, 1.0), (None, 3.0)],
    }
    df = create_df(
        spark,
        "name string, a double, b double",
        [(name, *point) for name in groups for point in groups[name]],
    )
    expected = [
        (name, *compute_metrics_brute_force(points)) for name, points in groups.items()
    ]
    assert_same_rows(concordance.rank_correlation(df, "name", "a", "b"), expected)


def test_screening_counts_nulls_and_treats_floating_point_noise_as_ties(spark):
    rows = [(0.1 + 0.2, "A", 0.0), (0.3, "P", 1.0), (0.5, None, 2.0)]
    features_df = create_df(
        spark, "share double, rating string, conversion_factor double", rows
    )
    drivers = {"share": "share", "rating": "ascii(rating)", "unknown": "NULL"}
    expected = [
        ("share", 3, 0, 0.866025404, 0.666666667),
        ("rating", 2, 1, 1.0, 1.0),
        ("unknown", 0, 3, None, None),
    ]
    assert_same_rows(screen_drivers(features_df, drivers), expected)
    assert_same_rows(
        screen_drivers(features_df.limit(0), drivers),
        [(name, 0, 0, None, None) for name in drivers],
    )
