"""Report tests with hand-calculated results for a few synthetic users."""

from __future__ import annotations

import pytest

from headroom import Policy, Sources
from headroom.plans.arrears.queries import delinquency_projection, roll_rates
from headroom.plans.datasets.behaviour import with_behaviour_features
from headroom.plans.defaults.queries import vintage_default_curves
from headroom.plans.dunning.queries import dunning_funnel
from headroom.plans.limits.queries import migration_audit, origination_reconciliation
from headroom.plans.positions.lookup import open_lookup
from headroom.plans.positions.queries import daily_limit_reconciliation
from tests.support import (
    assert_same_rows,
    at,
    balance,
    make_limit_change,
    create_df,
    on,
    make_worst_rating,
    write_tables,
)


def action(
    log_id: int, user: str, process_id: int, created: str, code_id: int = 1
) -> dict:
    base_fields = dict(log_id=log_id, feed="action", user_id=user, created=at(created))
    return dict(base_fields, dunning_process_id=process_id, code_id=code_id)


ACTION_NAMES = [
    dict(code_id=code_id, kind="action", code_name=name)
    for code_id, name in enumerate(
        ["FIRST_CALL", "SECOND_OFFICIAL_REMINDER", "SEND_CLOSURE_EMAIL"], start=1
    )
]


def test_origination_reconciliation_classifies_three_outcomes(spark, tmp_path):
    """An overdraft opened and disabled at the same timestamp has an origination but no enabled interval."""
    changes = [
        make_limit_change(1, "plain", "2022-01-01", 100),
        make_limit_change(2, "reopened", "2022-01-01", 100),
        make_limit_change(3, "reopened", "2022-01-01", 100, "DISABLED"),
        make_limit_change(4, "reopened", "2022-03-01", 100),
        make_limit_change(5, "revoked", "2022-01-01", 100),
        make_limit_change(6, "revoked", "2022-01-01", 100, "DISABLED"),
    ]
    expected = [
        ("plain", None, at("2022-01-01"), at("2022-01-01"), "same"),
        ("reopened", None, at("2022-01-01"), at("2022-03-01"), "later"),
        ("revoked", None, at("2022-01-01"), None, "snapshot_only"),
    ]
    assert_same_rows(
        origination_reconciliation(
            spark, write_tables(tmp_path, limit_history=changes)
        ),
        expected,
    )


def test_migration_audit_counts_retained_and_dropped_revisions(spark, tmp_path):
    signup_times = {"moved": at("2018-01-01"), "stayed": at("2018-01-02")}
    revisions = [
        ("moved", "2019-01-01", 100),
        ("moved", "2020-01-01", 300),
        ("moved", "2021-06-01", 999),
    ]
    data_dir = write_tables(
        tmp_path,
        bank_users=[
            dict(user_id=user, user_created=created)
            for user, created in signup_times.items()
        ],
        limit_history=[
            make_limit_change(1, "moved", "2021-06-01", 250),
            make_limit_change(2, "new", "2022-01-01", 7),
        ],
        limit_history_legacy=[
            dict(
                seq=seq,
                user_created=signup_times[user],
                rev_timestamp=at(time),
                max_amount_cents=amount,
            )
            for seq, (user, time, amount) in enumerate(
                [*revisions, ("stayed", "2019-01-01", 1)]
            )
        ],
    )
    expected = [
        ("moved", at("2021-06-01"), 1, 2, 1, -50),
        ("new", at("2022-01-01"), 1, 0, 0, None),
        ("stayed", None, 0, 0, 1, None),
    ]
    assert_same_rows(migration_audit(spark, data_dir), expected)


@pytest.fixture(scope="module")
def slipping(tmp_path_factory) -> str:
    """Write source tables for two overdrafts that enter arrears on 2025-08-20. One is cured in September."""
    return write_tables(
        tmp_path_factory.mktemp("slipping"),
        limit_history=[
            make_limit_change(1, "cured", "2025-08-01", 100),
            make_limit_change(2, "lost", "2025-08-01", 100),
        ],
        arrears=[
            ("cured", at("2025-08-20"), at("2025-09-10")),
            ("lost", at("2025-08-20"), at("2100-01-01")),
        ],
    )


def test_roll_rates_between_delinquency_buckets(spark, slipping):
    expected = [
        (on("2025-08-31"), "1-29", "current", 1, 0.5),
        (on("2025-08-31"), "1-29", "30-59", 1, 0.5),
        (on("2025-09-30"), "30-59", "60-89", 1, 1.0),
        (on("2025-10-31"), "60-89", "90+", 1, 1.0),
        (on("2025-11-30"), "90+", "90+", 1, 1.0),
        *(
            (on(day), "current", "current", 1, 1.0)
            for day in ("2025-09-30", "2025-10-31", "2025-11-30")
        ),
    ]
    assert_same_rows(roll_rates(spark, slipping), expected)


def test_projects_probability_of_reaching_90_dpd(spark, slipping):
    probabilities = {
        "current": [0, 0, 0, 0],
        "1-29": [0, 0, 0.5, 0.5],
        "30-59": [0, 1, 1, 1],
        "60-89": [1, 1, 1, 1],
    }
    expected = [
        (bucket, months, float(p))
        for bucket in probabilities
        for months, p in zip((1, 2, 3, 36), probabilities[bucket])
    ]
    assert_same_rows(
        delinquency_projection(spark, slipping).filter(
            "horizon_months IN (1, 2, 3, 36)"
        ),
        expected,
    )


def test_default_curves_for_two_vintages(spark, tmp_path):
    origination_dates = {
        "a": "2025-08-01",
        "b": "2025-08-31",
        "c": "2025-10-03",
        "too new": "2025-10-04",
    }
    data_dir = write_tables(
        tmp_path,
        limit_history=[
            make_limit_change(seq, user, day, 100)
            for seq, (user, day) in enumerate(origination_dates.items())
        ],
        bureau_log=[
            make_worst_rating(1, "b", "2025-09-01"),
            make_worst_rating(2, "a", "2025-10-04"),
        ],
    )
    august = on("2025-08-01")
    october = on("2025-10-01")
    expected = [
        (august, 0, 2, 0, 0.0),
        (august, 1, 2, 1, 0.5),
        (august, 2, 2, 1, 0.5),
        (october, 0, 1, 0, 0.0),
    ]
    assert_same_rows(vintage_default_curves(spark, data_dir), expected)


def test_dunning_funnel_groups_processes_by_month_of_first_action(spark, tmp_path):
    actions = [
        *(
            action(1, "a", 1, "2023-01-31"),
            action(2, "a", 1, "2023-02-10", 2),
            action(3, "a", 1, "2023-03-02", 3),
        ),
        *(
            action(4, "b", 1, "2023-01-01"),
            action(5, "b", 1, "2023-01-11", 3),
            action(6, "b", 1, "2023-05-01", 3),
        ),
        action(7, "a", 2, "2023-02-01"),
    ]
    funnel_df = dunning_funnel(
        spark, write_tables(tmp_path, collection_log=actions, code_book=ACTION_NAMES)
    )
    assert_same_rows(
        funnel_df,
        [(on("2023-01-01"), 2, 1, 0, 2, 20.0), (on("2023-02-01"), 1, 0, 0, 0, None)],
    )


def test_reconciliation_flags_reported_limits_that_precede_or_lag_history(
    spark, tmp_path
):
    reported_limits = {
        "2022-01-09": 500,
        "2022-01-10": 500,
        "2022-02-01": 500,
        "2022-02-02": 800,
    }
    data_dir = write_tables(
        tmp_path,
        limit_history=[
            make_limit_change(1, "a", "2022-01-10", 500),
            make_limit_change(2, "a", "2022-02-01 12:00", 800),
        ],
        daily_overdraft=[
            balance("a", day, 0, limit_cents=limit)
            for day, limit in reported_limits.items()
        ],
    )
    expected = [
        ("a", on("2022-01-01"), 2, 1, 0, 0),
        ("a", on("2022-02-01"), 2, 0, 1, 300),
    ]
    assert_same_rows(daily_limit_reconciliation(spark, data_dir), expected)


def test_dunning_and_rating_features_use_only_data_before_observation_date(
    spark, tmp_path
):
    start_times = ["2022-05-31 23:59", "2022-06-01", "2023-05-31 23:59", "2023-06-01"]
    ratings = [
        ("2019-01-01", "A"),
        ("2023-05-31", "C"),
        ("2023-05-31", "B"),
        ("2023-06-01", "P"),
    ]
    data_dir = write_tables(
        tmp_path,
        code_book=ACTION_NAMES,
        collection_log=[
            action(9, "a", 1, "2023-01-01"),
            *(action(i, "a", i, start) for i, start in enumerate(start_times)),
        ],
        bureau_log=[
            {**make_worst_rating(i, "a", day), "rating": rating}
            for i, (day, rating) in enumerate(ratings)
        ],
    )
    sources = Sources(spark, data_dir)
    observation = ("training", "a", on("2023-06-01"))
    observations_df = create_df(
        spark, "run_mode string, user_id string, observed_on date", [observation]
    )
    features_df = with_behaviour_features(
        sources, open_lookup(sources), observations_df, Policy()
    )
    assert_same_rows(features_df.select("dunning_processes", "rating"), [(2, "B")])
