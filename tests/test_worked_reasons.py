"""Dataset and report tests with hand-calculated results for nine synthetic users, one per default reason."""

from __future__ import annotations

from decimal import Decimal

import pandas as pd
import pytest

from headroom.plans.conversion.queries import (
    factor_profile_by_group,
    near_limit_sensitivity,
    product_samples,
    time_to_default,
)
from headroom.plans.datasets.queries import conversion_dataset, risk_drivers
from headroom.plans.defaults.queries import default_snapshot
from headroom.plans.defaults.triggers import CANCELLATION_TEMPLATE
from headroom.plans.models.queries import (
    expected_loss,
    exposure_backtest,
    factor_model_comparison,
)
from headroom.plans.repayment.balances import BALANCE_COMPONENTS
from headroom.session import run_in_parallel
from tests.support import (
    OPEN_END,
    assert_same_rows,
    at,
    balance,
    booking,
    make_limit_change,
    create_df,
    on,
    to_sorted_rows,
    make_worst_rating,
    write_tables,
)

# Unless a scenario says otherwise, users have a 1000 euro limit and these default and reference dates, a year apart.
DEFAULT, REFERENCE = "2023-06-01", "2022-06-01"


def account(key: str) -> dict:
    return dict(
        account_id=key,
        client_key=key,
        encoded_key=key,
        is_current=True,
        account_type="CURRENT_ACCOUNT",
    )


def make_plan_loan(user: str, component_amount: int, **extra_fields) -> dict:
    base_fields = dict(
        encoded_key=user,
        user_id=user,
        rev_timestamp=at("2023-05-01"),
        end_timestamp=OPEN_END,
    )
    return dict(
        base_fields,
        loan_name="Plan",
        **dict.fromkeys(BALANCE_COMPONENTS, Decimal(component_amount)),
        **extra_fields,
    )


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> str:
    """Write source tables for nine users and return the directory.

    The figures in parentheses are the balances at the reference date and at default.

    reminded (200, 600): gets the second reminder, and has two instruments.
    downgraded (-, 900): is downgraded in 2025, long after a manual plan, so the dataset drops them.
    closed (200, 1000): has the account closed a month after a manual plan. 800 are written off and 320 recovered.
    written_off (0, 500): has a repayment plan loan that is written off.
    overdue (920, 950): reaches 90 days past due while on a plan from the collections system.
    insolvent: is the respondent in a court case, and is excluded by the analysts.
    noticed (100, 300): gets a cancellation notice. Limits of 500 and 300 both match the reference date; 500 is preferred.
    reported (0, 500): has the limit raised to 2000, three days before a bad score and a hard feature in 2024.
    rated (0, 0): gets the second bureau's worst rating.
    """
    standard_limit_users = (
        "reminded",
        "downgraded",
        "closed",
        "written_off",
        "overdue",
        "insolvent",
        "reported",
        "rated",
    )
    balances = {
        "reminded": (200, 600),
        "closed": (200, 1000),
        "overdue": (920, 0),
        "noticed": (100, 300),
    }
    signup_time = at("2018-01-01")
    bureau_fields = dict(user_id="reported", requested_on=at("2024-03-01"))
    return write_tables(
        tmp_path_factory.mktemp("reasons"),
        bank_users=[
            dict(user_id="reminded", accounts=[account("first"), account("second")]),
            dict(user_id="downgraded", accounts=[account("third")]),
            dict(user_id="written_off", accounts=[account("fourth")]),
            dict(user_id="insolvent", is_excluded=True),
            dict(
                user_id="noticed",
                user_created=signup_time,
                is_eligible=True,
                preferred_limit=Decimal(500),
            ),
        ],
        limit_history=[
            *(
                make_limit_change(seq, user, "2021-06-01", 100000)
                for seq, user in enumerate(standard_limit_users)
            ),
            make_limit_change(10, "noticed", "2023-01-01", 30000),
            make_limit_change(11, "reported", "2024-02-27", 200000),
        ],
        limit_history_legacy=[
            (1, signup_time, at("2020-01-01"), OPEN_END, 1, 50000, None, None),
            (2, signup_time, at(REFERENCE), OPEN_END, 1, 30000, None, None),
        ],
        code_book=[
            (1, "action", "SECOND_OFFICIAL_REMINDER", None, None),
            (2, "task", "mail", 3, None),
            (3, "step", "SEND USER DOWNGRADE EMAIL", None, None),
            (4, "template", CANCELLATION_TEMPLATE, None, None),
            (5, "loan", "Plan", None, "repayment_plans"),
        ],
        collection_log=[
            dict(
                log_id=1,
                feed="action",
                user_id="reminded",
                created=at(DEFAULT),
                code_id=1,
            ),
            dict(
                log_id=2,
                feed="action_v2",
                account_id="third",
                created=at("2025-01-10 08:00"),
                code_id=2,
            ),
            dict(
                log_id=3,
                feed="status",
                user_id="closed",
                created=at(DEFAULT),
                status="Account_closed",
            ),
            dict(
                log_id=4,
                feed="notice",
                user_id="noticed",
                created=at(DEFAULT),
                code_id=4,
            ),
            dict(log_id=5, feed="plan", user_id="overdue", created=at("2023-05-01")),
        ],
        plan_tracker=[
            (1, "0,Running,closed,,1.5.2023"),
            (2, "1,Running,downgraded,,1.1.2022"),
        ],
        loan_history=[
            make_plan_loan(
                "written_off",
                100,
                account_holder_key="fourth",
                account_state="CLOSED_WRITTEN_OFF",
            )
            | dict(creation_date=at("2023-01-01")),
            make_plan_loan("overdue", 190),
        ],
        ledger_txn=[
            dict(
                txn_id=1,
                book="loan",
                parent_account_key="written_off",
                txn_type="WRITE_OFF",
                entry_date=at(DEFAULT),
            ),
            booking(2, "closed", "2023-07-01", 800),
            booking(3, "closed", "2024-09-30 23:00", -320),
            booking(4, "closed", "2024-10-01", -400),
        ],
        arrears=[
            ("overdue", at("2023-03-04"), OPEN_END),
            ("overdue", at("2022-05-20"), at("2022-06-10")),
            ("overdue", at("2022-05-15"), at("2022-05-25")),
        ],
        insolvency=[
            (
                1,
                at(DEFAULT),
                [
                    dict(
                        customer_id="insolvent",
                        party_type="RESPONDENT",
                        created=at(DEFAULT),
                    )
                ],
            )
        ],
        bureau_log=[
            dict(
                log_id=1,
                kind="score",
                provider="BUREAU1_V2",
                rating="N",
                **bureau_fields,
            ),
            dict(
                log_id=2,
                kind="feature",
                feature_code="HB",
                feature_json="{}",
                **bureau_fields,
            ),
            make_worst_rating(3, "rated", DEFAULT),
        ],
        daily_overdraft=[
            *(
                balance(user, day, euros)
                for user in balances
                for day, euros in zip((REFERENCE, DEFAULT), balances[user])
            ),
            balance("overdue", "2021-06-01", 100, limit_cents=100000),
            balance("overdue", "2022-05-31", 1100, limit_cents=100000),
            balance("reported", "2024-03-01", 500),
            balance("downgraded", "2024-09-30", 200),
            balance("downgraded", "2025-01-10", 900),
        ],
    )


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("output"))


@pytest.fixture(scope="module")
def results(spark, book, output) -> dict:
    """Run the jobs in parallel and return their results as Arrow tables, keyed by job."""
    labels_df = create_df(
        spark,
        "user_id string, cohort string",
        [("closed", "pilot"), ("written_off", "pilot")],
    )
    jobs = {
        default_snapshot: {},
        conversion_dataset: {},
        time_to_default: {},
        product_samples: {"count": 1},
        near_limit_sensitivity: {"shares": (0.05, 0.1)},
        factor_model_comparison: {},
        exposure_backtest: {},
        expected_loss: {"folder": output},
        risk_drivers: {"output": output},
        factor_profile_by_group: {"columns": ["cohort"], "labels": labels_df},
    }
    return dict(
        zip(
            jobs,
            run_in_parallel(
                spark,
                lambda job: job(spark, book, **jobs[job]).toArrow(),
                jobs,
                at_once=5,
            ),
        )
    )


def test_each_trigger_is_default_reason_for_one_user(results):
    assert to_sorted_rows(
        results[default_snapshot].select(["user_id", "default_date", "default_reason"])
    ) == [
        ("closed", on(DEFAULT), "dunning_closure_date"),
        ("downgraded", on("2025-01-10"), "dunning_downgrade_date"),
        ("insolvent", on(DEFAULT), "insolvency_date"),
        ("noticed", on(DEFAULT), "notice_date"),
        ("overdue", on(DEFAULT), "dpd_90_date"),
        ("rated", on(DEFAULT), "bureau2_date"),
        *[("reminded", on(DEFAULT), "dunning_second_reminder_date")] * 2,
        ("reported", on("2024-03-01"), "bureau1_date"),
        ("written_off", on(DEFAULT), "write_off_date"),
    ]


def test_dataset_assigns_products_and_applies_preferred_limit_and_exclusion(results):
    assert to_sorted_rows(
        results[conversion_dataset].select(
            ["user_id", "product", "limit_amount", "conversion_factor"]
        )
    ) == [
        ("closed", "RP_0", 1000, 800 / 800),
        ("noticed", "OD", 500, 200 / 400),
        ("overdue", "RP_1", 1000, 30 / 80),
        ("rated", "OD", 1000, 0),
        ("reminded", "OD", 1000, 400 / 800),
        ("reported", "OD", 2000, 500 / 2000),
        ("written_off", "RP_2", 1000, 500 / 1000),
    ]


def test_late_limit_increase_shortens_time_to_default(results):
    durations = to_sorted_rows(
        results[time_to_default].select(["days_to_default", "diff_bucket"])
    )
    assert durations == [(3, "<=5"), *[(365, "180-365")] * 6]


def test_samples_include_first_and_last_user_per_product(results):
    assert to_sorted_rows(
        results[product_samples].select(["product", "row_no", "user_id"])
    ) == [
        ("OD", 1, "noticed"),
        ("OD", 4, "reported"),
        ("RP_0", 1, "closed"),
        ("RP_1", 1, "overdue"),
        ("RP_2", 1, "written_off"),
    ]


def test_higher_threshold_flags_one_user_as_near_limit(results):
    assert_same_rows(
        results[near_limit_sensitivity],
        [
            (0.05, 0, 0, 0, 3.125 / 7, 1.0),
            (0.1, 1, 1, 0, (3.125 - 30 / 80 + 950 / 1000) / 7, 1.0),
        ],
    )


def test_mean_model_is_trained_on_six_defaults_and_evaluated_on_holdout(results):
    residual = 2.875 / 6 - 0.25
    metrics = (
        results[factor_model_comparison].to_pandas().set_index(["model", "is_train"])
    )
    assert metrics.loc["mean", False].tolist() == pytest.approx(
        [1, residual**2, residual, residual]
    )


def test_backtest_includes_defaulted_user_dropped_from_dataset(results):
    forecast = 200 + (0.5 + 1 + 0.5) / 3 * 800
    assert_same_rows(
        results[exposure_backtest], [(2, 1, 200.0, forecast, 900.0, 900 - forecast)]
    )


def test_loss_rate_includes_recoveries_through_as_of_date(results, output):
    (row,) = results[expected_loss].to_pylist()
    assert row["loss_rate"] == pytest.approx((800 - 320) / (600 + 1000 + 300 + 500))
    assert row["expected_loss"] == pytest.approx(
        row["probability"] * 0.2 * (200 + 2 / 3 * 800)
    )
    assert pd.read_parquet(f"{output}/inference/processed/expected_loss").to_dict(
        "records"
    ) == [row]


def test_behaviour_features_use_only_data_before_reference_date(results, output):
    assert (
        "training",
        "overdue",
        on(REFERENCE),
        1.1,
        0.6,
        1,
        17,
        12,
        0,
        None,
    ) in to_sorted_rows(results[risk_drivers])
    assert pd.read_parquet(
        f"{output}/inference/processed/risk_drivers"
    ).user_id.tolist() == ["downgraded"]


def test_factor_profile_groups_by_custom_label(results):
    profile = results[factor_profile_by_group].select(
        ["group_label", "series", "point_no", "user_count"]
    )
    assert [row for row in to_sorted_rows(profile) if row[3] and row[0] == "pilot"] == [
        ("pilot", "histogram", 1, 1),
        ("pilot", "histogram", 30, 1),
        ("pilot", "loan_plan", 1, 1),
    ]
    assert (
        sum(
            count
            for label, series, _, count in to_sorted_rows(profile)
            if label is None and series == "histogram"
        )
        == 5
    )
