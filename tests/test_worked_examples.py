"""End-to-end tests from raw logs to the modelling dataset, with hand-calculated results for five synthetic users."""

from __future__ import annotations

from decimal import Decimal

import pytest

from headroom import Policy
from headroom.plans.conversion.queries import dataset_attrition
from headroom.plans.datasets.queries import (
    conversion_dataset,
    inference_dataset,
    user_lookup,
)
from headroom.plans.defaults.queries import (
    default_snapshot,
    default_snapshot_upsert,
    first_dpd_90,
)
from headroom.plans.limits.queries import limit_intervals
from headroom.plans.repayment.balances import BALANCE_COMPONENTS
from headroom.plans.repayment.queries import plan_tracker_ingest
from headroom.sources.tables import KeyedTable, VersionedTable
from tests.support import (
    OPEN_END,
    assert_same_rows,
    at,
    balance,
    booking,
    make_limit_change,
    on,
    to_sorted_rows,
    make_worst_rating,
    write_tables,
)


@pytest.fixture(scope="module")
def book(spark, tmp_path_factory) -> str:
    """Write source tables for five users, each named after their scenario, and return the directory.

    raised: migrates from the legacy system, has the limit doubled, and is 90 days past due on 2023-03-31.
    on_plan: has the debt moved to a loan before the account is closed.
    recovered: is written off in 2024 and repays in full in 2025.
    cured: leaves arrears a microsecond before the end of day 90.
    frozen: has the overdraft disabled long before a bureau reports a default.
    """
    return write_tables(
        tmp_path_factory.mktemp("book"),
        bank_users=[
            dict(user_id="raised", user_created=at("2018-01-01")),
            dict(user_id="recovered", closed_at=at("2024-05-01")),
        ],
        limit_history_legacy=[
            (1, at("2018-01-01"), at("2019-01-01"), OPEN_END, 1, 50000, None, None),
            (2, at("2018-01-01"), at("2021-06-01"), OPEN_END, 1, 99900, None, None),
        ],
        limit_history=[
            make_limit_change(1, "raised", "2021-06-01", 100000),
            make_limit_change(2, "raised", "2022-10-01 09:00", 150000),
            make_limit_change(3, "raised", "2022-10-01 09:00", 200000),
            *(
                make_limit_change(seq, user, "2021-06-01", 100000)
                for seq, user in enumerate(("on_plan", "cured", "frozen"), 4)
            ),
            make_limit_change(7, "frozen", "2021-07-01", 100000, status="DISABLED"),
            make_limit_change(8, "recovered", "2024-01-01", 100000),
        ],
        arrears=[
            ("raised", at("2023-01-01 15:00"), at("2023-03-31 23:59:59.999999")),
            ("cured", at("2023-01-01 15:00"), at("2023-03-31 23:59:59.999998")),
        ],
        bureau_log=[
            make_worst_rating(1, "raised", "2020-01-01"),
            make_worst_rating(2, "frozen", "2025-10-03 23:00"),
        ],
        collection_log=[
            dict(
                log_id=1, feed="plan", user_id="on_plan", created=at("2023-05-01 10:00")
            ),
            dict(
                log_id=2,
                feed="status",
                user_id="on_plan",
                created=at("2023-06-01"),
                status="Account_closed",
            ),
        ],
        ledger_txn=[
            booking(1, "recovered", "2024-05-01", 300),
            booking(2, "recovered", "2025-02-01", -300),
        ],
        code_book=[(1, "loan", "Plan", None, "repayment_plans")],
        loan_history=[
            dict(
                encoded_key="k",
                user_id="on_plan",
                loan_name="Plan",
                **dict.fromkeys(BALANCE_COMPONENTS, Decimal(220)),
            )
            | dict(rev_timestamp=at("2023-05-01"), end_timestamp=at("2023-06-01"))
        ],
        daily_overdraft=[
            balance("raised", "2022-10-01", 9999, loaded="2022-10-02"),
            balance("raised", "2022-10-01", 800),
            balance("raised", "2023-03-01", 1500),
            balance("raised", "2023-03-30", 1700),
            balance("on_plan", "2022-06-01", 950),
            balance("cured", "2023-01-31", 250),
        ],
    )


def test_limit_history_switches_source_system_at_cutover(spark, book):
    intervals_df = limit_intervals(spark, book, primary_scale=1).filter(
        "user_id = 'raised'"
    )
    assert to_sorted_rows(
        intervals_df.select("rev_timestamp", "end_timestamp", "max_amount_cents")
    ) == [
        (at("2019-01-01"), at("2021-06-01"), 50000),
        (at("2021-06-01"), at("2022-10-01 08:59:59.999999"), 100000),
        (at("2022-10-01 09:00"), OPEN_END, 200000),
    ]


def test_internal_default_date_takes_precedence_over_bureau_date(spark, book, tmp_path):
    columns = ("user_id", "default_date", "default_reason")
    earlier_snapshot_df = default_snapshot(
        spark, book, as_of=on("2021-09-30"), target=str(tmp_path)
    )
    assert to_sorted_rows(earlier_snapshot_df.select(*columns)) == [
        ("raised", on("2020-01-01"), "bureau2_date")
    ]
    default_snapshot(spark, book, target=str(tmp_path))
    assert to_sorted_rows(
        VersionedTable(spark, str(tmp_path)).read().select(*columns)
    ) == [
        ("frozen", on("2025-10-03"), "bureau2_date"),
        ("on_plan", on("2023-06-01"), "dunning_closure_date"),
        ("raised", on("2023-03-31"), "dpd_90_date"),
    ]


def test_finds_defaults_when_as_of_date_is_after_calendar_end(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        limit_history=[make_limit_change(1, "late", "2026-01-01", 100)],
        arrears=[("late", at("2027-01-01"), OPEN_END)],
    )
    assert to_sorted_rows(
        first_dpd_90(spark, data_dir, Policy(as_of=on("2026-09-30")))
    ) == [("late", on("2027-03-31"))]


def test_upsert_deletes_recovered_user_from_stored_defaults(spark, book, tmp_path):
    def run_upsert():
        return dict(
            to_sorted_rows(
                default_snapshot_upsert(spark, book, target=str(tmp_path))[
                    "user_id", "change_type"
                ]
            )
        )

    assert run_upsert() == {
        "raised": "same",
        "on_plan": "same",
        "recovered": "delete",
        "frozen": "insert",
    }
    assert to_sorted_rows(
        KeyedTable(spark, str(tmp_path), ["user_id"]).read().select("user_id")
    ) == [("frozen",), ("on_plan",), ("raised",)]
    assert run_upsert() == {"raised": "same", "on_plan": "same", "frozen": "same"}


def test_conversion_factors_respect_lookback_and_near_limit_share(
    spark, book, tmp_path
):
    columns = (
        "user_id",
        "reference_date",
        "product",
        "limit_amount",
        "balance",
        "ead",
        "conversion_factor",
    )
    assert_same_rows(
        conversion_dataset(spark, book, output=str(tmp_path)).select(*columns),
        [
            ("raised", at("2022-10-01 09:00"), "OD", 2000.0, 800.0, 1700.0, 900 / 1200),
            ("on_plan", at("2022-06-01"), "RP_1", 1000.0, 950.0, 1100.0, 1100 / 1000),
        ],
    )
    assert_same_rows(
        conversion_dataset(
            spark, book, lookback_days=30, near_limit_share=0.25, output=str(tmp_path)
        ).select(*columns),
        [("raised", at("2023-03-01"), "OD", 2000.0, 1500.0, 1700.0, 1700 / 2000)],
    )


def test_dataset_uses_stored_snapshot_and_published_sheet(spark, book, tmp_path):
    (tmp_path / "sheet.csv").write_text("header\n0,Running,recovered,,1.3.2024\n")
    plan_tracker_ingest(
        spark, sheet=f"{tmp_path}/sheet.csv", folder=f"{tmp_path}/plan_tracker"
    )
    default_snapshot(
        spark, book, as_of=on("2023-09-30"), target=f"{tmp_path}/default_snapshot"
    )
    products = dict(
        to_sorted_rows(
            conversion_dataset(spark, book, output=str(tmp_path)).select(
                "user_id", "product"
            )
        )
    )
    assert products == {"raised": "OD", "on_plan": "RP_1", "recovered": "RP_0"}


def test_attrition_reports_reason_for_dropped_user(spark, book):
    outcomes = dict(
        to_sorted_rows(dataset_attrition(spark, book).select("user_id", "outcome"))
    )
    assert outcomes == {"raised": "kept", "on_plan": "kept", "frozen": "zero_limit"}


def test_inference_dataset_respects_as_of_date(spark, book, tmp_path):
    inference_dataset(spark, book, as_of=on("2023-01-31"), output=str(tmp_path))
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/inference/raw/inference_dataset")
    ) == [
        ("cured", 1000.0, 250.0, 0.25, 609, None),
        ("on_plan", 1000.0, 0.0, 0.0, 609, None),
        ("raised", 2000.0, 0.0, 0.0, 1491, "P"),
    ]


def test_user_lookup_accepts_arbitrary_user_ids(spark, book):
    result_df = user_lookup(spark, book, user_ids=["raised", "cured", "o'nobody"])
    assert to_sorted_rows(result_df.select("user_id", "conversion_factor")) == [
        ("cured", None),
        *[("raised", 0.75)] * 3,
    ]
