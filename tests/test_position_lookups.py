"""Test that bucketing by user and partitioning by date give the same positions with fewer shuffles and file reads."""

from __future__ import annotations

import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from headroom import Policy, Sources
from headroom.plans.conversion.queries import (
    factor_by_horizon,
    utilization_before_default,
)
from headroom.plans.conversion.study import ConversionStudy
from headroom.plans.datasets.queries import risk_drivers
from headroom.plans.positions.lookup import BucketedPositionLookup, open_lookup
from headroom.session import run_in_parallel
from headroom.sources.scratch import materialize
from headroom.sources.warehouse import extract_warehouse
from tests.support import (
    assert_same_rows,
    assert_same_table,
    balance,
    make_limit_change,
    compute_expected,
    create_df,
    on,
    get_physical_plan,
    to_sorted_rows,
    collect_scan_metrics,
    settings_of,
    make_worst_rating,
    write_tables,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
DAYS = [on("2022-01-01") + timedelta(offset) for offset in range(730)]


@pytest.fixture(scope="module")
def lender(tmp_path_factory) -> str:
    """Write two years of synthetic data with one default on 2023-06-01 and a third of all rows on hot key "pooled"."""
    users = ["defaulter", *"abcdefg", *["pooled"] * 4]
    return write_tables(
        tmp_path_factory.mktemp("lender"),
        limit_history=[make_limit_change(1, "defaulter", "2021-06-01", 100000)],
        bureau_log=[make_worst_rating(1, "defaulter", "2023-06-01")],
        daily_overdraft=[
            balance(user, day, i + j)
            for i, day in enumerate(DAYS)
            for j, user in enumerate(users)
        ],
    )


@pytest.fixture(scope="module")
def by_user(spark, lender, tmp_path_factory) -> str:
    table_path = str(tmp_path_factory.mktemp("by user"))
    open_lookup(Sources(spark, lender), table_path)
    return table_path


def get_operators_before_join(df) -> list[str]:
    """Return the physical operators from the bucketed table scan through the first join, omitting Project and Filter."""
    plan_lines = get_physical_plan(df).partition("\n\n")[0].splitlines()
    (scan_idx,) = [
        idx for idx, line in enumerate(plan_lines) if "headroom_buckets" in line
    ]
    operators, depth = [], len(plan_lines[scan_idx])
    for line in reversed(plan_lines[: scan_idx + 1]):
        if (name_match := re.search(r"[A-Z]\w+", line)).start() < depth:
            operators, depth = [*operators, name_match[0]], name_match.start()
            if name_match[0].endswith("Join"):
                break
    return [op for op in operators if op not in ("Project", "Filter")]


def test_study_joins_bucketed_table_without_shuffle_or_snapshot_scan(
    spark, lender, by_user
):
    with settings_of(
        spark, {**NO_BROADCAST_CONF, "spark.sql.shuffle.partitions": "11"}
    ):
        study = ConversionStudy.from_sources(Sources(spark, lender), Policy(), by_user)
        prior_year_df = study.positions.between(
            study.references, "default_date - 365", "default_date"
        )
        for df in (study.observations, prior_year_df):
            assert get_operators_before_join(df) == ["Scan", "Sort", "SortMergeJoin"]
            assert "Bucketed: true" in get_physical_plan(
                df
            ) and "daily_overdraft" not in " ".join(df.inputFiles())
        assert to_sorted_rows(study.dataset().select("user_id", "balance", "ead")) == [
            ("defaulter", 151.0, 516.0)
        ]
        assert prior_year_df.count() == 366


def test_hot_key_is_distributed_across_sorted_buckets(spark, by_user):
    stored = (
        BucketedPositionLookup(spark.newSession(), by_user)
        .read()
        .withColumn("file", input_file_name())
        .toPandas()
    )
    hot_key_counts = stored[stored.user_id == "pooled"].groupby("file").size()
    assert hot_key_counts.sum() == len(DAYS) and hot_key_counts.max() <= len(
        DAYS
    ) * min(1, 3 / stored.file.nunique())
    for _, bucket in stored.groupby("file"):
        assert (keys := list(zip(bucket.user_id, bucket.position_date))) == sorted(keys)


def test_bucketed_table_is_reused_until_snapshots_change(spark, tmp_path):
    keys_df = create_df(spark, "user_id string, position_date date", [("a", DAYS[0])])
    table_path = f"{tmp_path}/by_user"
    source_dir = write_tables(tmp_path / "in")
    lookup = open_lookup(Sources(spark, source_dir), table_path)
    assert (
        lookup.on(keys_df).isEmpty()
        and lookup.folders()
        == open_lookup(Sources(spark, source_dir), table_path).folders()
    )
    write_tables(tmp_path / "in", daily_overdraft=[balance("a", DAYS[0], 7)])
    assert to_sorted_rows(
        open_lookup(Sources(spark, source_dir), table_path)
        .on(keys_df)
        .select("outstanding_balance_eur")
    ) == [(7,)]


def test_reports_from_bucketed_table_match_reference_queries(spark, odd_dir, tmp_path):
    open_lookup(Sources(spark, odd_dir), str(tmp_path))
    jobs = [factor_by_horizon, utilization_before_default, risk_drivers]
    results = run_in_parallel(
        spark, lambda job: job(spark, odd_dir, by_user=str(tmp_path)).toArrow(), jobs
    )
    for job, result in zip(jobs, results):
        assert_same_table(result, compute_expected(odd_dir, job.__name__))


def test_study_prunes_monthly_partitions(spark, lender, tmp_path):
    manifest_df = extract_warehouse(
        spark, lender, str(tmp_path), ["daily_overdraft"], by_month=True
    )
    assert_same_rows(
        manifest_df, extract_warehouse(spark, lender, tables=["daily_overdraft"])
    )
    snapshots_df = Sources(spark, str(tmp_path))["daily_overdraft"]
    assert len(snapshots_df.inputFiles()) == 24
    with settings_of(spark, NO_BROADCAST_CONF):
        study = ConversionStudy.from_sources(
            Sources(spark, lender, daily_overdraft=snapshots_df), Policy()
        )
        dataset_df = study.dataset().select("user_id", "balance", "ead")
        # Three partitions are read: June 2022 (reference date), June 2023 (default) and May 2023 (day before default).
        assert collect_scan_metrics(dataset_df, "daily_overdraft") == {
            "numFiles": 3,
            "numOutputRows": 12 * (30 + 30 + 31),
        }
        assert to_sorted_rows(dataset_df) == [("defaulter", 151.0, 516.0)]
        prior_quarter_df = study.positions.between(
            study.references, "default_date - 90", "default_date - 1"
        )
        assert (
            collect_scan_metrics(prior_quarter_df, "daily_overdraft")["numFiles"] == 3
            and prior_quarter_df.count() == 90
        )


def test_lookup_prunes_daily_partitions(spark, lender, tmp_path):
    january_df = Sources(spark, lender)["daily_overdraft"].where(
        "end_time < '2022-02-01'"
    )
    dated_df = january_df.selectExpr("*", "date(end_time) AS end_date")
    dated_df.write.parquet(
        f"{tmp_path}/daily_overdraft.parquet", partitionBy="end_date"
    )
    keys = [
        ("a", DAYS[3]),
        ("pooled", DAYS[3]),
        ("b", DAYS[20]),
        ("b", DAYS[99]),
        ("c", None),
    ]
    keys_df = materialize(
        create_df(spark, "user_id string, position_date date", keys), "wanted"
    )
    result_df = (
        open_lookup(Sources(spark, str(tmp_path)))
        .on(keys_df)
        .select("user_id", "outstanding_balance_eur")
    )
    assert collect_scan_metrics(result_df, "daily_overdraft")["numFiles"] == 2
    assert to_sorted_rows(result_df) == [("a", 4), ("b", 22), ("pooled", 14)]
