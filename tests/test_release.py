"""Test that data quality violations are counted on write and that blocking ones preserve the previous release."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from headroom import Settings
from headroom.errors import InputError, ReleaseRefusedError
from headroom.plans.conversion.profile import CHECKS, count_violations
from headroom.plans.datasets.collector import DatasetCollector
from headroom.plans.datasets.release import STRICT_CHECKS, release
from headroom.sources.outputs import ParquetOutput
from tests.support import assert_same_rows, at, create_df, on

DATASET_SCHEMA = """user_id string, default_date date, reference_date timestamp_ntz, product string, limit_amount double,
             balance double, ead double, conversion_factor double"""


def row(
    user: str,
    product="OD",
    limit=100.0,
    balance=50.0,
    ead=20.0,
    factor=0.0,
    reference="2022-01-01",
) -> tuple:
    """Return a synthetic dataset row whose default values pass every check."""
    return user, on("2023-01-01"), at(reference), product, limit, balance, ead, factor


SUSPECT_ROWS = [
    row("huge", limit=20_000.0, ead=2e6, factor=99.0),
    row("manual", "RP_0", ead=0.0),
    row("loan", "RP_2", reference="2023-01-01 00:00:01"),
]
INVALID_ROWS = [row("twice"), row("twice", factor=0.5), row("no limit", limit=0.0)]


@pytest.fixture
def target(spark, tmp_path) -> ParquetOutput:
    return ParquetOutput(spark, f"{tmp_path}/released", lookup_key="user_id")


def read_released_users(target: ParquetOutput) -> list[str]:
    return sorted(pd.read_parquet(target.path).user_id)


def test_violation_counts_on_write_match_query_counts(spark, target):
    candidate_df = create_df(
        spark, DATASET_SCHEMA, [*SUSPECT_ROWS, *INVALID_ROWS, row("fine")]
    ).repartition(3)
    report = release(candidate_df, target, blocking=())
    assert report.row_count == 7 and all(report.hit_counts.values())
    assert_same_rows(
        count_violations(candidate_df),
        [
            (check, report.hit_counts[check], report.max_factors[check])
            for check in CHECKS
        ],
    )
    assert target.note()["inspection"]["hit_counts"] == report.hit_counts
    assert_same_rows(target.read(), candidate_df)


def test_violation_counts_match_written_rows_for_nondeterministic_input(spark, target):
    random_factor = expr(
        "IF(pmod(xxhash64(user_id, current_timestamp()), 2) = 0, 99D, 0D)"
    )
    candidate_df = create_df(
        spark, DATASET_SCHEMA, map(row, map(str, range(5000)))
    ).withColumn("conversion_factor", random_factor)
    violation_count = release(candidate_df, target).hit_counts["high_factor"]
    assert violation_count == target.read().where("conversion_factor > 50").count() > 0


def test_rejected_or_failed_release_preserves_previous_release(spark, target, tmp_path):
    assert release(create_df(spark, DATASET_SCHEMA, INVALID_ROWS), target).failures == {
        "repeated_user": 1,
        "zero_limit": 1,
    }
    assert not target.exists()
    assert not release(
        create_df(spark, DATASET_SCHEMA, [row("fine")]), target, STRICT_CHECKS
    ).failures

    suspect_df = create_df(spark, DATASET_SCHEMA, SUSPECT_ROWS)
    assert sum(release(suspect_df, target, STRICT_CHECKS).failures.values()) == 4
    with pytest.raises(PySparkException, match="halfway"):
        release(
            suspect_df.withColumn(
                "ead", expr("IF(ead = 0, raise_error('halfway'), ead)")
            ),
            target,
        )
    assert read_released_users(target) == ["fine"]
    rejected_reports = [
        ParquetOutput(spark, str(path)).note()["inspection"]
        for path in (tmp_path / "_refused").iterdir()
    ]
    assert [sorted(report["hit_counts"]) for report in rejected_reports] == [
        sorted(CHECKS)
    ] * 2

    assert not release(suspect_df, target).failures and read_released_users(target) == [
        "huge",
        "loan",
        "manual",
    ]


@pytest.mark.parametrize(
    "none",
    ["false", "length(user_id) > 99"],
    ids=["known to be empty", "found to be empty"],
)
def test_empty_candidate_is_released(spark, target, none):
    release(create_df(spark, DATASET_SCHEMA, SUSPECT_ROWS), target)
    report = release(target.read().where(none), target, STRICT_CHECKS)
    assert (
        report.row_count,
        set(report.hit_counts.values()),
        read_released_users(target),
    ) == (0, {0}, [])


def test_rejects_unknown_check_name(spark, target):
    with pytest.raises(InputError, match="zero_limits"):
        release(create_df(spark, DATASET_SCHEMA, INVALID_ROWS), target, ["zero_limits"])


def test_configured_blocking_checks_abort_dataset_collection(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DatasetCollector,
        "conversion_dataset",
        lambda _: create_df(spark, DATASET_SCHEMA, SUSPECT_ROWS),
    )
    collector = DatasetCollector(
        spark, Settings("/absent", str(tmp_path), blocking_checks=("high_factor",))
    )
    with pytest.raises(ReleaseRefusedError, match="'high_factor': 1"):
        collector.collect(names=["conversion_dataset"])
    assert not collector.raw_table("training", "conversion_dataset").exists()
    assert not collector.merged_table("training").exists()
