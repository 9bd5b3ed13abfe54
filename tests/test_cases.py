"""Tests that user lookups read only stored results and decode only the matching row groups."""

from __future__ import annotations

import pytest

from headroom import Settings
from headroom.cli import main
from headroom.operators import joins
from headroom.plans.datasets.cases import CaseFileReader
from headroom.plans.datasets.collector import DatasetCollector
from headroom.plans.datasets.queries import (
    stored_user_lookup,
    training_set_left,
    user_case_file,
)
from headroom.sources import outputs
from tests.support import (
    at,
    balance,
    make_limit_change,
    to_sorted_rows,
    collect_scan_metrics,
    settings_of,
    make_worst_rating,
    write_tables,
)

TIMELINE = [
    ("a", 1, at("2021-06-01"), "limit", 1000.0),
    ("a", 2, at("2022-06-01"), "balance", 200.0),
    ("a", 3, at("2022-06-01"), "reference_balance", 200.0),
    ("a", 4, at("2022-06-01"), "reference_limit", 1000.0),
    ("a", 5, at("2023-06-01"), "balance", 600.0),
    ("a", 6, at("2023-06-01"), "bureau2_date", None),
    ("a", 7, at("2023-06-01"), "conversion_factor", 0.5),
    ("a", 8, at("2023-06-01"), "default", None),
    ("a", 9, at("2023-06-01"), "ead", 600.0),
]


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> str:
    """Return an output directory built from synthetic source tables, which are not exposed to the tests."""
    base_dir = tmp_path_factory.mktemp("cases")
    source_dir = write_tables(
        base_dir / "in",
        limit_history=[
            make_limit_change(seq, user, "2021-06-01", 100000)
            for seq, user in enumerate(["a", "A", "b"])
        ],
        bureau_log=[make_worst_rating(1, "a", "2023-06-01")] * 2,
        daily_overdraft=[
            balance("a", "2022-06-01", 200),
            *[balance("a", "2023-06-01", 600)] * 2,
        ],
    )
    CaseFileReader(
        DatasetCollector(spark, Settings(source_dir, f"{base_dir}/out"))
    ).store()
    training_set_left(spark, source_dir, output=f"{base_dir}/out")
    return f"{base_dir}/out"


def test_timeline_matches_expected_regardless_of_other_requested_users(
    spark, output, monkeypatch
):
    def get_timeline(*user_ids: str) -> list[tuple]:
        return to_sorted_rows(
            user_case_file(spark, "/absent", user_ids=user_ids, output=output)
        )

    assert get_timeline("a", "a", "unknown") == TIMELINE and get_timeline() == []
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 1)
    assert get_timeline("a", "b") == [
        *TIMELINE,
        ("b", 1, at("2021-06-01"), "limit", 1000.0),
    ]


def test_cli_reads_from_stored_results(spark, output, tmp_path, capsys):
    (tmp_path / "settings.toml").write_text(f'sources = "/absent"\noutput = "{output}"')
    for command, expected_text in (
        ("lookup", "bureau2_date"),
        ("case", "reference_balance"),
    ):
        assert main(["--config", f"{tmp_path}/settings.toml", command, "a"], spark) == 0
        assert expected_text in capsys.readouterr().out


@pytest.mark.parametrize("n_users", [1, 12])
def test_statistics_and_bloom_filters_skip_row_groups(
    spark, tmp_path, monkeypatch, n_users
):
    monkeypatch.setattr(outputs, "LOOKUP_ROW_GROUP_BYTES", 16 << 10)
    collector = DatasetCollector(spark, Settings("/absent", str(tmp_path)))
    n_rows = 160_000
    n_files = 8
    df = spark.range(0, n_rows, 1, n_files).selectExpr(
        "md5(string(id DIV 4)) AS user_id", "id"
    )
    collector.merged_table("training").replace(df)
    user_ids = [row.user_id for row in df.filter("id % 12000 = 0").take(n_users)]

    def count_scanned_rows() -> int:
        result_df = CaseFileReader(collector).rows(user_ids)
        assert result_df.count() == 4 * n_users
        return collect_scan_metrics(result_df, "merged_data")["numOutputRows"]

    with settings_of(spark, {"parquet.filter.bloom.enabled": "false"}):
        scanned_without_bloom = count_scanned_rows()
    assert count_scanned_rows() < min(scanned_without_bloom / 4, 1000 * n_users)
    assert n_users > 1 or scanned_without_bloom < n_rows / 20
