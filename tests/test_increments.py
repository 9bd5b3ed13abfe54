"""Tests that incremental extracts match a full extract and that range partitions for parallel reads are balanced."""

from __future__ import annotations

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from headroom import Sources
from headroom.cli import main
from headroom.errors import InputError
from headroom.plans.positions.daily import get_positions_for_day
from headroom.sources.files import SharedPath
from headroom.sources.increments import extract_increments
from headroom.sources.ranges import build_range_predicates
from headroom.sources.schemas import SCHEMAS
from headroom.sources.warehouse import extract_warehouse
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    balance,
    make_limit_change,
    on,
    to_sorted_rows,
    collect_scan_metrics,
    write_tables,
)

WATERMARKS = {"daily_overdraft": "loaded_at", "limit_history": "seq"}
CHANGES = [make_limit_change(seq, "a", "2022-01-01", seq) for seq in (-3, 5, 8, 13)]
# The first load timestamp falls in a daylight saving time gap in the session time zone.
LOADS = [
    balance("a", "2018-11-03", 1, loaded)
    for loaded in ("2018-11-04 00:30", "2018-11-04 00:30:00.000001")
]
FIRST_LOAD_MICROS = 1_541_291_400_000_000


def catch_up(spark, base_dir, n_changes: int, n_loads: int) -> list[tuple]:
    """Populate the warehouse and run an incremental extract.

    The warehouse gets the first ``n_changes`` changes and two copies of each of the first ``n_loads`` loads.
    """
    warehouse_dir = write_tables(
        base_dir / "warehouse",
        limit_history=CHANGES[:n_changes],
        daily_overdraft=LOADS[:n_loads] * 2,
    )
    return to_sorted_rows(
        extract_increments(
            Sources(spark, warehouse_dir), f"{base_dir}/copy", WATERMARKS
        )
    )


def test_incremental_runs_append_only_new_rows_and_match_full_extract(spark, tmp_path):
    runs = [
        catch_up(spark, tmp_path, n_changes, n_loads)
        for n_changes, n_loads in ((0, 1), (1, 1), (4, 2), (4, 2))
    ]
    assert [[row[1:5] for row in run] for run in runs] == [
        [(1, 2, FIRST_LOAD_MICROS, 2), (1, 0, None, 0)],
        [(2, 0, FIRST_LOAD_MICROS, 2), (2, 1, -3, 1)],
        [(3, 2, FIRST_LOAD_MICROS + 1, 4), (3, 3, 13, 4)],
        [(4, 0, FIRST_LOAD_MICROS + 1, 4), (4, 0, 13, 4)],
    ]
    for dir_name in ("warehouse", "copy"):
        manifest_df = extract_warehouse(
            spark, f"{tmp_path}/{dir_name}", tables=list(WATERMARKS)
        )
        assert to_sorted_rows(manifest_df) == [
            (relation, count, checksum) for relation, *_, count, checksum in runs[-1]
        ]


def test_retry_after_failed_publish_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    def read_extract():
        return Sources(spark, f"{tmp_path}/copy")["limit_history"]

    def fail_before_publishing(staging_path, target_path):
        if target_path.endswith("limit_history.parquet/run_no=00000002"):
            raise InterruptedError
        original_rename(staging_path, target_path)

    original_rename = SharedPath.rename
    catch_up(spark, tmp_path, 2, 1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", fail_before_publishing)
        catch_up(spark, tmp_path, 3, 2)
    assert read_extract().count() == 2
    assert [row[2] for row in catch_up(spark, tmp_path, 4, 2)] == [0, 2]
    assert_same_rows(
        read_extract(), create_arrow_table(SCHEMAS["limit_history"], CHANGES)
    )


def test_subsequent_run_fetches_and_scans_only_rows_past_watermark(spark, tmp_path):
    catch_up(spark, tmp_path, 4, 0)
    updated_table = create_arrow_table(
        SCHEMAS["limit_history"],
        [*CHANGES, make_limit_change(21, "a", "2022-01-01", 1)],
    )
    pq.write_table(
        updated_table, tmp_path / "warehouse/limit_history.parquet", row_group_size=2
    )
    sources = Sources(spark, f"{tmp_path}/warehouse")
    warehouse = Mock(spark=spark, beyond=Mock(wraps=sources.beyond))
    assert (
        extract_increments(warehouse, f"{tmp_path}/copy", {"limit_history": "seq"})
        .first()
        .fetched_rows
        == 1
    )
    assert (
        collect_scan_metrics(
            sources.beyond(*warehouse.beyond.call_args.args), "limit_history"
        )["numOutputRows"]
        == 1
    )


def test_monthly_snapshot_partitions_are_pruned_across_runs(spark, tmp_path):
    loads = [
        balance("a", "2024-01-31", 1),
        balance("a", "2024-02-01", 2),
        balance("a", "2024-01-31", 3, "2025-02-02"),
    ]
    for n_loads in (2, 3, 3):
        warehouse = Sources(
            spark, write_tables(tmp_path / "warehouse", daily_overdraft=loads[:n_loads])
        )
        assert (
            to_sorted_rows(
                extract_increments(
                    warehouse, f"{tmp_path}/copy", WATERMARKS, by_month=True
                )
            )[0][4]
            == n_loads
        )
    restated_df = get_positions_for_day(
        Sources(spark, f"{tmp_path}/copy"), on("2024-01-31")
    ).select("outstanding_balance_eur")
    assert collect_scan_metrics(restated_df, "daily_overdraft")[
        "numFiles"
    ] == 2 and to_sorted_rows(restated_df) == [(3,)]
    with pytest.raises(InputError, match="in every run or in none"):
        extract_increments(warehouse, f"{tmp_path}/copy", WATERMARKS)


def test_rejects_invalid_watermark_columns_and_target_dirs(spark, tmp_path):
    warehouse = Sources(
        spark, write_tables(tmp_path / "warehouse", limit_history=CHANGES)
    )
    extract_increments(warehouse, f"{tmp_path}/by_seq", {"limit_history": "seq"})
    for dir_name, column, expected_error in (
        ("new", "status", "no whole number or timestamp"),
        ("new", "user_amount_cents", "rows without user_amount_cents"),
        ("by_seq", "created", "not extracted by created"),
        ("warehouse", "seq", "no high-water mark"),
    ):
        with pytest.raises(InputError, match=expected_error):
            extract_increments(
                warehouse, f"{tmp_path}/{dir_name}", {"limit_history": column}
            )


def test_cli_catch_up_syncs_configured_sources(spark, odd_dir, tmp_path):
    (config_path := tmp_path / "settings.toml").write_text(
        f'sources = "{tmp_path}/copy"\noutput = "{tmp_path}/out"'
    )
    assert (
        main(
            [
                "--config",
                str(config_path),
                "catch-up",
                "--warehouse",
                odd_dir,
                "--table",
                "bureau_log",
            ],
            spark,
        )
        == 0
    )
    assert_same_rows(
        Sources(spark, f"{tmp_path}/copy")["bureau_log"],
        Sources(spark, odd_dir)["bureau_log"],
    )


@pytest.mark.parametrize(
    "seq",
    [
        "id",
        "pow(id, 4)",
        "IF(id = 0, -9e18BD, id)",
        "IF(id < 7000, id, 1e15BD + id)",
        "IF(id % 97 > 0, id, NULL)",
    ],
    ids=["even", "thinning out", "one stray", "a wide gap", "nulls"],
)
def test_ranges_cover_every_row_once_and_are_balanced(spark, seq):
    row_counts = count_rows_per_range(spark, seq)
    assert len(row_counts) == 8 and sum(row_counts) == 8000 and max(row_counts) <= 1250


@pytest.mark.parametrize(
    ("seq", "largest"), [("IF(id < 4000, 0, id)", 4000), ("7", 8000), ("NULL", 8000)]
)
def test_equal_values_fall_in_same_range(spark, seq, largest):
    row_counts = count_rows_per_range(spark, seq)
    assert sum(row_counts) == 8000 and max(row_counts) == largest


def count_rows_per_range(spark, seq_expr: str) -> list[int]:
    warehouse = Sources(
        spark, limit_history=spark.range(8000).selectExpr(f"bigint({seq_expr}) AS seq")
    )
    predicates = build_range_predicates(
        lambda query: warehouse.sql(query).collect(), "limit_history", "seq", 8
    )
    return list(
        warehouse["limit_history"]
        .selectExpr(*(f"count_if({predicate})" for predicate in predicates))
        .first()
    )
