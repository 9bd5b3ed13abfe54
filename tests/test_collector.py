"""Tests for running queries by mode and name, collecting and refreshing datasets, and the related CLI commands."""

from __future__ import annotations

import pytest

from headroom import Settings
from headroom.cli import main
from headroom.config import Mode
from headroom.errors import UnknownModeError, UnknownQueryError
from headroom.plans.datasets.collector import DatasetCollector
from headroom.plans.datasets.refresh import refresh
from headroom.sources.files import SharedPath
from headroom.sources.outputs import ParquetOutput
from tests.support import assert_same_table, compute_expected, to_sorted_rows


def test_rejects_invalid_requests_before_reading_data(spark, tmp_path):
    modes = {
        "training": Mode(("limit_intervals", "no_such_file"), "raw", "done"),
        "empty": Mode((), "raw", "done"),
    }
    collector = DatasetCollector(
        spark, Settings(f"{tmp_path}/absent", str(tmp_path), modes=modes)
    )
    with pytest.raises(UnknownModeError):
        collector.run_query("Training", "limit_intervals")
    with pytest.raises(UnknownQueryError):
        collector.run_query("training", "inference_dataset")
    with pytest.raises(UnknownQueryError, match="no_such_file.sql"):
        collector.collect("training")
    with pytest.raises(ValueError, match="empty"):
        collector.collect("empty")
    with pytest.raises(ValueError, match="cross"):
        collector.collect("training", how="cross")
    assert not list(tmp_path.iterdir())


def test_refresh_reruns_incomplete_stage_and_skips_completed_stages(
    spark, odd_dir, tmp_path, monkeypatch
):
    def make_collector():
        return DatasetCollector(spark, Settings(odd_dir, str(tmp_path)))

    original_rename = SharedPath.rename

    def fail_before_publishing_intervals(staging_path, target_path):
        if target_path.endswith("limit_intervals"):
            raise InterruptedError
        original_rename(staging_path, target_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SharedPath, "rename", fail_before_publishing_intervals)
        refresh(make_collector())
    snapshot_dirs = make_collector().snapshot.folders()

    assert dict(
        to_sorted_rows(refresh(make_collector()).select("stage", "run_no"))
    ) == {
        "plan_tracker_ingest": 1,
        "default_snapshot": 1,
        "conversion_dataset": 1,
        "limit_intervals": 2,
        "training_set_inner": 2,
    }
    assert make_collector().snapshot.folders() == snapshot_dirs
    assert_same_table(
        make_collector().merged_table("training").read().toArrow(),
        compute_expected(odd_dir, "training_set_inner"),
    )

    tracker_files = make_collector().tracker.read().inputFiles()
    assert to_sorted_rows(
        refresh(make_collector(), stop_after="plan_tracker_ingest").select("run_no")
    ) == [(1,)]
    assert make_collector().tracker.read().inputFiles() != tracker_files


@pytest.fixture
def command(spark, odd_dir, tmp_path):
    """Return a function that runs the CLI with a config that includes a mode backed by SQL files."""
    (tmp_path / "kinds.sql").write_text(
        "SELECT kind, count(*) AS n FROM code_book WHERE kind < 'step' GROUP BY kind;"
    )
    (tmp_path / "named.sql").write_text(
        "SELECT kind, count(product) AS n FROM code_book WHERE kind > 'b' GROUP BY 1"
    )
    (tmp_path / "settings.toml").write_text(f"""
        sources = "{odd_dir}"
        output = "{tmp_path}/out"
        [modes.training]
        queries = ["limit_intervals"]
        raw = "training/raw"
        processed = "training/processed"
        [modes.codes]
        queries = ["kinds", "named"]
        raw = "raw"
        processed = "processed"
        sql = "{tmp_path}"
    """)
    return lambda *args: main(["--config", f"{tmp_path}/settings.toml", *args], spark)


def test_collects_sql_files_and_overwrites_on_rerun(spark, command, tmp_path):
    merged_table = ParquetOutput(spark, f"{tmp_path}/out/processed/merged_data")
    assert command("collect", "--mode", "codes", "--on", "kind", "--how", "left") == 0
    assert merged_table.read().columns == ["kind", "n_x", "n_y"]
    assert to_sorted_rows(merged_table.read()) == [("action", 4, None), ("loan", 6, 5)]
    assert command("collect", "--mode", "codes", "--on", "kind") == 0
    assert to_sorted_rows(merged_table.read()) == [("loan", 6, 5)]
    assert spark.read.parquet(f"{tmp_path}/out/raw/named").count() == 4


def test_cli_lists_and_runs_jobs(spark, command, odd_dir, tmp_path, capsys):
    assert command("list") == 0
    assert "arrears_spells" in capsys.readouterr().out
    assert command("run", "arrears_spells") == 0
    result_df = spark.read.parquet(f"{tmp_path}/out/jobs/arrears_spells/result")
    assert_same_table(result_df.toArrow(), compute_expected(odd_dir, "arrears_spells"))


@pytest.mark.parametrize(
    "words", [("query", "scoring", "kinds"), ("refresh", "--stop-after", "scoring")]
)
def test_cli_exits_with_error_message_on_invalid_request(command, capsys, words):
    assert command(*words) == 2
    assert "not 'scoring'" in capsys.readouterr().err
