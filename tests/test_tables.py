"""Tests that table writes are atomic and that scratch data uses shared storage and is cleaned up."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from headroom.sources import tables
from headroom.sources.scratch import create_scratch_folder, staged
from headroom.sources.tables import (
    DailyTable,
    KeyedTable,
    AppendOnlyTable,
    VersionedTable,
    VersionLog,
)
from tests.support import assert_same_rows, create_df, on, to_sorted_rows


def create_failing_df(spark):
    """Return a DataFrame whose last task fails after the other tasks have written their output."""
    return spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, bigint(raise_error('stopped')), id) AS id"
    )


def test_failed_replace_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "new" / "table"))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), run=1)
    with pytest.raises(PySparkException):
        table.replace(create_failing_df(spark), run=2)
    assert (to_sorted_rows(table.read()), table.note()) == ([(0,), (1,)], {"run": 1})


def test_reads_are_snapshot_isolated_and_old_folders_are_listed_as_unused(
    spark, tmp_path
):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    old_df = table.read()
    old_folders = table.folders()
    table.replace(spark.range(5, 6))
    assert (to_sorted_rows(old_df), to_sorted_rows(table.read())) == ([(0,)], [(5,)])
    assert table.unused_folders() == old_folders


def test_concurrent_commit_fails_for_second_writer(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    base_version = version_log.latest()
    version_log.publish(base_version, writer="first")
    with pytest.raises(FileExistsError):
        version_log.publish(base_version, writer="second")
    assert version_log.latest()["writer"] == "first"


def test_append_only_table_ignores_failed_appends(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.append(spark.range(1))
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark))
    table.append(spark.range(2))
    assert to_sorted_rows(table.read()) == [(0,), (0,), (1,)]


def test_append_only_table_compacts_small_folders_only_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table = AppendOnlyTable(spark, str(tmp_path))
    folder_history = []
    for i in range(7):
        table.append(spark.range(i, i + 1))
        folder_history.append(table.folders())
    assert [len(folders) for folders in folder_history] == [1, 2, 1, 2, 3, 2, 3]
    assert folder_history[-1][0] == folder_history[2][0]
    assert to_sorted_rows(table.read()) == [(i,) for i in range(7)]


def test_upsert_replaces_and_deletes_by_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 3)
    table, reader, expected = (
        KeyedTable(spark, str(tmp_path), ["key"]),
        VersionedTable(spark, str(tmp_path)),
        {},
    )
    batches = [
        ({"a": [1, 1], "b": [2], "c": [3]}, ""),
        ({"a": [4]}, "ab"),
        ({"b": [5, 6], "d": [7]}, ""),
        ({}, "cx"),
        ({"c": [8], "a": [9, 9]}, "d"),
    ]
    for upserts, deleted_keys in batches:
        table.upsert(
            create_df(
                spark,
                "key string, value int",
                [(key, value) for key in upserts for value in upserts[key]],
            ),
            removed=create_df(spark, "key string", [(key,) for key in deleted_keys]),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | upserts
        assert_same_rows(
            reader.read(), [(key, value) for key in expected for value in expected[key]]
        )
    assert len(table.folders()) == 2


def test_merge_rewrites_only_affected_days(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "day")
    january = on("2020-01-31")
    february = on("2020-02-01")
    leap_day = on("2020-02-29")
    table.replace(
        create_df(
            spark, "day date, n long", [(january, 1), (february, 1), (leap_day, 1)]
        )
    )
    initial_folders = table.folders()

    def increment_count(day):
        batch_df = create_df(spark, "day date, n long", [(day, 1)])
        return table.merge(
            batch_df, lambda df: df.groupBy("day").sum("n").toDF("day", "n")
        )

    assert increment_count(leap_day) == [leap_day]
    (new_folder,) = set(table.folders()) - set(initial_folders)
    assert to_sorted_rows(spark.read.parquet(new_folder).select("day")) == [(leap_day,)]
    assert to_sorted_rows(table.read()) == [(january, 1), (february, 1), (leap_day, 2)]
    assert to_sorted_rows(table.read_days([february, on("2020-03-01")])) == [
        (february, 1)
    ]
    increment_count(february)
    assert set(initial_folders) & set(table.folders()) == {initial_folders[0]}


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with staged(spark, spark.range(3), "probe") as staged_df:
        assert staged_df.count() == 3
        assert list(checkpoint_dir.glob("headroom-probe-*"))
    assert not list(checkpoint_dir.glob("headroom-probe-*"))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "probe"
        )
