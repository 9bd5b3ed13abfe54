"""Test that catalog tables stay queryable during rebuilds and that training sets auto-discover SQL files."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException

from headroom import Settings
from headroom.cli import main
from headroom.errors import InputError
from headroom.plans.datasets.collector import DatasetCollector
from headroom.plans.datasets.queries import sql_folder_training_set
from headroom.plans.defaults.queries import default_snapshot
from headroom.sources.named import CatalogTable
from tests.support import (
    make_limit_change,
    on,
    to_sorted_rows,
    make_worst_rating,
    write_tables,
)


@pytest.fixture
def analyst(spark, tmp_path):
    """Return a session with isolated temp views and a fresh current database."""
    session = spark.newSession()
    session.sql(f"CREATE DATABASE {tmp_path.name}")
    session.catalog.setCurrentDatabase(tmp_path.name)
    return session


@pytest.fixture
def lender(tmp_path) -> str:
    """Write synthetic source tables with defaults in 2023 and 2025 and one non-defaulted user."""
    return write_tables(
        tmp_path / "in",
        limit_history=[
            make_limit_change(seq, user, "2021-06-01", 1000 * seq)
            for seq, user in enumerate("abc", 1)
        ],
        bureau_log=[
            make_worst_rating(1, "a", "2023-06-01"),
            make_worst_rating(2, "b", "2025-06-01"),
        ],
    )


def test_catalog_table_switches_version_only_after_successful_rebuild(
    analyst, tmp_path, monkeypatch
):
    table = CatalogTable(analyst, f"{tmp_path}/it's a table")
    table.replace(analyst.range(1))
    assert not analyst.catalog.tableExists("numbers")
    original_df = table.register("numbers")

    with pytest.raises(PySparkException, match="halfway"):
        table.replace(
            analyst.range(0, 9, 1, 3).selectExpr(
                "IF(id = 7, raise_error('halfway'), id) AS id"
            )
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "register", lambda name: 1 / 0)
        table.replace(analyst.range(2))
    assert to_sorted_rows(analyst.table("numbers")) == [(0,)]

    table.replace(analyst.range(3))
    assert analyst.sql("SELECT count(*) FROM numbers").first()[0] == 3
    assert (
        analyst.newSession().table(f"{tmp_path.name}.numbers").count() == 3
        and original_df.count() == 1
    )
    analyst.sql("DROP TABLE numbers")
    assert table.register("numbers").count() == 3


def test_register_rejects_conflicting_and_invalid_names(analyst, tmp_path):
    analyst.range(5).write.saveAsTable("theirs")
    analyst.range(5).createTempView("their_view")
    for name in ("theirs", "their_view"):
        (table := CatalogTable(analyst, f"{tmp_path}/{name}")).replace(analyst.range(1))
        with pytest.raises(InputError, match=f"another table or view called {name}"):
            table.register(name)
        assert analyst.table(name).count() == 5
    with pytest.raises(InputError, match="not the name"):
        table.register("x; DROP TABLE theirs")


def test_registered_snapshot_updates_only_when_its_target_is_rebuilt(
    analyst, lender, tmp_path
):
    query = "SELECT user_id, default_date FROM default_snapshot"
    target = f"{tmp_path}/out/default_snapshot"
    default_snapshot(
        analyst, lender, as_of=on("2023-09-30"), target=target, name="default_snapshot"
    )
    default_snapshot(analyst, lender)
    assert to_sorted_rows(analyst.sql(query)) == [("a", on("2023-06-01"))]
    DatasetCollector(analyst, Settings(lender, f"{tmp_path}/out")).rebuild_snapshot()
    assert to_sorted_rows(analyst.sql(query)) == [
        ("a", on("2023-06-01")),
        ("b", on("2025-06-01")),
    ]


def test_training_set_discovers_new_sql_files(analyst, lender, tmp_path):
    def build_training_set(how: str):
        return sql_folder_training_set(
            analyst, lender, sql_folder=str(tmp_path), how=how, output=f"{tmp_path}/out"
        )

    (tmp_path / "notes.txt").write_text("not a query")
    with pytest.raises(InputError, match="holds no SQL file"):
        build_training_set("left")
    assert not (tmp_path / "out").exists()

    (tmp_path / "years.sql").write_text(
        "SELECT user_id, year(default_date) AS year FROM default_snapshot;"
    )
    assert to_sorted_rows(build_training_set("left")) == [("a", 2023), ("b", 2025)]
    (tmp_path / "limits.sql").write_text(
        "SELECT user_id, amount_cents FROM limit_history"
    )
    assert to_sorted_rows(build_training_set("left")) == [
        ("a", 1000, 2023),
        ("b", 2000, 2025),
        ("c", 3000, None),
    ]
    assert len(pd.read_parquet(tmp_path / "out/training/raw/years")) == 2
    assert len(pd.read_parquet(tmp_path / "out/training/processed/merged_data")) == 3
    assert (
        analyst.sql(
            "SELECT user_id FROM limit_history ANTI JOIN default_snapshot USING (user_id)"
        ).first()[0]
        == "c"
    )


def test_cli_runs_sql_and_enforces_blocking_checks(analyst, lender, tmp_path, capsys):
    def run_cli(*args: str) -> int:
        return main(["--config", f"{tmp_path}/settings.toml", *args], analyst)

    (tmp_path / "settings.toml").write_text(
        f'sources = "{lender}"\noutput = "{tmp_path}/out"'
    )
    assert (
        run_cli(
            "sql",
            "SELECT max(default_date) FROM default_snapshot JOIN limit_history USING (user_id)",
        )
        == 0
    )
    assert "2025-06-01" in capsys.readouterr().out
    assert (run_cli("release"), run_cli("release", "--block", "not_paid_down")) == (
        0,
        2,
    )
    assert "'not_paid_down': 2" in capsys.readouterr().err
    assert len(pd.read_parquet(tmp_path / "out/released/conversion_dataset")) == 2
