"""Tests that a missing or mistyped column in any file fails a batch or streaming job and reports that file."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from headroom import Sources
from headroom.errors import SchemaError
from headroom.plans.quality.queries import source_file_audit
from headroom.sources import footers
from headroom.sources.schemas import SCHEMAS
from tests.support import create_arrow_table, at, to_sorted_rows

SNAPSHOT_SCHEMA = SCHEMAS["daily_overdraft"]
SCHEMA_WITHOUT_BALANCE = SNAPSHOT_SCHEMA.replace(
    "outstanding_balance_eur decimal(18,2),", ""
)
SCHEMA_WITHOUT_AMOUNT = SCHEMAS["limit_history"].replace(" amount_cents bigint,", "")


def write_file(path, ddl: str, rows=()) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(ddl, rows), path.with_name(".arriving"))
    path.with_name(".arriving").rename(path)


def test_reports_each_invalid_schema_once_across_partitions(spark, tmp_path):
    ltz_schema = SNAPSHOT_SCHEMA.replace("end_time timestamp_ntz", "end_time timestamp")
    for month, ddl in enumerate(
        [
            SNAPSHOT_SCHEMA,
            SCHEMA_WITHOUT_BALANCE,
            ltz_schema,
            SCHEMA_WITHOUT_BALANCE,
            f"note string, {SNAPSHOT_SCHEMA}",
        ],
        1,
    ):
        write_file(
            tmp_path
            / f"daily_overdraft.parquet/end_month=2024-0{month}-01/part.parquet",
            ddl,
        )
    with pytest.raises(SchemaError) as exc_info:
        Sources(spark, str(tmp_path)).require("daily_overdraft")
    missing_column_error, type_error = str(exc_info.value).splitlines()
    assert missing_column_error.endswith("2024-02-01/part.parquet and 1 more like it")
    assert re.search(
        "end_time is timestamp, not timestamp_ntz in .*2024-03-01/part.parquet$",
        type_error,
    )


def test_detects_missing_nested_field_in_later_file(spark, tmp_path):
    write_file(tmp_path / "insolvency.parquet/a.parquet", SCHEMAS["insolvency"])
    write_file(
        tmp_path / "insolvency.parquet/b.parquet",
        SCHEMAS["insolvency"].replace("party_type: string,", ""),
    )
    with pytest.raises(SchemaError, match="parties is .* in .*/b.parquet"):
        Sources(spark, str(tmp_path)).require("insolvency")


def test_exposes_only_partition_columns_declared_in_schema(spark, tmp_path):
    for timeframe in ("day", "week"):
        path = (
            tmp_path
            / f"daily_overdraft.parquet/timeframe={timeframe}/load=1/part.parquet"
        )
        write_file(
            path, SNAPSHOT_SCHEMA.replace("timeframe string,", ""), [{"user_id": "a"}]
        )
    df = Sources(spark, str(tmp_path))["daily_overdraft"]
    assert (
        to_sorted_rows(df.select("timeframe")) == [("day",), ("week",)]
        and "load" not in df.columns
    )


def test_groups_files_by_schema_on_executors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(footers, "FILES_PER_TASK", 20)
    paths = [tmp_path / f"{i:02d} é.parquet" for i in range(60)]
    for i, path in enumerate(paths):
        write_file(path, "a int" if i % 3 else "a long", [(i,)])
    uris = [path.as_uri() for path in paths]
    assert footers.group_files_by_schema(spark, uris) == [
        uris[::3],
        sorted(uris[1::3] + uris[2::3]),
    ]


def test_validates_files_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./extract", tmp_path.as_uri()
    )
    for name, ddl in (
        ("a", SNAPSHOT_SCHEMA),
        ("b", SCHEMA_WITHOUT_BALANCE),
        ("c", SNAPSHOT_SCHEMA),
    ):
        write_file(tmp_path / f"daily_overdraft.parquet/{name}.parquet", ddl)
    with pytest.raises(
        SchemaError,
        match="is missing in viewfs://lake/extract/daily_overdraft.parquet/b.parquet$",
    ):
        Sources(spark, "viewfs://lake/extract").require("daily_overdraft")


def test_audit_reports_every_file_without_failing(spark, tmp_path):
    table_dir = tmp_path / "arrears.parquet"
    ddl = SCHEMAS["arrears"]
    day = at("2020-01-01")
    write_file(table_dir / "a é 100%.parquet", ddl, [("a", day, day), ("b", day, None)])
    write_file(table_dir / "b.parquet", ddl, [("c", None, None)])
    write_file(table_dir / "c.parquet", ddl)
    write_file(
        table_dir / "d é [1].parquet",
        "user_id long, start_in_arrears timestamp_ntz",
        [(1, day)],
    )
    assert to_sorted_rows(
        source_file_audit(spark, str(tmp_path), ["arrears"]).drop("table_name")
    ) == [
        (f"{table_dir}/a é 100%.parquet", None, 2, None),
        (f"{table_dir}/b.parquet", None, 1, "start_in_arrears,end_in_arrears"),
        (f"{table_dir}/c.parquet", None, 0, None),
        (
            f"{table_dir}/d é [1].parquet",
            "user_id is bigint, not string; end_in_arrears is missing",
            None,
            None,
        ),
    ]


@pytest.fixture(
    params=[False, True], ids=["strict session", "session that skips corrupt files"]
)
def session(spark, request):
    spark.conf.set("spark.sql.files.ignoreCorruptFiles", request.param)
    yield spark
    spark.conf.unset("spark.sql.files.ignoreCorruptFiles")


def test_truncated_and_non_parquet_files_fail_validation_and_appear_in_audit(
    session, tmp_path
):
    table_dir = tmp_path / "arrears.parquet"
    write_file(
        table_dir / "a.parquet",
        SCHEMAS["arrears"],
        [("a", at("2020-01-01"), at("2020-01-02"))],
    )
    # Both files are deliberately corrupt: one is truncated and the other is CSV.
    (table_dir / "b.parquet").write_bytes((table_dir / "a.parquet").read_bytes()[:-20])
    (table_dir / "c.parquet").write_text("user_id,start_in_arrears,end_in_arrears\n")
    with pytest.raises(
        SchemaError,
        match=f"{footers.UNREADABLE_FOOTER_ERROR} in .*/b.parquet and 1 more like it$",
    ):
        Sources(session, str(tmp_path)).require("arrears")
    assert to_sorted_rows(
        source_file_audit(session, str(tmp_path), ["arrears"]).drop("table_name")
    ) == [
        (f"{table_dir}/a.parquet", None, 1, None),
        (f"{table_dir}/b.parquet", footers.UNREADABLE_FOOTER_ERROR, None, None),
        (f"{table_dir}/c.parquet", footers.UNREADABLE_FOOTER_ERROR, None, None),
    ]
