"""Tests for reading sources: schema validation, CSV ingestion, quarantining and warehouse extracts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import to_json

from headroom import Sources
from headroom.errors import InputError, SchemaError
from headroom.plans.quality.queries import source_validation
from headroom.plans.repayment.queries import plan_tracker_ingest
from headroom.sources.schemas import SCHEMAS
from headroom.sources.warehouse import JdbcWarehouse, extract, extract_warehouse
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    at,
    create_df,
    to_sorted_rows,
    write_tables,
)

# Dummy credentials; the embedded database accepts any login.
CREDENTIALS_ENV = {"WAREHOUSE_USER": "app", "WAREHOUSE_PASSWORD": "not-a-secret"}


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": [1], "start_in_arrears": [at("2020-01-01")]}),
        tmp_path / "arrears.parquet",
    )
    with pytest.raises(
        SchemaError,
        match="arrears: user_id is bigint, not string; end_in_arrears is missing",
    ):
        Sources(spark, str(tmp_path)).require("arrears")


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="arrears.parquet"):
        Sources(spark, str(tmp_path)).require("arrears", "code_book")


def test_validates_nested_fields_and_ignores_extra_fields(spark, tmp_path):
    schema = SCHEMAS["insolvency"]
    path = tmp_path / "insolvency.parquet"
    pq.write_table(
        create_arrow_table(
            "extra int, " + schema.replace("struct<", "struct<note: string, "), []
        ),
        path,
    )
    assert Sources(spark, str(tmp_path))["insolvency"].columns == [
        "case_id",
        "origin_date",
        "parties",
    ]
    pq.write_table(create_arrow_table(schema.replace("party_type", "role"), []), path)
    with pytest.raises(SchemaError, match="parties"):
        Sources(spark, str(tmp_path)).require("insolvency")


def test_sql_resolves_sources_without_leaking_temp_views(spark):
    spark = spark.newSession()
    sources = Sources(spark, arrears=create_df(spark, "arrears", [{"user_id": "a"}]))
    query = "WITH named AS (SELECT user_id, '{braces}' AS text FROM arrears) SELECT * FROM named -- note\n;"
    assert to_sorted_rows(sources.sql(query)) == [("a", "{braces}")]
    assert not spark.catalog.tableExists("arrears")


def test_csv_ingest_publishes_valid_records_and_quarantines_invalid(spark, tmp_path):
    # Synthetic CSV with a quoted line break, an unclosed quote, a blank line and an invalid date.
    csv_path = tmp_path / "sheet.csv"
    csv_path.write_bytes(
        b'\xef\xbb\xbf,State,User,"Why, if known",Date\r\n'
        b'0,Running,a,"two\nlines",1/2/2021\r\n'
        b'1,Running,b,"open\r\n'
        b"\r\n"
        b'2,Broken,c,"rent, late",31/2/2021\r\n'
        b"3,,d,,"
    )
    report_df = plan_tracker_ingest(spark, sheet=str(csv_path), folder=str(tmp_path))
    assert report_df.count() == 4
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/published")) == [
        (1, "Running", "a", "two\nlines", at("2021-02-01")),
        (5, None, "d", None, None),
    ]
    assert to_sorted_rows(spark.read.parquet(f"{tmp_path}/quarantine")) == [
        (2, '1,Running,b,"open', "bad_record"),
        (4, '2,Broken,c,"rent, late",31/2/2021', "bad_date"),
    ]


def test_validation_quarantines_rows_with_all_failed_checks(spark, tmp_path):
    early, late = at("2020-01-01"), at("2020-02-01")
    data_dir = write_tables(
        tmp_path / "in",
        arrears=[("fine", early, late), (None, late, early), ("open", early, None)],
    )
    source_validation(spark, data_dir, quarantine=f"{tmp_path}/out")
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/arrears").select(
        "user_id", "faults"
    )
    assert_same_rows(
        quarantined_df, [(None, ["no_owner", "inverted"]), ("open", ["no_time"])]
    )
    assert spark.read.parquet(f"{tmp_path}/out/bureau_log").isEmpty()


def test_extract_copies_tables_exactly_and_never_overwrites(spark, odd_dir, tmp_path):
    sql_path = tmp_path / "feeds.sql"
    sql_path.write_text("SELECT DISTINCT feed FROM collection_log")
    manifest_df = extract_warehouse(
        spark, odd_dir, f"{tmp_path}/a", sql_files=[str(sql_path)]
    )
    stats = {
        relation: (count, checksum)
        for relation, count, checksum in to_sorted_rows(manifest_df)
    }
    assert stats["feeds"][0] == 6
    for name in SCHEMAS:
        source_table = pq.read_table(f"{odd_dir}/{name}.parquet")
        assert_same_rows(pq.read_table(f"{tmp_path}/a/{name}.parquet"), source_table)
        assert stats[name][0] == source_table.num_rows

    repartitioned_sources = Sources(
        spark, arrears=Sources(spark, odd_dir)["arrears"].repartition(3)
    )
    assert to_sorted_rows(
        extract(repartitioned_sources, f"{tmp_path}/b", ["arrears"])
    ) == [("arrears", *stats["arrears"])]
    with pytest.raises(AnalysisException, match="already exists"):
        extract(repartitioned_sources, f"{tmp_path}/b", ["arrears"])


def test_tables_and_queries_round_trip_through_jdbc(spark, odd_dir, tmp_path):
    url = "jdbc:derby:memory:warehouse;create=true"
    sources = Sources(spark, odd_dir)
    tables = {
        "arrears": sources["arrears"],
        "ledger_txn": sources["ledger_txn"],
        "code_book": sources["code_book"],
        "insolvency": sources["insolvency"].withColumn(
            "parties",
            to_json("parties", {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}),
        ),
    }
    for name, df in tables.items():
        df.write.jdbc(url, name)
    sql_path = tmp_path / "late.sql"
    sql_path.write_text(
        '-- split by: txn_id\nSELECT "txn_id" FROM ledger_txn WHERE "txn_id" > 100;'
    )

    warehouse = JdbcWarehouse(spark, url, connections=4, environment=CREDENTIALS_ENV)
    extract(warehouse, f"{tmp_path}/raw", list(tables), [str(sql_path)])

    for name in tables:
        assert_same_rows(Sources(spark, f"{tmp_path}/raw")[name], sources[name])
    expected_df = sources["ledger_txn"].filter("txn_id > 100").select("txn_id")
    assert_same_rows(pq.read_table(f"{tmp_path}/raw/late.parquet"), expected_df)
    assert len(list((tmp_path / "raw" / "arrears.parquet").glob("part-*"))) == 4
    for watermark_args in (
        ("ledger_txn", "txn_id", 100),
        ("arrears", "end_in_arrears", at("2024-06-30 23:59:59.999999")),
    ):
        assert_same_rows(
            warehouse.beyond(*watermark_args), sources.beyond(*watermark_args)
        )


def test_missing_credentials_raise_before_connecting(spark):
    with pytest.raises(InputError, match="WAREHOUSE_PASSWORD"):
        JdbcWarehouse(
            spark, "jdbc:derby:memory:unused", environment={"WAREHOUSE_USER": "app"}
        )
