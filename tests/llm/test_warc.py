"""Tests that WARC archives contain every page, are deterministic, and expose only committed files."""

from __future__ import annotations

import gzip
import io
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PythonException

from headroom.llm.queries import archived_pages, read_table
from headroom.llm.warc import (
    ARCHIVED_PAGES_SQL,
    ArchiveLayout,
    read_archive,
    write_archive,
)
from headroom.llm.warc_records import read_records
from tests.llm.support import generate_prose, with_conflicting_columns

SMALL_LAYOUT = ArchiveLayout(file_bytes=8_000, range_bytes=60_000)
COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def assert_matches_sql(records_df, pages_df):
    with duckdb.connect() as conn:
        conn.register("pages", pages_df.toArrow())
        expected = conn.sql(ARCHIVED_PAGES_SQL).fetchall()
    assert sorted(map(tuple, records_df.select(*COLUMNS).collect()), key=str) == sorted(
        expected, key=str
    )


def read_archive_files(archive_dir: Path) -> dict[str, bytes]:
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def pages(spark):
    # The URLs and header injection attempts are synthetic test data.
    rows = [
        (
            page_id,
            f"http://site{page_id % 7}.example/{page_id}",
            generate_prose(page_id % 150, 200),
        )
        for page_id in range(200)
    ]
    rows += [
        (page_id, "http://same.example/", html)
        for page_id, html in enumerate(["é" * 500, "x" * 999] * 2, start=300)
    ]
    rows += [
        (400, None, None),
        (401, "", ""),
        (None, "http://a.example/", generate_prose(0, 200)),
    ]
    rows += [
        (402, "http://b.example/\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n"),
        (403, "u", generate_prose(1, 60_000)),
    ]
    rows += [(404, "http://twin.example/", "y" * 2000)] * 2
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    manifest_df = write_archive(
        with_conflicting_columns(pages, "range", "payload", "capture"),
        str(archive_dir),
        SMALL_LAYOUT,
    )
    return archive_dir, manifest_df.orderBy("file").collect()


def test_round_trip_preserves_all_pages(spark, pages, archive):
    records_df = read_archive(spark, str(archive[0]))
    assert_matches_sql(records_df, pages)
    rows = records_df.collect()
    html_by_page_id = {page.page_id: page.html or "" for page in pages.collect()}
    payloads = {row.record_id: row.payload for row in rows}
    assert len(payloads) == len(rows)
    assert all(
        payloads[row.refers_to_record or row.record_id]
        == html_by_page_id[row.page_id].encode()
        for row in rows
    )


def test_files_are_sorted_and_rolled_by_compressed_size(archive):
    archive_dir, manifest = archive
    files = read_archive_files(archive_dir)
    assert {entry.file: entry.n_bytes for entry in manifest} == {
        name: len(data) for name, data in files.items()
    }
    assert len({name.split("-")[1] for name in files}) > 2
    assert all(
        entry.n_bytes <= SMALL_LAYOUT.file_bytes or entry.n_records == 1
        for entry in manifest
    )
    urls = [
        url or "" for entry in manifest for url in (entry.first_url, entry.last_url)
    ]
    assert urls == sorted(urls)
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )


def test_output_bytes_are_independent_of_partitioning(pages, archive, tmp_path):
    write_archive(pages.orderBy("html").repartition(5), str(tmp_path), SMALL_LAYOUT)
    assert read_archive_files(tmp_path) == read_archive_files(archive[0])


def test_reads_only_committed_and_intact_files(spark, pages, tmp_path):
    (tmp_path / "pages-000000-00000-left-by-a-lost-task.warc.gz").write_bytes(
        b"half a file"
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    warc_path = (
        tmp_path
        / write_archive(pages.filter("page_id < 3"), str(tmp_path)).first().file
    )
    assert read_archive(spark, str(tmp_path)).count() == 3
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))

    # Deliberately corrupt the archive.
    warc_path.write_bytes(
        gzip.compress(
            gzip.decompress(warc_path.read_bytes()).replace(b"200 OK", b"200 NO")
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        read_archive(spark, str(tmp_path)).count()


def test_empty_input_writes_empty_archive(spark, pages, tmp_path):
    assert write_archive(pages.limit(0), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_sql_on_sample(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), read_table(spark, sample_dir, "pages")
    )


def test_reads_third_party_record_without_block_digest():
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    assert list(read_records(io.BytesIO(record))) == [
        ({"warc-type": "resource", "content-length": "2"}, b"hi")
    ]


def test_archives_url_with_invalid_utf8(spark, tmp_path):
    # Synthetic URL with deliberately invalid UTF-8.
    page_df = spark.sql(
        "SELECT 1L AS page_id, concat('http://a.example/', string(X'FF')) AS url, 'hi' AS html"
    )
    write_archive(page_df, str(tmp_path))
    assert read_archive(spark, str(tmp_path)).select("url", "payload").first() == (
        "http://a.example/%EF%BF%BD",
        b"hi",
    )
