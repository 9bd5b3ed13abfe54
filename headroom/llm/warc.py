"""Read and write web pages as sharded WARC archives that are byte-identical for the same pages and layout.

Pages are range-partitioned by URL, and each range is written as files of bounded compressed size. A file is renamed
to its final path only when complete, and the archive is committed by publishing its manifest. Executor loss, task
retries and aborted jobs therefore never expose partial output to readers. Executors use PyArrow filesystems for I/O.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    length,
    lit,
    make_valid_utf8,
    max_by,
    sha1,
    struct,
    when,
)

from headroom.errors import InputError
from headroom.llm.expressions import deterministic_uniform
from headroom.llm.grouping import left_join_by_group
from headroom.llm.tasks import map_partitions
from headroom.llm.warc_records import (
    CaptureKey,
    build_warcinfo_record,
    build_page_record,
    parse_page,
    read_records,
)
from headroom.operators.joins import lookup_join
from headroom.sources.files import SharedPath
from headroom.sources.scratch import materialize

SUPPORTED_URI_SCHEMES = ("file", "hdfs", "viewfs", "s3", "s3a", "gs", "abfs", "abfss")

MANIFEST_SCHEMA = "file string, n_records long, n_bytes long, sha256 string, first_url string, last_url string"
RECORD_SCHEMA = (
    "file string, page_id long, url string, record_id string, record_type string, refers_to long,"
    " refers_to_record string, payload binary, payload_bytes long, payload_digest string"
)

# Cap the range count to limit the size of the sample and the boundary list. At the cap, ranges exceed their target size.
MAX_RANGES = 50_000
SAMPLES_PER_RANGE = 32
HEADER_BYTES = 500

# DuckDB query for the expected archive record of each page, used to validate the round trip on a second engine.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest FROM pages
), stored AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN nullif(max(page_id) OVER equal, page_id) END AS refers_to
    FROM payloads WINDOW equal AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM stored
"""


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication, compression and timestamp settings for an archive.

    ``file_bytes`` is the maximum compressed file size, unless a single record exceeds it. ``range_bytes`` is the
    target uncompressed size of a range partition. Payloads of at least ``min_revisit_bytes`` are deduplicated.
    """

    file_bytes: int = 1 << 30
    range_bytes: int = 8 << 30
    min_revisit_bytes: int = 1000
    compression_level: int = 6
    date: str = "1970-01-01T00:00:00Z"


def write_archive(
    pages_df: DataFrame, folder: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one record per row of ``pages_df(page_id, url, html)`` and return the manifest, with one row per file.

    The payload is the UTF-8 encoded HTML, and all headers and digests are regenerated. Large payloads are
    deduplicated: the page with the highest ``page_id`` is written as a response and the others as revisits of it.
    Pages tied on that id, such as duplicate rows, are all written as responses.

    A null id sorts lowest, null HTML is treated as empty, and a null URL is written as ``about:blank``. Invalid UTF-8
    in a URL becomes replacement characters. Pages are never split or truncated. Other columns are ignored. Empty input
    produces an archive with no files. Raises if the folder already contains a committed archive, or if its filesystem
    is not supported by PyArrow, which the executors use to write.
    """
    spark = pages_df.sparkSession
    folder = SharedPath(spark, folder).qualified
    if SharedPath(spark, f"{folder}/manifest").exists():
        raise FileExistsError(f"{folder} already holds an archive")
    if folder.partition(":")[0] not in SUPPORTED_URI_SCHEMES:
        raise InputError(
            f"archives can be written to {', '.join(SUPPORTED_URI_SCHEMES)}, but not to {folder}"
        )

    payload = coalesce("html", lit("")).cast("binary")
    url = make_valid_utf8("url").alias("url")
    capture = struct(
        url,
        col("page_id").cast("long").alias("page_id"),
        sha1(payload).alias("payload_digest"),
    )
    captures_df = pages_df.select(capture.alias("capture"), payload.alias("payload"))
    index_df = materialize(
        captures_df.select("capture", length("payload").cast("long").alias("size")),
        "captures",
    )

    bounds = _compute_range_bounds(index_df, layout.range_bytes)
    revisits_df = _find_revisits(index_df, layout.min_revisit_bytes)
    range_dfs = (
        df.withColumn("range", _range_partition_id(bounds))
        for df in (captures_df, revisits_df)
    )
    records_df = left_join_by_group(
        *range_dfs, "range", ["capture"], len(bounds) + 1
    ).sortWithinPartitions("range", "capture")

    staging = SharedPath(spark, f"{folder}/.manifest-{uuid.uuid4().hex}.tmp")
    map_partitions(
        records_df, lambda rows: _write_ranges(rows, folder, layout), MANIFEST_SCHEMA
    ).write.json(staging.path)
    staging.rename(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the files of a committed archive, with their sizes, checksums and first and last URLs."""
    if not SharedPath(spark, f"{folder}/manifest").exists():
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/manifest")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files listed in the manifest as rows of `RECORD_SCHEMA`, streaming each file within a single task.

    A revisit has a null ``payload`` but keeps the original's size and digest. Corrupt or missing records fail the job.
    """
    folder = SharedPath(spark, folder).qualified
    manifest_df = read_manifest(spark, folder).select("file", "n_records")
    files_df = manifest_df.repartition(min(max(manifest_df.count(), 1), MAX_RANGES))
    return map_partitions(
        files_df,
        lambda rows: chain.from_iterable(_read_file(folder, **row) for row in rows),
        RECORD_SCHEMA,
    )


def _find_revisits(index_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return each duplicate ``capture`` with the ``original`` capture that stores its payload."""
    large_df = index_df.filter(col("size") >= min_bytes).select(
        "capture", "capture.payload_digest"
    )
    latest = max_by("capture", struct("capture.page_id", "capture.url")).alias(
        "original"
    )
    originals_df = (
        large_df.groupBy("payload_digest")
        .agg(latest, F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    revisits_df = lookup_join(large_df, originals_df, ["payload_digest"]).filter(
        "NOT capture.page_id <=> original.page_id"
    )
    return revisits_df.select("capture", "original")


def _compute_range_bounds(index_df: DataFrame, range_bytes: int) -> list[dict]:
    """Return the boundary capture keys that split the pages into ranges of roughly equal size.

    Spark's built-in range partitioning draws a different sample on every run. This sample is deterministic for a
    given set of pages and is weighted by page size.
    """
    weight = col("size") + HEADER_BYTES
    total_bytes = index_df.agg(F.sum(weight)).first()[0] or 0
    interval = max(range_bytes, total_bytes / MAX_RANGES) / SAMPLES_PER_RANGE
    sample_df = (
        index_df.filter(
            deterministic_uniform("archive ranges", "capture") * interval < weight
        )
        .select("capture")
        .distinct()
    )
    sorted_df = sample_df.orderBy("capture").limit(2 * MAX_RANGES * SAMPLES_PER_RANGE)
    row_number = F.row_number().over(Window.partitionBy(lit(0)).orderBy("capture"))
    bounds_df = sorted_df.withColumn("place", row_number).filter(
        col("place") % SAMPLES_PER_RANGE == 0
    )
    return [
        row.capture.asDict()
        for row in sorted(bounds_df.collect(), key=itemgetter("place"))
    ]


def _range_partition_id(bounds: list[dict]) -> Column:
    """Return a row's range partition id: the number of bounds at or below its ``capture``, found by binary search."""
    bounds_col = from_json(
        lit(json.dumps(bounds)),
        "array<struct<url: string, page_id: long, payload_digest: string>>",
    )
    strides = lit([1 << power for power in range(len(bounds).bit_length(), -1, -1)])

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_col, count + stride - 1) <= col("capture"), count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), search_step)


def _write_ranges(
    rows: Iterable[dict], folder: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write sorted rows to WARC files and yield a manifest entry for each file."""
    for range_id, pages in groupby(rows, itemgetter("range")):
        writer = _ArchiveFileWriter(folder, range_id, 0, layout)
        for url, member in _iter_gzip_members(pages, layout):
            if writer.n_records and writer.n_bytes + len(member) > layout.file_bytes:
                yield writer.finish()
                writer = _ArchiveFileWriter(
                    folder, range_id, writer.sequence + 1, layout
                )
            writer.add(url, member)
        yield writer.finish()


def _iter_gzip_members(
    pages: Iterable[dict], layout: ArchiveLayout
) -> Iterator[tuple[str | None, bytes]]:
    for capture, duplicates in groupby(pages, itemgetter("capture")):
        for duplicate_index, page in enumerate(duplicates):
            original = page["original"] and CaptureKey(**page["original"])
            record = build_page_record(
                CaptureKey(**capture),
                duplicate_index,
                page["payload"],
                original,
                layout.date,
            )
            yield capture["url"], _gzip_record(record, layout)


def _gzip_record(record: bytes, layout: ArchiveLayout) -> bytes:
    """Compress a record as a separate gzip member with no timestamp, so that readers can seek to any record."""
    return zlib.compress(record, layout.compression_level, wbits=31)


class _ArchiveFileWriter:
    """Writes a WARC file to a temporary path. The final name includes the checksum, so task retries cannot conflict."""

    def __init__(
        self, folder: str, range_id: int, sequence: int, layout: ArchiveLayout
    ) -> None:
        self.sequence = sequence
        self.n_records = 0
        self.n_bytes = 0
        self._stem = f"pages-{range_id:06d}-{sequence:05d}"
        self._first_url = self._last_url = None
        self._checksum = hashlib.sha256()
        self._store, self._folder = _resolve_filesystem(folder)
        self._store.create_dir(self._folder)
        self._draft = f"{self._folder}/.{self._stem}-{uuid.uuid4().hex}.tmp"
        self._stream = self._store.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._write(
            _gzip_record(build_warcinfo_record(self._stem, layout.date), layout)
        )

    def add(self, url: str | None, member: bytes) -> None:
        if not self.n_records:
            self._first_url = url
        self._last_url = url
        self.n_records += 1
        self._write(member)

    def finish(self) -> dict:
        self._stream.close()
        checksum = self._checksum.hexdigest()
        name = f"{self._stem}-{checksum[:16]}.warc.gz"
        self._store.move(self._draft, f"{self._folder}/{name}")
        sizes = {"n_records": self.n_records, "n_bytes": self.n_bytes}
        return {
            "file": name,
            **sizes,
            "sha256": checksum,
            "first_url": self._first_url,
            "last_url": self._last_url,
        }

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.n_bytes += len(member)


def _read_file(folder: str, file: str, n_records: int) -> Iterator[dict]:
    filesystem, path = _resolve_filesystem(folder)
    n_read = 0
    with filesystem.open_input_stream(
        f"{path}/{file}", compression=None
    ) as raw, gzip.GzipFile(fileobj=raw) as stream:
        for fields, block in read_records(stream):
            if fields["warc-type"] != "warcinfo":
                n_read += 1
                yield {"file": file, **parse_page(fields, block)}
    if n_read != n_records:
        raise InputError(
            f"{file} holds {n_read} records, but the manifest lists {n_records}"
        )


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else folder)
