"""Validate every Parquet file of a table against its declared schema.

Spark infers a table's schema from a single file and fills columns missing from other files with nulls. To catch this,
executors read every footer and files are grouped by physical schema. One file per group is then validated with Spark.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from headroom.errors import SchemaError
from headroom.operators.frames import create_local_df
from headroom.session import run_in_parallel
from headroom.sources.schemas import SCHEMAS, find_schema_mismatches

FILES_PER_TASK = 200
MAX_REPORTED_ERRORS = 10

UNREADABLE_FOOTER_ERROR = "the Parquet footer cannot be read"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def validate_file_schemas(
    spark: SparkSession, table: str, files: Sequence[str]
) -> None:
    """Raise `SchemaError` if any Parquet file, given by URI, has a missing column or a type mismatch.

    The message lists the affected columns and one example file per distinct error. Truncated and non-Parquet files
    also fail validation, even if the session is configured to ignore corrupt files.
    """
    files_by_error = defaultdict(list)
    for file, error in sorted(find_schema_errors(spark, table, files).items()):
        files_by_error[error].append(unquote(file))
    messages = [
        f"{table}: {error} in {first_file}"
        + (f" and {len(other_files)} more like it" if other_files else "")
        for error, (first_file, *other_files) in files_by_error.items()
    ]
    if messages:
        raise SchemaError("\n".join(messages[:MAX_REPORTED_ERRORS]))


def find_schema_errors(
    spark: SparkSession, table: str, files: Sequence[str]
) -> dict[str, str]:
    """Map each invalid file to its schema error. Partition columns (``<column>=<value>`` folders) count as present."""
    expected = StructType.fromDDL(SCHEMAS[table])
    file_groups = group_files_by_schema(spark, files)

    def check_group(group: list[str]) -> str:
        try:
            actual = (
                spark.read.option("ignoreCorruptFiles", False)
                .parquet(literal_path(group[0]))
                .schema
            )
        except Py4JJavaError as exc:
            if "CANNOT_READ_FILE_FOOTER" not in str(exc):
                raise
            return UNREADABLE_FOOTER_ERROR
        return "; ".join(
            find_schema_mismatches(
                actual, [f for f in expected if f"/{f.name}=" not in group[0]]
            )
        )

    errors = run_in_parallel(spark, check_group, file_groups)
    return {
        file: error
        for group, error in zip(file_groups, errors)
        if error
        for file in group
    }


def literal_path(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def group_files_by_schema(spark: SparkSession, files: Sequence[str]) -> list[list[str]]:
    """Group files by physical schema. The collected result is no larger than the file listing Spark already holds.

    A file that PyArrow cannot open, e.g. on a store reachable only through the session's Hadoop config, gets its own
    group. It is then validated more slowly, but never skipped.
    """
    if len(files) <= 1:
        return [[file] for file in files]

    # Nested functions are pickled by value, so executors need PyArrow but not this library.
    def read_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_filesystem = cache(FileSystem.from_uri)

        def get_schema_key(file: str) -> str:
            scheme, authority, path, *_ = urlsplit(file)
            try:
                filesystem, root = get_filesystem(
                    f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
                )
                footer = pq.read_metadata(
                    root.rstrip("/") + unquote(path), filesystem=filesystem
                )
            except (OSError, pa.ArrowException):
                return file
            parquet_schema = str(footer.schema).partition("\n")[2].encode()
            spark_schema = (footer.metadata or {}).get(
                b"org.apache.spark.sql.parquet.row.metadata", b""
            )
            return hashlib.sha256(parquet_schema + spark_schema).hexdigest()

        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(get_schema_key, batch["file"].to_pylist()), pa.string()),
            )

    files_df = create_local_df(spark, "file string", zip(files)).repartition(
        len(files) // FILES_PER_TASK + 1
    )
    footers = files_df.mapInArrow(read_footers, "file string, layout string").toArrow()
    return sorted(
        map(
            sorted,
            footers.group_by("layout")
            .aggregate([("file", "list")])["file_list"]
            .to_pylist(),
        )
    )
