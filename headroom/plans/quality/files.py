"""File-level audit of the source tables that reports all invalid files in one run."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, count, regexp_replace, when
from pyspark.sql.types import StructType

from headroom.operators.frames import create_local_df
from headroom.sources.catalog import Sources
from headroom.sources.footers import find_schema_errors
from headroom.sources.schemas import SCHEMAS


def audit_files(sources: Sources, table_name: str) -> DataFrame:
    """Return one audit row per ``file`` path in a table, instead of failing on the first invalid file like other jobs.

    ``schema_fault`` lists missing and mistyped columns, or reports an unreadable footer. Files with a valid schema are
    scanned for their ``row_count`` and ``empty_columns``: columns that are present but entirely null, which schema
    validation cannot detect.
    """
    schema = StructType.fromDDL(SCHEMAS[table_name])
    df = sources.spark.read.schema(schema).parquet(sources.path(table_name))
    schema_errors = find_schema_errors(
        sources.spark, table_name, uris := df.inputFiles()
    )
    paths = {uri: urlsplit(uri).path for uri in uris}
    file_rows = (
        (table_name, unquote(path), schema_errors.get(uri), path)
        for uri, path in paths.items()
    )

    path = regexp_replace("_metadata.file_path", "^[^/]*:(//[^/]*)?", "")
    null_columns = concat_ws(
        ",", *(when(count(name) == 0, name) for name in schema.names)
    )
    valid_by_file = df.filter(
        ~path.isin([paths[uri] for uri in schema_errors])
    ).groupBy(path.alias("path"))
    return (
        create_local_df(
            sources.spark,
            "table_name string, file string, schema_fault string, path string",
            file_rows,
        )
        .join(
            valid_by_file.agg(count("*").alias("n_rows"), null_columns.alias("empty")),
            "path",
            "left",
        )
        .selectExpr(
            "table_name",
            "file",
            "schema_fault",
            "IF(schema_fault IS NULL, coalesce(n_rows, 0), NULL) AS row_count",
            "nullif(empty, '') AS empty_columns",
        )
    )
