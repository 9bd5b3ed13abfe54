"""Parse and publish the spreadsheet in which the collections team records manual repayment plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from headroom.functions.dates import parse_day_first
from headroom.functions.text import parse_csv_fields
from headroom.operators.frames import with_column_no_pushdown
from headroom.sources.outputs import ParquetOutput

# The sheet's columns, in order.
CSV_COLUMNS = ("index", "status", "user_id", "reason", "created_at")


def parse_tracker(records: DataFrame) -> DataFrame:
    """Parse each ``csv_record`` into typed columns and a ``problem`` code: null, ``bad_record`` or ``bad_date``.

    A blank date is valid. For a ``bad_record``, all parsed fields are null.
    """
    with_fields = with_column_no_pushdown(
        records, "fields", parse_csv_fields("csv_record", len(CSV_COLUMNS))
    ).selectExpr(
        "*", *(f"fields[{index}] AS {name}" for index, name in enumerate(CSV_COLUMNS))
    )
    error_expr = """CASE WHEN fields IS NULL THEN 'bad_record'
                      WHEN creation_date IS NULL AND trim(created_at) != '' THEN 'bad_date' END AS problem"""
    return with_column_no_pushdown(
        with_fields, "creation_date", parse_day_first("created_at")
    ).selectExpr(
        "line_no",
        "status",
        "user_id",
        "reason",
        "creation_date",
        error_expr,
        "csv_record",
    )


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the records without parse errors, in the published schema."""
    return parsed.filter("problem IS NULL").drop("problem", "csv_record")


def publish_tracker(
    parsed: DataFrame, output: ParquetOutput, quarantine: ParquetOutput, **note: object
) -> None:
    """Publish the valid rows, and quarantine the rest with their raw record and error code for manual correction.

    Valid rows are written last, so that a published tracker always has a matching quarantine output.
    """
    quarantine.replace(
        parsed.filter("problem IS NOT NULL").select("line_no", "csv_record", "problem")
    )
    output.replace(filter_valid_rows(parsed), **note)
