"""Strict parsers for CSV records and JSON documents stored in string columns.

Spark's built-in parsers are too permissive for quarantining malformed records: ``from_csv`` accepts an
unclosed quote, and ``from_json`` ignores trailing content after the first value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Matches one RFC 4180 field. Possessive quantifiers prevent a stack overflow on long fields.
CSV_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def parse_csv_fields(text: str, n_fields: int) -> Column:
    """Split a CSV record into an array of unquoted fields. Empty fields become null.

    Returns null if the quoting is malformed or the record does not have exactly ``n_fields`` fields.
    """
    terminated = f"concat({text}, ',')"
    field_pattern = f"({CSV_FIELD_PATTERN}),"
    unquoted = """IF(startswith(raw, '"'), replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    fields = f"transform(regexp_extract_all({terminated}, r'{field_pattern}'), raw -> nullif({unquoted}, ''))"
    return expr(
        rf"IF({terminated} RLIKE r'\A(?:{field_pattern}){{{n_fields}}}\z', {fields}, NULL)"
    )


def is_json_object(text: str) -> Column:
    """Check whether the text is exactly one complete JSON object with no trailing content.

    The text is parsed twice, wrapped in an array and in an object. No trailing content is valid in both
    contexts, and the array length detects a second value.
    """
    wrapped = f"""concat('{{"document":', {text}, '}}')"""
    parsed = f"from_json({wrapped}, 'document struct<>, _corrupt_record string', {_STRICT_JSON_OPTIONS})"
    return expr(
        f"""
        json_array_length(concat('[', {text}, ']')) <=> 1
        AND exists(array({parsed}), found -> found.document IS NOT NULL AND found._corrupt_record IS NULL)"""
    )


def parse_json_fields(text: str, schema: str) -> Column:
    """Parse the fields in ``schema``. A field with a mismatched JSON type becomes null without affecting the others."""
    return expr(f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})")


def format_as_uuid(key: str) -> Column:
    """Format a 32-character key as an 8-4-4-4-12 UUID string."""
    groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return expr(
        f"concat_ws('-', {', '.join(f'substr({key}, {start}, {size})' for start, size in groups)})"
    )
