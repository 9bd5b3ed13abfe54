"""Column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    substr,
    xxhash64,
    zip_with,
)


def text_or_empty() -> Column:
    """Return the ``text`` column, treating null as empty."""
    return coalesce("text", lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with replacement characters for invalid UTF-8, which Spark allows but Python rejects."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def deterministic_uniform(salt: str, *columns: Column | str) -> Column:
    """Return a uniform value in [0, 1) hashed from the arguments, so task retries produce the same value."""
    return shiftrightunsigned(xxhash64(lit(salt), *columns), 11) / float(2**53)


def id_or_surrogate_key(id_column: str, *content_columns: Column | str) -> Column:
    """Return the ID as a long, or a content-based surrogate key of at least 2^62 if the ID is null."""
    surrogate_key = shiftrightunsigned(xxhash64(*content_columns), 2) + 2**62
    return coalesce(col(id_column).cast("long"), surrogate_key)


def remove_byte_spans(content: Column, spans_column: str) -> Column:
    """Remove the byte ranges in ``spans_column`` from ``content``. Spans must be sorted, disjoint and half-open."""
    starts = array_prepend(f"{spans_column}.end", 0)
    ends = array_append(f"{spans_column}.start", length(content))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substr(content, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")
