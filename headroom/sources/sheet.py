"""Read a manually maintained CSV sheet as raw records, without parsing its fields.

Quoted fields may contain line breaks, so parsing a line depends on all preceding lines. A prefix scan handles this.
Each file split is evaluated for both possible initial states, inside or outside quotes, and summarized in one row.
A sequential pass over the summaries then resolves each split's actual initial state and first record number.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    regexp_replace,
)

from headroom.functions.text import CSV_FIELD_PATTERN
from headroom.operators.frames import create_local_df
from headroom.sources.scratch import materialize

_LINE_BREAK_PATTERN = r"(?:\r\n|\r|\n)\z"
# Match validly quoted text that either completes a record or ends inside a quoted field, respectively.
_COMPLETE_RECORD_PATTERN = (
    rf"\A(?:{CSV_FIELD_PATTERN})(?:,(?:{CSV_FIELD_PATTERN}))*+{_LINE_BREAK_PATTERN}"
)
_OPEN_QUOTE_PATTERN = rf'\A(?:(?:{CSV_FIELD_PATTERN}),)*+"[^"]*+(?:""[^"]*+)*+\z'

_SPLIT_KEYS = ["file", "split"]
_SPLIT_STATE_SCHEMA = "file string, split long, begins_open int, records_before long, tail_continues boolean"


def read_sheet(spark: SparkSession, path: str, in_pieces: bool = False) -> DataFrame:
    """Read a CSV file with a header into ``line_no`` (1-based) and ``csv_record`` columns, skipping blank lines.

    Unlike Spark's CSV reader, this preserves each record's raw text, reads multiline CSV in parallel, and limits an
    unclosed quote to one malformed line instead of merging the records after it. A record may span any number of
    splits. Files in a folder are read as independent sheets unless ``in_pieces`` is set, in which case they are parts
    of a single sheet, split at line breaks and ordered by file name.
    """
    lines_df = materialize(_scan_splits(_read_lines(spark, path)), "sheet")
    summaries = groupby(
        sorted(_summarize_splits(lines_df).collect()),
        lambda summary: in_pieces or summary.file,
    )
    split_state_df = create_local_df(
        spark,
        _SPLIT_STATE_SCHEMA,
        (
            row
            for _, splits in summaries
            for row in _propagate_split_state(list(splits))
        ),
    )
    line_no_expr = (
        "records_before + starts[begins_open] + IF(tail_continues, 0, tail_lines) - 1"
    )
    numbered_df = lines_df.join(split_state_df, _SPLIT_KEYS).withColumn(
        "line_no", expr(line_no_expr)
    )
    sorted_lines = expr(
        "sort_array(collect_list(struct(file, split, place, line))) AS lines"
    )
    record_text = regexp_replace(array_join("lines.line", ""), _LINE_BREAK_PATTERN, "")
    records_df = numbered_df.groupBy(
        ["line_no"] if in_pieces else ["file", "line_no"]
    ).agg(sorted_lines)
    return records_df.select("line_no", record_text.alias("csv_record")).filter(
        "line_no > 0 AND csv_record != ''"
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return each physical ``line``, including its line break, with its ``file``, ``split`` and sort key ``place``."""
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            "value",
            "_metadata.file_path",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS id",
        )
        .select(
            "*",
            posexplode(F.split(concat("value", lit("\n")), r"(?<=\r)(?!\n)")).alias(
                "part", "line"
            ),
        )
        .selectExpr(
            "file_path AS file",
            "file_block_start AS split",
            "struct(id, part) AS place",
            "line",
        )
    )


def _scan_splits(lines_df: DataFrame) -> DataFrame:
    """Compute a running count of record starts per split, for both initial states: outside and inside quotes.

    A line is ``decisive`` unless it could both start and end inside a quoted field. A record spans multiple lines if
    one line opens a quote and the next decisive line closes it. A line that closes a record cannot also open one, so
    consecutive lines that could do either alternate between the two. The lines after a split's last decisive line are
    its *tail*; whether they continue a record can only be determined from a later split.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("place")
    running_window, preceding_window = (
        split_window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    reverse_window = running_window.orderBy(desc("place"))

    line_in_quotes = concat(lit('"'), "line")
    opens_quote = col("line").rlike(_OPEN_QUOTE_PATTERN)
    closes_quote = line_in_quotes.rlike(_COMPLETE_RECORD_PATTERN)
    prev_opens_quote = coalesce(
        expr("last(IF(decisive, opens, NULL), true)").over(preceding_window), lit(True)
    )
    closes_by_state = (
        "array((turn - greatest(run_start, 1)) % 2 = 1, (turn - run_start) % 2 = 1)"
    )
    return (
        lines_df.withColumns(
            {
                "opens": opens_quote,
                "closes": closes_quote,
                "decisive": ~line_in_quotes.rlike(_OPEN_QUOTE_PATTERN),
            }
        )
        .withColumns(
            {
                "turn": count_if("decisive").over(running_window),
                "answers": col("closes") & prev_opens_quote,
            }
        )
        .withColumn(
            "run_start",
            expr("max(IF(decisive AND NOT answers, turn, 0))").over(running_window),
        )
        .withColumn(
            "continues",
            expr(f"last(IF(decisive, {closes_by_state}, NULL), true)").over(
                reverse_window
            ),
        )
        .withColumn(
            "starts",
            array(
                *(
                    count_if(~col("continues")[state]).over(running_window)
                    for state in (0, 1)
                )
            ),
        )
        .withColumn(
            "tail_lines", expr("count_if(continues IS NULL)").over(running_window)
        )
        .drop("answers", "run_start")
    )


def _summarize_splits(lines_df: DataFrame) -> DataFrame:
    """Aggregate each split's counts, and whether its first decisive line closes a quote and its last leaves one open."""
    return lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.max("starts").alias("starts"),
        F.max("tail_lines").alias("tail_lines"),
        expr("min_by(closes, turn) FILTER (WHERE decisive) AS first_closes"),
        expr(
            "max_by(transform(continues, it -> opens AND NOT it), turn) FILTER (WHERE decisive) AS ends_open"
        ),
    )


def _propagate_split_state(splits: list[Row]) -> Iterator[tuple]:
    """Scan one sheet's split summaries backward for closing quotes, then forward for quote state and record offsets."""
    closed_later = [False]
    for split in reversed(splits[1:]):
        closed_later.append(
            closed_later[-1] if split.first_closes is None else split.first_closes
        )
    is_open, n_records = False, 0
    for split, is_closed_later in zip(splits, reversed(closed_later)):
        ends_open = is_open if split.ends_open is None else split.ends_open[is_open]
        tail_continues = ends_open and is_closed_later
        yield split.file, split.split, int(is_open), n_records, tail_continues
        is_open, n_records = ends_open, n_records + split.starts[is_open] + (
            0 if tail_continues else split.tail_lines
        )
