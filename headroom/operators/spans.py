"""Operators on time spans whose cost scales with the number of spans rather than their length in days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def clip_spans(spans: DataFrame, start: date, end: date) -> DataFrame:
    """Clip ``first_day`` and ``last_day`` to a date range, dropping spans that are empty or have a null bound."""
    clipped_start = f"greatest(first_day, DATE '{start}')"
    clipped_end = f"least(last_day, DATE '{end}')"
    valid_spans = spans.filter(
        f"first_day <= last_day AND {clipped_start} <= {clipped_end}"
    )
    return valid_spans.withColumns(
        {"first_day": expr(clipped_start), "last_day": expr(clipped_end)}
    )


def explode_days(spans: DataFrame, date_col: str) -> DataFrame:
    """Explode each span into one row per day, with the date in ``date_col``.

    Spark would choose the number of tasks from the input size, but the output is far larger, so the
    spans are first repartitioned to the session's full number of shuffle partitions.
    """
    num_partitions = int(spans.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets_expr = "explode(sequence(0, datediff(last_day, first_day))) AS _offset"
    exploded = spans.repartition(num_partitions).selectExpr("*", offsets_expr)
    return exploded.selectExpr(*spans.columns, f"first_day + _offset AS {date_col}")


def aggregate_overlapping_spans(
    spans: DataFrame, keys: Sequence[str], **weights: str
) -> DataFrame:
    """Split each key's overlapping date spans into disjoint segments and sum the weights on each segment.

    A segment has ``first_day``, ``last_day``, ``depth`` (the number of spans covering it) and the sum of each
    of the non-null ``weights``. This is a sweep line: each span emits a start and an end delta, which are summed
    per day before the shuffle, so the rows per key are bounded by the number of calendar days.
    """
    weights = {"depth": "1", **weights}
    start_deltas = ", ".join(f"{weight} AS {name}" for name, weight in weights.items())
    end_deltas = ", ".join(f"-({weight}) AS {name}" for name, weight in weights.items())
    deltas_expr = f"inline(array(struct(first_day AS _day, {start_deltas}), struct(last_day + 1 AS _day, {end_deltas})))"
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _day)"
    return (
        spans.selectExpr(*keys, deltas_expr)
        .groupBy(*keys, "_day")
        .agg(*(expr(f"sum({name}) AS {name}") for name in weights))
        .selectExpr(
            *keys,
            "_day AS first_day",
            f"lead(_day) {window} - 1 AS last_day",
            *(f"sum({name}) {window} AS {name}" for name in weights),
        )
        .filter("depth > 0")
    )


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], start_col: str, end_col: str, max_gap: str
) -> DataFrame:
    """Group each key's spans into sessions, numbered from 1 in ``run_no``.

    A span starts a new session if it begins more than ``max_gap`` after all earlier spans have ended. Each
    key is sorted in a single task, so pass at most a few spans per key and day.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {start_col}"
    max_previous_end = f"max({end_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = spans.selectExpr(
        "*", f"IF({start_col} <= {max_previous_end} + {max_gap}, 0, 1) AS _opens"
    )
    return flagged.selectExpr(
        *spans.columns, f"int(sum(_opens) OVER ({window})) AS run_no"
    )
