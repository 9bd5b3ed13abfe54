"""Skew-safe ``lag`` and ``lead`` over a key's history, without sorting a whole key in one task.

The history is partitioned into contiguous slices. A window over each slice resolves every row except the
first and the last. Only those boundary rows are grouped together in the next, coarser pass, while resolved
rows are salted to spread them evenly. The last pass therefore sees a few rows per key and day, even for a hot key.

Each name in ``values`` adds the columns ``previous_<name>`` and ``next_<name>``: the nearest non-null
value in each direction. A row whose own value is null is skipped and gets null in both columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

TIE_BLOCK_SIZE = 4096


@dataclass(frozen=True)
class HistorySpec:
    """The partitioning, ordering and value columns for computing lag and lead over a history.

    Attributes:
        keys: The columns that identify one history.
        time: A non-null timestamp column.
        values: The columns to compute lag and lead for.
        tie: An integer tiebreaker column that uniquely orders rows with the same key and timestamp.
    """

    keys: Sequence[str]
    time: str
    values: Sequence[str]
    tie: str | None = None


def resolve_timestamp_ties(
    rows: DataFrame, history: HistorySpec, block: int = TIE_BLOCK_SIZE
) -> DataFrame:
    """Compute lag and lead among rows with the same timestamp, in blocks of at most ``block`` rows.

    Run this before `with_lag_lead` if the number of rows per timestamp is unbounded.
    """
    return _link(rows, history, [history.time, f"{history.tie} DIV {block}"])


def with_lag_lead(rows: DataFrame, history: HistorySpec) -> DataFrame:
    """Add the previous and next values to each row in three passes: per minute, per day, then across days."""
    day_expr = f"date({history.time})"
    for slice_by in (
        [day_expr, f"hour({history.time}) * 60 + minute({history.time})"],
        [day_expr],
        [],
    ):
        rows = _link(rows, history, slice_by)
    return rows


def _link(rows: DataFrame, history: HistorySpec, slice_by: Sequence[str]) -> DataFrame:
    """Fill in missing lag and lead values from the unresolved rows of the same slice."""
    # Output column -> (window function, source column, result of earlier passes).
    output_specs = {
        name: (window_fn, value_col, name if name in rows.columns else "NULL")
        for value_col in history.values
        for name, window_fn in (
            (f"previous_{value_col}", "lag"),
            (f"next_{value_col}", "lead"),
        )
    }
    order_by = f"{history.time}, {history.tie}" if history.tie else history.time
    is_unresolved = " OR ".join(
        f"({value_col} IS NOT NULL AND {existing} IS NULL)"
        for _, value_col, existing in output_specs.values()
    )
    partition_exprs = {
        "_settled_apart": f"IF({is_unresolved}, NULL, xxhash64({order_by}))",
        **{f"_slice{index}": expression for index, expression in enumerate(slice_by)},
    }
    window = f"OVER (PARTITION BY {', '.join([*history.keys, *partition_exprs])} ORDER BY {order_by})"
    output_exprs = (
        f"IF({value_col} IS NULL, NULL, coalesce({existing}, {window_fn}({value_col}) IGNORE NULLS {window})) AS {name}"
        for name, (window_fn, value_col, existing) in output_specs.items()
    )
    return (
        rows.selectExpr(
            "*",
            *(
                f"{expression} AS {name}"
                for name, expression in partition_exprs.items()
            ),
        )
        # Force a shuffle: input already partitioned by key would satisfy the window and keep a hot key in one task.
        .repartition(*history.keys, *partition_exprs).selectExpr(
            *(name for name in rows.columns if name not in output_specs), *output_exprs
        )
    )
