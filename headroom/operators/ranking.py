"""Top-N selection, row numbering and running totals for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, rank_col: str
) -> DataFrame:
    """Keep the first ``n`` rows of each group by the SQL ordering ``order_by``, with row numbers in ``rank_col``.

    For ``n`` up to 1000 Spark applies the limit in every task before the shuffle, so a skewed group shuffles
    at most ``n`` rows per task.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}"
    return df.selectExpr("*", row_number_expr).filter(f"{rank_col} <= {n}")


def first_per_group(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row of each group by the SQL ordering ``order_by``."""
    return top_n_per_group(df, keys, order_by, 1, "_place").drop("_place")


def head_and_tail(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int, rank_col: str
) -> DataFrame:
    """Keep the first and last ``n`` rows of each group, with their row numbers within the full group.

    ``order_col`` must be unique within a group. Row numbers for the tail are derived from the group size, so the
    rows in between are never sorted in a single task.
    """
    group_sizes = df.groupBy(*keys).agg(expr("count(*) AS _size"))
    head = top_n_per_group(df, keys, order_col, n, rank_col)
    tail = (
        top_n_per_group(df, keys, f"{order_col} DESC", n, rank_col)
        .join(group_sizes, list(keys))
        .withColumn(rank_col, expr(f"_size + 1 - {rank_col}"))
        .filter(f"{rank_col} > {n}")
        .drop("_size")
    )
    return head.unionByName(tail)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: str, slice_by: str, rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group by the SQL ordering ``order_by``.

    ``slice_by`` is a non-null expression that is non-decreasing along ``order_by`` and has bounded
    cardinality, such as the date of a timestamp. Rows are numbered within their slice and then offset by the
    row count of the preceding slices.
    """
    partition_by = ", ".join(keys)
    sliced = df.selectExpr("*", f"{slice_by} AS _slice")
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(expr("count(*) AS _size"))
        .selectExpr(
            *keys,
            "_slice",
            f"sum(_size) OVER (PARTITION BY {partition_by} ORDER BY _slice) - _size AS _skip",
        )
    )
    numbered = sliced.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by}, _slice ORDER BY {order_by}) AS _no",
    )
    return numbered.join(offsets, [*keys, "_slice"]).selectExpr(
        *df.columns, f"_skip + _no AS {rank_col}"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    slice_by: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add the sum over the group's preceding rows and the group total for each of the non-null ``value_cols``.

    The new columns are ``<value>_before`` and ``<value>_total``. ``order_by`` must be unique within a group and the
    keys must be non-null. ``slice_by`` works as in `with_row_number`, so no task has to sort a whole group.
    """
    partition_by = ", ".join(keys)
    sliced = df.selectExpr("*", f"{slice_by} AS _slice")
    slice_totals = sliced.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = slice_totals.selectExpr(
        *keys,
        "_slice",
        *(
            f"sum({name}) OVER (PARTITION BY {partition_by} ORDER BY _slice) - {name} AS _{name}_skipped"
            for name in value_cols
        ),
        *(
            f"sum({name}) OVER (PARTITION BY {partition_by}) AS {name}_total"
            for name in value_cols
        ),
    )
    slice_window = f"OVER (PARTITION BY {partition_by}, _slice ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)"
    return sliced.join(offsets, [*keys, "_slice"]).selectExpr(
        *df.columns,
        *(
            f"_{name}_skipped + sum({name}) {slice_window} - {name} AS {name}_before"
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )
