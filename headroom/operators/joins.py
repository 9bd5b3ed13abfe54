"""Equi-joins structured so that adaptive query execution (AQE) can split skewed partitions.

None of them forces a broadcast of an input table: Spark only chooses one when the table is small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct

from headroom.errors import InputError
from headroom.operators.frames import unique_column_name

MERGE_JOIN_TYPES = ("inner", "left", "right", "outer")

# A 16 MB Bloom filter, about 100 MB as a broadcast table. At 25 million keys it still rejects 90% of non-matching rows.
FILTER_WORDS = 2**21

# Up to this many values are inlined as an IN filter, which Parquet can use for data skipping.
MAX_LISTED_VALUES = 1000


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with few rows per key.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator relies
    on their partitioning. An aggregation on the join key before or after the join would prevent that. Adding the
    key's hash to the join keys gives the join its own partitioning.
    """
    hash_col = unique_column_name("_key_hash", facts, lookup)
    hash_expr = f"xxhash64({', '.join(on)}) AS {hash_col}"
    return (
        facts.selectExpr("*", hash_expr)
        .join(lookup.selectExpr("*", hash_expr), [hash_col, *on], how)
        .drop(hash_col)
    )


def bloom_prefilter(
    facts: DataFrame, keys_df: DataFrame, on: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus a few false positives, without shuffling ``facts``.

    ``keys_df`` grows with the data and cannot be broadcast, but a Bloom filter of its keys can: it has at most
    `FILTER_WORDS` rows of 64 bits. The false positive rate rises as the filter fills, so an exact join must follow.
    The key columns must have the same types on both sides. ``left_anti`` returns the exact complement.
    """
    key_hash = f"xxhash64({', '.join(on)})"
    word_index = f"pmod(shiftright({key_hash}, 12), {FILTER_WORDS})"
    bitmask = f"(shiftleft(1L, int({key_hash} & 63)) | shiftleft(1L, int(shiftright({key_hash}, 6) & 63)))"
    word_col, bits_col = (
        unique_column_name(name, facts) for name in ("_word", "_bits")
    )
    bloom = keys_df.groupBy(expr(f"{word_index} AS {word_col}")).agg(
        expr(f"bit_or({bitmask}) AS {bits_col}")
    )
    return facts.join(
        broadcast(bloom),
        expr(f"{word_index} = {word_col} AND {bitmask} & ~{bits_col} = 0"),
        how,
    )


def build_key_filter(
    keys_df: DataFrame, column: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that keeps exactly the rows whose ``column`` value appears in ``keys_df``.

    A small key set is pushed down to the scan as an IN filter. A larger one uses `bloom_prefilter` and a semi join.
    """
    keys_df = keys_df.select(column).dropna()
    key_values = [value for (value,) in keys_df.limit(MAX_LISTED_VALUES + 1).collect()]
    if len(key_values) <= MAX_LISTED_VALUES:
        in_filter = col(column).isin(key_values)
        return lambda df: df.where(in_filter)
    on = [column]
    return lambda df: lookup_join(
        bloom_prefilter(df, keys_df, on), keys_df, on, "left_semi"
    ).select(*df.columns)


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join two DataFrames, either of which may be skewed, using any of the `MERGE_JOIN_TYPES`.

    AQE cannot split the null-supplying side of an outer join, so the matched rows come from an inner join and
    the unmatched rows are appended from anti joins.
    """
    parts = [lookup_join(left, right, on)]
    for join_type, preserved_df, other_df in (
        ("left", left, right),
        ("right", right, left),
    ):
        if how in (join_type, "outer"):
            parts.append(
                lookup_join(
                    preserved_df, other_df.select(*on).distinct(), on, "left_anti"
                )
            )
    return union_all(parts)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_frames(
    dfs: Sequence[DataFrame],
    on: str | Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
    hot_keys: bool = False,
    null_keys_match: bool = False,
) -> DataFrame:
    """Join DataFrames from left to right on shared key columns.

    The join keys appear once, and other overlapping columns get the suffixes. Null keys never match, as in SQL,
    unless ``null_keys_match`` enables null-safe equality, as in pandas. ``hot_keys`` selects `skew_safe_join`, which
    may scan the inputs more than once.
    """
    validate_merge_args(dfs, how)
    keys = [on] if isinstance(on, str) else list(on)

    def merge_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        overlapping_cols = set(left.columns) & set(right.columns) - set(keys)
        left, right = (
            side.withColumnsRenamed({name: name + suffix for name in overlapping_cols})
            for side, suffix in zip((left, right), suffixes)
        )
        merged = (
            skew_safe_join(left, right, keys, how)
            if hot_keys
            else left.join(right, keys, how)
        )
        if len(set(merged.columns)) < len(merged.columns):
            raise InputError(
                f"suffixes {suffixes} leave repeated column names: {merged.columns}"
            )
        return merged

    if not null_keys_match:
        return reduce(merge_pair, dfs)
    # Wrap the keys in structs for a null-safe join: nulls inside a struct compare equal.
    merged = reduce(
        merge_pair, (df.withColumns({key: struct(key) for key in keys}) for df in dfs)
    )
    return merged.withColumns({key: col(key)[key] for key in keys})


def validate_merge_args(inputs: Sequence[object], how: str) -> None:
    """Raise `InputError` if there are no inputs or the join type is unknown."""
    if not inputs:
        raise InputError("there is nothing to merge: the query set is empty")
    if how not in MERGE_JOIN_TYPES:
        raise InputError(
            f"unknown merge kind {how!r}; choose one of {', '.join(MERGE_JOIN_TYPES)}"
        )
