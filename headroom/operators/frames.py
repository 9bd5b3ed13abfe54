"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sorting this many narrow rows takes about 150 MB per task.
ROWS_PER_TASK = 1_000_000

# Keys are counted per hash bucket, so a task holds under 100 MB of counts regardless of key cardinality.
KEY_HASH_BUCKETS = 2**20


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Sequence[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame from string, integer and null literals without using a Python worker."""
    values = ", ".join(sql_literal(value) for row in rows for value in row)
    return spark.range(1, numPartitions=1).selectExpr(
        f"stack({len(rows)}, {values}) AS ({', '.join(columns)})"
    )


def create_local_df(
    spark: SparkSession, schema: str, rows: Iterable[Iterable[object]]
) -> DataFrame:
    """Create a DataFrame from driver-side rows and a DDL ``schema``, with a size known to Spark's planner."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def group_by_with_empty_groups(
    df: DataFrame, keys: Sequence[str], groups: Sequence[Sequence[object]]
) -> GroupedData:
    """Group by ``keys``, including each of ``groups`` even if it is empty.

    Each of these groups gets a placeholder row that is null except for its keys, so count a column rather than ``*``.
    """
    placeholders = create_literal_df(df.sparkSession, keys, groups)
    return df.unionByName(placeholders, allowMissingColumns=True).groupBy(*keys)


def with_column_no_pushdown(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column that is evaluated once per row, no matter how many downstream filters reference it.

    Predicate pushdown inlines a regular column's expression into every pushed filter. Spark cannot do that
    with the output of a generator.
    """
    return df.withColumn(name, explode(array(column)))


def estimate_num_partitions(df: DataFrame) -> int:
    """Count a narrow DataFrame's rows and return the number of partitions needed to sort each one in memory.

    Spark would size the partitions by compressed bytes, which can be a twentieth of the memory a sort needs.
    """
    return max(
        df.count() // ROWS_PER_TASK + 1, df.sparkSession.sparkContext.defaultParallelism
    )


def num_partitions_for_count(spark: SparkSession, row_count: int) -> int:
    """Return the same result as `estimate_num_partitions` for a known row count, without a scan."""
    return max(row_count // ROWS_PER_TASK + 1, spark.sparkContext.defaultParallelism)


def count_and_detect_skew(df: DataFrame, key: str) -> tuple[int, str]:
    """Return the row count and a SQL predicate that matches skewed keys, using one scan of ``key``.

    A key is skewed if it has over a tenth of `ROWS_PER_TASK` rows. The predicate lists at most ten of the
    `KEY_HASH_BUCKETS` per task, and also matches any other keys that hash to those buckets.
    """
    bucket_expr = f"pmod(xxhash64({key}), {KEY_HASH_BUCKETS})"
    bucket_counts = df.groupBy(expr(f"{bucket_expr} AS key_group")).count()
    skewed_buckets_expr = (
        f"collect_list(key_group) FILTER (WHERE count > {ROWS_PER_TASK // 10})"
    )
    row_count, skewed_buckets = bucket_counts.selectExpr(
        "coalesce(sum(count), 0)", skewed_buckets_expr
    ).first()
    return row_count, (
        f"{bucket_expr} IN ({', '.join(map(sql_literal, skewed_buckets))})"
        if skewed_buckets
        else "false"
    )


def split_skewed_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into the rows with a skewed ``key`` and all remaining rows.

    A key, including null, is skewed if it has over a tenth of `ROWS_PER_TASK` rows. Only the hashes of the
    skewed keys are broadcast, which is at most ten values per task.
    """
    key_hash = xxhash64(key)
    hash_col = unique_column_name("_crowded", df)
    key_counts = df.groupBy(key_hash.alias(hash_col)).count()
    skewed_hashes = broadcast(
        key_counts.where(col("count") > ROWS_PER_TASK // 10).select(hash_col)
    )
    join_condition = key_hash == col(hash_col)
    return df.join(skewed_hashes, join_condition, "left_semi"), df.join(
        skewed_hashes, join_condition, "left_anti"
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it collides with no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def cast_to_string(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Cast the given columns (all by default) to strings. Dates become ``yyyy-MM-dd`` and nulls are preserved."""
    return df.withColumns(
        {name: expr(f"string(`{name}`)") for name in columns or df.columns}
    )


def sql_literal(value: str | int | None) -> str:
    """Format a string, integer or None as a Spark SQL literal."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return "NULL" if value is None else f"{value:d}"
