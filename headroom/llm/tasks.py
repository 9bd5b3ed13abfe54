"""Helpers for running this package's Python code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import io
import sys
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.sources.files import SharedPath
from headroom.sources.scratch import create_scratch_folder

# Output columns by name, each a list, a NumPy array or an Arrow array.
Columns = Mapping[str, Any]

MAX_BATCH_BYTES = 2 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Columns],
    schema: str,
    portion_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to Arrow arrays of ``inputs``, one output row per input row.

    Existing columns with the same names are replaced. All other columns stay in the JVM.
    """
    spark_schema, arrow_schema = _prepare_task(df, schema)

    @_with_memory_release
    def compute_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _split_by_size(
                batch if isinstance(batch, tuple) else (batch,), portion_bytes
            ):
                yield _to_record_batch(func(*chunk), arrow_schema).to_struct_array()

    result = arrow_udf(compute_batches, spark_schema)(*inputs)
    # A filter on a projected result would evaluate the UDF a second time. Wrapping it in a generator prevents that.
    passthrough_columns = df.drop(*spark_schema.names).columns
    return df.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns),
        inline(array(result)),
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Map each size-bounded batch to any number of output rows."""
    spark_schema, arrow_schema = _prepare_task(df, schema)

    @_with_memory_release
    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (chunk,) in _split_by_size((batch,), MAX_BATCH_BYTES):
                yield _to_record_batch(func(chunk), arrow_schema)

    return df.mapInArrow(compute_batches, spark_schema)


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows, in order and as dictionaries. Input and output are both streamed."""
    spark_schema, arrow_schema = _prepare_task(df, schema)

    @_with_memory_release
    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for (chunk,) in _split_by_size((batch,), MAX_BATCH_BYTES)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row.values()))
            if buffer_bytes > MAX_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(compute_batches, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    n_groups: int | None = None,
) -> DataFrame:
    """Map each group to any number of output rows. Keys must be integers, and the caller must bound group sizes.

    Unlike ``applyInArrow``, this sends many groups to Python per batch, so a small group costs microseconds.
    If ``n_groups`` is set, the first key is a zero-based id for large groups, and each gets its own partition. Ids
    beyond that range are assigned to the same partitions round-robin.
    """
    spark_schema, arrow_schema = _prepare_task(df, schema)

    @_with_memory_release
    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merged(
            _to_record_batch(func(group), arrow_schema)
            for group in _iter_key_groups(batches, keys)
        )

    partitioned = (
        df.repartitionById(n_groups, col(keys[0]).cast("int"))
        if n_groups
        else df.repartition(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).mapInArrow(
        compute_batches, spark_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by key and map each cogroup to any number of rows. The caller must bound group sizes."""
    spark_schema, arrow_schema = _prepare_task(left, schema)

    def compute_table(left_rows, right_rows):
        return pa.Table.from_batches(
            [_to_record_batch(func(left_rows, right_rows), arrow_schema)]
        )

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(compute_table, spark_schema)
    )


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the equally shaped arrays that ``func`` returns for each batch of a non-empty DataFrame.

    Partial sums are collected to the driver, so the caller must bound the number of partitions.
    """
    spark_schema, arrow_schema = _prepare_task(
        df, "shape array<int>, total array<double>"
    )

    def add_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            func(chunk)
            for batch in batches
            for (chunk,) in _split_by_size((batch,), MAX_BATCH_BYTES)
        )
        if isinstance(total := sum(terms), np.ndarray):
            yield _to_record_batch(
                {"shape": [total.shape], "total": [total.ravel()]}, arrow_schema
            )

    return sum(
        np.reshape(total, shape)
        for shape, total in df.mapInArrow(add_batches, spark_schema).collect()
    )


def records_to_columns(names: str, records: Iterable[Sequence]) -> Columns:
    """Transpose records into columns with the given space-separated names."""
    fields = names.split()
    return dict(zip(fields, list(zip(*records)) or [()] * len(fields), strict=True))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values of all lists as one array, and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy()


def _prepare_task(df: DataFrame, schema: str) -> tuple[StructType, pa.Schema]:
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _ship_package(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors, whether or not it is installed there."""
    if spark.sparkContext in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    target = SharedPath(
        spark, f"{create_scratch_folder(spark, 'code')}/headroom-{uuid.uuid4().hex}.zip"
    )
    target.publish_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(target.qualified)
    _contexts_with_package.add(spark.sparkContext)


def _with_memory_release(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Release unused Arrow memory when a task ends, since its Python worker stays alive during later stages."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()

    return wrapper


def _split_by_size(columns: tuple, max_bytes: int) -> Iterator[tuple]:
    """Recursively halve equal-length columns until each chunk fits in ``max_bytes`` or is a single row."""
    n_rows = len(columns[0])
    if n_rows > 1 and sum(column.nbytes for column in columns) > max_bytes:
        yield from _split_by_size(
            tuple(column[: n_rows // 2] for column in columns), max_bytes
        )
        yield from _split_by_size(
            tuple(column[n_rows // 2 :] for column in columns), max_bytes
        )
    elif n_rows:
        yield columns


def _iter_key_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield each group of consecutive rows with equal keys, including groups that span batch boundaries."""
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        for start, stop, key in zip(
            starts, [*starts[1:], len(batch)], key_values[starts].tolist()
        ):
            if buffer and key != current_key:
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, stop - start))
            current_key = key
    if buffer:
        yield pa.Table.from_batches(buffer)


def _merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches, since each batch returned to the JVM has a fixed overhead."""
    buffer, buffer_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffer_bytes += batch.get_total_buffer_size()
        if buffer_bytes > MAX_BATCH_BYTES or len(buffer) == 1000:
            yield pa.concat_batches(buffer)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
