"""Test helpers for building small inputs, comparing results, and running the reference SQL on DuckDB."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from headroom.sources.schemas import SCHEMAS
from headroom.specification import render_statement

OPEN_END = datetime(2100, 1, 1)


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp string into a datetime."""
    return datetime.fromisoformat(text)


def on(text: str) -> date:
    """Parse an ISO date string into a date."""
    return date.fromisoformat(text)


def make_limit_change(seq, user_id, created, amount_cents, status="ENABLED"):
    """Return a ``limit_history`` row."""
    return dict(
        seq=seq,
        user_id=user_id,
        created=at(created),
        status=status,
        amount_cents=amount_cents,
    )


def balance(user_id, day, amount_eur, loaded="2025-01-01", limit_cents=None):
    """Return a ``daily_overdraft`` row for one day."""
    return (
        user_id,
        at(f"{day} 23:59:59.999999"),
        "day",
        1,
        limit_cents,
        Decimal(amount_eur),
        at(loaded),
    )


def booking(txn_id, user_id, entry_date, amount_eur):
    """Return a ``ledger_txn`` row for an overdraft booking."""
    return dict(
        txn_id=txn_id,
        book="overdraft",
        user_id=user_id,
        entry_date=at(entry_date),
        eur_value=Decimal(amount_eur),
    )


def make_worst_rating(log_id, user_id, day):
    """Return a ``bureau_log`` row with the second bureau's worst rating."""
    return dict(
        log_id=log_id,
        kind="score",
        user_id=user_id,
        requested_on=at(day),
        provider="BUREAU2",
        rating="P",
    )


def create_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from complete rows, or from dicts that omit null columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Build a DataFrame from a few rows; ``ddl`` may also be the name of a source table."""
    ddl = SCHEMAS.get(ddl, ddl)
    return spark.createDataFrame(create_arrow_table(ddl, rows), StructType.fromDDL(ddl))


def write_tables(folder: Path, **tables: Iterable[Sequence | Mapping]) -> str:
    """Write all source tables to a directory as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(ddl, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def settings_of(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def selected(request: pytest.FixtureRequest, param_name: str) -> list:
    """Return a parameter's values across the tests selected to run in the requesting module."""
    callspecs = (
        getattr(item, "callspec", None)
        for item in request.session.items
        if item.module is request.module
    )
    return [
        spec.params[param_name]
        for spec in callspecs
        if spec and param_name in spec.params
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action on ``df`` this is the executed plan."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run SQL on DuckDB against the source tables in a directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def compute_expected(folder: str, query_name: str) -> pa.Table:
    """Compute a query's expected result by running its reference SQL."""
    return run_sql(folder, render_statement(query_name))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return a result's rows as tuples, in a sort order that tolerates floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that two results have the same rows, counting duplicates and ignoring order.

    Floats are compared to nine significant digits.
    """
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"got {got}\nwanted {want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same column names, column types and rows."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"got {schemas[0]}\nwanted {schemas[1]}"
    assert_same_rows(actual, expected)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the stage metrics of the Spark jobs run in the block."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    stages = []
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield stages
    context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    stages += map(context.statusStore().lastStageAttempt, stage_ids)


def collect_scan_metrics(df: DataFrame, path_substring: str) -> dict[str, int]:
    """Execute ``df`` and sum the metrics of the file scans whose path contains ``path_substring``."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif (
            node_type == "FileSourceScanExec"
            and path_substring in node.relation().location().rootPaths().toString()
        ):
            totals.update(
                {
                    name: node.metrics().apply(name).value()
                    for name in ("numFiles", "numOutputRows")
                }
            )
        else:
            stack += (node.children().apply(i) for i in range(node.children().size()))
    return dict(totals)
