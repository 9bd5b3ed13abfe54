"""Deduplicate raw balance snapshots, which contain duplicates and restatements, into one position per user and day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, trunc

from headroom.operators.frames import (
    count_and_detect_skew,
    split_skewed_keys,
    estimate_num_partitions,
    num_partitions_for_count,
)
from headroom.operators.joins import bloom_prefilter, lookup_join
from headroom.operators.ranking import first_per_group
from headroom.sources.catalog import Sources
from headroom.sources.schemas import DAY_PARTITION_EXPRS
from headroom.sources.tables import DailyTable

KEY = ["user_id", "position_date"]

# Deduplication order, descending: the latest load is kept. The other columns are only deterministic tie-breakers.
PRECEDENCE = (
    "loaded_at",
    "outstanding_balance_eur",
    "max_amount_cents",
    "od_enabled_flag",
)

BALANCE_CENTS = "bigint(outstanding_balance_eur * 100)"

# The limit that a snapshot reports as available.
GRANTED_CENTS = "IF(od_enabled_flag = 1, coalesce(max_amount_cents, 0), 0)"

# Utilization is only defined for positions that meet this condition.
IS_USABLE = "od_enabled_flag = 1 AND max_amount_cents > 0 AND outstanding_balance_eur IS NOT NULL"


def day_rows(daily_overdraft: DataFrame) -> DataFrame:
    """Return the day-level snapshots with their ``position_date``, including restatements."""
    return daily_overdraft.filter("timeframe = 'day'").selectExpr(
        "user_id",
        "date(end_time) AS position_date",
        "od_enabled_flag",
        "max_amount_cents",
        "outstanding_balance_eur",
        "loaded_at",
    )


def deduplicate_snapshots(snapshots: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Deduplicate the output of `day_rows`, keeping the latest snapshot for each user and day.

    If the input is already partitioned by month, including the month in ``keys`` avoids a second shuffle.
    """
    return first_per_group(
        snapshots, keys, ", ".join(f"{name} DESC" for name in PRECEDENCE)
    )


def deduplicate_snapshots_by_month(
    snapshots: DataFrame, num_partitions: int
) -> DataFrame:
    """Deduplicate snapshots and add ``_month``, partitioning and sorting by user and month for a join or bucketing.

    Co-locating a user's days improves compression, while the month spreads the skewed pooled user across partitions.
    """
    partitioned = snapshots.withColumn(
        "_month", trunc("position_date", "MM")
    ).repartition(num_partitions, "user_id", "_month")
    return deduplicate_snapshots(partitioned, ["user_id", "_month", "position_date"])


def build_positions(daily_overdraft: DataFrame) -> DataFrame:
    """Return every user's position on every day that has a snapshot."""
    return deduplicate_snapshots(day_rows(daily_overdraft))


def build_positions_sorted_by_user(daily_overdraft: DataFrame) -> DataFrame:
    """Return all positions sorted by user within each partition, so that a user's rows are stored contiguously.

    Only skewed users, who would overload a partition, are also partitioned by day. One scan of the IDs detects them
    and sizes the partitions, whereas range partitioning would need a count and then a pass over full rows for bounds.
    """
    row_count, is_skewed = count_and_detect_skew(daily_overdraft, "user_id")
    partition_expr = (
        f"IF({is_skewed}, xxhash64(user_id, position_date), xxhash64(user_id))"
    )
    snapshots = day_rows(daily_overdraft).repartition(
        num_partitions_for_count(daily_overdraft.sparkSession, row_count),
        expr(partition_expr),
    )
    return deduplicate_snapshots(
        snapshots, ["user_id", partition_expr, "position_date"]
    )


def build_positions_partitioned_by_user(daily_overdraft: DataFrame) -> DataFrame:
    """Return all positions partitioned by user, with the partition count scaled to the number of snapshots.

    One shuffle and sort serves both deduplication and a downstream window over the user. A skewed user would overload
    a partition, so their snapshots are first deduplicated to one per day, starting map-side.
    """
    skewed, non_skewed = split_skewed_keys(daily_overdraft, "user_id")
    snapshots = day_rows(non_skewed).unionByName(build_positions(skewed))
    return deduplicate_snapshots(
        snapshots.repartition(estimate_num_partitions(daily_overdraft), "user_id")
    )


def load_positions(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Read the `PositionTable` at ``table_path`` if given, avoiding a shuffle, or build positions from snapshots."""
    if table_path:
        return PositionTable(spark, table_path).read()
    return build_positions_partitioned_by_user(
        Sources(spark, data_dir).in_small_splits("daily_overdraft")
    )


def load_user_histories(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Return the rows of `load_positions`, partitioned so that a per-user window runs in tasks of bounded size."""
    positions = load_positions(spark, data_dir, table_path)
    return (
        positions.repartition(estimate_num_partitions(positions), "user_id")
        if table_path
        else positions
    )


def get_positions_for_day(
    sources: Sources, day: date, table_path: str | None = None
) -> DataFrame:
    """Return the positions for one day.

    Other months are pruned if ``table_path`` points to a `PositionTable`, or if the snapshots are partitioned by
    ``end_date`` (the date of ``end_time``) or ``end_month`` (the first day of its month).
    """
    if table_path:
        return PositionTable(sources.spark, table_path).read_days([day])
    return get_positions_for_days(sources["daily_overdraft"], [day])


def get_positions_for_days(
    daily_overdraft: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return all positions for one or more days, with partition pruning if the snapshots are partitioned."""

    def format_in_list(template: str) -> str:
        return ", ".join(template.format(day=f"DATE '{day}'") for day in days)

    for column in _get_partition_columns(daily_overdraft):
        daily_overdraft = daily_overdraft.filter(
            f"{column} IN ({format_in_list(DAY_PARTITION_EXPRS[column])})"
        )
    return deduplicate_snapshots(
        day_rows(daily_overdraft).filter(
            f"position_date IN ({format_in_list('{day}')})"
        )
    )


def lookup_positions_on(daily_overdraft: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up positions for distinct (``user_id``, ``position_date``) keys, keeping the other ``requests`` columns.

    Partitions without a requested day are pruned. A Bloom filter drops most non-matching snapshots before the join,
    and even if it is saturated, the join removes the false positives before the window.
    """
    snapshots = day_rows(
        _prune_partitions(daily_overdraft, requests, "position_date", "position_date")
    )
    return deduplicate_snapshots(
        lookup_join(bloom_prefilter(snapshots, requests, KEY), requests, KEY)
    )


def lookup_positions_between(
    daily_overdraft: DataFrame, requests: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Look up the positions in each request's date range, keeping its columns. Expects few requests per ``user_id``.

    Snapshots that pass a Bloom filter are shuffled and sorted once, for both deduplication and the join.
    """
    join_keys = ["user_id", "_month"]
    request_months = requests.selectExpr(
        "*", f"{explode_months(first_day, last_day)} AS _month"
    )
    pruned = _prune_partitions(daily_overdraft, requests, first_day, last_day)
    snapshots = day_rows(pruned).withColumn("_month", trunc("position_date", "MM"))
    candidates = deduplicate_snapshots_by_month(
        bloom_prefilter(snapshots, request_months, join_keys),
        estimate_num_partitions(pruned),
    )
    return (
        candidates.join(request_months, join_keys)
        .filter(f"position_date BETWEEN {first_day} AND {last_day}")
        .drop("_month")
    )


def explode_months(first_day: str, last_day: str) -> str:
    """Return a SQL expression that explodes a date range into the first day of each month it overlaps."""
    return f"explode(sequence(trunc({first_day}, 'MM'), {last_day}, INTERVAL 1 MONTH))"


def usable_positions(positions: DataFrame) -> DataFrame:
    """Filter to positions with an enabled, positive limit and a non-null balance, and add ``balance_cents``."""
    return positions.filter(IS_USABLE).selectExpr(
        "*", f"{BALANCE_CENTS} AS balance_cents"
    )


class PositionTable(DailyTable):
    """Persisted daily positions. Upserts are idempotent and independent of load order and batch size."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, "position_date", keys=["user_id"])

    def apply(self, batch: DataFrame) -> list[date]:
        """Upsert a batch of ``daily_overdraft`` rows and return the affected days."""
        return self.merge(
            day_rows(batch),
            lambda df: deduplicate_snapshots(df, ["month", "position_date", "user_id"]),
        )


def _get_partition_columns(daily_overdraft: DataFrame) -> list[str]:
    return [
        column for column in DAY_PARTITION_EXPRS if column in daily_overdraft.columns
    ]


def _prune_partitions(
    daily_overdraft: DataFrame, requests: DataFrame, first_day: str, last_day: str
) -> DataFrame:
    """Semi-join snapshots to the partition values of the requested date ranges to trigger dynamic partition pruning.

    Dynamic pruning requires a filter on the broadcast side. The year filter provides one and also bounds its size.
    """
    date_ranges = requests.selectExpr(
        f"{first_day} AS first_day", f"{last_day} AS last_day"
    ).distinct()
    for column in _get_partition_columns(daily_overdraft):
        days = date_ranges.selectExpr(
            "explode(sequence(first_day, last_day)) AS day"
        ).filter("year(day) BETWEEN 1 AND 9999")
        partition_values = days.selectExpr(
            f"{DAY_PARTITION_EXPRS[column].format(day='day')} AS {column}"
        ).distinct()
        daily_overdraft = daily_overdraft.join(
            broadcast(partition_values), column, "left_semi"
        )
    return daily_overdraft
