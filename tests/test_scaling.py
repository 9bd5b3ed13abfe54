"""Tests for the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from contextlib import nullcontext
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from headroom import Policy, Sources
from headroom.operators import joins, neighbours
from headroom.operators.joins import MERGE_JOIN_TYPES, lookup_join, merge_frames
from headroom.operators.neighbours import (
    HistorySpec,
    with_lag_lead,
    resolve_timestamp_ties,
)
from headroom.plans.conversion.study import ConversionStudy
from headroom.plans.datasets.live import build_live_overdrafts
from headroom.plans.datasets.queries import conversion_dataset, user_lookup
from headroom.plans.defaults.queries import first_dpd_90
from headroom.plans.defaults.snapshot import build_snapshot, find_defaults
from headroom.plans.limits import change_log
from headroom.plans.limits.queries import limit_intervals
from headroom.plans.positions.daily import (
    PositionTable,
    build_positions,
    get_positions_for_day,
    lookup_positions_on,
)
from tests.support import (
    assert_same_table,
    compute_expected,
    get_physical_plan,
    settings_of,
)

# These settings make Spark plan a few thousand rows as it would a large table.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def large(spark):
    with settings_of(spark, LARGE_DATA_CONF):
        yield spark


def get_plan_operators(df) -> str:
    """Return the physical plan's operator names, comma-separated and top-down, excluding projections."""
    operators = re.findall(
        r"([A-Z][\w ]+) \(\d+\)$", get_physical_plan(df), re.MULTILINE
    )
    return ", ".join(
        operator.strip() for operator in operators if operator != "Project"
    )


@pytest.mark.parametrize(
    "seconds",
    ["id * 1000", "0", "id / 4"],
    ids=["spread over time", "all at one instant", "all on one morning"],
)
def test_single_key_history_is_distributed_across_partitions(
    large, monkeypatch, seconds
):
    time_expr = (
        f"TIMESTAMP_NTZ '2020-01-01' + make_dt_interval(0, 0, 0, {seconds}) AS time"
    )
    spec = HistorySpec(["key"], "time", values=["id"], tie="id")
    df = (
        large.range(40_000)
        .selectExpr("string(id DIV 40000) AS key", time_expr, "id")
        .repartition("key")
        .distinct()
    )
    original_link, pass_dfs = neighbours._link, []

    def link_spy(*args):
        pass_dfs.append(original_link(*args))
        return pass_dfs[-1]

    monkeypatch.setattr(neighbours, "_link", link_spy)
    lag_lead_df = with_lag_lead(resolve_timestamp_ties(df, spec, block=500), spec)
    partition_counts = (
        lag_lead_df.groupBy(spark_partition_id())
        .agg(expr("count_if(next_id = id + 1)"))
        .collect()
    )
    assert sum(count for _, count in partition_counts) == 39_999
    assert max(count for _, count in partition_counts) < 6_000
    for pass_df in pass_dfs[:-1]:
        assert (
            max(
                count
                for _, count in pass_df.groupBy(spark_partition_id()).count().collect()
            )
            < 9_000
        )


def test_lookup_join_handles_skew_with_aggregated_lookup(large):
    facts_df = large.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    joined_df = (
        lookup_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.max("value"))
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("how", MERGE_JOIN_TYPES)
def test_merge_frames_handles_skew_for_all_join_types(large, how):
    skewed_df = large.range(0, 40_000, 1, 8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS id", "xxhash64(id) AS value"
    )
    merged_df = merge_frames(
        [large.range(100), skewed_df], "id", how, hot_keys=True
    ).agg(F.max("value"))
    merged_df.collect()
    assert "(skew=true) Inner" in get_physical_plan(merged_df)


def test_position_lookup_prefilters_before_join_and_joins_before_window(
    large, odd_dir, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1)
    keys_df = large.range(500).selectExpr(
        "string(id) AS user_id", "date_from_unix_date(id) AS position_date"
    )
    operators = get_plan_operators(
        lookup_positions_on(Sources(large, odd_dir)["daily_overdraft"], keys_df)
    )
    above_join, _, below_join = operators.partition("SortMergeJoin Inner, ")
    assert (
        above_join.endswith("Exchange, WindowGroupLimit, Sort, ")
        and "Window" not in below_join
    )
    assert below_join.startswith(
        "Sort, Exchange, BroadcastHashJoin LeftSemi BuildRight, Filter, Scan"
    )


@pytest.mark.parametrize(
    ("query", "most"), [(conversion_dataset, 18), (limit_intervals, 8)]
)
def test_main_datasets_stay_within_shuffle_limit(large, odd_dir, query, most):
    assert (
        get_plan_operators(query(large, odd_dir)).split(", ").count("Exchange") <= most
    )


def test_live_portfolio_reads_one_month_of_stored_positions(spark, odd_dir, tmp_path):
    sources = Sources(spark, odd_dir)
    PositionTable(spark, str(tmp_path)).apply(sources["daily_overdraft"])
    live_df = build_live_overdrafts(
        sources, find_defaults(sources, Policy()), Policy(), positions=str(tmp_path)
    )
    input_files = " ".join(live_df.inputFiles())
    assert (
        set(re.findall(r"month=([\d-]+)", input_files)) == {"2024-09-01"}
        and "daily_overdraft" not in input_files
    )
    assert_same_table(
        live_df.drop("defaulted").toArrow(),
        compute_expected(odd_dir, "inference_dataset"),
    )


@pytest.mark.parametrize(
    ("column", "value"),
    [("end_date", "date(end_time)"), ("end_month", "trunc(end_time, 'MM')")],
)
def test_single_day_read_prunes_source_partitions(
    spark, odd_dir, tmp_path, column, value
):
    unpartitioned_sources = Sources(spark, odd_dir)
    day = Policy().as_of
    nearby_df = unpartitioned_sources["daily_overdraft"].filter(
        f"abs(datediff(end_time, DATE '{day}')) < 10"
    )
    nearby_df.withColumn(column, expr(value)).write.parquet(
        f"{tmp_path}/daily_overdraft.parquet", partitionBy=column
    )
    pruned_df = get_positions_for_day(Sources(spark, str(tmp_path)), day)
    assert re.search(
        rf"PartitionFilters: .*{column}#\d+ = 2024-09", get_physical_plan(pruned_df)
    )
    assert (
        set(pruned_df.collect())
        == set(get_positions_for_day(unpartitioned_sources, day).collect())
        != set()
    )


def test_user_lookup_pushes_filter_down_to_each_log_scan(spark, odd_dir, monkeypatch):
    from_sources = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(ConversionStudy, "from_sources", from_sources)
    with pytest.raises(InterruptedError):
        user_lookup(spark, odd_dir, user_ids=["x", "y"])
    filtered_sources = from_sources.call_args.args[0]
    for name in (
        "limit_history",
        "daily_overdraft",
        "arrears",
        "bureau_log",
        "collection_log",
        "ledger_txn",
    ):
        assert "In(user_id, [x,y])" in get_physical_plan(filtered_sources[name])


def test_incremental_batch_prefilters_change_log_before_shuffle(
    large, odd_dir, tmp_path, monkeypatch
):
    log = change_log.ChangeLog(large, str(tmp_path))
    changes_df = Sources(large, odd_dir)["limit_history"]
    monkeypatch.setattr(change_log, "staged", lambda spark, df, label: nullcontext(df))
    for _ in range(2):
        with log.record(changes_df) as affected_df:
            operators = get_plan_operators(affected_df)
    assert (
        "SortMergeJoin Inner, Sort, Exchange, BroadcastHashJoin LeftSemi" in operators
    )
    assert (
        "SortMergeJoin LeftSemi, Sort, Exchange, BroadcastHashJoin LeftSemi"
        in operators
    )
    assert "Exchange, Filter, Scan" not in operators


def test_restated_snapshots_are_partially_deduplicated_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        build_positions(Sources(spark, odd_dir)["daily_overdraft"])
    )
    assert re.search(r"Exchange \(\d+\)\n[ :+-]*WindowGroupLimit", plan)
    assert "EqualTo(timeframe,day)" in plan


def test_snapshot_plan_has_no_broadcast_window_or_nested_loop(large, odd_dir):
    plan = get_physical_plan(build_snapshot(Sources(large, odd_dir), Policy()))
    assert not re.search("Broadcast|Window|Cartesian|SinglePartition", plan)


def test_default_trigger_prunes_unused_columns(spark, odd_dir):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", get_physical_plan(first_dpd_90(spark, odd_dir)))
    )
    assert "start_in_arrears" in read_schemas
    assert "accounts" not in read_schemas and "cents" not in read_schemas
