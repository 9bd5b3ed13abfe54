"""Test the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from headroom.operators import graph, joins
from headroom.operators.distribution import kernel_density, exact_median, histogram
from headroom.operators.frames import cast_to_string, create_literal_df
from headroom.operators.graph import connected_components, find_nearest_sources
from headroom.operators.neighbours import (
    HistorySpec,
    with_lag_lead,
    resolve_timestamp_ties,
)
from headroom.operators.point_in_time import point_in_time_join
from headroom.operators.ranking import head_and_tail, with_row_number
from headroom.operators.spans import (
    clip_spans,
    explode_days,
    sessionize_spans,
    aggregate_overlapping_spans,
)
from tests.support import assert_same_rows, at, create_df, on, to_sorted_rows

TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def test_lag_lead_handles_ties_day_boundaries_and_nulls(spark, draw):
    timestamps = [
        at("2020-01-01") + days * DAY + timedelta(hours=hours)
        for days in (0, 1, 40)
        for hours in (0, 5, 23)
    ]
    rows = [
        (draw.choice("aaab"), draw.choice(timestamps), seq, draw.choice([seq, None]))
        for seq in range(-150, 150)
    ]
    spec = HistorySpec(["key"], "time", values=["seq", "value"], tie="seq")
    result_df = with_lag_lead(
        resolve_timestamp_ties(
            create_df(
                spark, "key string, time timestamp_ntz, seq long, value long", rows
            ),
            spec,
            block=64,
        ),
        spec,
    )

    def get_expected_lag_lead(row, col_idx):
        if row[col_idx] is None:
            return None, None
        padded_values = [
            None,
            *(
                r[col_idx]
                for r in sorted(rows)
                if r[0] == row[0] and r[col_idx] is not None
            ),
            None,
        ]
        idx = padded_values.index(row[col_idx])
        return padded_values[idx - 1], padded_values[idx + 1]

    assert_same_rows(
        result_df,
        [
            (*row, *get_expected_lag_lead(row, 2), *get_expected_lag_lead(row, 3))
            for row in rows
        ],
    )


def test_point_in_time_join_handles_intraday_and_distant_timestamps(spark, draw):
    timestamps = sorted(
        at("2019-12-30") + days * DAY + offset
        for days in (-20_000, -900, 0, 1, 2, 65, 66, 200, 3000)
        for offset in (
            0 * TICK,
            TICK,
            timedelta(minutes=1),
            timedelta(hours=12),
            DAY - 2 * TICK,
            DAY - TICK,
        )
    )
    intervals = []
    for key in "abcd":
        bounds = sorted(draw.sample(timestamps, 24))
        intervals += [
            (key, start, draw.choice([start, end, end]), draw.random())
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
    probes = [(key, ts) for key in (*"abcde", None) for ts in (*timestamps, None)]
    result_df = point_in_time_join(
        create_df(spark, "key string, moment timestamp_ntz", probes),
        create_df(
            spark,
            "key string, valid_from timestamp_ntz, valid_to timestamp_ntz, value double",
            intervals,
        ),
        "key",
        "moment",
        "value",
    )

    def get_value_as_of(key, ts):
        return next(
            (
                value
                for k, start, end, value in intervals
                if k == key and ts and start <= ts <= end
            ),
            None,
        )

    assert_same_rows(result_df, [(*probe, get_value_as_of(*probe)) for probe in probes])


def test_overlapping_span_aggregates_match_daily_totals(spark, draw):
    days = [on("2020-02-20") + offset * DAY for offset in range(30)]
    spans = [
        (draw.choice("ab"), *draw.choices([*days, None], k=2), draw.randint(-5, 5))
        for _ in range(30)
    ]
    clipped_df = clip_spans(
        create_df(spark, "key string, first_day date, last_day date, w long", spans),
        days[3],
        days[25],
    )
    daily_df = explode_days(
        aggregate_overlapping_spans(clipped_df, ["key"], total="w"), "day"
    ).select("key", "day", "depth", "total")
    weights = defaultdict(list)
    for key, first_day, last_day, weight in spans:
        for day in days[3:26]:
            if first_day and last_day and first_day <= day <= last_day:
                weights[key, day].append(weight)
    assert_same_rows(
        daily_df,
        [
            (*group_key, len(values), sum(values))
            for group_key, values in weights.items()
        ],
    )


def test_sessionize_keeps_nested_spans_in_one_session(spark):
    spans_df = create_df(
        spark,
        "key int, a int, b int",
        [(0, 1, 20), (0, 2, 3), (0, 10, 11), (0, 21, 21), (0, 23, 24)],
    )
    assert to_sorted_rows(
        sessionize_spans(spans_df, ["key"], "a", "b", "1").where("run_no = 2")
    ) == [(0, 23, 24, 2)]


def test_row_numbers_are_consecutive_across_slices(spark, draw):
    rows = [(draw.choice("ab"), value) for value in draw.sample(range(500), 80)]
    numbered_df = with_row_number(
        create_df(spark, "key string, value int", rows),
        ["key"],
        "value",
        "value DIV 50",
        "place",
    )
    assert_same_rows(
        numbered_df,
        [
            (k, v, sum(other_k == k and other_v <= v for other_k, other_v in rows))
            for k, v in rows
        ],
    )


def test_head_and_tail_returns_no_duplicates(spark):
    rows = [(size, rank) for size in (1, 3, 5, 6, 7, 20) for rank in range(1, size + 1)]
    result_df = head_and_tail(
        create_df(spark, "size int, id int", rows), ["size"], "id", 3, "place"
    )
    assert_same_rows(
        result_df,
        [(size, rank, rank) for size, rank in rows if rank <= 3 or rank > size - 3],
    )


@pytest.mark.parametrize("hot_keys", [False, True])
@pytest.mark.parametrize("how", joins.MERGE_JOIN_TYPES)
def test_merge_matches_pandas(spark, how, hot_keys):
    left = pd.DataFrame(
        {"id": ["a", "a", "b"], "both": ["1", "2", "3"], "mine": ["x", None, "z"]}
    )
    right = pd.DataFrame({"id": ["a", "c"], "both": ["4", "5"]})
    dfs = [
        create_df(
            spark, ", ".join(f"`{c}` string" for c in pdf), pdf.to_dict("records")
        )
        for pdf in (left, right)
    ]
    merged_df = joins.merge_frames(dfs, "id", how, hot_keys=hot_keys)
    expected = left.merge(right, on="id", how=how)
    assert merged_df.columns == list(expected)
    assert_same_rows(merged_df, expected.where(expected.notna(), None).values.tolist())


@pytest.mark.parametrize("hot_keys", [False, True])
@pytest.mark.parametrize("how", joins.MERGE_JOIN_TYPES)
def test_null_safe_merge_matches_pandas(spark, how, hot_keys):
    left = pd.DataFrame(
        {
            "id": ["a", "a", None, "b"],
            "part": [None, "None", None, "x"],
            "mine": list("1234"),
        }
    )
    right = pd.DataFrame(
        {
            "id": ["a", "a", None, None],
            "part": [None, "", None, "x"],
            "yours": list("5678"),
        }
    )
    dfs = [
        create_df(
            spark, ", ".join(f"`{c}` string" for c in pdf), pdf.to_dict("records")
        )
        for pdf in (left, right)
    ]
    merged_df = joins.merge_frames(
        dfs, ["id", "part"], how, hot_keys=hot_keys, null_keys_match=True
    )
    expected = left.merge(right, on=["id", "part"], how=how)
    assert_same_rows(merged_df, expected.where(expected.notna(), None).values.tolist())


@pytest.mark.parametrize("listed", [0, joins.MAX_LISTED_VALUES])
def test_key_filter_returns_same_rows_with_in_list_or_join(spark, monkeypatch, listed):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", listed)
    df = create_df(
        spark, "n int, key string", [(1, "a"), (2, "b"), (3, None), (4, "a")]
    )
    key_filter = joins.build_key_filter(
        create_df(spark, "key string", [("a",), ("a",), (None,), ("c",)]), "key"
    )
    assert to_sorted_rows(key_filter(df)) == [(1, "a"), (4, "a")]


def test_grouped_histogram_and_kernel_density_match_numpy(spark, draw):
    groups = {
        key: np.array([draw.gauss(size, size) for _ in range(size)])
        for key, size in (("a", 50), (None, 9))
    }
    df = create_df(
        spark,
        "key string, v double",
        [(key, value) for key in groups for value in groups[key]],
    )
    bin_rows = histogram(df, "v", 4, ["key"]).collect()
    density_rows = kernel_density(df, "v", 5, ["key"]).collect()
    for key, values in groups.items():
        assert [row.row_count for row in bin_rows if row.key == key] == np.histogram(
            values, 4
        )[0].tolist()
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        distances = (
            np.linspace(values.min(), values.max(), 5)[:, None] - values
        ) / bandwidth
        expected = np.exp(-(distances**2) / 2).mean(axis=1) / (
            bandwidth * np.sqrt(2 * np.pi)
        )
        assert [row.density for row in density_rows if row.key == key] == pytest.approx(
            expected
        )


def test_merge_rejects_invalid_arguments_and_leaves_null_keys_unmatched(spark):
    df = create_df(spark, "id string, v int", [(None, 1)])
    assert joins.merge_frames([df, df], "id").isEmpty()
    for dfs, how in (([], "inner"), ([df], "cross"), ([df] * 4, "inner")):
        with pytest.raises(ValueError):
            joins.merge_frames(dfs, "id", how)


@pytest.mark.parametrize("words", [1, 8, joins.FILTER_WORDS])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    filtered_df = joins.bloom_prefilter(
        spark.range(5000), spark.range(-70, 9000, 7), ["id"]
    )
    assert_same_rows(
        filtered_df.where("id % 7 = 0"), [(number,) for number in range(0, 5000, 7)]
    )


def test_bloom_filter_false_positive_rate_is_bounded_at_twelve_keys_per_word(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "FILTER_WORDS", 1000)
    assert (
        joins.bloom_prefilter(
            spark.range(-20_000, 0), spark.range(12_000), ["id"]
        ).count()
        < 20_000 / 8
    )


def test_skew_safe_left_join_keeps_unmatched_and_null_keys(spark):
    parents_df = create_df(
        spark, "id int, name string", [(1, "a"), (2, "b"), (None, "c")]
    )
    children_df = create_df(
        spark, "id int, age int", [(1, 5), (1, 5), (3, 6), (None, 7)]
    )
    joined_df = joins.skew_safe_join(parents_df, children_df, ["id"], "left").select(
        "id", "name", "age"
    )
    assert_same_rows(
        joined_df, [(1, "a", 5), (1, "a", 5), (2, "b", None), (None, "c", None)]
    )


def test_median_is_exact_with_low_sketch_accuracy(spark, draw):
    groups = {
        "one": [4.0],
        "even": [draw.random() for _ in range(3000)],
        "odd": [draw.expovariate(1) for _ in range(2999)],
        "mostly zero": [0.0] * 1000 + [draw.random() for _ in range(999)],
        "split": [0.0] * 500 + [9.0] * 500,
    }
    df = create_df(
        spark,
        "key string, v double",
        [(key, v) for key, values in groups.items() for v in (*values, None)],
    )
    medians_df = exact_median(df.repartition(7), ["key"], "v", accuracy=50)
    assert_same_rows(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.parametrize(
    "values", [[0.0, 0.0, 0.3, 1.0, 1.99, 2.0], [0.7, 0.7], [-3.0, 1e-9]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, bins=5)
    result_df = histogram(
        create_df(spark, "v double", [(v,) for v in (*values, None)]), "v", bins=5
    )
    assert_same_rows(
        result_df,
        zip(range(1, 6), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist()),
    )


def test_histogram_and_kernel_density_are_empty_with_insufficient_data(spark):
    assert histogram(create_df(spark, "v double", []), "v").isEmpty()
    assert kernel_density(
        create_df(spark, "v double", [(1.0,), (1.0,), (None,)]), "v"
    ).isEmpty()


def test_string_cast_preserves_nulls_and_literals_preserve_special_characters(spark):
    df = create_df(spark, "day date, n int", [(on("2021-03-04"), None)])
    assert to_sorted_rows(cast_to_string(df)) == [("2021-03-04", None)]
    assert to_sorted_rows(
        create_literal_df(spark, ["a", "b"], [("it's \\ {x}", 3)])
    ) == [("it's \\ {x}", 3)]


def test_connected_components_on_chain_hub_and_ring_graphs(spark, draw):
    nodes = draw.sample(range(10_000), 700)
    chain = nodes[:400]
    hub = nodes[400:690]
    ring = nodes[690:699]
    isolated_node = nodes[699]
    memberships = [
        *(
            (node, f"chain {idx + step}")
            for idx, node in enumerate(chain)
            for step in (0, 1)
        ),
        *((node, "hub") for node in hub * 2),
        *(
            (node, f"ring {(idx + step) % 9}")
            for idx, node in enumerate(ring)
            for step in (0, 1)
        ),
        (isolated_node, "alone"),
    ]
    roots_df = connected_components(
        create_df(spark, "node int, hub string", memberships)
    )
    assert_same_rows(
        roots_df,
        [
            (n, min(group))
            for group in (chain, hub, ring)
            for n in group
            if n != min(group)
        ],
    )


def test_nearest_sources_converges_in_few_iterations_on_long_chain(
    spark, draw, monkeypatch
):
    chain = draw.sample(range(10_000), 1001)
    spread_spy = Mock(wraps=graph._spread)
    monkeypatch.setattr(graph, "_spread", spread_spy)
    memberships = [
        (node, idx + step) for idx, node in enumerate(chain) for step in (0, 1)
    ]
    result_df = find_nearest_sources(
        create_df(spark, "node int, hub int", memberships),
        create_df(
            spark, "node int, label string", [(chain[0], "start"), (chain[-1], "end")]
        ),
    )
    assert_same_rows(
        result_df,
        [(n, *min((idx, "start"), (1000 - idx, "end"))) for idx, n in enumerate(chain)],
    )
    assert spread_spy.call_count <= 12


def test_nearest_sources_matches_brute_force_search(spark, draw):
    memberships = [(draw.randrange(60), draw.randrange(45)) for _ in range(110)]
    nearest = {node: (0, label) for node, label in ((3, 9), (17, 2), (40, 5), (99, 1))}
    result_df = find_nearest_sources(
        create_df(spark, "node int, hub int", memberships),
        create_df(
            spark,
            "node int, label int",
            [(node, label) for node, (_, label) in nearest.items()],
        ),
    )
    edges = Counter(
        (src, dst)
        for src, src_hub in memberships
        for dst, dst_hub in memberships
        if src_hub == dst_hub
    )
    for _ in range(60):
        for src, dst in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                nearest[dst] = min(nearest.get(dst, candidate), candidate)
    assert_same_rows(
        result_df.select("node", "hops", "label"),
        [(node, *entry) for node, entry in nearest.items()],
    )


def test_lookup_join_preserves_columns_that_collide_with_helper_column(spark):
    facts_df = create_literal_df(
        spark, ["key", "_KEY_HASH"], [(1, "own"), (2, "alone")]
    )
    lookup_df = create_literal_df(spark, ["key", "_key_hash_"], [(1, "found")])
    joined_df = joins.lookup_join(facts_df, lookup_df, ["key"], "left")
    assert sorted(to_sorted_rows(joined_df)) == [
        (1, "own", "found"),
        (2, "alone", None),
    ]
