"""Tests that upserts and streams converge to the batch result regardless of arrival order or interruptions."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
import pytest

from headroom import Sources
from headroom.plans.limits.incremental import IntervalStore
from headroom.sources.schemas import SCHEMAS
from headroom.streaming.contacts import ContactEpisodes
from tests.support import (
    create_arrow_table,
    at,
    create_df,
    to_sorted_rows,
    selected,
    write_tables,
)


def write_changes(path, *changes):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(SCHEMAS["limit_history"], changes), path)


def test_late_action_merges_episodes_exactly_thirty_days_away(spark, odd_dir, tmp_path):
    def create_actions_df(*timestamps):
        return create_df(
            spark,
            "collection_log",
            [dict(feed="action", user_id="a", created=at(ts)) for ts in timestamps],
        )

    job = ContactEpisodes(Sources(spark, odd_dir), str(tmp_path))
    just_past_max_gap = "2021-04-01 12:00:00.000001"
    job.apply(
        create_actions_df("2021-01-01 12:00", "2021-03-02 12:00", just_past_max_gap),
        batch_id=0,
    )
    assert job.table.read().count() == 3
    job.apply(create_actions_df("2021-01-31 12:00"), batch_id=1)
    assert to_sorted_rows(job.table.read()) == [
        ("a", at("2021-01-01 12:00"), at("2021-03-02 12:00"), 3),
        ("a", at(just_past_max_gap), at(just_past_max_gap), 1),
    ]


def test_backdated_change_moves_cutover_without_rewriting_other_users(spark, tmp_path):
    def create_batch_df(*changes):
        return create_df(
            spark,
            "limit_history",
            [dict(seq=s, user_id=u, created=at(t)) for s, u, t in changes],
        )

    signup_time = at("2018-01-01")
    open_end = at("2100-01-01")
    source_dir = write_tables(
        tmp_path / "sources",
        bank_users=[dict(user_id="a", user_created=signup_time)],
        limit_history_legacy=[
            (1, signup_time, at("2021-02-01"), open_end, 1, None, None, None)
        ],
    )
    store = IntervalStore(Sources(spark, source_dir), f"{tmp_path}/store")
    store.apply(create_batch_df((1, "a", "2021-03-01"), (2, "b", "2021-03-01")))
    assert store.intervals.read().count() == 3
    for _ in range(2):
        store.apply(create_batch_df((3, "a", "2021-01-01")))
        assert to_sorted_rows(
            store.intervals.read().select("user_id", "rev_timestamp", "end_timestamp")
        ) == [
            ("a", at("2021-01-01"), at("2021-02-28 23:59:59.999999")),
            ("a", at("2021-03-01"), open_end),
            ("b", at("2021-03-01"), open_end),
        ]
    assert set(pq.read_table(store.intervals.folders()[-1])["user_id"].to_pylist()) == {
        "a"
    }
