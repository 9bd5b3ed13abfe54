"""Tests that the change log returns exactly the rows a batch affects and scans only the history it needs."""

from __future__ import annotations

import random

import pytest

from headroom.plans.limits.change_log import ChangeLog
from tests.support import at, make_limit_change, create_df, on, collect_scan_metrics


def record(log: ChangeLog, changes) -> set[tuple[int, bool]]:
    with log.record(create_df(log.spark, "limit_history", changes)) as affected_df:
        return {(row.seq, row.is_anchor) for row in affected_df.collect()}


def compute_expected_affected(history, batch) -> set[tuple[int, bool]]:
    affected = set()
    for user_id in {row["user_id"] for row in batch}:
        min_created = min(row["created"] for row in batch if row["user_id"] == user_id)
        user_history = sorted(
            (row["created"], row["seq"]) for row in history if row["user_id"] == user_id
        )
        affected.update(
            (seq, False) for created, seq in user_history if created >= min_created
        )
        affected.update(
            [(seq, True) for created, seq in user_history if created < min_created][-1:]
        )
    return affected


def test_handles_out_of_order_batches_with_ties_and_duplicates(spark, tmp_path):
    rng, log, history = random.Random(1), ChangeLog(spark, str(tmp_path)), []
    user_ids = ["pooled"] * 30 + [f"user {i}" for i in range(60)]
    changes = [
        make_limit_change(
            seq, rng.choice(user_ids), f"202{rng.randrange(9)}-01-01", seq
        )
        for seq in range(400)
    ]
    for batch_size in (0, 90, 90, 90, 90):
        batch = rng.choices(changes, k=batch_size)
        history += batch
        invalid_rows = [
            dict(seq=-1, user_id="pooled"),
            dict(seq=-2, created=at("2020-01-01")),
        ]
        assert record(log, batch + invalid_rows) == compute_expected_affected(
            history, batch
        )
    assert log.latest.read().count() == len({row["user_id"] for row in history})


def test_history_scan_starts_at_earliest_late_change(spark, tmp_path, monkeypatch):
    log = ChangeLog(spark, str(tmp_path))
    requested_dates = []
    read_since = log.superseded_since
    monkeypatch.setattr(
        log,
        "superseded_since",
        lambda day: requested_dates.append(day) or read_since(day),
    )
    dormant_rows = {
        2021: [make_limit_change(1, "dormant", "2021-01-01", 1)],
        2023: [make_limit_change(2, "dormant", "2023-09-01", 2)],
    }
    for year in (2021, 2022, 2023):
        active_rows = [
            make_limit_change(
                year * 1000 + n, f"user {n % 10}", f"{year}-{n % 12 + 1:02d}-01", n
            )
            for n in range(1000)
        ]
        record(log, active_rows + dormant_rows.get(year, []))
    assert requested_dates == []

    assert record(log, [make_limit_change(3, "dormant", "2023-06-01", 3)]) == {
        (1, True),
        (2, False),
        (3, False),
    }
    assert requested_dates == [on("2023-06-01")]
    assert log.superseded.read().count() == 2992
    assert (
        collect_scan_metrics(read_since(*requested_dates), "superseded")[
            "numOutputRows"
        ]
        == 1002
    )


@pytest.mark.parametrize(
    ("table", "write"), [("superseded", "append"), ("latest", "upsert")]
)
def test_batch_can_be_retried_after_either_write_fails(
    spark, tmp_path, monkeypatch, table, write
):
    def fail_write(df):
        raise InterruptedError

    log = ChangeLog(spark, str(tmp_path))
    record(log, [make_limit_change(1, "a", "2021-01-01", 1)])
    batch = [
        make_limit_change(2, "a", "2022-01-01", 2),
        make_limit_change(3, "a", "2023-01-01", 3),
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(getattr(log, table), write, fail_write)
        record(log, batch)
    assert record(log, batch) == {(1, True), (2, False), (3, False)}
    assert record(log, [make_limit_change(4, "a", "2021-06-01", 4)]) == {
        (1, True),
        (2, False),
        (3, False),
        (4, False),
    }
