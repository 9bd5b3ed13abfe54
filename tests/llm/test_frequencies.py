"""Multi-level aggregation matches a direct count at any depth, and shuffle batches grow with the corpus."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from headroom.errors import InputError
from headroom.llm.frequencies import (
    FAN_OUT,
    count_across_blocks,
    plan_aggregation_levels,
)

N_BLOCKS = 30
BOUNDARY_VALUES = [-(2**63), -1, 0, 2**63 - 1]


@pytest.mark.parametrize(("fan_out", "depth"), [(FAN_OUT, 1), (4, 2), (3, 3)])
def test_returns_global_counts_of_repeated_hashes_per_block(spark, fan_out, depth):
    rng = np.random.default_rng(1)
    hash_pool = rng.integers(-(2**63), 2**63, 1500)
    rows = [
        (block, value)
        for block in range(1, N_BLOCKS)
        for value in [*rng.choice(hash_pool, 60).tolist(), *BOUNDARY_VALUES]
    ]
    rows += [(3, 17), (3, 17), (4, 18)]
    totals = Counter(value for _, value in rows)

    assert len(plan_aggregation_levels(N_BLOCKS, fan_out)) == depth
    blocks_df = spark.createDataFrame(rows, "block long, value long")
    count_rows = count_across_blocks(
        blocks_df, N_BLOCKS, lambda block: block["value"].to_numpy(), fan_out
    ).collect()
    actual = sorted(
        (block, *entry)
        for block, hashes, counts in count_rows
        for entry in zip(hashes, counts, strict=True)
    )
    assert actual == sorted(
        (block, value, totals[value]) for block, value in set(rows) if totals[value] > 1
    )


@pytest.mark.parametrize("n_blocks", [1, 7500, 32_767, 32_768, 25_000_000, 600_000_000])
def test_levels_respect_fan_out_and_have_no_idle_reducers(n_blocks):
    rng, prev_n_ranges = np.random.default_rng(2), 1
    for level in plan_aggregation_levels(n_blocks):
        first_range_hashes = np.sort(
            rng.integers(-(2**63), -(2**63) + 2**64 // prev_n_ranges, 400_000)
        )
        reducer_ids = level.parcels(
            n_blocks - 1, first_range_hashes, np.ones(len(first_range_hashes))
        )["hub"]
        assert len(reducer_ids) == level.n_ranges // prev_n_ranges <= FAN_OUT
        assert (
            reducer_ids.max()
            < level.n_ranges * level.n_teams
            == pytest.approx(n_blocks // 2 + 1, rel=0.02)
        )
        prev_n_ranges = level.n_ranges
    assert level.n_teams == 1


def test_rejects_fan_out_below_two():
    with pytest.raises(InputError, match="at least 2"):
        plan_aggregation_levels(10, fan_out=1)
