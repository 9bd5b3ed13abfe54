"""Corpus-wide counts of 64-bit hashes, shuffled in batches instead of one hash per row.

Each corpus block range-partitions its sorted hashes and sends one batch of partial counts (``parcels``) per range to a
reducer (``hub``). The reducers sum the counts and send each block the totals (``replies``) for those of its hashes
that occur more than once.

If every block wrote to every reducer, the number of batches would grow quadratically with corpus size. Large corpora
therefore use several levels of reducers in a butterfly topology: each reducer sums one range for one group of senders
and forwards it, in finer ranges, to the reducers of a larger group. Totals propagate back along the same path. At
every level a reducer receives about two blocks' worth of hashes, and even the most frequent hash arrives only once per
sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headroom.errors import InputError
from headroom.llm.tasks import Columns, to_list_array, flatten, map_cogroups, map_groups

# At this fan-out, a block of a few megabytes yields a few dozen hashes per batch. Two levels scale to a petabyte.
FAN_OUT = 1 << 14

BLOCKS_PER_REDUCER = 2
REDUCERS_PER_TASK = 2

_PARTIAL_COUNTS_SCHEMA = "hub long, sender long, hashes array<long>, counts array<{}>"
_TOTAL_COUNTS_SCHEMA = "sender long, hashes array<long>, counts array<long>"


@dataclass(frozen=True)
class AggregationLevel:
    """An aggregation level with one reducer per hash range and sender group (``n_ranges * n_teams`` in total)."""

    n_ranges: int
    n_teams: int

    def parcels(self, sender: int, hashes: np.ndarray, counts: np.ndarray) -> Columns:
        """Partition the sorted hashes of a block or previous-level reducer into one batch per target reducer."""
        ranges, lengths = np.unique(
            ((hashes >> 32) + 2**31) * self.n_ranges >> 32, return_counts=True
        )
        return {
            "hub": ranges * self.n_teams + sender % self.n_teams,
            "sender": np.full(len(ranges), sender),
            "hashes": to_list_array(hashes, lengths),
            "counts": to_list_array(counts, lengths),
        }


class GlobalCounts:
    """A lookup table of the total counts returned to one sender. Missing hashes default to a count of 1."""

    def __init__(self, replies: pa.Table) -> None:
        # Append a sentinel with the default count so that the table is never empty.
        hashes = np.append(flatten(replies["hashes"])[0], 0)
        counts = np.append(flatten(replies["counts"])[0], 1)
        order = hashes.argsort(kind="stable")
        self._hashes = hashes[order]
        self._counts = counts[order]

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._hashes.searchsorted(hashes)
        return np.where(
            self._hashes.take(indices, mode="clip") == hashes,
            self._counts.take(indices, mode="clip"),
            1,
        )


def plan_aggregation_levels(
    n_blocks: int, fan_out: int = FAN_OUT
) -> list[AggregationLevel]:
    """Return the fewest levels such that no sender writes over ``fan_out`` batches. The last has one sender group."""
    if fan_out < 2:
        raise InputError("fan_out must be at least 2")
    n_reducers, depth = n_blocks // BLOCKS_PER_REDUCER + 1, 1
    while fan_out**depth < n_reducers:
        depth += 1
    radix = min(math.ceil(n_reducers ** (1 / depth)), fan_out)
    return [
        AggregationLevel(radix**step, radix ** (depth - step))
        for step in range(1, depth + 1)
    ]


def count_across_blocks(
    blocks: DataFrame,
    n_blocks: int,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Count the uniformly distributed hashes that ``extract_hashes`` returns for each ``block``, numbered from 0.

    Returns the totals for each ``block``, to be read with `GlobalCounts`. Counts are exact for any ``fan_out``.
    """
    levels = plan_aggregation_levels(n_blocks, fan_out)

    def count_block_hashes(block: pa.Table) -> Columns:
        hashes, counts = np.unique(extract_hashes(block), return_counts=True)
        return levels[0].parcels(
            block["block"][0].as_py(), hashes, counts.astype(np.int32)
        )

    partial_counts = map_groups(
        blocks, ["block"], count_block_hashes, _PARTIAL_COUNTS_SCHEMA.format("int")
    )
    return _aggregate_level(partial_counts, *levels).withColumnRenamed(
        "sender", "block"
    )


def _aggregate_level(
    parcels: DataFrame, level: AggregationLevel, *next_levels: AggregationLevel
) -> DataFrame:
    """Return the totals for this level's senders, computed directly at the last level and recursively otherwise."""
    if not next_levels:
        return map_groups(
            parcels,
            ["hub"],
            _reduce_final_level,
            _TOTAL_COUNTS_SCHEMA,
            math.ceil(level.n_ranges / REDUCERS_PER_TASK),
        )
    forwarded = map_groups(
        parcels,
        ["hub"],
        partial(_forward_partial_counts, next_levels[0]),
        _PARTIAL_COUNTS_SCHEMA.format("long"),
    )
    replies = _aggregate_level(forwarded, *next_levels).withColumnRenamed(
        "sender", "hub"
    )
    return map_cogroups(
        parcels.repartition("hub"),
        replies,
        "hub",
        _propagate_totals,
        _TOTAL_COUNTS_SCHEMA,
    )


def _sum_counts_by_hash(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a reducer's distinct hashes, their summed counts, and the inverse index of each input hash."""
    hashes, inverse = np.unique(flatten(parcels["hashes"])[0], return_inverse=True)
    return (
        hashes,
        np.bincount(inverse, flatten(parcels["counts"])[0]).astype(np.int64),
        inverse,
    )


def _reduce_final_level(parcels: pa.Table) -> Columns:
    _, sums, inverse = _sum_counts_by_hash(parcels)
    return _build_replies(parcels, sums[inverse])


def _forward_partial_counts(level: AggregationLevel, parcels: pa.Table) -> Columns:
    hashes, sums, _ = _sum_counts_by_hash(parcels)
    return level.parcels(parcels["hub"][0].as_py(), hashes, sums)


def _propagate_totals(parcels: pa.Table, replies: pa.Table) -> Columns:
    return _build_replies(parcels, GlobalCounts(replies)[flatten(parcels["hashes"])[0]])


def _build_replies(parcels: pa.Table, totals: np.ndarray) -> Columns:
    """Return each sender's hashes with a total above 1. ``totals`` has one entry per hash in ``parcels``."""
    (hashes, lengths), is_repeated = flatten(parcels["hashes"]), totals > 1
    rows, lengths = np.unique(
        np.repeat(np.arange(len(parcels)), lengths)[is_repeated], return_counts=True
    )
    return {
        "sender": parcels["sender"].to_numpy()[rows],
        "hashes": to_list_array(hashes[is_repeated], lengths),
        "counts": to_list_array(totals[is_repeated], lengths),
    }
