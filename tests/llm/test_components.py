"""Distributed connected components match a local reference, and tiling generates each required pair exactly once."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import Mock

from headroom.llm import components
from headroom.llm.grouping import replicate_to_tiles
from tests.llm.support import find_connected_components


def test_converges_in_few_iterations_on_chains_stars_and_duplicate_edges(
    spark, monkeypatch
):
    rng = random.Random(1)
    edges = [*pairwise(range(500)), *pairwise(rng.sample(range(500, 1000), 500))]
    edges += [(node, 1999) for node in range(1000, 2000)] * 2
    edges += [(rng.randrange(-900, 0), rng.randrange(-900, 0)) for _ in range(500)]
    materialize_spy = Mock(side_effect=components.materialize)
    monkeypatch.setattr(components, "materialize", materialize_spy)
    roots = components.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    expected = find_connected_components(range(-900, 2000), edges)
    assert sorted(roots) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert materialize_spy.call_count <= 14


def test_tiles_cover_each_pair_once_unless_both_members_are_settled(spark):
    members_df = spark.range(40).selectExpr(
        "id AS node", "id < 25 AS settled", "3 AS open_slices", "4 AS settled_slices"
    )
    tiles = defaultdict(list)
    for row in replicate_to_tiles(members_df).orderBy("node").collect():
        tiles[row.low, row.high].append(row)
    pair_counts = Counter(
        (left.node, right.node)
        for (low, high), rows in tiles.items()
        for left, right in combinations(rows, 2)
        if low == high or left.in_low != right.in_low
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(40), 2) if max(pair) >= 25
    )
