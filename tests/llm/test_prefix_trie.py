"""Tests that prefix trie nodes and counts match a brute-force enumeration of prefixes. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest

from headroom.llm.id_digests import hash_ids_by_key
from headroom.llm.prefix_trie import ROOT_ID, build_prefix_trie
from tests.llm.support import collect_by_id, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


def build_expected_nodes(dialogues: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Return one tuple per prefix: its NODE_COLUMNS values, then the IDs of the conversations that end there."""
    ids_by_prefix: dict[tuple, list[int]] = {}
    for conv_id, turns in sorted(dialogues.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]
    leaves = set(ids_by_prefix) - set(parents)
    nodes = set()
    for prefix, conv_ids in ids_by_prefix.items():
        subtree = [path for path in ids_by_prefix if path[: len(prefix)] == prefix]
        saved_tokens = sum(
            (len(ids_by_prefix[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        parent_conv_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        ending_ids = tuple(
            conv_id for conv_id in conv_ids if len(dialogues[conv_id]) == len(prefix)
        )
        counts = (
            len(conv_ids),
            parents.count(prefix),
            len(leaves.intersection(subtree)),
            saved_tokens,
        )
        nodes.add((conv_ids[0], len(prefix), parent_conv_id, *counts, ending_ids))
    return nodes


def collect_trie_nodes(trie) -> set[tuple]:
    nodes = collect_by_id(trie.nodes, "node_id")
    endings = sorted(trie.endings.collect())
    assert all(
        nodes[node.parent_id].conv_id == node.parent_conv_id
        for node in nodes.values()
        if node.depth
    )
    return {
        (
            *(node[name] for name in NODE_COLUMNS),
            tuple(
                conv_id for conv_id, end_node_id in endings if end_node_id == node_id
            ),
        )
        for node_id, node in nodes.items()
    }


def create_dialogues_df(spark, dialogues):
    rows = [
        (conv_id, 3 * index, *turn)
        for conv_id, turns in dialogues.items()
        for index, turn in enumerate(turns)
    ]
    return spark.createDataFrame(random.Random(0).sample(rows, len(rows)), SCHEMA)


def test_matches_hand_computed_trie(spark):
    hello = ("user", "héllo")
    yes = ("assistant", "yes")
    no = ("assistant", "no")
    trie = build_prefix_trie(
        create_dialogues_df(
            spark, {5: [hello, yes], 3: [hello, no], 8: [hello, yes], 9: [hello]}
        )
    )
    assert collect_trie_nodes(trie) == {
        (3, 0, None, 4, 1, 2, 21, ()),
        (3, 1, 3, 4, 2, 2, 21, (9,)),
        (3, 2, 3, 1, 0, 1, 0, (3,)),
        (5, 2, 3, 2, 0, 1, 3, (5, 8)),
    }


@pytest.mark.parametrize("chunk_turns", [1, 100_000], ids=["many passes", "two passes"])
def test_high_fanout_trie_with_one_third_duplicate_conversations(spark, chunk_turns):
    rng = random.Random(1)
    turns = [
        (role, text) for role in ("user", "assistant") for text in ("", "a", "ü😀")
    ]
    dialogues = {
        conv_id: rng.choices(turns, k=rng.randint(0, 4)) if conv_id % 3 else turns[:3]
        for conv_id in range(-9, 900)
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in dialogues], "conv_id long"
    )
    assert collect_trie_nodes(
        build_prefix_trie(
            create_dialogues_df(spark, dialogues), conv_ids_df, chunk_turns
        )
    ) == build_expected_nodes(dialogues)


def test_handles_long_conversations_and_texts(spark):
    base_turns = [("user", f"turn {index}") for index in range(300)]
    dialogues = {
        1: base_turns,
        2: [*base_turns[:250], ("user", "long " * 1_000_000)],
        3: base_turns[:100],
        4: [("ab", "c")],
    }
    dialogues |= {5: [("a", "bc")], 6: dialogues[2]}
    assert collect_trie_nodes(
        build_prefix_trie(create_dialogues_df(spark, dialogues))
    ) == build_expected_nodes(dialogues)


def test_handles_nulls_ties_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (1, 0, "user", "b"),
        (1, None, None, None),
        (2, -5, "", ""),
        (2, 7, "user", "b"),
        (3, 0, "user", "x"),
        (3, 0, "user", "y"),
        (4, 1, "user", "y"),
        (4, 1, "user", "x"),
        (5, 0, "user", "twice"),
        (5, 0, "user", "twice"),
        (None, 0, "user", "lost"),
    ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "path", "kind", "step", "depth", "node_id"
    )
    null_filled_turns = [("", ""), ("user", "b")]
    tied_turns = [("user", "x"), ("user", "y")]
    expected = build_expected_nodes(
        {
            1: null_filled_turns,
            2: null_filled_turns,
            3: tied_turns,
            4: tied_turns,
            5: [("user", "twice")] * 2,
        }
    )
    assert collect_trie_nodes(build_prefix_trie(turns_df)) == expected


def test_handles_empty_input_and_conversations_without_turns(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert collect_trie_nodes(build_prefix_trie(empty_df)) == set()
    nodes_df = build_prefix_trie(empty_df, spark.range(2).toDF("conv_id")).nodes
    assert nodes_df.collect() == [(ROOT_ID, None, 0, 0, None, 2, 0, 1, 0)]


def test_ids_are_hashed_in_numeric_order_across_range_buckets(spark):
    ids_df = (
        spark.range(-50, 1000).selectExpr("id % 3 = 0 AS third", "id").repartition(4)
    )
    ids_by_key = {
        key: [str(row_id) for row_id in range(-50, 1000) if (row_id % 3 == 0) == key]
        for key in (False, True)
    }
    expected = {
        key: hashlib.sha256(",".join(ids).encode()).hexdigest()
        for key, ids in ids_by_key.items()
    }
    assert (
        dict(hash_ids_by_key(ids_df, "third", "id", stretch_bits=4).collect())
        == expected
    )
