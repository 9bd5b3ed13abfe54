"""Construction of the conversation prefix trie and its subtree sizes by bottom-up aggregation (truncation peeling).

Aggregation starts at the maximum depth. At each depth, the conversations ending there are combined with the aggregates
from the level below and grouped by prefix. Each group becomes a node, then drops its last turn and is rolled up into
its parent. A single sweep therefore finds every node and computes its subtree totals.

Shuffling once per depth would let one long conversation trigger hundreds of shuffles. Instead, conversations are
range-partitioned and sorted, which keeps each subtree contiguous, and a task reduces one *chunk* of its partition at a
time through all depths. Only nodes on the paths of a chunk's first and last conversation can have members in other
chunks. These stay *open* and are reduced the same way in the next pass. A prefix shared by most conversations is
spread over as many chunks as needed, which avoids skew.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from headroom.errors import InputError
from headroom.llm.tasks import map_partitions
from headroom.operators.joins import lookup_join, union_all
from headroom.sources.scratch import materialize

# Each turn in a path is encoded as a digest of its role and text, followed by the text's byte length.
DIGEST_BYTES, TURN_BYTES = 16, 20
ROOT_ID = bytes(DIGEST_BYTES)

CHUNK_GROWTH, LEAST_RANGE_PATHS = 4, 64

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE, _OPEN, _ENDING = range(3)
_PASS_OUTPUT_SCHEMA = f"""kind byte, node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, path binary,
              {", ".join(f"{name} long" for name in _COUNT_COLUMNS)}"""


class PrefixTrie(NamedTuple):
    """One ``nodes`` row per distinct prefix, and one ``endings`` row per conversation with its terminal ``node_id``.

    In addition to ``node_id``, ``parent_id`` and ``depth``, each node has:

    - ``conv_id`` and ``parent_conv_id``: the minimum id of the conversations with its prefix, and with its parent's;
    - ``n_convs``: the number of conversations with its prefix;
    - ``n_children`` and ``n_leaves``: its child count and its subtree's leaf count (a leaf counts itself);
    - ``saved_tokens``: the UTF-8 bytes of text saved in its subtree by storing shared prefixes only once.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    conversations: DataFrame,
    conversation_ids: DataFrame | None = None,
    chunk_turns: int = 100_000,
) -> PrefixTrie:
    """Build the prefix trie of ``conversations(conv_id, turn, role, text)``, comparing turns by role and text.

    ``conversation_ids(conv_id)`` may list conversations with no turns, which end at the root. Each task holds about
    ``chunk_turns`` turns at a time; this does not affect the result. Texts of any length are hashed map-side, so each
    conversation is then shuffled as a single row with `TURN_BYTES` bytes per turn.

    Null turns sort first, and a null role or text is treated as empty. Ties on ``turn`` are broken by digest, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` are dropped, and other columns are ignored.
    With no conversations, the trie is empty and has no root.
    """
    if chunk_turns < 1:
        raise InputError("chunk_turns must be at least 1")
    paths = materialize(_build_paths(conversations, conversation_ids), "paths")
    passes = []
    prev_n_paths = math.inf
    min_partitions = max(2, conversations.sparkSession.sparkContext.defaultParallelism)
    while True:
        n_paths, n_turns = paths.selectExpr(
            "count(*)", f"coalesce(sum(length(path) DIV {TURN_BYTES} + 1), 0)"
        ).first()
        if 2 * n_paths > prev_n_paths:
            # A chunk with only a few long paths leaves most of them open, so grow the chunk size to make progress.
            chunk_turns *= CHUNK_GROWTH
        n_partitions = max(
            min_partitions, min(n_turns // chunk_turns, n_paths // LEAST_RANGE_PATHS)
        )
        sorted_paths = paths.repartitionByRange(
            n_partitions, "path", "conv_id"
        ).sortWithinPartitions("path")
        reduce_partition = (
            partial(_reduce_sorted_paths, open_ends=False)
            if n_partitions == 1
            else partial(_reduce_path_chunks, chunk_turns)
        )
        passes.append(
            materialize(
                map_partitions(sorted_paths, reduce_partition, _PASS_OUTPUT_SCHEMA),
                "peeled",
            )
        )
        if n_partitions == 1:
            return _assemble_trie(passes)
        paths = (
            passes[-1]
            .filter(f"kind = {_OPEN}")
            .select("kind", "path", "conv_id", *_COUNT_COLUMNS)
        )
        prev_n_paths, min_partitions = n_paths, 1


def _build_paths(
    conversations: DataFrame, conversation_ids: DataFrame | None
) -> DataFrame:
    """Return each conversation's encoded ``path`` and the counts it contributes to its terminal node."""
    role = "coalesce(role, '')"
    text = "coalesce(text, '')"
    digest = f"left(sha2(concat(string(octet_length({role})), ':', {role}, {text}), 256), {2 * DIGEST_BYTES})"
    length = f"lpad(hex(octet_length({text})), {2 * (TURN_BYTES - DIGEST_BYTES)}, '0')"
    encoded_turns = conversations.selectExpr(
        "conv_id", f"struct(turn, concat({digest}, {length}) AS code) AS step"
    )
    if conversation_ids is not None:
        encoded_turns = union_all([encoded_turns, conversation_ids.select("conv_id")])
    return (
        encoded_turns.filter("conv_id IS NOT NULL")
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(expr("unhex(array_join(sort_array(collect_list(step)).code, '')) AS path"))
        .withColumns(
            {
                "kind": lit(_ENDING),
                **{name: lit(int(name == "n_convs")) for name in _COUNT_COLUMNS},
            }
        )
    )


def _assemble_trie(passes: list[DataFrame]) -> PrefixTrie:
    """Union the nodes from all passes and backfill ``parent_conv_id`` for those whose parent was still open."""
    nodes_by_pass = [pass_output.filter(f"kind = {_NODE}") for pass_output in passes]
    parent_lookup = union_all(nodes_by_pass[1:]).selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    nodes = union_all(nodes_by_pass)
    unresolved = nodes.filter("parent_conv_id IS NULL").drop("parent_conv_id")
    parts = [
        nodes.filter("parent_conv_id IS NOT NULL"),
        lookup_join(unresolved, parent_lookup, ["parent_id"], "left"),
    ]
    return PrefixTrie(
        union_all(parts).select(
            "node_id",
            "parent_id",
            "depth",
            "conv_id",
            "parent_conv_id",
            *_COUNT_COLUMNS,
        ),
        passes[0].filter(f"kind = {_ENDING}").select("conv_id", "node_id"),
    )


def _reduce_path_chunks(chunk_turns: int, paths: Iterable[dict]) -> Iterator[dict]:
    """Reduce a sorted partition in chunks of about ``chunk_turns`` turns."""
    chunk, n_turns = [], 0
    for row in paths:
        chunk.append(row)
        n_turns += len(row["path"]) // TURN_BYTES + 1
        if n_turns >= chunk_turns:
            yield from _reduce_sorted_paths(chunk, open_ends=True)
            chunk, n_turns = [], 0
    yield from _reduce_sorted_paths(chunk, open_ends=True)


@dataclass(slots=True)
class _PrefixGroup:
    """Partial aggregate for one prefix. ``path`` and ``prefix_ids`` come from an arbitrary member of the group."""

    path: bytes
    prefix_ids: list[bytes]
    conv_id: int
    counts: list[int]
    children: list[dict] = field(default_factory=list)

    def absorb(self, other: _PrefixGroup) -> None:
        """Merge another group with the same prefix into this one."""
        self.conv_id = min(self.conv_id, other.conv_id)
        self.counts = [
            count + other_count for count, other_count in zip(self.counts, other.counts)
        ]
        self.children += other.children

    def strip(self, depth: int) -> _PrefixGroup:
        """Finalize the node at ``depth`` and return a partial aggregate for its parent, with it as the only child."""
        n_convs, n_children, n_leaves, saved_bytes = self.counts
        last_turn = self.path[(depth - 1) * TURN_BYTES : depth * TURN_BYTES]
        n_leaves = n_leaves or 1
        saved_bytes = saved_bytes + (n_convs - 1) * int.from_bytes(
            last_turn[DIGEST_BYTES:]
        )
        node = {
            "kind": _NODE,
            "node_id": self.prefix_ids[depth],
            "parent_id": self.prefix_ids[depth - 1] if depth else None,
            "depth": depth,
            "conv_id": self.conv_id,
            **dict(zip(_COUNT_COLUMNS, (n_convs, n_children, n_leaves, saved_bytes))),
        }
        return _PrefixGroup(
            self.path,
            self.prefix_ids,
            self.conv_id,
            [n_convs, 1, n_leaves, saved_bytes],
            [node],
        )


def _reduce_sorted_paths(paths: Iterable[dict], open_ends: bool) -> Iterator[dict]:
    """Yield conversation endings and finalized nodes. If ``open_ends`` is set, yield open nodes as new paths."""
    groups = []
    for row in paths:
        groups.append(
            _PrefixGroup(
                row["path"],
                _prefix_ids(row["path"]),
                row["conv_id"],
                [row[name] for name in _COUNT_COLUMNS],
            )
        )
        if row["kind"] == _ENDING:
            yield {
                "kind": _ENDING,
                "conv_id": row["conv_id"],
                "node_id": groups[-1].prefix_ids[-1],
            }
    open_node_ids = (
        {*groups[0].prefix_ids, *groups[-1].prefix_ids}
        if open_ends and groups
        else set()
    )
    groups_by_depth = defaultdict(list)
    for group in groups:
        groups_by_depth[len(group.prefix_ids) - 1].append(group)

    parent_groups: list[_PrefixGroup] = []
    for depth in range(max(groups_by_depth, default=-1), -1, -1):
        by_prefix: dict[bytes, _PrefixGroup] = {}
        for group in (*groups_by_depth.pop(depth, ()), *parent_groups):
            if (
                existing := by_prefix.setdefault(group.prefix_ids[depth], group)
            ) is not group:
                existing.absorb(group)
        parent_groups = []
        for node_id, group in by_prefix.items():
            if node_id in open_node_ids:
                yield from group.children
                path = group.path[: depth * TURN_BYTES]
                yield {
                    "kind": _OPEN,
                    "path": path,
                    "conv_id": group.conv_id,
                    **dict(zip(_COUNT_COLUMNS, group.counts)),
                }
            else:
                yield from (
                    {**child, "parent_conv_id": group.conv_id}
                    for child in group.children
                )
                parent_groups.append(group.strip(depth))
    yield from (root for group in parent_groups for root in group.children)


def _prefix_ids(path: bytes) -> list[bytes]:
    """Return the node id of every prefix of a path, root first. Each id hashes the parent id and the last turn."""
    turns = (
        path[start : start + TURN_BYTES] for start in range(0, len(path), TURN_BYTES)
    )
    return list(accumulate(turns, _child_id, initial=ROOT_ID))


def _child_id(parent_id: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent_id + turn, digest_size=DIGEST_BYTES).digest()
