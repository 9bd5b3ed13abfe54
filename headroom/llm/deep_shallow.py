"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004).

Multikey quicksort is fast when suffixes differ early, but rescans long common prefixes on every pass. It therefore
stops at a shallow depth, and each group that is still tied is sorted with a blind trie, which skips common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

SHALLOW_DEPTH = 32
# Number of bytes that multikey quicksort compares as a single key.
KEY_BYTES = 8


class _BlindTrieNode(NamedTuple):
    """An internal node: the offset where its suffixes first differ, and one child per byte value. Leaves are lists."""

    depth: int
    children: dict[bytes, _BlindTrieNode | list[int]]


def sort_suffixes(
    suffixes: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> tuple[list[int], list[int]]:
    """Return the suffix array and the LCP array (common prefix length with the previous entry, 0 for the first)."""
    order = []
    for group in _shallow_sort(suffixes, shallow_depth):
        order += _deep_sort(suffixes, group) if len(group) > 1 else group
    lcp = [
        common_prefix_length(suffixes[previous], suffixes[current])
        for previous, current in pairwise(order)
    ]
    return order, [0, *lcp] if order else []


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    if left == right:
        return len(left)
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _shallow_sort(suffixes: Sequence[bytes], max_depth: int) -> Iterator[list[int]]:
    """Run multikey quicksort up to ``max_depth`` and yield the groups of tied suffix indices in sorted order."""
    stack = [(list(range(len(suffixes))), 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) <= 1 or depth >= max_depth:
            yield group
            continue
        keys = [suffixes[index][depth : depth + KEY_BYTES] for index in group]
        pivot = sorted([keys[0], keys[len(keys) // 2], keys[-1]])[1]
        lower, equal, higher = [], [], []
        for index, key in zip(group, keys):
            (equal if key == pivot else lower if key < pivot else higher).append(index)
        stack += [
            part
            for part in ((higher, depth), (equal, depth + KEY_BYTES), (lower, depth))
            if part[0]
        ]


def _deep_sort(suffixes: Sequence[bytes], group: list[int]) -> list[int]:
    """Sort a group by inserting it into a blind trie, which costs one full comparison per suffix."""
    root = {b"": [group[0]]}
    for index in group[1:]:
        suffix, node = suffixes[index], root[b""]
        while isinstance(node, _BlindTrieNode):
            node = node.children.get(suffix[node.depth : node.depth + 1]) or next(
                iter(node.children.values())
            )
        leaf_suffix = suffixes[node[0]]
        if suffix == leaf_suffix:
            node.append(index)
            continue
        depth = common_prefix_length(suffix, leaf_suffix)
        siblings, edge = root, b""
        while isinstance(node := siblings[edge], _BlindTrieNode) and node.depth < depth:
            siblings, edge = node.children, suffix[node.depth : node.depth + 1]
        if not (isinstance(node, _BlindTrieNode) and node.depth == depth):
            node = siblings[edge] = _BlindTrieNode(
                depth, {leaf_suffix[depth : depth + 1]: node}
            )
        node.children[suffix[depth : depth + 1]] = [index]

    order, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, _BlindTrieNode):
            stack += [
                node.children[edge] for edge in sorted(node.children, reverse=True)
            ]
        else:
            order += node
    return order
