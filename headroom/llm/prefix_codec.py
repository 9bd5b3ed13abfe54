"""Byte-pair encoding (BPE) of a single text by dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is compatible, meaning that re-encoding the
pair's bytes yields the same two tokens. Of all tokens ending at a given byte, exactly one is therefore compatible with
the last token of the preceding prefix. A table of these last tokens encodes every prefix, and appending bytes never
changes existing entries. See van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from __future__ import annotations

import math
import struct
import weakref
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import pairwise, takewhile

import ahocorasick
import regex

from headroom.llm.splitting import split_pieces

# These limits cap the caches at about 150 MB per worker.
MAX_CACHE_ENTRIES = 600_000
MAX_CACHED_PIECE_LENGTH = 64


class PrefixCodec:
    """BPE codec for one vocabulary. Token ids are packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = partial(split_pieces, regex.compile(pattern))
        self._merge_steps = _MethodCache(self._record_merges)
        self._may_follow = _MethodCache(self._stay_apart)
        self._packed_piece = _MethodCache(
            self._pack_piece, lambda piece: len(piece) <= MAX_CACHED_PIECE_LENGTH
        )
        self._endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self._endings.make_automaton()

    def encode(self, text: str) -> bytes:
        """Return the packed token ids of a text."""
        return b"".join(map(self._packed_piece.__getitem__, self._split(text)))

    def table(
        self, text: str, old_text: str = "", old_table: Sequence[int] = ()
    ) -> list[int]:
        """Build the last-token table: for each byte, the last token of the piece prefix ending at that byte.

        Given a previous version of the text and its table, only the bytes from the first difference to the end of
        the last changed piece are recomputed.
        """
        old_pieces = self._pieces(old_text)
        new_pieces = self._pieces(text)
        n_prefix = _common_prefix_length(old_pieces, new_pieces)
        n_suffix = _common_prefix_length(
            old_pieces[n_prefix:][::-1], new_pieces[n_prefix:][::-1]
        )
        table = list(old_table[: sum(map(len, old_pieces[:n_prefix]))])
        n_unchanged_bytes = _common_prefix_length(
            b"".join(old_pieces[n_prefix : n_prefix + 1]),
            b"".join(new_pieces[n_prefix : n_prefix + 1]),
        )
        prefix_table = old_table[len(table) : len(table) + n_unchanged_bytes]
        for piece in new_pieces[n_prefix : len(new_pieces) - n_suffix]:
            table += self.last_tokens(piece, prefix_table)
            prefix_table = ()
        table += old_table[sum(map(len, old_pieces[: len(old_pieces) - n_suffix])) :]
        return table

    def read_table(self, text: str, table: Sequence[int]) -> bytes:
        """Reconstruct the packed token ids of a text from its last-token table."""
        packed, start = [], 0
        for piece in self._pieces(text):
            packed.append(self._walk_back(piece, table[start : start + len(piece)]))
            start += len(piece)
        return b"".join(packed)

    def last_tokens(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Return the last-token table of one piece, resuming from ``prefix_table``, the table of a prefix of it."""
        table = [-1, *prefix_table]
        is_compatible = self._may_follow
        next_byte = len(prefix_table)
        for last_byte, (token, length) in self._endings.iter(piece.decode("latin-1")):
            if last_byte == next_byte and is_compatible[table[-length] << 32 | token]:
                table.append(token)
                next_byte += 1
        return table[1:]

    def _pieces(self, text: str) -> list[bytes]:
        return [piece.encode() for piece in self._split(text)]

    def _pack_piece(self, text: str) -> bytes:
        piece = text.encode()
        return self._walk_back(piece, self.last_tokens(piece))

    def _walk_back(self, piece: bytes, table: Sequence[int]) -> bytes:
        # By convention, a piece in the vocabulary encodes as a single token, even if no merge sequence produces it.
        if piece in self._ranks:
            return struct.pack("<I", self._ranks[piece])
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._tokens[ids[-1]])
        return struct.pack(f"<{len(ids)}I", *reversed(ids))

    def _record_merges(self, token: int) -> list[tuple[float, bytes, bytes]]:
        """Run BPE on a token's bytes. Return (next merge rank, first part, last part) per step; the last rank is inf."""
        parts = [bytes([byte]) for byte in self._tokens[token]]
        steps = []
        while True:
            merge_ranks = [
                self._ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            min_rank = min(merge_ranks, default=math.inf)
            steps.append((min_rank, parts[0], parts[-1]))
            if min_rank == math.inf:
                return steps
            index = merge_ranks.index(min_rank)
            parts[index : index + 2] = [self._tokens[min_rank]]

    def _stay_apart(self, packed_pair: int) -> bool:
        """Return whether the right token is reachable by merges and no merge across the token boundary comes first.

        A left token of -1 marks the start of the piece.
        """
        left, right = divmod(packed_pair, 1 << 32)
        right_steps = self._merge_steps[right]
        if right_steps[-1][1] != self._tokens[right]:
            return False
        if left < 0:
            return True
        left_steps = self._merge_steps[left]
        left_index = 0
        right_index = 0
        while True:
            left_rank, _, left_suffix = left_steps[left_index]
            right_rank, right_prefix, _ = right_steps[right_index]
            boundary_rank = self._ranks.get(left_suffix + right_prefix, math.inf)
            # Rank ties are broken in favor of the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_index += 1
            else:
                right_index += 1


class _MethodCache(dict):
    """Memoization cache for a single-argument method. It is cleared when full.

    The method is weakly referenced, since a reference cycle with its instance would keep the cache alive after the
    job ends in a reused worker.
    """

    def __init__(
        self, compute: Callable, should_cache: Callable = lambda key: True
    ) -> None:
        self._compute = weakref.WeakMethod(compute)
        self._worth_keeping = should_cache

    def __missing__(self, key):
        value = self._compute()(key)
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        if self._worth_keeping(key):
            self[key] = value
        return value


def _common_prefix_length(left: Sequence, right: Sequence) -> int:
    return sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(left, right)))
