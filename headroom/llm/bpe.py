"""Byte-level BPE encoding, incremental re-encoding after edits, and decoding. Each is one pass without a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from headroom.llm.expressions import valid_utf8_text
from headroom.llm.prefix_codec import PrefixCodec
from headroom.llm.tasks import Columns, to_list_array, with_arrow_columns
from headroom.llm.vocabulary import SPLIT_PATTERN

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "last_tokens": "array<int>",
    "decoded": "binary",
}


@dataclass
class Tokenizer:
    """A BPE vocabulary and its split pattern. Lookup tables are built lazily, once per worker."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @cached_property
    def codec(self) -> PrefixCodec:
        """The codec used to encode individual texts."""
        return PrefixCodec(self.ranks, self.pattern)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten()
        valid_ids = pc.if_else(
            pc.and_(
                pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
            ),
            flat_ids,
            None,
        )
        return pc.binary_join(
            to_list_array(
                self._tokens.take(valid_ids),
                ids.value_lengths().fill_null(0).to_numpy(),
            ),
            b"",
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, outputs: Sequence[str] = ("token_ids",)
) -> DataFrame:
    """Tokenize each ``text`` in full, encoding each split pattern match independently and without special tokens.

    Adds the columns listed in ``outputs``, overwriting existing columns with the same names:

    - ``token_ids``: the ids as an array;
    - ``packed_ids``: the ids as little-endian unsigned 32-bit integers, the format used by training shards;
    - ``last_tokens``: the prefix table, one entry per byte, required by `reencode`;
    - ``decoded``: the decoded bytes, for validating the round trip in the same pass.

    Null text is treated as empty and yields no ids. Rows are processed independently, so duplicates are preserved and
    empty input gives empty output. Time and memory are linear in text length, even if the text is a single pre-token.
    """
    tokenizer_bc = _share(documents, tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        codec, texts = tokenizer_bc.value.codec, texts.to_pylist()
        if "last_tokens" in outputs:
            return _outputs_from_tables(
                tokenizer_bc.value,
                texts,
                [codec.table(text) for text in texts],
                outputs,
            )
        return _outputs_from_packed_ids(
            tokenizer_bc.value, [codec.encode(text) for text in texts], outputs
        )

    return with_arrow_columns(
        documents, [valid_utf8_text()], encode_batch, _output_schema(outputs)
    )


def reencode(encoded: DataFrame, new_text: Column, tokenizer: Tokenizer) -> DataFrame:
    """Replace ``text`` with an appended or edited version and incrementally update ``last_tokens`` and ``token_ids``.

    The ids are identical to a full re-encoding, but the prefix table is recomputed only from the first changed byte to
    the end of the last changed pre-token. Null text is treated as empty, invalid UTF-8 becomes replacement characters,
    and rows without a prefix table are encoded from scratch.
    """
    tokenizer_bc = _share(encoded, tokenizer)
    outputs = ("token_ids", "last_tokens")

    def reencode_batch(
        new_texts: pa.Array, old_texts: pa.Array, old_tables: pa.Array
    ) -> Columns:
        codec = tokenizer_bc.value.codec
        texts = new_texts.to_pylist()
        edits = zip(texts, old_texts.to_pylist(), old_tables.to_pylist())
        tables = [
            codec.table(text, old_text, table) if table else codec.table(text)
            for text, old_text, table in edits
        ]
        return {
            "text": texts,
            **_outputs_from_tables(tokenizer_bc.value, texts, tables, outputs),
        }

    inputs = [
        make_valid_utf8(coalesce(new_text, lit(""))),
        valid_utf8_text(),
        "last_tokens",
    ]
    return with_arrow_columns(
        encoded, inputs, reencode_batch, f"text string, {_output_schema(outputs)}"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column: empty for a null list, null for a null or unknown id."""
    tokenizer_bc = _share(encoded, tokenizer)
    return with_arrow_columns(
        encoded,
        ["token_ids"],
        lambda ids: {"decoded": tokenizer_bc.value.decode(ids)},
        "decoded binary",
    )


def _share(df: DataFrame, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast a copy of the tokenizer with only its fixed-size vocabulary, omitting cached lookup tables."""
    return df.sparkSession.sparkContext.broadcast(replace(tokenizer))


def _output_schema(outputs: Sequence[str]) -> str:
    return ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)


def _outputs_from_tables(
    tokenizer: Tokenizer,
    texts: list[str],
    tables: list[list[int]],
    outputs: Sequence[str],
) -> Columns:
    packed_ids = list(map(tokenizer.codec.read_table, texts, tables))
    return {
        "last_tokens": tables,
        **_outputs_from_packed_ids(tokenizer, packed_ids, outputs),
    }


def _outputs_from_packed_ids(
    tokenizer: Tokenizer, packed_ids: list[bytes], outputs: Sequence[str]
) -> Columns:
    ids = to_list_array(
        np.frombuffer(b"".join(packed_ids), "<i4"),
        np.array([len(buffer) // 4 for buffer in packed_ids]),
    )
    return {
        "packed_ids": packed_ids,
        "token_ids": ids,
        "decoded": tokenizer.decode(ids) if "decoded" in outputs else None,
    }
