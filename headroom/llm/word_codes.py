"""Encode text as one fixed-width hash code per word, so that a byte substring search matches word sequences.

Words are delimited by any run of ASCII whitespace. Each code is a CRC-32, so two distinct words collide with a
probability of about 2^-32.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np

CODE_BYTES = 4

_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


def word_codes(text: bytes) -> bytes:
    """Return the concatenated CRC-32 codes of the words in ``text``, in order."""
    return np.fromiter(map(zlib.crc32, text.split()), "<u4").tobytes()


def code_spans_to_byte_spans(
    text: bytes, code_spans: Sequence[Sequence[int]]
) -> list[list[int]]:
    """Map half-open spans of a text's `word_codes` to the byte spans of the words they fully cover."""
    if not code_spans:
        return []
    boundaries = np.flatnonzero(
        np.diff(
            _IS_WORD_BYTE[np.frombuffer(text, np.uint8)], prepend=False, append=False
        )
    )
    starts, ends = np.array(code_spans).T
    first_words = -(-starts // CODE_BYTES)
    last_words = ends // CODE_BYTES - 1
    return np.column_stack(
        [boundaries[2 * first_words], boundaries[2 * last_words + 1]]
    ).tolist()
