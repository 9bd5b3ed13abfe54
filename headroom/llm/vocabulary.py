"""Load public byte-level BPE vocabularies from rank files."""

from __future__ import annotations

import base64
import os
from pathlib import Path

from headroom.errors import InputError

MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that these vocabularies use to split text before applying BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line, defaulting to the multilingual file in TOKENIZER_DIR.

    The file is only needed on the driver. It must contain a token for each of the 256 byte values.
    """
    if path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                f"name a rank file, or set TOKENIZER_DIR to the folder of {MULTILINGUAL_RANKS_FILE}"
            )
        path = os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS_FILE)
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            f"{path} is not a byte-level vocabulary: some bytes have no token"
        )
    return ranks
