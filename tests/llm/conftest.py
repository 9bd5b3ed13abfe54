"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from headroom.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    """Return the token ranks of the multilingual BPE vocabulary."""
    return read_ranks()


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the directory of a sample corpus of 1,000 documents."""
    return f"{data_root}/sf0.01"
