"""Synthetic text generators and helpers for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": "th er on an in ed ing st wh ly".split(),
    "south": "la que ción os ña do mi ez rr bo".split(),
    "east": "ко на ст ов ли ра ни то пре жд".split(),
}


def generate_prose(seed: int, n_words: int, lang: str = "north") -> str:
    """Generate deterministic text of synthetic words, split into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    separators = (
        ".\n" if i % 40 == 39 else ". " if i % 10 == 9 else " " for i in range(n_words)
    )
    return (
        "".join(word + separator for word, separator in zip(words, separators)).rstrip(
            ". \n"
        )
        + "."
    )


def generate_junk_text(seed: int, n_words: int) -> str:
    """Generate deliberately low-quality text, with excess symbols or in uppercase with exclamation marks."""
    text = generate_prose(seed, n_words)
    return text.replace(" ", "### ") if seed % 2 else text.upper().replace(" ", "!! ")


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    """Create a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return spark.createDataFrame(
        [(doc_id, text, "north", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses itself."""
    return df.withColumns({name: lit("clash") for name in names})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict by ``key``, asserting that the key is unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
