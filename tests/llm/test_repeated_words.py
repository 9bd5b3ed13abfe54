"""Tests that deduplication of repeated word sequences matches a brute-force comparison of all windows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from headroom.errors import InputError
from headroom.llm.queries import LONG_PASSAGE_CONFIG, repeat_digests
from headroom.llm.substring_dedup import (
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.support import create_documents_df, generate_prose


def dedup_brute_force(
    texts: list[str | None], config: SubstringDedupConfig
) -> list[bytes]:
    contents = [(text or "").encode() for text in texts]
    windows = []
    for doc_index, content in enumerate(contents):
        for start in range(len(content) - config.min_bytes + 1):
            windows.append(
                (
                    content[start : start + config.min_bytes],
                    doc_index,
                    start,
                    start + config.min_bytes,
                )
            )
        words = list(re.finditer(rb"\S+", content))
        for word_index in range(len(words) - config.min_words + 1):
            ngram = words[word_index : word_index + config.min_words]
            windows.append(
                (
                    tuple(word[0] for word in ngram),
                    doc_index,
                    ngram[0].start(),
                    ngram[-1].end(),
                )
            )
    counts = Counter(window for window, *_ in windows)
    removed = {
        (doc_index, offset)
        for window, doc_index, start, end in windows
        if counts[window] > 1
        for offset in range(start, end)
    }
    return [
        bytes(
            byte
            for offset, byte in enumerate(text)
            if (doc_index, offset) not in removed
        )
        for doc_index, text in enumerate(contents)
    ]


@pytest.mark.parametrize("crowd", [10_000, 2])
def test_removes_duplicate_word_and_byte_sequences(spark, crowd):
    rng = random.Random(1)
    config = SubstringDedupConfig(min_bytes=60, min_words=8, crowd=crowd)
    words = ["a", "bé", "中", "of"]
    separators = [" ", " ", "\n", " \t "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randrange(150))
        )
        for _ in range(40)
    ]
    unspaced = generate_prose(1, 30).replace(" ", "")
    texts += [
        None,
        "",
        " \n",
        "no " * 500,
        f"x {unspaced}",
        f"{unspaced} y",
        generate_prose(2, 8),
        generate_prose(2, 8),
        generate_prose(3, 40),
    ]
    ids = [None if index % 7 == 0 else index // 2 for index in range(len(texts))]
    actual = [
        bytes(row.kept_bytes)
        for row in remove_duplicate_substrings(
            create_documents_df(spark, texts, ids), config
        ).collect()
    ]
    assert sorted(actual) == sorted(dedup_brute_force(texts, config))


def test_query_reports_byte_only_and_combined_dedup_results(spark, tmp_path):
    short_passage = " ".join(f"w{index}" for index in range(60))
    long_passage = generate_prose(1, 90, "south")
    texts = [
        f"a {short_passage} b",
        f"{short_passage} c {long_passage}é",
        f"d {long_passage}è",
        generate_prose(2, 100),
        None,
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeat_digests(spark, str(tmp_path)).orderBy("doc_id").collect()
    byte_only_results = dedup_brute_force(texts, SubstringDedupConfig(min_words=1000))
    for row, expected_byte_only, expected_combined in zip(
        rows,
        byte_only_results,
        dedup_brute_force(texts, LONG_PASSAGE_CONFIG),
        strict=True,
    ):
        assert (row.n_bytes - row.n_removed, row.kept_sha256) == (
            len(expected_byte_only),
            hashlib.sha256(expected_byte_only).hexdigest(),
        )
        assert (row.n_bytes - row.n_passage_bytes, row.text) == (
            len(expected_combined),
            expected_combined.decode(errors="ignore"),
        )
    assert [(row.n_spans, row.text) for row in rows[:3]] == [
        (0, "a  b"),
        (1, " c"),
        (1, "d"),
    ]


def test_rejects_min_words_below_six():
    with pytest.raises(InputError, match="at least 6 words"):
        SubstringDedupConfig(min_words=5)
