"""Tests suffix sorting against Python's sort, and substring deduplication against brute-force window counts."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headroom.llm.deep_shallow import sort_suffixes
from headroom.llm.queries import read_table, repeat_digests
from headroom.llm.substring_dedup import (
    WINDOWS_PER_BATCH,
    SubstringDedupConfig,
    remove_duplicate_substrings,
)
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def dedup_substrings_brute_force(
    texts: list[str | None], window_size: int
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[start : start + window_size]
        for text in encoded
        for start in range(len(text) - window_size + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if counts[text[start : start + window_size]] > 1:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                kept_bytes,
            )
        )
    return results


def assert_equals_brute_force(spark, texts, config):
    rows = (
        remove_duplicate_substrings(create_documents_df(spark, texts), config)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.spans, row.kept_bytes) for row in rows
    ] == dedup_substrings_brute_force(texts, config.min_bytes)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 20]), max_size=8),
    st.sampled_from([0, 8, 32]),
)
def test_suffixes_are_sorted_at_any_shallow_depth(parts, depth):
    text = b"".join(parts)
    suffixes = [text[start:] for start in range(len(text) + 1)] * 2
    order, lcp_lengths = sort_suffixes(suffixes, depth)
    assert sorted(order) == list(range(len(suffixes)))
    assert [suffixes[index] for index in order] == sorted(suffixes)
    assert lcp_lengths[1:] == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted(suffixes))
    ]


@pytest.mark.parametrize(
    "search",
    [SubstringDedupConfig(40), SubstringDedupConfig(40, shard_segments=50, crowd=2)],
    ids=["one shard", "crowded keys"],
)
def test_matches_brute_force_on_texts_with_shared_fragments(spark, search):
    rng = random.Random(1)
    fragments = [generate_prose(seed, 20, "south") for seed in range(5)] + [
        "a" * 70,
        "abc" * 30,
        "0123456789x" * 9,
    ]

    def sample_substring():
        fragment = rng.choice(fragments)
        start = rng.randrange(len(fragment))
        return fragment[start : start + rng.randint(20, 90)] + "z" * rng.randint(0, 2)

    assert_equals_brute_force(
        spark,
        [
            "".join(sample_substring() for _ in range(rng.randint(0, 6)))
            for _ in range(200)
        ],
        search,
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    passage, short_passage, split_passage = (
        generate_prose(seed, 200)[:400] for seed in range(3)
    )
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        f"<{short_passage[:399]}>",
        f"[{short_passage[:399]}]",
        split_passage,
        split_passage[:200],
        split_passage[200:],
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        f"{generate_prose(5, 90)}|{generate_prose(5, 90)}",
        None,
        "",
    ]
    assert_equals_brute_force(spark, texts, SubstringDedupConfig())


def test_handles_edge_case_rows(spark):
    passage = generate_prose(1, 100)
    duplicate_text = generate_prose(2, 100)
    unique_text = generate_prose(3, 100)
    oversized_text = "ab" * WINDOWS_PER_BATCH
    texts = [
        f"{passage}é!",
        f"{passage}è?",
        duplicate_text,
        duplicate_text,
        unique_text,
        f"<{oversized_text}>",
    ]
    ids = [None, 1, 2, 2, 2, 3]
    internal_columns = ("owner", "owner_", "IN_BYTES", "key", "_key_hash")
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids), "spans", "kept_text", *internal_columns
    )
    rows = (
        remove_duplicate_substrings(documents_df)
        .orderBy("doc_id", "kept_text")
        .collect()
    )
    assert [row.kept_text for row in rows] == ["!", "?", "", "", unique_text, "<>"]
    assert rows[0].kept_bytes == "é!".encode()[1:]
    assert {row[name] for row in rows for name in internal_columns} == {"clash"}
    assert remove_duplicate_substrings(documents_df.limit(0)).count() == 0


def test_query_matches_brute_force_on_sample(spark, data_root):
    corpus_dir = f"{data_root}/sf0.001"
    ids, texts = zip(
        *read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    rows_by_id = collect_by_id(repeat_digests(spark, corpus_dir))
    for doc_id, text, (spans, kept_bytes) in zip(
        ids, texts, dedup_substrings_brute_force(texts, 400)
    ):
        n_bytes = len(text.encode())
        assert rows_by_id[doc_id][:5] == (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
