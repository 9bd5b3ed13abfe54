"""Near-duplicate clusters match a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import md5
from itertools import combinations

import numpy as np
import pytest

from headroom.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from headroom.llm.queries import read_table, text_duplicates
from headroom.llm.weighted_sketches import weighted_minhash
from headroom.operators.joins import MAX_LISTED_VALUES
from tests.llm.support import (
    collect_by_id,
    create_documents_df,
    generate_prose,
    find_connected_components,
    with_conflicting_columns,
)


def cluster_brute_force(
    texts: dict[int, str], threshold: float = 0.8
) -> dict[int, int]:
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {text: count_shingles(text) for text in texts.values()}
    doc_frequencies = Counter(shingle for bag in bags.values() for shingle in bag)
    idf = {
        shingle: 1 + math.log(len(bags) / count, len(bags) + 1)
        for shingle, count in doc_frequencies.items()
    }

    def sum_weights(bag):
        return sum(count * idf[shingle] for shingle, count in bag.items())

    def is_similar(left, right):
        return (
            not left.keys().isdisjoint(right)
            and sum_weights(left & right) / sum_weights(left | right) >= threshold
        )

    edges = [
        (left, right)
        for left, right in combinations(texts, 2)
        if is_similar(bags[texts[left]], bags[texts[right]])
    ]
    return find_connected_components(texts, edges)


def perturb_words(text: str, rng: random.Random, n_changes: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = rng.integers(-(2**63), 2**63, 600)
    left = rng.integers(1000, 15_000, 600)
    for right in (left, 2 * left, rng.integers(1000, 15_000, 600)):
        collision_rate = np.mean(
            weighted_minhash(shingles, left, 3000)
            == weighted_minhash(shingles, right, 3000)
        )
        assert collision_rate == pytest.approx(
            np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.03
        )


@pytest.mark.parametrize(
    "search",
    [
        NearDedupConfig(),
        NearDedupConfig(bands=12, band_samples=1, block_bytes=20_000, slice_texts=7),
        NearDedupConfig(block_bytes=8000, fan_out=4),
    ],
    ids=[
        "defaults",
        "crowded buckets in small tiles",
        "frequencies through two levels",
    ],
)
def test_chains_and_clusters_near_threshold_match_brute_force(spark, search):
    rng = random.Random(1)
    texts = [
        generate_prose(seed, 150) + " " + generate_prose(999, 60) for seed in range(30)
    ]
    texts += [perturb_words(texts[0], rng, rng.randint(0, 4)) for _ in range(60)]
    texts.append(generate_prose(500, 150))
    for _ in range(50):
        texts.append(perturb_words(texts[-1], rng, rng.randint(1, 4)))
    rng.shuffle(texts)
    expected = cluster_brute_force(dict(enumerate(texts)))
    assert 35 < len(set(expected.values())) < 110
    rows = collect_by_id(
        find_near_duplicate_clusters(create_documents_df(spark, texts), search)
    )
    assert {doc_id: row.class_id for doc_id, row in rows.items()} == expected
    assert all(row.kept == (doc_id == row.class_id) for doc_id, row in rows.items())


def test_lsh_bands_adapt_to_lower_threshold_without_missing_pairs(spark):
    assert [NearDedupConfig(threshold).shape() for threshold in (0.5, 0.8, 1)] == [
        (28, 2),
        (20, 5),
        (1, 100),
    ]
    rng = random.Random(2)
    originals = [generate_prose(seed, 100) for seed in range(60)]
    texts = [
        *originals,
        *(perturb_words(text, rng, rng.randint(5, 8)) for text in originals),
    ]
    expected = cluster_brute_force(dict(enumerate(texts)), threshold=0.5)
    assert 65 < len(set(expected.values())) < 100
    clusters_df = find_near_duplicate_clusters(
        create_documents_df(spark, texts), NearDedupConfig(threshold=0.5)
    )
    assert dict(clusters_df.select("doc_id", "class_id").collect()) == expected


def test_cluster_spanning_a_third_of_corpus_is_not_split(spark):
    rng = random.Random(1)
    texts = [perturb_words(generate_prose(0, 250), rng, 1) for _ in range(300)] + [
        generate_prose(seed, 50) for seed in range(1, 601)
    ]
    rows = (
        find_near_duplicate_clusters(create_documents_df(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.class_id for row in rows] == [0] * 300 + list(range(300, 900))


def test_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = generate_prose(1, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two other"),
        (7, long_text),
        (8, long_text + " and more"),
        (9, generate_prose(2, 50)),
        (9, generate_prose(2, 50)),
        (None, generate_prose(2, 50)),
        (10, "one version"),
        (10, "another version"),
        (None, generate_prose(3, 50)),
    ]
    ids, texts = zip(*rows)
    df = with_conflicting_columns(
        create_documents_df(spark, texts, ids),
        "member",
        "digest",
        "row",
        "node",
        "block",
        "kept",
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        4,
        6,
        7,
        9,
        10,
    ]


@pytest.mark.parametrize("n_ids", [20, MAX_LISTED_VALUES + 20])
def test_duplicate_ids_keep_the_row_used_for_comparison(spark, n_ids):
    versions = {
        doc_id: [f"text {doc_id} {version}" for version in "aab"]
        for doc_id in range(n_ids)
    }
    compared_texts = {
        doc_id: max(texts, key=lambda text: md5(text.encode()).digest())
        for doc_id, texts in versions.items()
    }
    rows = [(doc_id, text) for doc_id, texts in versions.items() for text in texts]
    rows += [(-1, compared_texts.pop(0)), (-2, "alone"), (n_ids, compared_texts[1])]
    ids, texts = zip(*rows)
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts, ids)
    ).select("doc_id", "text")
    assert sorted(map(tuple, deduplicated_df.collect())) == sorted(
        [*rows[-3:-1], *compared_texts.items()]
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_clusters(create_documents_df(spark, [])).count() == 0


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert dict(
        text_duplicates(spark, data_dir).select("doc_id", "class_id").collect()
    ) == cluster_brute_force(texts)


def test_similarity_threshold_is_inclusive(spark):
    # Each pair has one distinct shingle, with counts of 4 and 5 (similarity 0.8) and 3 and 4 (similarity 0.75).
    texts = ["la " * 8, "la " * 9, "na " * 7, "na " * 8]
    clusters_df = find_near_duplicate_clusters(
        create_documents_df(spark, texts)
    ).orderBy("doc_id")
    assert [row.class_id for row in clusters_df.collect()] == [0, 0, 2, 3]
