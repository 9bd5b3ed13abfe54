"""Edge counts and connected components match a brute-force all-pairs comparison."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from headroom.llm import embedding_dedup
from headroom.llm.embedding_dedup import (
    COSINE_COMPONENTS_SQL,
    CosineSearchConfig,
    find_embedding_components,
)
from headroom.llm.hyperplanes import LshTables, compute_signatures
from headroom.llm.queries import embedding_duplicates, read_table
from headroom.sources.scratch import staged
from tests.llm.support import collect_by_id, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def compute_reference_components(df) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("embeddings", df.toArrow())
        return sorted(conn.sql(COSINE_COMPONENTS_SQL).fetchall())


@pytest.mark.parametrize("slice_vectors", [512, 9])
def test_clusters_chains_and_duplicates_match_reference(spark, slice_vectors):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(4, 16))
    vectors = [
        centroids[rng.integers(4)] + rng.normal(size=16) * rng.choice([0, 0.2, 0.35, 2])
        for _ in range(300)
    ]
    vectors += [
        np.pad([math.cos(0.3 * step), math.sin(0.3 * step)], (0, 14))
        for step in range(15)
    ]
    rows = [
        (vec_id, vectors[index].tolist(), int(index < 60))
        for vec_id, index in enumerate(rng.permutation(315))
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    config = CosineSearchConfig(miss_probability=1e-7, slice_vectors=slice_vectors)
    assert sorted(
        map(tuple, find_embedding_components(df, config).collect())
    ) == compute_reference_components(df)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0], 1),
        (23, [1.0, 1.0, 0.0], 0),
    ]
    rows += [
        (30, [1.0, 1.0], 0),
        (30, [1.0, 1.0], 0),
        (31, [1e-40, 1e-40], 0),
        (None, [3e38, 3e38], 0),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "node", "point", "copies", "kept"
    )
    actual = collect_by_id(find_embedding_components(df), "vec_id")
    assert [actual.pop(vec_id)[1:] for vec_id in (30, 31, None)] == [
        (2, 30, True),
        (2, 30, False),
        (2, 30, False),
    ]
    assert actual == {
        vec_id: (vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22, 23]
    }
    assert find_embedding_components(df.limit(0)).count() == 0


def test_hash_length_grows_with_vector_count_and_preserves_recall():
    config = CosineSearchConfig()
    bit_match_probability = 1 - math.acos(0.93) / math.pi
    shapes = [config.shape(count) for count in (10, 10**5, 10**8)]
    assert [bits for _, bits in shapes] == [6, 10, 20]
    assert all(
        (1 - bit_match_probability**bits) ** n_tables <= config.miss_probability
        for n_tables, bits in shapes
    )


def test_sample_corpus_matches_reference(spark, sample_dir):
    actual = sorted(map(tuple, embedding_duplicates(spark, sample_dir).collect()))
    assert actual == compute_reference_components(
        read_table(spark, sample_dir, "embeddings")
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0001], 0)]
    components_df = find_embedding_components(
        spark.createDataFrame(rows, SCHEMA), CosineSearchConfig(threshold=0.8)
    )
    assert dict(components_df.select("vec_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
    }


@pytest.mark.parametrize("bits", [6, 20])
def test_candidate_pairs_at_threshold_are_unique_and_meet_target_recall(bits):
    bases = np.linalg.qr(np.random.default_rng(1).normal(size=(1500, 64, 2)))[0]
    left, right = (
        compute_signatures(0, pa.array(list(bases @ coords)))
        for coords in ([1, 0], [0.93, math.sqrt(1 - 0.93**2)])
    )
    tables = LshTables.for_cosine(0.93, 0.05, bits, seed=0)
    candidate_counts = np.zeros(len(bases))
    for table_index, mask in enumerate(tables.masks):
        for pair in np.flatnonzero(~((left ^ right) & mask).any(axis=1)):
            candidate_counts[pair] += len(
                tables.candidates(table_index, left[[pair]], right[[pair]])[0]
            )
    assert candidate_counts.max() == 1 and 0.93 < candidate_counts.mean() < 0.99


def test_batched_search_finds_all_edges_and_fetches_only_candidate_vectors(
    spark, monkeypatch
):
    def staged_spy(session, df, label):
        fetched_nodes.extend(row.node for row in df.collect())
        return staged(session, df, label)

    rng, fetched_nodes = np.random.default_rng(2), []
    vectors = rng.normal(size=(400, 64))
    vectors[10:20] = vectors[:10] + 0.3 * rng.normal(size=(10, 64))
    embeddings_df = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())], SCHEMA
    )
    monkeypatch.setattr(embedding_dedup, "staged", staged_spy)
    components_df = find_embedding_components(
        embeddings_df, CosineSearchConfig(miss_probability=0.001, wave_tables=5)
    )
    assert sorted(map(tuple, components_df.collect())) == compute_reference_components(
        embeddings_df
    )
    assert sorted(fetched_nodes) == list(range(20))
