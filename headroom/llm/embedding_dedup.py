"""Near-duplicate embedding detection using random-hyperplane LSH, exact cosine similarity and connected components.

1. Signatures are computed map-side by `headroom.llm.hyperplanes`, and identical vectors are deduplicated.
2. Only the signatures (32 bytes, regardless of dimension) are shuffled to their bucket in each hash table. Buckets are
   searched for similar signatures in bounded-size tiles, and a pair counts only in the first table where it collides.
3. Vectors with a candidate in a tile are joined to that tile, and their exact cosine similarities are computed.

Each tile returns node degrees and just enough edges to preserve connectivity, never the full list of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, size, xxhash64

from headroom.errors import InputError
from headroom.llm.components import (
    local_connected_components,
    connected_components,
    with_component_root,
)
from headroom.llm.expressions import id_or_surrogate_key
from headroom.llm.grouping import replicate_to_tiles, left_join_annotations
from headroom.llm.hyperplanes import (
    SIGNATURE_WORDS,
    LshTables,
    rescale_rows,
    compute_signatures,
)
from headroom.llm.tasks import Columns, flatten, map_groups, with_arrow_columns
from headroom.operators.joins import bloom_prefilter, lookup_join, union_all
from headroom.operators.ranking import first_per_group
from headroom.sources.scratch import materialize, staged

_SIGNATURE_COLUMNS = [f"word_{i}" for i in range(SIGNATURE_WORDS)]
_DIGEST_COLUMNS = ["digest_0", "digest_1"]
_TILE_KEYS = ["bucket", "table", "low", "high"]

# All-pairs reference query in DuckDB SQL, for validating the job on a second engine. IDs must be unique.
COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
"""


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity threshold and LSH parameters for the cosine search.

    The number of hash tables is chosen so that a pair exactly at the threshold is missed with at most
    ``miss_probability``. Each table uses at least ``min_bits`` hyperplanes, and more if needed for the largest label
    to average about ``bucket_vectors`` vectors per bucket. Buckets are split into slices of about ``slice_vectors``,
    and tables are processed in batches of ``wave_tables``. These last two settings do not affect the result.
    """

    threshold: float = 0.93
    miss_probability: float = 1e-4
    min_bits: int = 6
    bucket_vectors: int = 128
    slice_vectors: int = 512
    seed: int = 0
    wave_tables: int = 24

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise InputError(
                "the threshold and the miss probability must lie strictly between 0 and 1"
            )

    def tables(self, n_vectors: int) -> LshTables:
        """Return the hash tables for a label with ``n_vectors`` vectors."""
        return LshTables.for_cosine(
            self.threshold, self.miss_probability, self._bits(n_vectors), self.seed
        )

    def shape(self, n_vectors: int) -> tuple[int, int]:
        """Return the number of `tables` and the number of hyperplanes per table."""
        return len(self.tables(n_vectors).masks), self._bits(n_vectors)

    def _bits(self, n_vectors: int) -> int:
        return max(self.min_bits, (n_vectors // self.bucket_vectors).bit_length())


def find_embedding_components(
    embeddings: DataFrame, config: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Cluster ``embeddings(vec_id, embedding, label)``, linking same-label vectors that meet the cosine threshold.

    Returns ``vec_id``, ``n_links`` (the number of direct neighbors), ``component_id`` (the smallest ID in the connected
    component) and ``kept`` (whether the vector has that ID). Cosines use double precision, and the threshold is
    inclusive. A vector has no links if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Rows with the same ID are deduplicated, preferring valid
    vectors and then the greatest hash. A row with a null ID gets a content-based surrogate key of at least 2^62. Other
    columns are ignored, and empty input gives empty output. The input is scanned twice.
    """
    vectors = embeddings.select(
        id_or_surrogate_key("vec_id", "label", "embedding").alias("node"),
        *(
            xxhash64(lit(name), "label", "embedding").alias(name)
            for name in _DIGEST_COLUMNS
        ),
        *("vec_id", "label", "embedding"),
    )
    signatures = materialize(_with_signatures(vectors, config.seed), "members")
    unique_nodes = signatures.filter("usable").groupBy(
        *_DIGEST_COLUMNS, "space", *_SIGNATURE_COLUMNS
    )
    unique_nodes = materialize(
        unique_nodes.agg(F.min("node").alias("node"), count("*").alias("copies")),
        "points",
    )

    edges = _find_similarity_edges(unique_nodes, vectors, config)
    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = (
        unique_nodes.select(*_DIGEST_COLUMNS, "node", "copies")
        .join(degrees, "node", "left")
        .filter("copies > 1 OR n_links > 0")
    )
    linked = with_component_root(
        linked, connected_components(edges.select("node", "other"))
    ).drop("node")
    return lookup_join(signatures, linked, _DIGEST_COLUMNS, "left").selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
        "coalesce(root, node) AS component_id",
        "coalesce(root, node) = node AS kept",
    )


def _with_signatures(vectors: DataFrame, seed: int) -> DataFrame:
    """Keep one row per ID, replacing the vector with its signature and hashing label and dimension into ``space``."""

    def compute_signature_columns(embeddings: pa.ListArray) -> Columns:
        return dict(zip(_SIGNATURE_COLUMNS, compute_signatures(seed, embeddings).T))

    keyed = vectors.withColumn("space", xxhash64("label", size("embedding")))
    signatures = with_arrow_columns(
        keyed,
        ["embedding"],
        compute_signature_columns,
        ", ".join(f"{word} long" for word in _SIGNATURE_COLUMNS),
    )
    signatures = signatures.withColumn(
        "usable", col("label").isNotNull() & col(_SIGNATURE_COLUMNS[0]).isNotNull()
    )
    order_by = ", ".join(f"{name} DESC" for name in ("usable", *_DIGEST_COLUMNS))
    return first_per_group(signatures.drop("label", "embedding"), ["node"], order_by)


def _find_similarity_edges(
    unique_nodes: DataFrame, vectors: DataFrame, config: CosineSearchConfig
) -> DataFrame:
    """Materialize each linked ``node`` per tile, with its local degree ``n_links`` and component root ``other``."""
    tables = config.tables(
        unique_nodes.groupBy("space")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    table_ids = range(len(tables.masks))
    batches = (
        table_ids[start : start + config.wave_tables]
        for start in table_ids[:: config.wave_tables]
    )
    candidates = union_all(
        materialize(_find_candidates(unique_nodes, tables, batch, config), "candidates")
        for batch in batches
    )

    candidate_nodes = unique_nodes.join(
        candidates.select("node").distinct(), "node", "left_semi"
    )
    candidate_vectors = lookup_join(
        bloom_prefilter(vectors, candidates, ["node"]),
        candidate_nodes,
        ["node", *_DIGEST_COLUMNS],
    )
    candidate_vectors = first_per_group(
        candidate_vectors.select(
            "node", *_SIGNATURE_COLUMNS, "copies", "label", "embedding"
        ),
        ["node"],
        "copies",
    )
    with staged(
        unique_nodes.sparkSession, candidate_vectors, "vectors"
    ) as staged_vectors:
        tiles = lookup_join(
            candidates, staged_vectors.withColumn("length", size("embedding")), ["node"]
        )
        verify = partial(_verify_tile_candidates, tables, config.threshold)
        return materialize(
            map_groups(
                tiles,
                [*_TILE_KEYS, "length"],
                verify,
                "node long, n_links long, other long",
            ),
            "links",
        )


def _find_candidates(
    unique_nodes: DataFrame,
    tables: LshTables,
    table_ids: range,
    config: CosineSearchConfig,
) -> DataFrame:
    """Return one row per ``node`` and tile in which it has a candidate, for the given batch of hash tables."""

    def build_bucket_expr(table_id: int) -> str:
        masked_words = ", ".join(
            f"{word} & {mask}L"
            for word, mask in zip(_SIGNATURE_COLUMNS, tables.masks[table_id].tolist())
        )
        return f"named_struct('table', {table_id}, 'bucket', xxhash64(space, {table_id}, {masked_words}))"

    bucketed = unique_nodes.selectExpr(
        "node",
        *_SIGNATURE_COLUMNS,
        f"inline(array({', '.join(map(build_bucket_expr, table_ids))}))",
    )
    oversized_buckets = (
        bucketed.groupBy("bucket").count().filter(f"count > {config.slice_vectors}")
    )
    slice_columns = {
        "open_slices": ceil(coalesce("count", lit(1)) / config.slice_vectors),
        "settled": lit(False),
        "settled_slices": lit(0),
    }
    members = (
        left_join_annotations(
            bucketed, materialize(oversized_buckets, "crowded"), ["bucket"]
        )
        .withColumns(slice_columns)
        .drop("count")
    )
    schema = "bucket long, table int, low long, high long, in_low boolean, node long"
    return map_groups(
        replicate_to_tiles(members),
        _TILE_KEYS,
        partial(_find_tile_candidates, tables),
        schema,
    )


def _candidate_pairs(
    tables: LshTables, tile: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    signatures = np.column_stack([tile[word].to_numpy() for word in _SIGNATURE_COLUMNS])
    in_low = tile["in_low"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    low_indices = np.flatnonzero(in_low)
    high_indices = np.flatnonzero(in_low if is_diagonal else ~in_low)
    rows, columns = tables.candidates(
        tile["table"][0].as_py(), signatures[low_indices], signatures[high_indices]
    )
    unique_pairs = rows < columns if is_diagonal else slice(None)
    return low_indices[rows[unique_pairs]], high_indices[columns[unique_pairs]]


def _find_tile_candidates(tables: LshTables, tile: pa.Table) -> Columns:
    has_candidate = (
        np.bincount(np.concatenate(_candidate_pairs(tables, tile)), minlength=len(tile))
        > 0
    )
    return {
        name: tile[name].to_numpy()[has_candidate]
        for name in (*_TILE_KEYS, "in_low", "node")
    }


def _verify_tile_candidates(
    tables: LshTables, threshold: float, tile: pa.Table
) -> Columns:
    left, right = _candidate_pairs(tables, tile)
    vectors = rescale_rows(flatten(tile["embedding"])[0].reshape(len(tile), -1))
    labels = tile["label"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ vectors.T)[left, right] / (norms[left] * norms[right])
    is_match = (cosines >= threshold) & (labels[left] == labels[right])
    left, right = left[is_match], right[is_match]

    neighbor_copies = tile["copies"].to_numpy()[np.append(right, left)]
    n_links = np.bincount(np.append(left, right), neighbor_copies, len(tile)).astype(
        np.int64
    )
    nodes = tile["node"].to_numpy()
    is_linked = n_links > 0
    roots = nodes[local_connected_components(len(tile), left, right)]
    return {
        "node": nodes[is_linked],
        "n_links": n_links[is_linked],
        "other": roots[is_linked],
    }
