"""Near-duplicate detection using the weighted Jaccard similarity of TF-IDF-weighted shingles.

1. Exact duplicates are collapsed, and the distinct texts are hash-partitioned into blocks of a few megabytes.
2. Each block emits each distinct shingle once and receives the document frequencies of the shared ones.
3. Texts with enough shared weight to reach the threshold get a weighted MinHash signature and LSH band keys.
4. Each member of an LSH bucket is verified against the bucket's centre, the member with the highest fraction of
   shared weight. This resolves large duplicate clusters in linear time.
5. Buckets that still span several connected components are compared pairwise in tiles of bounded size. A candidate
   pair is skipped only if its texts are already known to be connected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    max_by,
    md5,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from headroom.errors import InputError
from headroom.llm.components import connected_components, with_component_root
from headroom.llm.expressions import (
    valid_utf8_text,
    id_or_surrogate_key,
    text_bytes,
    text_or_empty,
)
from headroom.llm.frequencies import FAN_OUT, GlobalCounts, count_across_blocks
from headroom.llm.grouping import (
    replicate_to_tiles,
    left_join_by_group,
    left_join_annotations,
)
from headroom.llm.tasks import (
    Columns,
    records_to_columns,
    map_cogroups,
    map_groups,
    map_batches,
)
from headroom.llm.weighted_sketches import (
    lsh_band_keys,
    weighted_minhash,
    count_shingles,
    weighted_intersection,
)
from headroom.operators.joins import lookup_join, build_key_filter
from headroom.sources.scratch import materialize

# Weights are fixed-point integers with this scale, so their sums are exact and order-independent.
WEIGHT_SCALE = 1 << 16

# The allowed LSH false negative rate at the threshold, and the total MinHash sample budget that limits band size.
MISS_PROBABILITY, SAMPLE_BUDGET = 4e-4, 100


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity, LSH and partitioning settings for near-duplicate detection.

    A shingle's weight is its term frequency times ``1 + ln(n_texts / document frequency) / ln(n_texts + 1)``, counting
    exact duplicates as one text. The IDF is damped because the text shared by a large cluster of near duplicates would
    otherwise weigh so little relative to their few differences that the cluster would split.

    ``bands`` and ``band_samples`` are derived from the threshold unless set explicitly: see `shape`.
    ``block_bytes`` is the approximate text size of a block, which emits its shingles in at most ``fan_out`` rows. A
    bucket slice holds about ``slice_texts`` texts or ``slice_shingles`` shingles, whichever limit is reached first.
    These four settings do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int | None = None
    band_samples: int | None = None
    block_bytes: int = 4 << 20
    slice_texts: int = 512
    slice_shingles: int = 1 << 20
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise InputError("the threshold must be above 0 and at most 1")

    def shape(self) -> tuple[int, int]:
        """Return the number of LSH bands and samples per band, chosen so pairs at the threshold are rarely missed."""

        def required_bands(samples_per_band: int) -> int:
            collision_prob = self.threshold**samples_per_band
            return (
                math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-collision_prob))
                if collision_prob < 1
                else 1
            )

        samples_per_band = self.band_samples or 1
        while (
            not self.band_samples
            and (samples_per_band + 1) * required_bands(samples_per_band + 1)
            <= SAMPLE_BUDGET
        ):
            samples_per_band += 1
        return self.bands or required_bands(samples_per_band), samples_per_band


def find_near_duplicate_clusters(
    documents: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``kept`` for each document in ``documents(doc_id, text)``.

    A cluster is a connected component of the near-duplicate graph. Its ``class_id`` is its smallest id, and that
    document is kept. Words are compared in lowercase. A text shorter than one shingle matches only texts with the same
    words, so null, empty and blank texts form one cluster. Rows that share an id are treated as one document, using
    the text with the greatest MD5. A row with a null id gets a surrogate key of at least 2^62, derived from its text.
    Other columns are ignored, and empty input gives empty output. The threshold is inclusive, and long texts are never
    truncated.
    """
    return _assign_clusters(documents, search).select("doc_id", "class_id", "kept")


def drop_near_duplicates(
    documents: DataFrame, search: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by `find_near_duplicate_clusters`.

    Most retained rows are not shuffled, and only rows with duplicate ids are aggregated.
    """
    duplicates = _assign_clusters(documents, search).filter("NOT kept OR n_rows > 1")
    duplicates = materialize(duplicates.select("member", "kept"), "doubtful")
    rows = documents.select(
        _document_key().alias("member"),
        _text_hash().alias("digest"),
        struct("*").alias("row"),
    )
    unique_rows = left_join_annotations(rows, duplicates, ["member"]).filter(
        "kept IS NULL"
    )
    duplicate_id_rows = build_key_filter(duplicates.filter("kept"), "member")(rows)
    deduplicated = duplicate_id_rows.groupBy("member").agg(
        max_by("row", "digest").alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated.select("row.*"))


def _assign_clusters(documents: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return the `find_near_duplicate_clusters` columns plus each document's key (``member``) and row count."""
    keyed = documents.select(
        _document_key().alias("member"),
        "doc_id",
        _text_hash().alias("digest"),
        _size().alias("size"),
    )
    deduplicated = keyed.groupBy("member").agg(
        F.max(struct("digest", "size", "doc_id")).alias("text"),
        count("*").alias("n_rows"),
    )
    members = materialize(deduplicated.select("member", "n_rows", "text.*"), "members")
    texts = materialize(
        members.groupBy("digest", "size").agg(F.min("member").alias("node")), "texts"
    )

    roots = _cluster_sketches(
        materialize(_build_sketches(documents, texts, search), "sketches"), search
    )
    clusters = lookup_join(
        members, with_component_root(texts.select("digest", "node"), roots), ["digest"]
    )
    return clusters.selectExpr(
        "member", "n_rows", "doc_id", "root AS class_id", "member = root AS kept"
    )


def _document_key() -> Column:
    return id_or_surrogate_key("doc_id", text_or_empty())


def _text_hash() -> Column:
    return md5(text_bytes())


def _size() -> Column:
    return octet_length(text_or_empty()).cast("long")


def _build_sketches(
    documents: DataFrame, texts: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Return the weighted shared shingles and LSH band keys of each text that may have a near duplicate."""
    n_texts, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(size + 64), 0)"
    ).first()
    n_blocks = n_bytes // search.block_bytes + 1
    block_id = pmod(xxhash64("node"), lit(n_blocks))
    rows = documents.select(
        _document_key().alias("node"),
        _text_hash().alias("digest"),
        valid_utf8_text().alias("text"),
    )
    representatives = texts.select("node", "digest", lit(True).alias("wanted"))
    with_block_ids = (
        df.withColumn("block", block_id) for df in (rows, representatives)
    )
    blocks = (
        left_join_by_group(*with_block_ids, "block", ["node", "digest"])
        .filter("wanted")
        .select("block", "node", "text")
    )

    shingle_counts = count_across_blocks(
        blocks,
        n_blocks,
        partial(_flatten_block_shingles, search.shingle_words),
        search.fan_out,
    )
    schema = "node long, total long, shared long, shingles array<long>, weights array<long>, bands array<long>"
    return map_cogroups(
        blocks, shingle_counts, "block", partial(_sketch_block, search, n_texts), schema
    )


def _count_block_shingles(
    block: pa.Table, width: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    texts = dict(zip(block["node"].to_pylist(), block["text"]))
    return {node: count_shingles(text.as_py(), width) for node, text in texts.items()}


def _flatten_block_shingles(width: int, block: pa.Table) -> np.ndarray:
    """Return the shingles of a block, each repeated once per text that contains it."""
    return np.concatenate(
        [shingles for shingles, _ in _count_block_shingles(block, width).values()]
    )


def _sketch_block(
    search: NearDedupConfig, n_texts: int, block: pa.Table, replies: pa.Table
) -> Columns:
    global_counts, sketches, (n_bands, band_samples) = (
        GlobalCounts(replies),
        [],
        search.shape(),
    )
    for node, (shingles, term_freqs) in _count_block_shingles(
        block, search.shingle_words
    ).items():
        doc_freqs = global_counts[shingles]
        idf = 1 + np.log(n_texts / doc_freqs) / np.log1p(n_texts)
        weights = term_freqs * np.rint(WEIGHT_SCALE * idf).astype(np.int64)
        is_shared = doc_freqs > 1
        total_weight = int(weights.sum())
        shared_weight = int(weights[is_shared].sum())
        # The fraction of a text's weight shared with other texts is an upper bound on its similarity to any of them.
        if shared_weight / total_weight >= search.threshold:
            signature = weighted_minhash(shingles, weights, n_bands * band_samples)
            bands = lsh_band_keys(signature, n_bands)
            sketches.append(
                (
                    node,
                    total_weight,
                    shared_weight,
                    shingles[is_shared],
                    weights[is_shared],
                    bands,
                )
            )
    return records_to_columns("node total shared shingles weights bands", sketches)


def _cluster_sketches(sketches: DataFrame, search: NearDedupConfig) -> DataFrame:
    """Return the connected component roots of the graph linking texts that share a bucket and meet the threshold."""
    banded = sketches.selectExpr(
        "node",
        "shared / total AS typical",
        "size(shingles) AS load",
        "explode(bands) AS bucket",
    )
    centres = banded.groupBy("bucket").agg(
        expr("max_by(node, struct(typical, node)) AS centre")
    )
    members = lookup_join(banded, centres, ["bucket"]).filter("node != centre")
    members = materialize(members.select("bucket", "node", "load", "centre"), "buckets")

    vectors = sketches.select(
        "node",
        struct("node", "total", "shared", "shingles", "weights", "bands").alias("text"),
    )
    star_pairs = lookup_join(
        members.select("node", "centre").distinct(), vectors, ["node"]
    )
    star_pairs = lookup_join(
        star_pairs, vectors.toDF("centre", "centre_text"), ["centre"]
    ).select("text", "centre_text")
    star_edges = materialize(
        map_batches(
            star_pairs, partial(_find_star_edges, search), "node long, other long"
        ),
        "links",
    )
    roots = connected_components(star_edges)

    tiles = lookup_join(
        replicate_to_tiles(
            _unresolved_bucket_members(with_component_root(members, roots), search)
        ),
        vectors,
        ["node"],
    )
    tile_edges = map_groups(
        tiles,
        ["bucket", "low", "high"],
        partial(_find_tile_edges, search),
        "node long, other long",
    )
    tile_edges = materialize(tile_edges, "bridges")
    return (
        roots if tile_edges.isEmpty() else connected_components(tile_edges.union(roots))
    )


def _unresolved_bucket_members(
    members: DataFrame, search: NearDedupConfig
) -> DataFrame:
    """Return members of multi-component buckets with slice counts, marking each largest component as ``settled``."""
    slices_expr = f"greatest(count(*) / {search.slice_texts}, sum(load) / {search.slice_shingles}) AS slices"
    components = members.groupBy("bucket", "root").agg(expr(slices_expr))
    buckets = components.groupBy("bucket").agg(
        expr("count(*) AS n_groups"),
        expr("max_by(root, struct(slices, root)) AS largest"),
        expr("ceil(max(slices)) AS settled_slices"),
        expr("ceil(sum(slices) - max(slices)) AS open_slices"),
    )
    # Materialize once, since floating-point sums may round differently when a task is retried.
    buckets = materialize(buckets.filter("n_groups > 1"), "undecided")
    return lookup_join(members, buckets, ["bucket"]).selectExpr(
        "bucket",
        "node",
        "root",
        "root = largest AS settled",
        "open_slices",
        "settled_slices",
    )


class _SketchBatch:
    """A batch of text sketches, unpacked from an Arrow struct column into NumPy arrays."""

    def __init__(self, column: pa.StructArray) -> None:
        self.nodes, self.totals, self.shared = (
            column.field(name).to_numpy() for name in ("node", "total", "shared")
        )
        self.bands = column.field("bands").flatten().to_numpy().reshape(len(column), -1)
        self._sets = list(
            zip(
                *(
                    column.field(name).to_numpy(zero_copy_only=False)
                    for name in ("shingles", "weights")
                )
            )
        )

    def similarity(self, row: int, other_batch: _SketchBatch, other_row: int) -> float:
        """Return the exact weighted Jaccard similarity of two texts."""
        intersection = weighted_intersection(
            *self._sets[row], *other_batch._sets[other_row]
        )
        return intersection / (
            self.totals[row] + other_batch.totals[other_row] - intersection
        )


def _find_star_edges(search: NearDedupConfig, spokes: pa.RecordBatch) -> Columns:
    sketches = _SketchBatch(spokes["text"])
    centres = _SketchBatch(spokes["centre_text"])
    is_similar = [
        sketches.similarity(row, centres, row) >= search.threshold
        for row in range(len(spokes))
    ]
    return {"node": sketches.nodes[is_similar], "other": centres.nodes[is_similar]}


def _find_tile_edges(search: NearDedupConfig, tile: pa.Table) -> Columns:
    """Return enough edges to merge the components that have similar members in a tile."""
    sketches = _SketchBatch(tile["text"].combine_chunks())
    roots = tile["root"].to_numpy().copy()
    in_low = tile["in_low"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]
    earlier_bands = sketches.bands[
        :, : sketches.bands[0].tolist().index(tile["bucket"][0].as_py())
    ]
    edges = []
    for row in np.flatnonzero(in_low):
        candidates = (
            np.arange(row + 1, len(tile)) if is_diagonal else np.flatnonzero(~in_low)
        )
        max_overlap = np.minimum(sketches.shared[row], sketches.shared[candidates])
        can_match = (
            max_overlap
            / (sketches.totals[row] + sketches.totals[candidates] - max_overlap)
            >= search.threshold
        )
        candidates = candidates[can_match & (roots[candidates] != roots[row])]
        for other in candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]:
            if (
                roots[other] != roots[row]
                and sketches.similarity(row, sketches, other) >= search.threshold
            ):
                edges.append((sketches.nodes[row], sketches.nodes[other]))
                roots[roots == roots[other]] = roots[row]
    return records_to_columns("node other", edges)
