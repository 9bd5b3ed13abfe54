"""Connected components of a graph of integer ids, using union-find within shards and pointer jumping between them.

Each edge points from a node to a smaller one and is sharded by the larger node. The edge count never grows, a chain of
n nodes takes about log n iterations, and edges that point to the same root stay spread across shards, avoiding skew.
Each iteration is materialized to shared storage, so losing an executor recomputes at most that iteration.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, xxhash64

from headroom.llm.tasks import Columns, map_groups, map_batches
from headroom.operators.joins import lookup_join
from headroom.sources.scratch import materialize

EDGES_PER_SHARD = 1_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the materialized pairs to ``root``, the smallest id in its component. Roots are omitted."""
    n_shards = max(
        pairs.count() // EDGES_PER_SHARD + 1,
        pairs.sparkSession.sparkContext.defaultParallelism,
    )
    node_shard = pmod(xxhash64("node"), lit(n_shards))

    # Merge edges within each batch before the shuffle, so even a high-degree node sends few edges to its shard.
    edges = map_batches(
        pairs.toDF("node", "root"), _to_star_edges, "node long, root long"
    ).withColumn("moved", lit(True))
    while True:
        schema = "node long, root long, shard long, unsettled boolean"
        star_edges = materialize(
            map_groups(
                edges.withColumn("shard", node_shard), ["shard"], _merge_shard, schema
            ),
            "stars",
        )
        if star_edges.filter("unsettled").isEmpty():
            return star_edges.select("node", "root")
        in_node_shard = col("shard") == node_shard
        parents = star_edges.filter(in_node_shard).selectExpr(
            "node AS root", "root AS onward"
        )
        edges = lookup_join(star_edges, parents, ["root"], "left").select(
            "node",
            coalesce("onward", "root").alias("root"),
            (col("onward").isNotNull() | ~in_node_shard).alias("moved"),
        )


def with_component_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the component ``root`` of each row's ``node``, defaulting to the node itself if it is not in ``roots``."""
    return lookup_join(df, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def local_connected_components(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest connected node for each node in ``range(count)``, given edges ``(left[i], right[i])``."""
    roots = np.arange(count)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _to_star_edges(edges: pa.Table | pa.RecordBatch) -> Columns:
    """Replace the edges with one edge from each non-root node to the smallest node in its local component."""
    nodes, node_indices = np.unique(
        np.append(edges["node"], edges["root"]), return_inverse=True
    )
    roots = nodes[local_connected_components(len(nodes), *np.split(node_indices, 2))]
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def _merge_shard(edges: pa.Table) -> Columns:
    star_edges = _to_star_edges(edges)
    shard_metadata = {
        "shard": edges["shard"][0].as_py(),
        "unsettled": edges["moved"].to_numpy().any(),
    }
    return {
        **star_edges,
        **{
            name: np.full(len(star_edges["node"]), value)
            for name, value in shard_metadata.items()
        },
    }
