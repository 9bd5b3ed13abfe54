"""Graph algorithms on nodes that are connected through shared hubs.

The input is a membership table, ``(node, hub)``. Hubs are never expanded into pairs of members, so the
cost of a hub is linear in its size. Every iteration is materialized to shared storage, which truncates
the lineage and limits the cost of a lost executor to one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.joins import lookup_join, union_all
from headroom.session import run_in_parallel
from headroom.sources.scratch import materialize

# On a cycle, shortcut edges could double forever. They only save iterations, so a cap does not affect the result.
MAX_DOUBLINGS = 32


def connected_components(memberships: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes are omitted.

    This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Edges point from a node to a smaller one, the edge count never grows,
    and a path of length n takes about log n iterations.
    """
    hub_roots = memberships.groupBy("hub").agg(expr("min(node) AS root"))
    initial_edges = lookup_join(memberships, hub_roots, ["hub"]).filter("node != root")
    edges = materialize(initial_edges.select("node", "root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def find_nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source shortest path search from ``sources``, which are given as ``(node, label)``.

    Returns ``node``, ``hops`` and the nearest source's ``label`` for each reachable node; ties go to the smallest
    label. Edges are relaxed from the vertices that improved in the previous iteration until none improves. Each
    iteration also adds shortcut edges of twice the previous length, so a path of length n takes about log n iterations.
    """
    edges = [materialize(_build_bipartite_edges(memberships), "links")]
    best = sources.selectExpr(
        "concat('n', node) AS vertex", "0L AS distance", "label", "true AS improved"
    )
    while not best.filter("improved").isEmpty():
        pending_dfs = [_spread(best, union_all(edges))]
        if len(edges) < MAX_DOUBLINGS:
            pending_dfs.append(_build_shortcut_edges(edges[-1]))
        best, *shortcut_edges = run_in_parallel(
            best.sparkSession, lambda df: materialize(df, "search"), pending_dfs
        )
        edges += shortcut_edges
    node_expr = f"CAST(substr(vertex, 2) AS {sources.schema['node'].dataType.simpleString()}) AS node"
    return best.filter("startswith(vertex, 'n')").selectExpr(
        node_expr, "int(distance DIV 2) AS hops", "label"
    )


def _build_bipartite_edges(memberships: DataFrame) -> DataFrame:
    """Return bidirectional edges of length 1 between nodes and the hubs they share with other nodes."""
    shared_hubs = (
        memberships.groupBy("hub")
        .agg(expr("min(node) != max(node) AS shared"))
        .filter("shared")
    )
    pairs = lookup_join(memberships, shared_hubs, ["hub"]).selectExpr(
        "concat('n', node) AS a", "concat('h', hub) AS b"
    )
    return pairs.selectExpr(
        "stack(2, a, b, b, a) AS (vertex, neighbour)", "1L AS length"
    )


def _spread(best: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of the improved vertices. A tie on distance and label is not an improvement."""
    candidates = lookup_join(edges, best.filter("improved"), ["vertex"]).selectExpr(
        "neighbour AS vertex", "distance + length AS distance", "label", "improved"
    )
    return (
        best.selectExpr("vertex", "distance", "label", "false AS improved")
        .unionByName(candidates)
        .groupBy("vertex")
        .agg(expr("min(struct(distance, label, improved)) AS winner"))
        .select("vertex", "winner.*")
    )


def _build_shortcut_edges(edges: DataFrame) -> DataFrame:
    """Return edges that bypass each degree-2 vertex, given edges of equal length. Distances are preserved."""
    adjacency = edges.groupBy("vertex", "length").agg(
        expr("min(neighbour) AS a"),
        expr("max(neighbour) AS b"),
        expr("count(*) AS degree"),
    )
    degree_two_vertices = adjacency.filter("degree = 2 AND a != b")
    return degree_two_vertices.selectExpr(
        "stack(2, a, b, b, a) AS (vertex, neighbour)", "2 * length AS length"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest parent of its target, if the target has one."""
    min_parents = (
        edges.groupBy("node").agg(expr("min(root) AS onward")).toDF("root", "onward")
    )
    return lookup_join(edges, min_parents, ["root"], "left").selectExpr(
        "node", "coalesce(onward, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(expr("min(root) AS lowest"))
    joined = lookup_join(edges, min_parents, ["node"])
    return joined.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS unfinished")
    )
    return node_status.filter("unfinished").isEmpty()
