"""The user link graph: edges, connected components and distance to the nearest defaulted user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headroom.operators.graph import connected_components, find_nearest_sources
from headroom.operators.joins import lookup_join
from headroom.sources.catalog import Sources


def build_memberships(sources: Sources) -> DataFrame:
    """Return bipartite edges from known users (``node``) to their client keys and joint insolvency cases (``hub``)."""
    sources.require("bank_users", "insolvency")
    users = sources["bank_users"].selectExpr("user_id AS node", "accounts")
    client_edges = users.selectExpr(
        "node",
        "explode(array_distinct(array_compact(accounts.client_key))) AS client_key",
    ).selectExpr("node", "concat('client ', client_key) AS hub")
    respondents_expr = "array_distinct(filter(parties, party -> party.party_type = 'RESPONDENT').customer_id)"
    case_edges = (
        sources["insolvency"]
        .filter(f"size({respondents_expr}) > 1")
        .selectExpr(
            f"explode({respondents_expr}) AS node",
            "concat('case ', string(case_id)) AS hub",
        )
        .join(users, "node", "left_semi")
    )
    return client_edges.unionByName(case_edges)


def group_users(sources: Sources) -> DataFrame:
    """Return each user's ``group_id`` (the smallest user ID in their connected component) and ``group_size``."""
    components = connected_components(build_memberships(sources))
    group_sizes = components.groupBy(expr("root AS group_id")).agg(
        expr("count(*) + 1 AS group_size")
    )
    user_groups = (
        sources["bank_users"]
        .join(components, expr("user_id = node"), "left")
        .selectExpr("user_id", "coalesce(root, user_id) AS group_id")
    )
    user_groups_with_size = lookup_join(user_groups, group_sizes, ["group_id"], "left")
    return user_groups_with_size.selectExpr(
        "user_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def find_nearest_defaults(sources: Sources, defaults: DataFrame) -> DataFrame:
    """Return the nearest defaulted user for each user connected to one, breaking ties by earliest default date."""
    defaulted_users = defaults.join(sources["bank_users"], "user_id", "left_semi")
    seeds = defaulted_users.selectExpr(
        "user_id AS node", "struct(default_date, user_id) AS label"
    )
    return find_nearest_sources(build_memberships(sources), seeds).selectExpr(
        "node AS user_id",
        "hops",
        "label.user_id AS source_user_id",
        "label.default_date AS source_default_date",
    )
