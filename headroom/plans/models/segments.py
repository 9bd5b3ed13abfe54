"""K-means segmentation of users by overdraft usage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, pmod

from headroom.functions.credit import UTILIZATION_CAP, clip_sql
from headroom.plans.models.store import ModelStore
from headroom.plans.positions.daily import usable_positions

FEATURES = ("mean_utilization", "peak_utilization", "over_limit_share")

# K-means has converged when every centroid moves less than this distance in one iteration.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300

Point = list[float]


def build_usage_features(positions: DataFrame) -> DataFrame:
    """Compute each user's mean utilization, peak utilization and share of days over the limit."""
    utilization = clip_sql("balance_cents / max_amount_cents", UTILIZATION_CAP)
    return (
        usable_positions(positions)
        .groupBy("user_id")
        .agg(
            expr(f"avg({utilization}) AS mean_utilization"),
            expr(f"max({utilization}) AS peak_utilization"),
            expr("avg(int(balance_cents > max_amount_cents)) AS over_limit_share"),
        )
    )


def sort_deterministically(user_features: DataFrame) -> DataFrame:
    """Sort users by shuffle partition and ID, independently of the upstream partitioning.

    K-means initialization samples centroids by row position, so a different order can produce different segments.
    """
    num_partitions = int(
        user_features.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    # Spark would optimize away a plain repartition if the input already has that many partitions.
    return user_features.hint("rebalance", "user_id").sortWithinPartitions(
        pmod(F.hash("user_id"), num_partitions), "user_id"
    )


def fit(user_features: DataFrame, num_segments: int, store: ModelStore) -> None:
    """Fit and save up to ``num_segments`` centroids, ordered by ascending usage.

    K-means can return fewer clusters than requested when many users have similar features. The point farthest
    from its nearest centroid then seeds a new cluster, until there are enough or no distinct points remain.
    """
    centroids: list[Point] = []
    if not user_features.isEmpty():
        vectors = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(user_features)
        model = KMeans(k=num_segments, tol=TOLERANCE, maxIter=300, seed=0).fit(vectors)
        centroids = _refine_centroids(
            user_features, [centroid.tolist() for centroid in model.clusterCenters()]
        )
        while len(centroids) < num_segments and (
            farthest_point := _find_farthest_point(user_features, centroids)
        ):
            centroids = _refine_centroids(user_features, [*centroids, farthest_point])
    store.save({"features": FEATURES, "centres": centroids})


def assign_segments(user_features: DataFrame, store: ModelStore) -> DataFrame:
    """Add a ``segment`` column with the index of each user's nearest saved centroid."""
    parameters, _ = store.load()
    return user_features.selectExpr(
        "*", f"{_nearest_centroid(parameters['centres'])} AS segment"
    )


def _refine_centroids(user_features: DataFrame, centroids: list[Point]) -> list[Point]:
    """Iterate k-means to convergence, dropping empty clusters and sorting the rest by their feature means."""
    for _ in range(MAX_ITERATIONS):
        mean_expr = expr(f"array({', '.join(f'avg({name})' for name in FEATURES)})")
        cluster_means = dict(
            user_features.groupBy(expr(_nearest_centroid(centroids)))
            .agg(mean_expr)
            .collect()
        )
        if all(
            math.dist(centroids[segment], point) < TOLERANCE
            for segment, point in cluster_means.items()
        ):
            return [
                centroids[segment]
                for segment in sorted(cluster_means, key=cluster_means.get)
            ]
        centroids = list(cluster_means.values())
    raise ArithmeticError(f"the segments did not settle in {MAX_ITERATIONS} steps")


def _find_farthest_point(
    user_features: DataFrame, centroids: Sequence[Point]
) -> Point | None:
    candidates = user_features.selectExpr(
        "*", f"array_min({_squared_distances(centroids)}) AS gap"
    ).filter("gap > 1e-24")
    return candidates.selectExpr(f"max_by(array({', '.join(FEATURES)}), gap)").first()[
        0
    ]


def _nearest_centroid(centroids: Sequence[Point]) -> str:
    distances = _squared_distances(centroids)
    return (
        f"int(array_position({distances}, array_min({distances})) - 1)"
        if centroids
        else "int(NULL)"
    )


def _squared_distances(centroids: Sequence[Point]) -> str:
    distance_exprs = (
        " + ".join(
            f"pow({name} - {coordinate}D, 2)"
            for name, coordinate in zip(FEATURES, centroid)
        )
        for centroid in centroids
    )
    return f"array({', '.join(distance_exprs)})"
