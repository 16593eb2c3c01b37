"""Demand areas from weighted k-means clustering of request origins."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrays_zip,
    col,
    lit,
    transform,
)

from tallyway.functions.geo import unit_vector
from tallyway.operators.roads.network import get_located_nodes
from tallyway.operators.routing.demand import count_requests_per_origin
from tallyway.plans.scratch import materialize

AXES = ["x", "y", "z"]


def _assign_clusters(points: DataFrame, centres: np.ndarray) -> DataFrame:
    """Add the nearest centre's `cluster_no` and the squared distance to it, `gap`."""

    def squared_distance(centre: Column) -> Column:
        return sum((F.pow(col(axis) - centre[axis], 2) for axis in AXES), lit(0.0))

    centres_array = arrays_zip(
        *(lit(values).alias(axis) for axis, values in zip(AXES, centres.T))
    )
    return points.withColumn(
        "gaps", transform(centres_array, squared_distance)
    ).withColumns(
        {
            "gap": array_min("gaps"),
            "cluster_no": array_position("gaps", array_min("gaps")).cast("int") - 1,
        }
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> np.ndarray:
    if k < 2:
        return np.zeros((1, len(AXES)))
    vectors = VectorAssembler(inputCols=AXES, outputCol="features").transform(points)
    model = KMeans(k=k, weightCol="n_requests", tol=1e-7, maxIter=15, seed=seed).fit(
        vectors
    )
    return np.resize(model.clusterCenters(), (k, len(AXES)))


def _refine_centres(
    points: DataFrame, centres: np.ndarray, k: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until no cluster is empty and the relative gain from reassignment is below `tolerance`.

    Returns the centres used for cluster assignment and the means of the resulting clusters.
    """
    weight = col("n_requests")
    prev_centres, prev_cost = None, 0.0
    while k:
        clusters = sorted(
            _assign_clusters(points, centres)
            .groupBy("cluster_no")
            .agg(
                F.sum(weight).alias("weight"),
                F.sum(weight * col("gap")).alias("cost"),
                array(
                    *(F.sum(weight * col(axis)) / F.sum(weight) for axis in AXES)
                ).alias("mean"),
                F.max(array("gap", *AXES)).alias("farthest"),
            )
            .collect()
        )
        if len(clusters) < k:
            empty_cluster = min(
                set(range(k)) - {cluster.cluster_no for cluster in clusters}
            )
            centres[empty_cluster], prev_centres = (
                max(cluster.farthest for cluster in clusters)[1:],
                None,
            )
            continue
        cost = sum(cluster.cost for cluster in clusters)
        means = np.array([cluster.mean for cluster in clusters])
        if prev_centres is not None and cost >= (1 - tolerance) * prev_cost:
            return prev_centres, centres
        if np.allclose(means, centres, rtol=0, atol=1e-14):
            return centres, means
        recentring_gain = np.dot(
            [cluster.weight for cluster in clusters],
            ((means - centres) ** 2).sum(axis=1),
        )
        prev_centres = centres
        prev_cost = cost - recentring_gain
        centres = means
    return centres, centres


def cluster_origins(
    requests: DataFrame,
    nodes: DataFrame,
    k: int = 12,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return `n_requests`, `cluster_no` and the cluster centre in degrees for each origin with coordinates.

    Origins are clustered as points on the unit sphere, so clusters can cross the antimeridian. The number of
    clusters is `k`, capped at the number of distinct points.
    """
    origins = count_requests_per_origin(requests).join(
        get_located_nodes(nodes), "node_id"
    )
    points = materialize(
        origins.withColumns(dict(zip(AXES, unit_vector("lat", "lon"))))
    )
    k = points.select(AXES).distinct().limit(k).count()
    assignment_centres, means = _refine_centres(
        points, _init_centres(points, k, seed), k, tolerance
    )
    x, y, z = means.T
    return _assign_clusters(points, assignment_centres).select(
        "node_id",
        "n_requests",
        "cluster_no",
        lit(np.degrees(np.arctan2(z, np.hypot(x, y))))[col("cluster_no")].alias(
            "centre_lat"
        ),
        lit(np.degrees(np.arctan2(y, x)))[col("cluster_no")].alias("centre_lon"),
    )
