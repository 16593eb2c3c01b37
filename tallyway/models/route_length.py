"""Regression of road distance on straight-line distance, to estimate trip length without a route search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    log,
    regr_slope,
    sqrt,
    var_pop,
    when,
)

from tallyway.functions.geo import distance_metres_between
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.operators.routing.router import route_batch
from tallyway.plans.scratch import materialize


def fit_route_length(graph: RoadGraph, requests: DataFrame) -> DataFrame:
    """Fit log road metres to log straight-line metres by least squares. Return the fit and its `rmse` as one row.

    The fit uses the `n_pairs` distinct requested pairs that are routable and at least one metre apart.
    The estimated trip length is `exp(intercept) * straight ** slope` metres.
    """
    pairs = join_endpoints(requests.select("src", "dst").distinct(), graph.vertices)
    pairs = pairs.select(
        "src", "dst", distance_metres_between("src", "dst").alias("straight")
    ).filter("straight >= 1")
    samples = route_batch(graph, materialize(pairs), paths=False).filter(
        "status = 'ok'"
    )
    x, y = log("straight"), log("metres")
    slope = when(F.min(x) < F.max(x), regr_slope(y, x))
    residual_variance = var_pop(y) - slope * covar_pop(x, y)
    return samples.agg(
        count("*").alias("n_pairs"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        sqrt(F.abs(residual_variance)).alias("rmse"),
    )
