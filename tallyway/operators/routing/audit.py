"""Validation of externally generated routes against the road graph."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode,
    split,
    transform,
    when,
)

from tallyway.functions.arrays import first_or_null, last_or_null, zip_with_next
from tallyway.functions.text import parse_long
from tallyway.operators.roads.changes import TOLERANCE_METRES
from tallyway.operators.roads.network import RoadGraph
from tallyway.operators.routing.router import NO_ROUTE, ROUTE_SEPARATOR, route_batch
from tallyway.plans.scratch import materialize


def parse_route_ids() -> Column:
    """Parse the `line` column into an array of node ids, with null for each non-integer token."""
    return transform(split("line", ROUTE_SEPARATOR), parse_long)


def validate_routes(graph: RoadGraph, saved_routes: DataFrame) -> DataFrame:
    """Validate each saved `line`, returning the first matching `verdict` and, if valid, the length in `metres`.

    The verdicts are `no_path`, `malformed`, `wrong_ends`, `unknown_vertex`, `missing_edge` and `valid`.
    For `unknown_vertex` and `missing_edge`, `bad_position` is the 1-based position of the first offending id.
    """
    endpoints_match = first_or_null("ids").eqNullSafe(col("src")) & last_or_null(
        "ids"
    ).eqNullSafe(col("dst"))
    text_verdict = (
        when(col("line") == NO_ROUTE, "no_path")
        .when(isnull("line") | exists("ids", isnull), "malformed")
        .when(~endpoints_match, "wrong_ends")
    )
    parsed = saved_routes.withColumn("ids", parse_route_ids())
    parsed = materialize(
        parsed.select("route_id", "src", "dst", "ids", text_verdict.alias("verdict"))
    )

    position = col("index") + 1
    graph_checks = (
        parsed.filter(isnull("verdict"))
        .select(
            "route_id",
            posexplode(zip_with_next(col("ids"), "src", "dst")).alias("index", "step"),
        )
        .select("route_id", "index", "step.*")
        .join(graph.vertices.select(col("node_id").alias("src"), "quad"), "src", "left")
        .join(graph.edges, ["src", "dst"], "left")
        .groupBy("route_id")
        .agg(
            F.min(when(isnull("quad"), position)).alias("unknown_at"),
            F.min(when(isnotnull("dst") & isnull("metres"), position)).alias(
                "missing_at"
            ),
            coalesce(F.sum("metres"), lit(0.0)).alias("metres"),
        )
    )
    graph_verdict = (
        when(isnotnull("unknown_at"), "unknown_vertex")
        .when(isnotnull("missing_at"), "missing_edge")
        .otherwise("valid")
    )
    bad_position = coalesce("unknown_at", "missing_at")
    return parsed.join(graph_checks, "route_id", "left").select(
        "route_id",
        "src",
        "dst",
        coalesce("verdict", graph_verdict).alias("verdict"),
        bad_position.alias("bad_position"),
        when(bad_position.isNull(), col("metres")).alias("metres"),
    )


def compute_route_excess(graph: RoadGraph, saved_routes: DataFrame) -> DataFrame:
    """Classify each valid route as `shortest` or `detour`, and each `No path` as `confirmed` or `missed`."""
    validated = validate_routes(graph, saved_routes).filter(
        col("verdict").isin("valid", "no_path")
    )
    validated = materialize(
        validated.select("route_id", "src", "dst", col("metres").alias("saved_metres"))
    )
    verdict = (
        when(
            isnull("saved_metres"),
            when(isnull("metres"), "confirmed").otherwise("missed"),
        )
        .when(col("saved_metres") - col("metres") <= TOLERANCE_METRES, "shortest")
        .otherwise("detour")
    )
    return route_batch(graph, validated, paths=False).select(
        "route_id",
        "saved_metres",
        col("metres").alias("best_metres"),
        verdict.alias("verdict"),
    )
