"""Shortest-path routing on the road graph for request batches of any size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnull, lit, struct, when

from tallyway.functions.arrays import join_ids
from tallyway.functions.geo import distance_metres_between
from tallyway.graph.overlay import DEFAULT_LIMITS, Overlay, OverlayLimits
from tallyway.graph.searches import find_distances, find_routes
from tallyway.operators.roads.network import RoadGraph, join_endpoints
from tallyway.plans.pruning import build_pruning_filter
from tallyway.plans.scratch import stage
from tallyway.plans.skew import find_hot_keys, salted_join

# Route output format: node ids joined by ROUTE_SEPARATOR, or NO_ROUTE if the request has no route.
ROUTE_SEPARATOR = " -> "
NO_ROUTE = "No path"


@dataclass(frozen=True)
class Router:
    """A road graph with its shortcut index. Build it once and reuse it across request batches."""

    vertices: DataFrame
    overlay: Overlay

    @classmethod
    def build(
        cls,
        graph: RoadGraph,
        cost: Column | None = None,
        tie: Column | None = None,
        paths: bool = True,
        limits: OverlayLimits = DEFAULT_LIMITS,
    ) -> "Router":
        """Index the graph. Routes minimise total `cost`, breaking ties by total `tie`, then by sequence of ids.

        `cost` and `tie` are expressions on the edges and default to the length in metres and 1. With
        `paths=False`, the router is cheaper and returns only the totals.
        """
        weights = {
            "cost": col("metres") if cost is None else cost,
            "tie": lit(1) if tie is None else tie,
        }
        return cls(
            graph.vertices,
            Overlay.build(
                graph.vertices, graph.edges.withColumns(weights), paths, limits
            ),
        )

    def route(self, requests: DataFrame, slack: float = 0.0) -> DataFrame:
        """Add `status`, `cost`, `tie` and, if the router has paths, `path` to rows with `src` and `dst`.

        `status` is the first match among `unknown_dst`, `unknown_src`, `unreachable` and `ok`; the other
        columns are null unless it is `ok`. Each distinct pair is searched once. `slack` accepts routes up to
        that fraction longer than the shortest, and requires costs to be lengths in metres.
        """
        demand = requests.groupBy("src", "dst").agg(count("*").alias("demand"))
        pair_key = struct("src", "dst").alias("_pair")
        staged = stage(join_endpoints(demand, self._vertices_for(demand), "left"))
        pairs = staged.rows.select("*", pair_key)
        searchable = pairs.dropna(subset=["src_quad", "dst_quad"]).select(
            col("src").alias("origin"),
            col("dst").alias("target"),
            col("src_quad").alias("origin_quad"),
            col("dst_quad").alias("target_quad"),
            (distance_metres_between("src", "dst") if slack else lit(0.0)).alias(
                "floor"
            ),
        )
        routes = find_routes(self.overlay, searchable, staged.count, slack)
        routes = routes.withColumnsRenamed({"origin": "src", "target": "dst"})
        status = (
            when(isnull("dst_quad"), "unknown_dst")
            .when(isnull("src_quad"), "unknown_src")
            .when(isnull("cost"), "unreachable")
            .otherwise("ok")
        )
        results = pairs.join(routes, ["src", "dst"], "left").select(
            "_pair", status.alias("status"), *routes.columns[2:]
        )
        hot_keys = find_hot_keys(pairs, "_pair", "demand")
        return salted_join(
            requests.select("*", pair_key), results, "_pair", hot_keys
        ).drop("_pair")

    def distances(
        self, starts: DataFrame, limit: float = math.inf, reverse: bool = False
    ) -> DataFrame:
        """Return `cost` and `tie` from the nearest start of each `search` to every `node_id` within `limit`.

        `starts` has `search` and `node_id`, and optionally an initial `tie`. Start nodes that are not in the graph
        are ignored. With `reverse`, costs are for travel to the start nodes instead.
        """
        if "tie" not in starts.columns:
            starts = starts.withColumn("tie", lit(0))
        seeds = starts.join(
            self.vertices.select("node_id", "quad"), "node_id"
        ).withColumn("cost", lit(0))
        return find_distances(self.overlay, seeds, limit, reverse)

    def save(self, path: str) -> None:
        """Save the router to a new directory so that later batches need neither the map nor a rebuild."""
        self.vertices.orderBy("node_id").write.parquet(f"{path}/vertices")
        self.overlay.save(path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, limits: OverlayLimits = DEFAULT_LIMITS
    ) -> "Router":
        """Load a router written by `save`."""
        return cls(
            spark.read.parquet(f"{path}/vertices"), Overlay.load(spark, path, limits)
        )

    def _vertices_for(self, pairs: DataFrame) -> DataFrame:
        if self.overlay.levels[0].n_arcs <= self.overlay.limits.max_unpruned_arcs:
            return self.vertices
        return self.vertices.filter(
            build_pruning_filter("node_id", pairs.select(explode(array("src", "dst"))))
        )


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Return the distinct `request_id`, `src` and `dst` rows, dropping duplicate deliveries."""
    return requests.select("request_id", "src", "dst").distinct()


def check_endpoints(requests: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add `src_known` and `dst_known`: whether each endpoint is a vertex, regardless of reachability."""
    flagged = join_endpoints(
        requests, vertices.select("node_id", lit(True).alias("known")), "left"
    )
    return flagged.select(*requests.columns, "src_known", "dst_known").fillna(
        False, ["src_known", "dst_known"]
    )


def route_batch(
    graph: RoadGraph,
    requests: DataFrame,
    paths: bool = True,
    limits: OverlayLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add `status`, `metres` and optionally the `path` of the shortest route to rows with `src` and `dst`."""
    routes = Router.build(graph, paths=paths, limits=limits).route(requests)
    return routes.withColumnRenamed("cost", "metres").drop("tie")


def format_path() -> Column:
    """Format the `path` column as `a -> b -> c`, or null if there is no route."""
    return join_ids(col("path"), ROUTE_SEPARATOR)


def format_routes(routes: DataFrame, bare_unreachable: bool = False) -> DataFrame:
    """Add each route's output `line`: its node ids, or `No path`.

    With `bare_unreachable`, only an unknown destination produces `No path`, and a known but unreachable
    destination produces just its id. Consumers of route files expect that format.
    """
    line = when(col("status") == "ok", format_path())
    if bare_unreachable:
        line = line.when(col("status") != "unknown_dst", col("dst").cast("string"))
    return routes.withColumn("line", line.otherwise(NO_ROUTE))
