"""Streaming jobs for route requests and map changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    when,
    window,
)

from tallyway.operators.roads.changes import MapTable
from tallyway.operators.roads.network import (
    format_adjacency_line,
    explode_edge_endpoints,
    road_edges,
)
from tallyway.operators.routing.router import Router
from tallyway.plans.scratch import materialize
from tallyway.sinks.versioned import AppendTable, KeyedTable
from tallyway.sources.tables import SCHEMAS
from tallyway.streaming.job import StreamJob, EventTimeStreamJob, deduplicate_batch


class RouteRequestJob(StreamJob):
    """Routes each request exactly once with a prebuilt router, regardless of late or duplicate delivery."""

    def __init__(self, spark: SparkSession, folder: str, router: Router):
        super().__init__(spark, folder)
        self.router = router
        schema = "request_id long, status string, metres double, path array<long>"
        self.answers = AppendTable(spark, f"{folder}/answers", schema)

    def process(self, batch_df: DataFrame, label: str) -> None:
        new_requests_df = deduplicate_batch(
            batch_df, self.result(), ["request_id"]
        ).select("request_id", "src", "dst")
        self.answers.append(
            self.router.route(new_requests_df).withColumnRenamed("cost", "metres"),
            label,
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class OriginDemandJob(EventTimeStreamJob):
    """Counts requests and distinct destinations per origin over one-hour windows that slide every 15 minutes."""

    schema = SCHEMAS["route_requests"]
    row_key = ["request_id"]
    event_time = "requested_at"
    required = ("src",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key_fields = "window_start timestamp, src long"
        self.trips = AppendTable(
            spark, f"{folder}/trips", f"{key_fields}, dst long, count long"
        )
        self.demand = KeyedTable(
            spark,
            f"{folder}/demand",
            f"{key_fields}, n_requests long, n_destinations long",
            ["window_start", "src"],
        )

    def count(self, on_time_df: DataFrame, label: str) -> None:
        window_counts_df = on_time_df.groupBy(
            window("requested_at", "1 hour", "15 minutes"), "src", "dst"
        ).count()
        self.trips.append(
            window_counts_df.withColumn("window_start", col("window.start")), label
        )
        demand_df = (
            self.trips.read_touched(label, *self.demand.key)
            .groupBy(*self.demand.key)
            .agg(
                F.sum("count").alias("n_requests"),
                count_distinct("dst").alias("n_destinations"),
            )
        )
        self.demand.upsert(demand_df, label)

    def result(self) -> DataFrame:
        return self.demand.read()


def _build_edge_endpoints(ways: DataFrame, sign: int) -> DataFrame:
    return explode_edge_endpoints(road_edges(ways)).withColumn("uses", lit(sign))


def _aggregate_adjacency(endpoints_df: DataFrame) -> DataFrame:
    """Sum `uses` per edge endpoint, keep those with a positive count, and format each node's adjacency line."""
    active_endpoint = when(col("uses") > 0, struct("neighbour", "outgoing", "uses"))
    return (
        endpoints_df.groupBy("node_id", "neighbour", "outgoing")
        .agg(F.sum("uses").alias("uses"))
        .groupBy("node_id")
        .agg(sort_array(collect_list(active_endpoint)).alias("ends"))
        .withColumn(
            "line",
            format_adjacency_line(
                F.filter("ends", lambda endpoint: endpoint.outgoing).neighbour
            ),
        )
    )


class AdjacencyUpdateJob(StreamJob):
    """Incrementally updates the road adjacency list from way changes.

    Each node stores a reference count for each of its edges. A batch expands only the old and new versions of the
    changed ways into edges, and applies the delta to the affected nodes.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ways = MapTable(spark, f"{folder}/ways", "way_id")
        schema = "node_id long, line string, ends array<struct<neighbour: long, outgoing: boolean, uses: long>>"
        self.adjacency = KeyedTable(spark, f"{folder}/adjacency", schema, ["node_id"])

    def start_from(self, snapshot_df: DataFrame) -> None:
        """Bootstrap the ways and adjacency tables from a snapshot, unless an earlier run already did."""
        self.ways.start_from(snapshot_df)
        self.adjacency.replace(
            _aggregate_adjacency(_build_edge_endpoints(self.ways.read(), 1)), "snapshot"
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        updates_df = materialize(self.ways.updates(batch_df))
        old_ways_df = self.ways.read().join(updates_df, "way_id", "left_semi")
        delta_df = materialize(
            _build_edge_endpoints(old_ways_df, -1).union(
                _build_edge_endpoints(updates_df.filter(~col("deleted")), 1)
            )
        )
        existing_df = (
            self.adjacency.read()
            .join(delta_df, "node_id", "left_semi")
            .select("node_id", inline("ends"))
        )
        self.adjacency.upsert(
            _aggregate_adjacency(existing_df.union(delta_df)),
            label,
            delete=array_size("ends") == 0,
        )
        # Commit the ways last so that a batch retried before this point computes the same updates.
        self.ways.commit(updates_df, label)

    def result(self) -> DataFrame:
        return self.adjacency.read().drop("ends")
