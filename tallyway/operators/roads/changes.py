"""Incrementally update a stored map and its road graph from a change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, isnotnull, isnull, lit, when

from tallyway.functions.geo import distance_metres_between
from tallyway.operators.roads.network import (
    deduplicate_edges,
    join_endpoints,
    get_located_nodes,
    road_edges,
)
from tallyway.plans.ranking import get_first_per_group
from tallyway.plans.scratch import materialize
from tallyway.sinks.versioned import KeyedTable

# Lengths that differ by no more than this count as equal.
TOLERANCE_METRES = 0.001

_TAGS_SCHEMA = "tags array<struct<k: string, v: string>>"
_PAYLOAD_SCHEMAS = {
    "node_id": f"lat double, lon double, {_TAGS_SCHEMA}",
    "way_id": f"refs array<long>, {_TAGS_SCHEMA}",
}


def get_latest_changes(changes: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Return the latest change per key, unless `existing` already has the same or a higher version."""
    latest_changes = get_first_per_group(changes, [key], desc("version"))
    existing_versions = existing.select(
        col(key).alias("_id"), col("version").alias("_version")
    )
    return latest_changes.join(
        existing_versions,
        (col(key) == col("_id")) & (col("version") <= col("_version")),
        "left_anti",
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Merge a change feed into a snapshot of nodes or ways. Unchanged rows are not deduplicated."""
    latest_changes = materialize(get_latest_changes(changes, snapshot, key))
    upserts = latest_changes.filter("change_type != 'delete'").select(snapshot.columns)
    return snapshot.join(latest_changes, key, "left_anti").unionByName(upserts)


class MapTable:
    """A persisted table of nodes (`key` is `node_id`) or ways (`way_id`) that changes are merged into.

    For each id, the highest version replaces the entire row, and ties keep the stored row. Deletes leave a
    versioned tombstone, so the result does not depend on how changes are ordered or batched.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.key = key
        schema = f"{key} long, version int, {_PAYLOAD_SCHEMAS[key]}, outcome string, deleted boolean"
        self._table = KeyedTable(spark, path, schema, [key])

    def start_from(self, snapshot: DataFrame) -> None:
        """Initialise the table from a snapshot, unless one has already been loaded."""
        deduplicated = get_first_per_group(snapshot, [self.key], desc("version"))
        self._table.replace(
            deduplicated.withColumns(
                {"outcome": lit("unchanged"), "deleted": lit(False)}
            ),
            "snapshot",
        )

    def updates(self, changes: DataFrame) -> DataFrame:
        """Return the rows that merging `changes` would write, including `deleted` tombstones."""
        existing = self._table.read().select(
            self.key, col("version").alias("stored_version"), "outcome"
        )
        outcome = when(col("outcome") != "inserted", "updated").otherwise("inserted")
        return (
            get_first_per_group(changes, [self.key], desc("version"))
            .join(existing, self.key, "left")
            .filter("stored_version is null or version > stored_version")
            .withColumns(
                {"outcome": outcome, "deleted": col("change_type") == "delete"}
            )
            .select(self._table.columns)
        )

    def commit(self, updates: DataFrame, batch_id: str) -> None:
        """Atomically upsert the rows returned by `updates`."""
        self._table.upsert(updates, f"changes-{batch_id}")

    def merge(self, changes: DataFrame, batch_id: str) -> None:
        """Merge a batch of changes idempotently: previously merged changes have no effect."""
        self.commit(self.updates(changes), batch_id)

    def read(self) -> DataFrame:
        """Return non-deleted rows. `outcome` is `unchanged`, `updated` or `inserted` relative to the snapshot."""
        return self._table.read().filter(~col("deleted")).drop("deleted")


def get_affected_nodes(
    ways: DataFrame, node_changes: DataFrame, way_changes: DataFrame
) -> DataFrame:
    """Return each `node_id` whose edges may differ: changed nodes, and the old and new refs of changed ways."""
    changed_way_refs = (
        ways.join(way_changes, "way_id", "left_semi")
        .select("refs")
        .union(way_changes.select("refs"))
    )
    return (
        node_changes.select("node_id")
        .union(changed_way_refs.select(explode("refs")))
        .dropna()
        .distinct()
    )


def compute_edge_changes(
    old_edges: DataFrame, nodes: DataFrame, ways: DataFrame, affected_nodes: DataFrame
) -> DataFrame:
    """Return the edges that are `added`, `removed` or `resized` given the updated `nodes` and `ways`.

    A length change within the tolerance is labelled `nudged`: too small to report, but needed for an exact
    incremental update. Only edges incident to `affected_nodes` are rebuilt and compared.
    """
    affected_flags = materialize(affected_nodes.withColumn("touched", lit(True)))

    def filter_affected_edges(edges: DataFrame) -> DataFrame:
        return (
            join_endpoints(edges, affected_flags, "left")
            .filter("src_touched or dst_touched")
            .select(edges.columns)
        )

    old_lengths = filter_affected_edges(old_edges).select(
        "src", "dst", col("metres").alias("old_metres")
    )
    new_lengths = join_endpoints(
        deduplicate_edges(filter_affected_edges(road_edges(ways))),
        get_located_nodes(nodes),
    ).select("src", "dst", distance_metres_between("src", "dst").alias("new_metres"))
    effect = (
        when(isnull("old_metres"), "added")
        .when(isnull("new_metres"), "removed")
        .when(
            F.abs(col("new_metres") - col("old_metres")) > TOLERANCE_METRES, "resized"
        )
        .when(col("new_metres") != col("old_metres"), "nudged")
    )
    edge_diff = old_lengths.join(new_lengths, ["src", "dst"], "full").withColumn(
        "effect", effect
    )
    return edge_diff.filter(isnotnull("effect")).select(
        "src", "dst", "effect", "old_metres", "new_metres"
    )


def get_edge_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the persisted table of edge lengths in `metres`, keyed by `src` and `dst`."""
    return KeyedTable(spark, path, "src long, dst long, metres double", ["src", "dst"])


def apply_edge_changes(table: KeyedTable, changes: DataFrame, batch_id: str) -> None:
    """Apply the output of `compute_edge_changes` to a table from `get_edge_table`."""
    table.upsert(
        changes.withColumnRenamed("new_metres", "metres"),
        batch_id,
        delete=col("effect") == "removed",
    )
