"""Road graph connectivity: weakly and strongly connected components, bridges and chain contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    get,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from tallyway.graph.bridges import find_bridges
from tallyway.graph.groups import (
    LINK_COLUMNS,
    LINKS_PER_TASK,
    compute_group_sizes,
    merge_groups,
    with_group_columns,
)
from tallyway.graph.strong import reach, find_strong_components
from tallyway.operators.roads.network import (
    RoadGraph,
    explode_edge_endpoints,
    join_endpoints,
)
from tallyway.plans.scratch import materialize


def get_undirected_edges(graph: RoadGraph) -> DataFrame:
    """Return distinct undirected edges as `src` < `dst` with their quad keys, excluding self-loops."""
    endpoints = sort_array(
        array(*(array(endpoint, f"{endpoint}_quad") for endpoint in ("src", "dst")))
    )
    canonical_edges = graph.edges.filter("src != dst").select(
        endpoints[0][0], endpoints[1][0], endpoints[0][1], endpoints[1][1]
    )
    return canonical_edges.toDF(*LINK_COLUMNS).distinct()


def components(graph: RoadGraph, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Label each vertex with the smallest id (`component`) and the size of its weakly connected component."""
    membership = materialize(
        merge_groups(graph.vertices, graph.edges, links_per_task=links_per_task)
    )
    return with_group_columns(membership, compute_group_sizes(membership)).drop("group")


def strong_components(
    graph: RoadGraph, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each vertex with its strongly connected component and its `relation` to the largest one.

    The relation is `main`, `enter_only` (reachable from main with no route back), `leave_only` or `apart`.
    """
    membership, component_edges = find_strong_components(
        graph.vertices, graph.edges, links_per_task
    )
    sizes = compute_group_sizes(membership)
    largest_component = (
        sizes.orderBy(desc("n_vertices"), "component")
        .limit(1)
        .select(col("group").alias("node_id"))
    )
    reachability = reach(
        component_edges,
        materialize(largest_component.join(graph.vertices, "node_id")),
        links_per_task,
    )
    relation = (
        when(col("downstream") & col("upstream"), "main")
        .when(col("downstream"), "enter_only")
        .when(col("upstream"), "leave_only")
        .otherwise("apart")
    )
    component_reachability = sizes.join(
        reachability.withColumnRenamed("node_id", "group"), "group", "left"
    )
    component_attributes = materialize(
        component_reachability.select(*sizes.columns, relation.alias("relation"))
    )
    return with_group_columns(membership, component_attributes).drop("group")


def critical_links(graph: RoadGraph, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return the bridges (cut edges), each with the number of vertices its removal disconnects (`cut_off`)."""
    return find_bridges(
        graph.vertices, materialize(get_undirected_edges(graph)), links_per_task
    )


def _find_pass_through_vertices(graph: RoadGraph) -> DataFrame:
    """Find vertices with exactly two neighbours, no self-loop and only through traffic (shape points)."""
    outgoing = col("outgoing")
    neighbour = col("neighbour")
    neighbour_stats = (
        explode_edge_endpoints(graph.edges)
        .groupBy("node_id")
        .agg(
            bool_or(neighbour == col("node_id")).alias("loop"),
            *(
                struct(
                    count(neighbour_id).alias("n"),
                    F.min(neighbour_id).alias("low"),
                    F.max(neighbour_id).alias("high"),
                ).alias(name)
                for name, neighbour_id in (
                    ("exits", when(outgoing, neighbour)),
                    ("entries", when(~outgoing, neighbour)),
                )
            ),
        )
    )
    two_way = expr("exits.n = 2 and exits = entries")
    one_way = expr("exits.n = 1 and entries.n = 1 and exits != entries")
    return neighbour_stats.filter(~col("loop") & (two_way | one_way)).select(
        "node_id", lit(True).alias("passing")
    )


def _summarise_chains(edges: DataFrame, chains: DataFrame) -> DataFrame:
    """Aggregate each chain's edge count, total length, first edge per direction (`starts`) and an `exit` vertex."""
    edge = struct("src", "dst")
    chain_vertex = when(col("src_passing"), col("src")).when(
        col("dst_passing"), col("dst")
    )
    entry_edges = collect_list(when(~col("src_passing"), edge))
    to_smaller_neighbour = F.min(edge)
    to_larger_neighbour = min_by(edge, struct("src", bitwise_not("dst")))
    cycle_start_edges = array_distinct(array(to_smaller_neighbour, to_larger_neighbour))
    return (
        edges.withColumn("node_id", chain_vertex)
        .join(chains, "node_id")
        .groupBy("group")
        .agg(
            count("*").alias("n_edges"),
            F.sum("metres").alias("metres"),
            when(array_size(entry_edges) > 0, entry_edges)
            .otherwise(cycle_start_edges)
            .alias("starts"),
            F.max(when(~col("dst_passing"), col("dst"))).alias("exit"),
        )
    )


def contract_chains(
    graph: RoadGraph, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Contract each path of pass-through vertices into one edge from `src` via `first_hop` to `dst`.

    A chain is a connected component of pass-through vertices, so no traversal is needed. It yields one edge
    per direction, with equal lengths and swapped endpoints. An isolated cycle keeps its smallest vertex id.
    """
    flagged_edges = join_endpoints(
        graph.edges, materialize(_find_pass_through_vertices(graph)), "left"
    )
    edges = materialize(flagged_edges.fillna(False, ["src_passing", "dst_passing"]))
    chains = merge_groups(
        graph.vertices,
        edges.filter("src_passing and dst_passing"),
        links_per_task=links_per_task,
    )

    n_directions = array_size("starts")
    end_vertex = when(n_directions == 2, get("starts", 1 - col("run")).src).otherwise(
        coalesce("exit", "start.src")
    )
    contracted_edges = (
        _summarise_chains(edges, chains)
        .select("*", posexplode("starts").alias("run", "start"))
        .select(
            "start.src",
            col("start.dst").alias("first_hop"),
            end_vertex.alias("dst"),
            (col("n_edges") / n_directions).cast("long").alias("n_edges"),
            (col("metres") / n_directions).alias("metres"),
        )
    )
    uncontracted_edges = edges.filter("not src_passing and not dst_passing")
    return contracted_edges.union(
        uncontracted_edges.select("src", "dst", "dst", lit(1), "metres")
    )
