"""Map data quality checks that diagnose missing edges and suspect directions before routing."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from tallyway.functions.arrays import join_ids, size_or_zero, zip_with_next
from tallyway.functions.geo import has_valid_coordinates
from tallyway.functions.tags import has_tag
from tallyway.operators.roads.network import (
    to_directed_edges,
    filter_highways,
    is_oneway,
    add_way_direction,
    explode_way_segments,
)
from tallyway.plans.skew import prepare_for_skew_join


def find_road_faults(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return one row per road and `fault` type, with the occurrence count `n`. Valid roads produce no rows."""
    roads = (
        filter_highways(ways)
        .select("way_id", "refs", col("tags.k").alias("keys"))
        .distinct()
    )

    def find_consecutive_duplicates(items: Column) -> Column:
        """Return the array elements that equal the next element."""
        return F.filter(
            zip_with_next(items, "this", "next"),
            lambda pair: pair["this"] == pair["next"],
        )["this"]

    way_checks = {
        "too_few_refs": (size_or_zero("refs") < 2).cast("int"),
        "null_ref": size_or_zero("refs") - size_or_zero(array_compact("refs")),
        "self_loop": size_or_zero(find_consecutive_duplicates(col("refs"))),
        "repeated_tag": size_or_zero(
            array_distinct(find_consecutive_duplicates(sort_array("keys")))
        ),
    }
    way_faults = (
        roads.withColumns(way_checks)
        .unpivot("way_id", list(way_checks), "fault", "n")
        .filter("n > 0")
    )

    node_validity = prepare_for_skew_join(
        nodes.select("node_id", has_valid_coordinates().alias("located")).distinct()
    )
    fault_type = when(isnull("located"), "missing_node").when(
        ~col("located"), "bad_coordinates"
    )
    node_faults = (
        roads.select("way_id", explode(array_distinct("refs")).alias("node_id"))
        .dropna()
        .join(node_validity, "node_id", "left")
        .filter(fault_type.isNotNull())
        .groupBy("way_id", fault_type.alias("fault"))
        .agg(count("*").alias("n"))
    )
    return node_faults.union(way_faults)


def find_overlapping_segments(ways: DataFrame) -> DataFrame:
    """Find segments shared by multiple roads, setting `conflict` if their allowed directions differ."""
    direction = when(~col("oneway"), 0).when(col("src") < col("dst"), 1).otherwise(-1)
    segment_key = [
        least("src", "dst").alias("node_a"),
        greatest("src", "dst").alias("node_b"),
    ]
    # A one-way road that traverses a segment forward and back allows both directions.
    allowed_direction = when(
        F.min(direction) == F.max(direction), F.min(direction)
    ).otherwise(0)
    return (
        explode_way_segments(add_way_direction(filter_highways(ways)))
        .filter("src != dst")
        .groupBy(*segment_key, "way_id")
        .agg(allowed_direction.alias("allowed"))
        .groupBy("node_a", "node_b")
        .agg(
            count("*").alias("n_ways"),
            join_ids(sort_array(collect_list("way_id"))).alias("way_ids"),
            (F.min("allowed") != F.max("allowed")).alias("conflict"),
        )
        .filter("n_ways > 1")
    )


def find_wrong_way_edges(ways: DataFrame) -> DataFrame:
    """Find edges that violate the one-way tagging conventions ignored when building the graph.

    These are `oneway=true`, `oneway=1`, `oneway=-1` (travel against the way's direction) and roundabouts.
    """
    reverse_only = (
        when(has_tag("oneway", "yes", "true", "1"), False)
        .when(has_tag("oneway", "-1"), True)
        .when(has_tag("junction", "roundabout") & ~has_tag("oneway", "no"), False)
    )
    roads = filter_highways(ways).select(
        "way_id", "refs", is_oneway().alias("oneway"), reverse_only.alias("only")
    )
    return (
        to_directed_edges(explode_way_segments(roads))
        .groupBy("src", "dst")
        .agg(
            F.min("way_id").alias("way_id"),
            bool_or(isnull("only") | (col("only") == col("reverse"))).alias("allowed"),
        )
        .filter(~col("allowed"))
        .drop("allowed")
    )


def summarise_tag_usage(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Return the element count, distinct value count and most common value per element kind and tag key."""
    tagged_dfs = (
        df.filter(size_or_zero("tags") > 0).select(
            lit(kind).alias("kind"), f"{kind}_id", "tags"
        )
        for kind, df in (("node", nodes), ("way", ways))
    )
    # Add a null-valued entry per key as a wildcard, to count elements regardless of the tag's value.
    tag_entries = array_union(
        "tags",
        transform("tags", lambda tag: tag.withField("v", lit(None).cast("string"))),
    )
    has_value = isnotnull("v")
    most_common = F.max(when(has_value, struct("count", "v")))
    return (
        reduce(DataFrame.union, tagged_dfs)
        .distinct()
        .select("kind", inline(tag_entries))
        .filter(isnotnull("k"))
        .groupBy("kind", "k", "v")
        .count()
        .groupBy("kind", col("k").alias("tag_key"))
        .agg(
            F.max("count").alias("n_elements"),
            count_if(has_value).alias("n_values"),
            most_common["v"].alias("top_value"),
            coalesce(most_common["count"], lit(0)).alias("top_elements"),
        )
    )
