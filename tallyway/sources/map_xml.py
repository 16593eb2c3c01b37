"""Read the top-level `node` and `way` elements from OpenStreetMap XML extracts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    from_xml,
    get,
    greatest,
    inline,
    instr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from tallyway.functions.arrays import first_or_null, last_or_null
from tallyway.functions.geo import has_valid_coordinates
from tallyway.functions.text import parse_decimal, parse_long
from tallyway.plans.ranking import get_first_per_group
from tallyway.plans.scratch import materialize, stage
from tallyway.plans.skew import broadcast_if_small
from tallyway.sources.documents import (
    FILE_KEY_COLUMNS,
    MAX_WHOLE_FILE_BYTES,
    read_documents,
)
from tallyway.sources.xml_pieces import wrap_chunks_as_documents

# Read attributes as strings so that an unparseable number invalidates only its element, not the whole file.
NODE_SCHEMA = "struct<_id: string, _lat: string, _lon: string>"
WAY_SCHEMA = "struct<_id: string, nd: array<struct<_ref: string>>, tag: array<struct<_k: string, _v: string>>>"
_ROOT_SCHEMA = (
    f"node array<{NODE_SCHEMA}>, way array<{WAY_SCHEMA}>, _corrupt_record string"
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


@dataclass(frozen=True)
class MapExtracts:
    """Parsed map files. A file that is not well-formed has one row with a rejection `reason` and no elements."""

    files: DataFrame

    def rejected_files(self) -> DataFrame:
        """Return the files rejected as `empty` or `malformed`."""
        return self.files.filter(isnotnull("reason")).select(
            *FILE_KEY_COLUMNS, "reason"
        )

    def node_elements(self) -> DataFrame:
        """Return all node elements, with a rejection `reason` if the id or coordinates are invalid."""
        raw_df = self.files.select(
            *FILE_KEY_COLUMNS, inline("node").alias("raw_id", "raw_lat", "raw_lon")
        )
        typed_df = raw_df.withColumns(
            {
                "node_id": parse_long(col("raw_id")),
                "lat": parse_decimal(col("raw_lat")),
                "lon": parse_decimal(col("raw_lon")),
            }
        )
        return typed_df.withColumn(
            "reason",
            when(isnull("node_id"), "bad_id").when(
                ~has_valid_coordinates(), "bad_coordinates"
            ),
        )

    def rejected_nodes(self) -> DataFrame:
        """Return the invalid node elements with their raw attributes."""
        return (
            self.node_elements()
            .filter(isnotnull("reason"))
            .drop("node_id", "lat", "lon")
        )

    def nodes(self) -> DataFrame:
        """Deduplicate valid nodes by id across files, keeping the minimum (`lat`, `lon`) and counting `copies`."""
        return (
            self.node_elements()
            .filter(isnull("reason"))
            .groupBy("node_id")
            .agg(F.min(struct("lat", "lon")).alias("spot"), count("*").alias("copies"))
            .select("node_id", "spot.lat", "spot.lon", "copies")
        )

    def way_elements(self) -> DataFrame:
        """Return all way elements with their ordered `refs` and `tags`. Unparseable ids and refs become null."""
        refs = transform("way.nd._ref", parse_long)
        tags = col("way.tag").cast("array<struct<k: string, v: string>>")
        return self.files.select(
            *FILE_KEY_COLUMNS, "piece", posexplode("way").alias("index", "way")
        ).select(
            *FILE_KEY_COLUMNS,
            struct("piece", "index").alias("place"),
            col("way._id").alias("raw_id"),
            parse_long(col("way._id")).alias("way_id"),
            coalesce(refs, array()).alias("refs"),
            coalesce(tags, array()).alias("tags"),
        )

    def rejected_ways(self) -> DataFrame:
        """Return the way elements with a missing or invalid id."""
        return (
            self.way_elements()
            .filter(isnull("way_id"))
            .drop("way_id")
            .withColumn("reason", lit("bad_id"))
        )

    def ways(self) -> DataFrame:
        """Deduplicate valid ways by id, keeping the first occurrence in file order."""
        valid_df = self.way_elements().filter(isnotnull("way_id"))
        return get_first_per_group(
            valid_df, ["way_id"], *FILE_KEY_COLUMNS, "place"
        ).select("way_id", "file_id", "refs", "tags")


def _parse_xml(text: Column) -> Column:
    return from_xml(text, _ROOT_SCHEMA, _XML_OPTIONS)


def _has_no_trailing_content(text: Column) -> Column:
    """Check that a document accepted by `from_xml` has no content after its root, where the parser stops.

    The standard layout takes a fast path. Any other document is truncated just before the end of its last tag
    and reparsed, which fails only if that tag closes the root.
    """
    has_standard_header = text.rlike(
        r"\A\x{FEFF}?(<\?xml[^>]*>)?\s*<osm(\s[^>]*[\"']\s*)?>"
    )
    has_standard_footer = substr(text, instr(text, "</osm")).rlike(
        r"\A</osm>[ \t\r\n]*\z"
    )
    trailing_misc_pattern = (
        r"(?s)>(?:[ \t\r\n]|<!--(?:(?!--).)*+-->|<\?(?!xml\s)(?:(?!\?>).)*+\?>)*+\z"
    )
    truncated = regexp_replace(text, trailing_misc_pattern, "")
    return when(has_standard_header & has_standard_footer, True).otherwise(
        _parse_xml(truncated)["_corrupt_record"].isNotNull()
    )


def _parse_documents(documents: DataFrame) -> DataFrame:
    """Parse nodes and ways from `text` in a single pass, preserving the other columns."""
    text = col("text")
    reason = when(text.rlike(r"\A\s*\z"), "empty").when(
        isnotnull("root._corrupt_record") | ~_has_no_trailing_content(text), "malformed"
    )
    validated_df = documents.withColumn("root", _parse_xml(text)).withColumn(
        "reason", reason
    )
    element_columns = (
        when(isnull("reason"), col("root")[name]).alias(name)
        for name in ("node", "way")
    )
    return validated_df.select(
        *documents.drop("text").columns, "reason", *element_columns
    )


def _filter_complete_elements(name: str) -> Column:
    """Return a chunk's elements, excluding one continued from an earlier chunk and a way that ends in a later one."""
    skip_first = first_or_null("resumed").eqNullSafe(name).cast("int")
    skip_last = (col("unfinished").eqNullSafe(name) & lit(name == "way")).cast("int")
    return F.slice(
        name,
        1 + skip_first,
        greatest(array_size(name) - skip_first - skip_last, lit(0)),
    ).alias(name)


def _reassemble_spanning_ways(chunks_df: DataFrame) -> DataFrame:
    """Reassemble each way that spans chunks into a new chunk that sorts right after the one where it starts."""

    def get_new_children(name: str) -> Column:
        is_continuation = get("resumed", 1).eqNullSafe(name)
        return F.filter(
            first_or_null("way")[name], lambda _, index: (index > 0) | ~is_continuation
        ).alias(name)

    continuation = struct(
        first_or_null("way")["_id"].alias("_id"),
        get_new_children("nd"),
        get_new_children("tag"),
    )
    starts_df = chunks_df.filter("unfinished = 'way'").select(
        *FILE_KEY_COLUMNS, "piece", "piece", last_or_null("way")
    )
    continuations_df = chunks_df.filter(first_or_null("resumed") == "way").select(
        *FILE_KEY_COLUMNS, "resumed_from", "piece", continuation
    )
    fragments_df = starts_df.union(continuations_df).toDF(
        *FILE_KEY_COLUMNS, "first_piece", "piece", "part"
    )
    sorted_fragments = sort_array(collect_list(struct("piece", "part"))).part
    children = (
        flatten(array_compact(sorted_fragments[name])).alias(name)
        for name in ("nd", "tag")
    )
    way = array(struct(F.max("part._id").alias("_id"), *children)).alias("way")
    return fragments_df.groupBy(
        *FILE_KEY_COLUMNS,
        array_append("first_piece", lit(0).cast("long")).alias("piece"),
    ).agg(way)


def _parse_chunks(chunks_df: DataFrame) -> tuple[DataFrame, int]:
    """Parse chunked files and return the rows and file count. One malformed chunk rejects its entire file."""
    parsed_df = materialize(_parse_documents(wrap_chunks_as_documents(chunks_df)))
    file_statuses = stage(
        parsed_df.groupBy(*FILE_KEY_COLUMNS).agg(F.max("reason").alias("reason"))
    )
    rejected_df = file_statuses.rows.filter(isnotnull("reason"))
    valid_df = parsed_df.join(
        broadcast_if_small(rejected_df.select("file"), file_statuses.count),
        "file",
        "left_anti",
    )
    elements_df = valid_df.select(
        *FILE_KEY_COLUMNS,
        "piece",
        _filter_complete_elements("node"),
        _filter_complete_elements("way"),
    )
    elements_df = elements_df.unionByName(
        materialize(_reassemble_spanning_ways(valid_df)), allowMissingColumns=True
    )
    return (
        elements_df.unionByName(rejected_df, allowMissingColumns=True),
        file_statuses.count,
    )


def read_map(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> MapExtracts:
    """Read a map file, or all files under a directory.

    Files larger than `max_whole_bytes` are parsed in parallel chunks, yielding the same elements and validation result.
    """
    documents = read_documents(spark, path, "<", max_whole_bytes)
    small_files = documents.stage_whole(_parse_documents)
    files_df = small_files.rows
    num_files = small_files.count
    if documents.pieces is not None:
        large_files_df, num_large_files = _parse_chunks(documents.pieces)
        files_df = files_df.unionByName(large_files_df)
        num_files = num_files + num_large_files
    if (skipped_df := documents.zero_byte_files(files_df, num_files)) is not None:
        files_df = files_df.unionByName(
            materialize(skipped_df).withColumn("reason", lit("empty")),
            allowMissingColumns=True,
        )
    return MapExtracts(files_df)


def read_osm_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a map's validated nodes; see `MapExtracts.nodes`."""
    return read_map(spark, path).nodes()


def read_osm_ways(spark: SparkSession, path: str) -> DataFrame:
    """Read a map's ways; see `MapExtracts.ways`."""
    return read_map(spark, path).ways()
