"""Write regional map extracts as OpenStreetMap XML."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    nvl,
    regexp_replace,
    replace,
    transform,
)

from tallyway.filesystem import replacing
from tallyway.operators.roads.tiles import TILE_COLUMNS

# Characters to escape in a quoted attribute. Parsers normalize unescaped tabs and line breaks to spaces.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHARS_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _escape_attribute(text: Column) -> Column:
    sanitized = regexp_replace(
        coalesce(text, lit("")), _INVALID_XML_CHARS_PATTERN, "\N{REPLACEMENT CHARACTER}"
    )
    return reduce(
        lambda acc, escape: replace(acc, *map(lit, escape)), _ESCAPES.items(), sanitized
    )


def _format_way_xml() -> Column:
    refs = transform(
        "refs",
        lambda ref: format_string('<nd ref="%s"/>', nvl(ref.cast("string"), lit("?"))),
    )
    tag_template = '<tag k="%s" v="%s"/>'
    tags = transform(
        "tags",
        lambda tag: format_string(
            tag_template, _escape_attribute(tag.k), _escape_attribute(tag.v)
        ),
    )
    return format_string('<way id="%d">%s</way>', "way_id", concat_ws("", refs, tags))


def write_extracts(nodes: DataFrame, ways: DataFrame, path: str) -> None:
    """Write nodes and ways partitioned by `TILE_COLUMNS`, one file per tile, overwriting existing output.

    Elements are sorted by ID and streamed to the file one per line. Null refs are written as `?`, null tag keys
    and values as empty strings, and invalid XML characters as U+FFFD.
    """
    coordinates = (col(name).cast("string") for name in ("lat", "lon"))
    node_element = format_string(
        '<node id="%d" lat="%s" lon="%s"/>', "node_id", *coordinates
    )
    tiles = ways.select(TILE_COLUMNS).distinct()
    sections = [
        (
            tiles,
            lit(0),
            lit('<?xml version="1.0" encoding="UTF-8"?>\n<osm version="0.6">'),
        ),
        (nodes, col("node_id"), node_element),
        (ways, col("way_id"), _format_way_xml()),
        (tiles, lit(0), lit("</osm>")),
    ]
    section_dfs = (
        df.select(*TILE_COLUMNS, lit(index), key, line)
        for index, (df, key, line) in enumerate(sections)
    )
    lines = reduce(DataFrame.union, section_dfs).toDF(
        *TILE_COLUMNS, "section", "key", "line"
    )
    sorted_lines = (
        lines.repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "section", "key")
        .select(*TILE_COLUMNS, "line")
    )
    with replacing(nodes.sparkSession, path) as output_dir:
        sorted_lines.write.option("maxRecordsPerFile", 0).partitionBy(
            TILE_COLUMNS
        ).text(output_dir)
