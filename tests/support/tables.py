"""Helpers for reading and writing Parquet test datasets without Spark."""

from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TAGS_TYPE = pa.list_(pa.struct({"k": _TEXT, "v": _TEXT}))
_NODE_FIELDS = {
    "node_id": _LONG,
    "lat": pa.float64(),
    "lon": pa.float64(),
    "tags": _TAGS_TYPE,
    "version": _INT,
}
_WAY_FIELDS = {
    "way_id": _LONG,
    "refs": pa.list_(_LONG),
    "tags": _TAGS_TYPE,
    "version": _INT,
}
_CHANGE_FIELDS = {"change_type": _TEXT, "arrived_at": _TIME, "edited_at": _TIME}
_LINE_FIELDS = {"file_id": _LONG, "line_no": _LONG}

TABLE_SCHEMAS = {
    "text_lines": {
        **_LINE_FIELDS,
        "corpus": _INT,
        "source": _TEXT,
        "text": _TEXT,
        "written_at": _TIME,
        "arrived_at": _TIME,
    },
    "documents": {
        "doc_id": _LONG,
        "text": _TEXT,
        "lang": _TEXT,
        "source": _TEXT,
        "n_chars": _LONG,
    },
    "stop_words": {"line_no": _LONG, "word": _TEXT},
    "count_lines": {**_LINE_FIELDS, "line": _TEXT},
    "map_files": {"file_id": _LONG, "xml_text": _TEXT},
    "request_files": {"file_id": _LONG, "body": _TEXT},
    "map_nodes": {**_NODE_FIELDS, "edited_at": _TIME},
    "map_ways": {**_WAY_FIELDS, "edited_at": _TIME},
    "node_changes": {**_NODE_FIELDS, **_CHANGE_FIELDS},
    "way_changes": {**_WAY_FIELDS, **_CHANGE_FIELDS},
    "route_requests": {
        "request_id": _LONG,
        "src": _LONG,
        "dst": _LONG,
        "requested_at": _TIME,
        "arrived_at": _TIME,
    },
    "saved_routes": {"route_id": _LONG, "src": _LONG, "dst": _LONG, "line": _TEXT},
    "depots": {"depot_id": _LONG, "depot_name": _TEXT, "node_id": _LONG},
    "city_nodes": {"node_id": _LONG, "lat": pa.float64(), "lon": pa.float64()},
    "city_ways": {"way_id": _LONG, "refs": pa.list_(_LONG), "tags": _TAGS_TYPE},
    "city_requests": {"request_id": _LONG, "src": _LONG, "dst": _LONG},
}


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to Parquet. Values follow the column order in `TABLE_SCHEMAS`; missing trailing values are null."""
    records = [dict(zip(TABLE_SCHEMAS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(TABLE_SCHEMAS[name])), path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table to `folder`. Omitted tables are written with no rows."""
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


@cache
def load(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()
