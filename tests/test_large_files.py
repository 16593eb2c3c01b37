"""Test that chunked reads across multiple tasks return the same rows as whole-file reads."""

import gzip
from random import Random

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tallyway.session import session_settings
from tallyway.sources.documents import read_documents
from tallyway.sources.map_xml import read_map
from tallyway.sources.request_files import read_route_requests
from tests.support.compare import assert_same_rows
from tests.support.tables import load

SMALL_CHUNK_CONF = {
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}


@pytest.fixture(autouse=True)
def small_pieces(spark):
    with session_settings(
        spark, {**SMALL_CHUNK_CONF, "spark.sql.files.openCostInBytes": "1"}
    ):
        yield


def test_concatenated_chunks_match_file_contents(spark, tmp_path):
    texts = {
        name: name + "".join(f"<{i}\N{EURO SIGN}>" for i in range(1500))
        for name in ("", "a", "b")
    }
    for name, text in texts.items():
        (tmp_path / f"file{name}").write_text(text, encoding="utf-8")
    chunks_df = read_documents(spark, str(tmp_path), "<", max_whole_bytes=100).pieces
    assert chunks_df.rdd.getNumPartitions() > len(texts)
    assert "".join(
        row.text for row in chunks_df.orderBy("file", "piece").collect()
    ) == "".join(texts.values())


def test_chunked_map_read_matches_whole_file_read(spark, awkward_folder, tmp_path):
    first_xml, second_xml = (
        row["xml_text"] for row in load(awkward_folder, "map_files")[:2]
    )
    ignored_xml = '<node id="5555" lat="1" lon="1"/><way id="5555">-' * 150
    refs = "".join(
        f'<nd ref="{ref}"/><tag k="k{ref}" v="a>b/>"></tag>' for ref in range(150)
    )
    nested = f'<node id="7001" lat="1" lon="1">{"<a>" * 60}{ignored_xml.replace(">-", "/>")}{"</a>" * 60}</node>'
    multi_chunk_xml = f'<!--{ignored_xml} --><![CDATA[<!--{ignored_xml}]]><?note {ignored_xml}?>{nested}<way id="7002">{refs}</way>'
    comments = "<!-- <osm> -->\n" * 60
    well_formed = [
        first_xml.replace(
            "<node",
            '<!-- <node id="5555" lat="1" lon="1"/> --><![CDATA[<way id="5555"/>]]><node',
        ),
        second_xml,
        "<osm/>",
        f'<?xml version="1.0"?>{comments}<map>{multi_chunk_xml}<way id="7002"/><way id="7003">{refs}</way></map>{comments}',
        f"<!DOCTYPE osm [{'<!ELEMENT osm ANY>' * 60}]>{comments}<osm/>{comments}",
    ]
    # Synthetic examples of malformed XML.
    malformed = [
        first_xml[:-900],
        first_xml * 2,
        first_xml.replace("</way>", "", 1),
        f"<map>{multi_chunk_xml}</osm>",
        f"<osm><!--{ignored_xml}</osm>",
        f"<osm><!--{ignored_xml} -- {ignored_xml} --></osm>",
        f"<osm/>{comments}<osm/>",
        f'{comments}<?xml version="1.0"?><osm/>',
    ]
    for i, text in enumerate([*well_formed, *malformed, "", " \n" * 100]):
        (tmp_path / f"{i}.osm").write_bytes(text.encode())
    (tmp_path / "99.osm.gz").write_bytes(gzip.compress(second_xml.encode()))
    whole = read_map(spark, str(tmp_path))
    chunked = read_map(spark, str(tmp_path), max_whole_bytes=100)
    expected_rejections = list(
        enumerate(["malformed"] * len(malformed) + ["empty"] * 2, len(well_formed))
    )
    for extracts in (whole, chunked):
        assert_same_rows(extracts.rejected_files().drop("file"), expected_rejections)
    assert_same_rows(chunked.nodes(), whole.nodes())
    assert_same_rows(chunked.ways(), whole.ways())
    assert chunked.ways().filter("way_id = 7002").first().refs == list(range(150))


def test_compressed_file_is_chunked_even_when_small(spark, tmp_path):
    (tmp_path / "1.txt.gz").write_bytes(gzip.compress(b"1 2 " * 500))
    documents = read_documents(spark, str(tmp_path), "\n ")
    assert documents.whole.isEmpty() and documents.pieces.count() > 40


def test_long_line_is_split_across_partitions(spark, tmp_path):
    for name, delimiter in {"with spaces": " ", "with tabs": "\t"}.items():
        (tmp_path / name).write_text(delimiter.join(map(str, range(3000))))
    chunks_df = read_documents(
        spark, str(tmp_path), "\n \t", max_whole_bytes=100
    ).pieces
    lengths, partition_ids = zip(
        *chunks_df.select(length("text"), spark_partition_id()).collect()
    )
    assert max(lengths) < 200 and len(set(partition_ids)) > 8


def test_request_files_are_parsed_across_chunk_boundaries(spark, tmp_path):
    rng = Random(2)
    body = "".join(
        f"{i}{rng.choice([' ', chr(10), chr(10) * 60])}" for i in range(1000)
    )
    for i, suffix in enumerate(["", "end " + body, "7", "7 x " + body]):
        (tmp_path / f"{i}.txt").write_text(body + suffix)
    (tmp_path / "4.txt").write_text("# heading\n" + body)
    (tmp_path / "5.txt").write_text("\t".join(body.split()))
    parsed = read_route_requests(spark, str(tmp_path), max_whole_bytes=100)
    expected = [
        (file_id, i + 1, 2 * i, 2 * i + 1) for file_id in (0, 1, 5) for i in range(500)
    ]
    assert_same_rows(parsed.requests.drop("file"), expected)
    assert_same_rows(
        parsed.rejected.drop("file"),
        [(2, "missing_destination"), (3, "bad_destination")],
    )
