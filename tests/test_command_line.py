"""End-to-end CLI tests that run jobs on input files and check their exact output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyway.cli import main
from tallyway.streaming.words import RunningWordCountJob
from tests.support.awkward import ROAD_TAGS, START_TIME
from tests.support.tables import write_table

MAP_XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6">
  <node id="1" lat="1.3000" lon="103.7700"/>
  <node id="2" lat="1.3000" lon="103.7710"><tag k="highway" v="crossing"/></node>
  <node id="3" lat="1.3000" lon="103.7720"/>
  <node id="4" lat="1.3000" lon="103.7730"/>
  <node id="5" lat="1.3050" lon="103.7712"/>
  <node id="6" lat="1.2990" lon="103.7730"/>
  <node id="7" lat="1.3100" lon="103.7800"/>
  <node id="8" lat="1.3100" lon="103.7810"/>
  <node id="9" lat="1.3020" lon="103.7700"/>
  <node id="10" lat="1.3030" lon="103.7700"/>
  <node id="7000000000" lat="1.3000" lon="103.7700"/>
  <way id="100"><nd ref="1"/><nd ref="2"/><nd ref="3"/><nd ref="4"/><tag k="highway" v="residential"/></way>
  <way id="101"><nd ref="1"/><nd ref="5"/><nd ref="4"/><tag k="highway" v="service"/><tag k="oneway" v="no"/></way>
  <way id="102"><nd ref="4"/><nd ref="6"/><tag k="highway" v="primary"/><tag k="oneway" v="yes"/></way>
  <way id="103"><nd ref="7"/><nd ref="8"/><tag k="highway" v="footway"/><tag k="oneway" v="-1"/></way>
  <way id="104"><nd ref="1"/><nd ref="9"/><nd ref="2"/><nd ref="1"/><tag k="building" v="yes"/></way>
  <way id="105"><nd ref="10"/><tag k="highway" v="path"/></way>
  <way id="106"><nd ref="2"/><nd ref="3"/><tag k="highway" v="residential"/><tag k="oneway" v="yes"/></way>
  <way id="107"><nd ref="8"/><nd ref="99"/><tag k="highway" v="track"/><tag k="lit" v="yes"/></way>
  <way id="108"><nd ref="3"/><nd ref="9"/></way>
  <way id="109"><nd ref="1"/><nd ref="7000000000"/><nd ref="7000000000"/><tag k="highway" v="steps"/></way>
  <relation id="200"><member type="way" ref="100" role=""/><tag k="highway" v="pedestrian"/></relation>
</osm>
"""

EXPECTED_ADJACENCY = "1 2 5 7000000000\n2 1 3\n3 2 4\n4 3 5 6\n5 1 4\n6\n7 8\n8 7 99\n99 8\n7000000000 1 7000000000\n"

EXPECTED_ROUTES = {
    "1 4": "1 -> 2 -> 3 -> 4",
    "1 6": "1 -> 2 -> 3 -> 4 -> 6",
    "3 2": "3 -> 2",
    "7 8": "7 -> 8",
    "7000000000 2": "7000000000 -> 1 -> 2",
    "1 1": "1",
    "6 1": "1",
    "1 7": "7",
    "9 4": "4",
    "1 10": "No path",
    "8 99": "No path",
}


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


def write(path: Path, text: str) -> Path:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())
    return path


def read_part_files(folder: Path) -> str:
    return b"".join(
        part.read_bytes() for part in sorted(folder.glob("part-*"))
    ).decode()


@pytest.fixture
def corpora(tmp_path):
    return (
        write(tmp_path / "a.txt", "the cat cat Cat dog dog, The bird"),
        write(tmp_path / "b.txt", "the cat dog dog dog\nThe The fish dog,"),
        write(tmp_path / "stop.txt", "the\r\n cat\n"),
    )


def test_word_count_reads_directory_and_fails_if_output_exists(run, tmp_path):
    write(tmp_path / "in" / "one.txt", 'Hello World Bye World "a')
    write(tmp_path / "in" / "two.txt", "Hello\tSpark\fGoodbye  Spark\r\n\xe9")
    assert run("word-count", tmp_path / "in", tmp_path / "out") == 0
    assert run("word-count", tmp_path / "in" / "one.txt", tmp_path / "out") == 1
    assert (
        read_part_files(tmp_path / "out")
        == '"a\t1\nBye\t1\nGoodbye\t1\nHello\t2\nSpark\t2\nWorld\t2\n\xe9\t1\n'
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ([], "3\tdog\n2\tcat\n2\tThe\n1\tdog,\n"),
        (["--k", "2"], "3\tdog\n2\tcat\n"),
        (["--score", "min"], "1\tdog,\n1\tdog\n1\tcat\n1\tThe\n"),
    ],
)
def test_top_common_words(run, corpora, tmp_path, options, expected):
    assert run("top-common-words", *corpora, tmp_path / "out", *options) == 0
    assert read_part_files(tmp_path / "out") == expected


def test_missing_stop_words_file_fails_job(run, corpora, tmp_path):
    assert (
        run("top-common-words", *corpora[:2], tmp_path / "absent", tmp_path / "out")
        == 1
    )
    assert not (tmp_path / "out").exists()


def test_empty_corpus_produces_empty_ranking(run, corpora, tmp_path):
    assert (
        run(
            "top-common-words",
            corpora[0],
            write(tmp_path / "none.txt", ""),
            corpora[2],
            tmp_path / "out",
        )
        == 0
    )
    assert read_part_files(tmp_path / "out") == ""


def test_two_stage_ranking_matches_single_stage(run, corpora, tmp_path):
    write(tmp_path / "counts" / "part-99999", "leftover\t1000\n")
    assert run("common-word-counts", *corpora, tmp_path / "counts") == 0
    assert read_part_files(tmp_path / "counts") == "The\t2\ncat\t2\ndog\t3\ndog,\t1\n"
    assert run("rank-counts", tmp_path / "counts", tmp_path / "out") == 0
    assert read_part_files(tmp_path / "out") == "3\tdog\n2\tcat\n2\tThe\n1\tdog,\n"
    assert run("rank-counts", tmp_path / "counts", tmp_path / "out") == 1


def test_compact_counts_is_idempotent_and_reports_malformed_lines(spark, run, tmp_path):
    counts_file = write(tmp_path / "counts.txt", "b 2 a -1\nb\t7\nc\nd x\n")
    assert (
        run(
            "compact-counts",
            counts_file,
            tmp_path / "once",
            "--rejected",
            tmp_path / "rejected",
        )
        == 0
    )
    assert run("compact-counts", tmp_path / "once", tmp_path / "twice") == 0
    assert (
        read_part_files(tmp_path / "once")
        == read_part_files(tmp_path / "twice")
        == "a\t-1\nb\t7\n"
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected")).select(
        "line", "reason"
    )
    assert dict(rejected_df.collect()) == {"c": "missing_count", "d x": "bad_count"}


def test_routes_job_overwrites_both_outputs(run, tmp_path):
    inputs = write(tmp_path / "map.osm", MAP_XML), write(
        tmp_path / "requests.txt", "\n".join(EXPECTED_ROUTES)
    )
    outputs = tmp_path / "adjacency", tmp_path / "routes"
    for output in outputs:
        write(output / "part-99999", "leftover\n")
    assert run("routes", *inputs, *outputs) == 0
    assert read_part_files(outputs[0]) == EXPECTED_ADJACENCY
    assert read_part_files(outputs[1]).splitlines() == list(EXPECTED_ROUTES.values())


def test_routes_from_index_follow_numeric_file_order(spark, run, tmp_path):
    write(tmp_path / "map" / "good.osm", MAP_XML)
    # Simulate a truncated download.
    write(tmp_path / "map" / "cut.osm", MAP_XML[:400])
    for name, body in {"10.txt": "3 2", "9.txt": "7 8 7 8", "11.txt": "1 4 5"}.items():
        write(tmp_path / "requests" / name, body)
    rejected_args = ["--rejected", tmp_path / "rejected"]
    assert run("build-index", tmp_path / "map", tmp_path / "index", *rejected_args) == 0
    assert (
        run(
            "routes-from-index",
            tmp_path / "index",
            tmp_path / "requests",
            tmp_path / "out",
            *rejected_args,
        )
        == 0
    )
    assert read_part_files(tmp_path / "out") == "7 -> 8\n7 -> 8\n3 -> 2\n"
    rejected_rows = spark.read.parquet(str(tmp_path / "rejected" / "*")).collect()
    reasons = {Path(row.file).name: row.reason for row in rejected_rows}
    assert reasons == {"cut.osm": "malformed", "11.txt": "missing_destination"}


def test_route_command_prints_single_route(run, tmp_path, capsys):
    assert run("route", write(tmp_path / "map.osm", MAP_XML), 1, 6) == 0
    assert capsys.readouterr().out == "ok\t444.694\t1 -> 2 -> 3 -> 4 -> 6\n"


def test_stream_command_resumes_from_checkpoint(spark, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i, text in enumerate(["a b", "b c"]):
        write_table(
            tmp_path / "inbox" / f"{i}.parquet",
            "text_lines",
            [(1, i, 1, "s", text, START_TIME, START_TIME)],
        )
        assert run("stream-word-count", tmp_path / "inbox", tmp_path / "state") == 0
    assert dict(
        RunningWordCountJob(spark, str(tmp_path / "state")).result().collect()
    ) == {"a": 1, "b": 2, "c": 1}


def test_query_command_writes_result(spark, run, awkward_folder, tmp_path):
    assert (
        run("query", "top_common_words", awkward_folder, "--output", tmp_path / "out")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 20


def test_load_commands_write_typed_tables(spark, run, tmp_path):
    map_file = write(tmp_path / "map.osm", MAP_XML)
    commands = {
        "load-nodes": (map_file, 11),
        "load-ways": (map_file, 10),
        "load-requests": (write(tmp_path / "requests.txt", "1 2\n3\n4 stop 5"), 2),
        "load-counts": (write(tmp_path / "counts.txt", "a 1 b 2\nc\nd\t4"), 3),
    }
    for command, (source, expected_count) in commands.items():
        assert run(command, source, tmp_path / command) == 0
        assert spark.read.parquet(str(tmp_path / command)).count() == expected_count


def test_stream_commands_process_input_files(run, corpora, tmp_path):
    input_rows = {
        "text_lines": (1, 1, 1, "s", "the cat", START_TIME, START_TIME),
        "route_requests": (1, 1, 4, START_TIME, START_TIME),
        "map_ways": (1, [1, 2], ROAD_TAGS, 1),
        "way_changes": (1, [1, 3], ROAD_TAGS, 2, "modify", START_TIME),
    }
    for name, row in input_rows.items():
        (tmp_path / name).mkdir()
        write_table(tmp_path / name / "0.parquet", name, [row])
    text_dir, requests_dir, ways_dir, changes_dir = (
        tmp_path / name for name in input_rows
    )
    assert (
        run("build-index", write(tmp_path / "map.osm", MAP_XML), tmp_path / "index")
        == 0
    )
    commands = {
        "stream-common-words": (
            [text_dir, text_dir, corpora[2]],
            "ranking",
            "word",
            "cat",
        ),
        "stream-daily-words": ([text_dir, corpora[2]], "rankings", "word", "cat"),
        "stream-new-words": ([text_dir], "vocabulary", "word", "the"),
        "stream-routes": (
            [tmp_path / "index", requests_dir],
            "answers",
            "path",
            [1, 2, 3, 4],
        ),
        "stream-demand": ([requests_dir], "demand", "n_requests", 1),
        "stream-adjacency": ([ways_dir, changes_dir], "adjacency", "line", "1 3"),
    }
    for command, (inputs, table, column, expected) in commands.items():
        assert run(command, *inputs, tmp_path / command) == 0
        assert (
            expected
            in pq.read_table(tmp_path / command / table, columns=[column])[
                column
            ].to_pylist()
        )
