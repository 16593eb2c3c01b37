"""Check that merges and streaming jobs are idempotent, independent of batching and recover from crashes."""

from contextlib import suppress

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from tallyway import filesystem
from tallyway.operators.roads import changes
from tallyway.operators.roads.network import road_graph
from tallyway.operators.routing.router import Router
from tallyway.operators.words.totals import WordTotals
from tallyway.queries import inputs, streams_sql
from tallyway.queries.inputs_sql import MERGED_NODES
from tallyway.sinks.versioned import AppendTable, KeyedTable
from tallyway.sources.tables import read_table
from tallyway.streaming import roads
from tallyway.streaming.replay import replay, read_parquet_stream
from tallyway.streaming.roads import (
    AdjacencyUpdateJob,
    OriginDemandJob,
    RouteRequestJob,
)
from tallyway.streaming.words import (
    DailyTopWordsJob,
    NewWordsJob,
    RunningCommonWordsJob,
    RunningWordCountJob,
)
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import load, run_sql


def fail_next_commit(monkeypatch, committed: bool) -> None:
    """Fail the next table write just after its commit if `committed` is true, otherwise just before."""
    original_touch = filesystem.touch

    def failing_touch(spark, path):
        if committed:
            original_touch(spark, path)
        raise OSError("stopped")

    monkeypatch.setattr(filesystem, "touch", failing_touch)


def replay_with_crash(job, source_df):
    """Replay two batches, crashing the second after its first write but before Spark commits it, then restart."""
    for batch_index, stream in enumerate(replay(source_df, batches=2)):
        if batch_index:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                fail_next_commit(patch, committed=True)
                job.run(stream)
        job.run(stream)
    return job.result()


@pytest.fixture
def table(spark, awkward_folder):
    return lambda name: read_table(spark, awkward_folder, name)


@pytest.mark.parametrize(
    ("job_class", "static", "sql"),
    [
        pytest.param(
            RunningWordCountJob, [], streams_sql.STREAM_WORD_COUNT, id="counts"
        ),
        pytest.param(
            RunningCommonWordsJob,
            ["stop_words"],
            streams_sql.STREAM_TOP_COMMON_WORDS,
            id="common",
        ),
        pytest.param(
            DailyTopWordsJob,
            ["stop_words"],
            streams_sql.STREAM_DAILY_TOP_WORDS,
            id="daily",
        ),
        pytest.param(NewWordsJob, [], streams_sql.STREAM_NEW_WORDS, id="new"),
    ],
)
def test_word_streams_recover_from_crash(
    spark, awkward_folder, table, tmp_path, job_class, static, sql
):
    job = job_class(spark, str(tmp_path), *map(table, static))
    assert_same_rows(
        replay_with_crash(job, table("text_lines")), run_sql(awkward_folder, sql)
    )


def test_origin_demand_recovers_from_crash_and_quarantines_late_rows_once(
    spark, awkward_folder, table, tmp_path
):
    job = OriginDemandJob(spark, str(tmp_path))
    demand_df = replay_with_crash(job, table("route_requests"))
    assert_same_rows(
        demand_df, run_sql(awkward_folder, streams_sql.STREAM_ORIGIN_DEMAND)
    )
    quarantined_rows = job.set_aside.read().collect()
    assert {row.reason for row in quarantined_rows} == {
        "no_src",
        "no_requested_at",
        "late",
    }
    assert len(quarantined_rows) + demand_df.agg(F.sum("n_requests")).first()[
        0
    ] / 4 == len(plain.requests(awkward_folder))


def test_out_of_order_and_duplicate_rows_are_processed_exactly_once(
    spark, awkward_folder, table, tmp_path
):
    job = OriginDemandJob(spark, str(tmp_path / "state"))
    requests_df = table("route_requests")
    input_dir = tmp_path / "inbox"
    latest_df = requests_df.orderBy(desc("arrived_at")).limit(30)
    redelivered_df = requests_df.withColumn(
        "arrived_at", col("arrived_at") + expr("INTERVAL 30 DAYS")
    )
    for batch_index, batch_df in enumerate([latest_df, requests_df, redelivered_df]):
        batch_df.write.parquet(str(input_dir / str(batch_index)))
        job.run(read_parquet_stream(spark, str(input_dir), requests_df.schema))
    assert_same_rows(
        job.result(), run_sql(awkward_folder, streams_sql.STREAM_ORIGIN_DEMAND)
    )
    accepted_count = job.result().agg(F.sum("n_requests")).first()[0] / 4
    assert accepted_count + job.set_aside.read().count() == len(
        plain.requests(awkward_folder)
    )


def test_batch_expands_only_changed_ways(
    spark, awkward_folder, table, tmp_path, monkeypatch
):
    job = AdjacencyUpdateJob(spark, str(tmp_path))
    expanded_way_ids = set()
    original_road_edges = roads.road_edges

    def spy_road_edges(ways_df):
        expanded_way_ids.update(row.way_id for row in ways_df.collect())
        return original_road_edges(ways_df)

    job.start_from(table("map_ways"))
    monkeypatch.setattr(roads, "road_edges", spy_road_edges)
    way_id = max(
        load(awkward_folder, "way_changes"), key=lambda change: change["version"]
    )["way_id"]
    job.process(table("way_changes").filter(col("way_id") == way_id), "one way")
    assert expanded_way_ids == {way_id}


def test_append_table_compaction_preserves_rows(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), "id long")
    append_table.fan_in = 2
    for step in (0, 1, 2, 1, 3, 4):
        append_table.append(
            spark.range(step, step + 1, numPartitions=1), f"step {step}"
        )
    assert_same_rows(append_table.read(), [(step,) for step in range(5)])
    assert (
        len({uri.rpartition("/")[0] for uri in append_table.read().inputFiles()}) == 2
    )


def test_adjacency_recovers_from_crash_between_table_writes(
    spark, awkward_folder, table, tmp_path
):
    job = AdjacencyUpdateJob(spark, str(tmp_path))
    job.start_from(table("map_ways"))
    replay_with_crash(job, table("way_changes"))
    job.start_from(table("map_ways"))
    assert_same_rows(
        job.result(), run_sql(awkward_folder, streams_sql.STREAM_ADJACENCY_UPKEEP)
    )


def test_route_results_are_written_exactly_once_after_crash(
    spark, awkward_folder, table, tmp_path
):
    job = RouteRequestJob(
        spark,
        str(tmp_path),
        Router.build(inputs.load_snapshot_graph(spark, awkward_folder)),
    )
    results = replay_with_crash(job, table("route_requests")).collect()
    assert sorted(row.request_id for row in results) == sorted(
        plain.requests(awkward_folder)
    )


def test_keyed_table_applies_upserts_in_order_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id long, position int", ["id"], max_patches=3
    )
    expected = {}
    for step in range(5):
        updates_df = spark.range(step, step + 4).withColumn("position", lit(step))
        keyed_table.upsert(updates_df, f"step {step}.0/%", delete=col("id") == step + 1)
        keyed_table.upsert(
            updates_df.withColumn("position", lit(-1)), f"step {step}.0/%"
        )
        expected |= dict.fromkeys(range(step, step + 4), step)
        del expected[step + 1]
        assert_same_rows(keyed_table.read(), expected.items())


def test_word_totals_ignore_uncommitted_and_duplicate_merges(
    spark, tmp_path, monkeypatch
):
    def create_text_df(text):
        return spark.range(1).select(lit(text).alias("text"))

    totals = WordTotals(spark, str(tmp_path))
    totals.start_from(
        spark.createDataFrame([("a", 2), ("a", 3), ("z", 0)], "word string, cnt long")
    )
    with monkeypatch.context() as patch, suppress(OSError):
        fail_next_commit(patch, committed=False)
        totals.merge(create_text_df("a b"), "monday")
    assert_same_rows(totals.read(), [("a", 5, "unchanged"), ("z", 0, "unchanged")])
    for batch_id in ("monday", "tuesday", "monday"):
        totals.merge(create_text_df("a b"), batch_id)
    assert_same_rows(
        totals.read(),
        [("a", 7, "updated"), ("b", 2, "inserted"), ("z", 0, "unchanged")],
    )


def test_word_totals_merge_fails_on_int64_overflow(spark, tmp_path):
    totals = WordTotals(spark, str(tmp_path))
    totals.start_from(
        spark.createDataFrame([("a", 2**63 - 1)], "word string, cnt long")
    )
    with pytest.raises(PySparkException, match="exceeds 64 bits"):
        totals.merge(spark.createDataFrame([("a",)], "text string"), "one more")
    assert totals.read().first().total == 2**63 - 1


def test_node_merge_handles_out_of_order_and_duplicate_changes(
    spark, awkward_folder, table, tmp_path
):
    node_table = changes.MapTable(spark, str(tmp_path), "node_id")
    changes_df = table("node_changes")
    node_table.start_from(table("map_nodes"))
    for batch_filter in ("version >= 5", "version < 5", "true"):
        node_table.merge(changes_df.filter(batch_filter), batch_filter)
    expected = run_sql(
        awkward_folder, f"SELECT node_id, version, lat, outcome FROM {MERGED_NODES}"
    )
    assert_same_rows(node_table.read().select(expected.column_names), expected)


def test_incremental_graph_update_matches_full_rebuild(
    spark, awkward_folder, table, tmp_path
):
    edge_table = changes.get_edge_table(spark, str(tmp_path))
    updated_map = inputs.load_updated_map(spark, awkward_folder)
    edge_table.replace(
        inputs.load_snapshot_graph(spark, awkward_folder).edges, "snapshot"
    )
    affected_nodes_df = changes.get_affected_nodes(
        table("map_ways"), *inputs.load_change_feeds(spark, awkward_folder)
    )
    changes.apply_edge_changes(
        edge_table,
        changes.compute_edge_changes(
            edge_table.read(), *updated_map, affected_nodes_df
        ),
        "feed",
    )
    assert_same_rows(
        edge_table.read(), road_graph(*updated_map).edges.select(edge_table.columns)
    )
