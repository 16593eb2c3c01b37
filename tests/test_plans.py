"""Tests for shared plan helpers: correctness under data skew, physical plans and intermediate storage."""

import re
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    hll_sketch_agg,
    lit,
    spark_partition_id,
    when,
)

from tallyway.filesystem import TemporaryFolder, replacing
from tallyway.operators.roads import centrality
from tallyway.plans.pairs import blocked_cross_join
from tallyway.plans.ranking import add_running_totals
from tallyway.plans.scratch import (
    materialize,
    get_checkpoint_dir,
    short_lived_tables,
    stage,
    stage_result,
)
from tallyway.plans.skew import find_hot_keys, salted_join, with_group_sum
from tallyway.queries import inputs, roads, routes, words
from tallyway.session import session_settings
from tallyway.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.maps import build_spark_and_reference_graphs, generate_street_grids

FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield 3,000 rows, a third of them with key 0, with auto-broadcast joins and partition coalescing disabled."""
    with session_settings(spark, FORCE_SHUFFLE_CONF):
        yield spark.range(3000).withColumn(
            "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
        )


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_salted_join_distributes_hot_key_and_preserves_rows(skewed):
    counts_df = skewed.groupBy("key").count().filter("key != 1")
    joined_df = salted_join(
        skewed,
        counts_df,
        "key",
        find_hot_keys(counts_df, "key", "count", rows_per_salt=10),
        "left",
    )
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert sorted((row.id, row["count"]) for row in rows) == [
        (id_, None if id_ == 1 else 1 if id_ % 3 else 1000) for id_ in range(3000)
    ]
    assert len({row.task for row in rows if row.key == 0}) == 8


@pytest.mark.parametrize("max_group", [100, 10_000])
def test_group_sum_is_correct_with_and_without_skew_handling(skewed, max_group):
    sums_df = with_group_sum(skewed, "key", lit(2), "total", max_group).select(
        "id", "total"
    )
    assert_same_rows(sums_df, [(id_, 2 if id_ % 3 else 2000) for id_ in range(3000)])


def test_running_totals_continue_across_partitions(skewed):
    totals_df = add_running_totals(
        skewed, [col("key"), desc("id")], number=lit(1), so_far=col("id")
    )
    ids = sorted(range(3000), key=lambda id_: (id_ if id_ % 3 else 0, -id_))
    assert_same_rows(totals_df.drop("key"), zip(ids, range(1, 3001), accumulate(ids)))


def test_blocked_cross_join_emits_each_pair_once_and_scales_partitions(spark):
    small_df, large_df = (
        blocked_cross_join(
            spark.range(n).toDF("a"), spark.range(20).toDF("b"), block_rows=8
        )
        for n in (5, 30)
    )
    assert_same_rows(large_df, [(a, b) for a in range(30) for b in range(20)])
    assert (small_df.rdd.getNumPartitions(), large_df.rdd.getNumPartitions()) == (3, 12)


def test_reach_sketches_are_preaggregated_and_shuffled_at_most_once_per_hop(
    spark, awkward_folder, capsys, monkeypatch
):
    monkeypatch.setattr(
        centrality, "stage", lambda df: df.explain("formatted") or stage(df)
    )
    centrality.estimate_reach_counts(
        inputs.load_snapshot_graph(spark, awkward_folder), hops=2
    )
    plan, shuffle_pattern = (
        capsys.readouterr().out,
        r"\(\d+\) Exchange\nInput .*\b(?:sketch|buf)#",
    )
    assert (
        len(re.findall(shuffle_pattern, plan))
        == len(re.findall(rf"hll_union_agg.*\n(?:.+\n)+\n{shuffle_pattern}", plan))
        == 0
    )

    monkeypatch.setattr(centrality, "MAX_MARGIN_DEPTH", 0)
    centrality.estimate_reach_counts(
        inputs.load_snapshot_graph(spark, awkward_folder), hops=2
    )
    plan = capsys.readouterr().out
    assert (
        len(re.findall(shuffle_pattern, plan))
        == len(re.findall(rf"hll_union_agg.*\n(?:.+\n)+\n{shuffle_pattern}", plan))
        == 2
    )


def test_box_partitioning_shuffles_about_one_reach_sketch_per_vertex(spark, tmp_path):
    graph, _ = build_spark_and_reference_graphs(
        spark, tmp_path, *generate_street_grids()
    )
    edges_df = centrality.partition_edges_by_box(graph, box_vertices=200)
    sketches_df = edges_df.groupBy("dst_box", "dst").agg(hll_sketch_agg("dst"))
    assert (
        centrality.sketches_to_send(sketches_df, edges_df).count()
        < 1.4 * graph.vertices.count()
        < edges_df.count() / 2
    )


def test_top_common_words_uses_one_pruned_scan_and_no_global_sort(
    spark, awkward_folder, capsys
):
    plan = get_query_plan(words.top_common_words(spark, awkward_folder), capsys)
    assert plan.count("text_lines.parquet") == 1
    assert (
        "In(corpus, [1,2])" in plan
        and "ReadSchema: struct<corpus:int,text:string>" in plan
    )
    assert (
        "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize("query", [words.top_words_per_source, words.file_keywords])
def test_per_group_rankings_apply_limit_before_shuffle(
    spark, awkward_folder, capsys, query
):
    plan = get_query_plan(query(spark, awkward_folder), capsys)
    assert "WindowGroupLimit" in plan and ", Partial" in plan


@pytest.mark.parametrize(
    "query",
    [
        words.source_vocabulary_overlap,
        roads.unjoined_dead_ends,
        routes.route_batch,
        routes.nearest_depot,
    ],
)
def test_every_step_uses_only_equi_joins(
    spark, awkward_folder, capsys, monkeypatch, query
):
    dataframe_class = type(spark.range(1))
    original_observe = dataframe_class.observe

    def explain_before_staging(df, *args):
        df.explain()
        return original_observe(df, *args)

    monkeypatch.setattr(dataframe_class, "observe", explain_before_staging)
    plans = get_query_plan(query(spark, awkward_folder), capsys)
    assert plans.count("== Physical Plan ==") > 1
    assert "Cartesian" not in plans and "NestedLoop" not in plans


def test_cluster_requires_checkpoint_dir():
    def make_fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_checkpoint_dir(
            make_fake_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session({}))


def test_cleanup_removes_only_short_lived_tables(spark):
    def input_files_exist(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    retained_df = materialize(spark.range(3))
    with short_lived_tables():
        temp_df = materialize(retained_df)
        assert input_files_exist(temp_df)
    assert input_files_exist(retained_df) and not input_files_exist(temp_df)

    intermediate_dfs = []
    result = stage_result(
        lambda: intermediate_dfs.append(materialize(retained_df)) or intermediate_dfs[0]
    )
    assert result.rows.count() == 3 and not input_files_exist(intermediate_dfs[0])


def test_temporary_folder_does_not_delete_unmanaged_paths(spark, tmp_path):
    (tmp_path / "foreign").write_text("keep")
    TemporaryFolder(spark.sparkContext, str(tmp_path)).discard(
        str(tmp_path / "foreign")
    )
    assert (tmp_path / "foreign").exists()


def test_output_is_replaced_only_on_success_and_backed_up(spark, tmp_path):
    output_path = str(tmp_path / "out")
    spark.range(1).write.parquet(output_path)
    with pytest.raises(OSError, match="stopped"), replacing(
        spark, output_path
    ) as staging_dir:
        spark.range(2).write.parquet(staging_dir)
        raise OSError("stopped")
    assert spark.read.parquet(output_path).count() == 1
    with replacing(spark, output_path) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 3
    assert list(tmp_path.glob("_out.replaced-*/part-*"))
