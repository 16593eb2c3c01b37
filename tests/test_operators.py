"""Unit tests for individual functions and operators, using hand-written rows."""

from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from tallyway.functions.geo import haversine_metres
from tallyway.functions.text import first_word, last_word, parse_long, split_words
from tallyway.models.origin_clusters import cluster_origins
from tallyway.models.speed_limits import SpeedModel, compute_prediction_error
from tallyway.operators.roads.network import RoadGraph
from tallyway.operators.roads.tiles import read_tiles, write_tiles
from tallyway.operators.words import files, sketches, sources
from tallyway.operators.words.counting import top_k
from tallyway.queries import inputs, words_sql
from tallyway.session import session_settings
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import load, run_sql

ROAD_TRAITS_SCHEMA = (
    "way_id long, road_class string, stated_kmh int, traits array<string>"
)


def evaluate(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def test_words_are_split_on_five_whitespace_delimiters_only(spark):
    text = lit(" ab\tb\x0bc  d\xa0e\ff\r\ng\N{GRINNING FACE} ")
    expected = ["ab", "b\x0bc", "d\xa0e", "f", "g\N{GRINNING FACE}"]
    assert evaluate(spark, split_words(text), first_word(text), last_word(text)) == (
        expected,
        expected[0],
        expected[-1],
    )
    assert evaluate(spark, split_words(lit(" ")), last_word(lit(" "))) == ([], None)


def test_integers_are_parsed_strictly(spark):
    cases = {
        "+7": 7,
        "-007": -7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        " 1": None,
        "1\n": None,
    }
    assert evaluate(spark, *(parse_long(lit(token)) for token in cases)) == tuple(
        cases.values()
    )


@pytest.mark.parametrize(
    ("points", "metres"),
    [
        ((0, 0, 0, 0), 0.0),
        ((0, 0, 0, 1), 111_194.927),
        ((60, 0, 60, 1), 55_596.934),
        ((0, 179.5, 0, -179.5), 111_194.927),
        ((8, 0, -8, 180), 20_015_086.796),
    ],
)
def test_haversine(spark, points, metres):
    assert evaluate(spark, haversine_metres(*map(lit, points)))[0] == pytest.approx(
        metres, abs=0.001
    )


def test_top_k_breaks_ties_in_descending_utf16_order_and_returns_k_rows(spark):
    tied = ["\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}", "\xe9", "They", "He"]
    counts_df = spark.createDataFrame(
        [(word, 23) for word in sorted(tied)] + [("I", 2**40)], "word string, cnt long"
    )
    assert [row.word for row in sorted(top_k(counts_df, 5).collect())] == [
        "I",
        *tied[:4],
    ]


def test_source_pair_reports_are_independent_of_tuning_parameters(
    spark, awkward_folder
):
    counts_df = sources.count_words_by_source(
        *inputs.load_text_and_stop_words(spark, awkward_folder)
    )
    ranked_df = sources.get_top_common_words_per_pair(counts_df, depth=22)
    assert_same_rows(
        ranked_df, run_sql(awkward_folder, words_sql.TOP_COMMON_WORDS_PER_SOURCE_PAIR)
    )
    overlap_df = sources.compute_vocabulary_overlap(counts_df, sources_per_block=2)
    assert_same_rows(
        overlap_df, run_sql(awkward_folder, words_sql.SOURCE_VOCABULARY_OVERLAP)
    )


def test_word_lookup_pushes_down_filter_and_prunes_files(
    spark, awkward_folder, tmp_path, capsys
):
    index_path = str(tmp_path / "index")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        files.write_index(
            files.postings(*inputs.load_text_and_stop_words(spark, awkward_folder)),
            index_path,
        )
    postings_df = files.read_index(spark, index_path, "The")
    expected = {
        (row["file_id"], row["line_no"])
        for row, tokens in plain.kept_words(awkward_folder)
        if "The" in tokens
    }
    assert_same_rows(postings_df.select("file_id", explode("line_nos")), expected)
    postings_df.explain("formatted")
    assert "EqualTo(word,The)" in capsys.readouterr().out
    assert (
        len(postings_df.inputFiles())
        <= 2
        < 6
        < len(files.read_index(spark, index_path).inputFiles())
    )
    assert files.read_index(spark, index_path, "").isEmpty()


def test_daily_sketches_estimate_vocabulary_size_for_date_range(spark, awkward_folder):
    start_date = date(2025, 3, 2)
    end_date = date(2025, 3, 3)
    lines = [
        row
        for row in load(awkward_folder, "text_lines")
        if start_date <= row["arrived_at"].date() <= end_date
    ]
    daily_sketches_df = sketches.build_daily_vocabulary_sketches(
        inputs.text_lines(spark, awkward_folder)
    )
    estimate = (
        sketches.estimate_vocabulary_between(daily_sketches_df, start_date, end_date)
        .first()
        .words
    )
    assert estimate == pytest.approx(
        len({word for row in lines for word in plain.words(row["text"])}), rel=0.02
    )


def test_saved_graph_is_overwritten_and_readable_by_tile(
    spark, awkward_folder, empty_folder, tmp_path
):
    for folder in (empty_folder, awkward_folder):
        inputs.load_snapshot_graph(spark, folder).save(str(tmp_path / "graph"))
    write_tiles(RoadGraph.load(spark, str(tmp_path / "graph")), str(tmp_path / "tiles"))
    tile = read_tiles(spark, str(tmp_path / "tiles"), (899, 100))
    assert sorted(row.node_id for row in tile.vertices.collect()) == list(
        range(300, 309)
    )
    expected_edges = [
        edge for edge in plain.snapshot(awkward_folder).ways if 300 <= edge[0] < 309
    ]
    assert_same_rows(tile.edges.select("src", "dst"), expected_edges)


@pytest.mark.parametrize("spots", [1, 3])
def test_cluster_count_is_capped_at_distinct_point_count(spark, spots):
    nodes_df = spark.createDataFrame(
        [(id_, 1.0, float(id_ % spots)) for id_ in range(20)], ["node_id", "lat", "lon"]
    )
    requests_df = spark.range(20).selectExpr(
        "id as request_id", "id as src", "id as dst"
    )
    clusters = (
        cluster_origins(requests_df, nodes_df)
        .select("cluster_no", "centre_lon")
        .distinct()
        .collect()
    )
    assert sorted(row.cluster_no for row in clusters) == list(range(spots))
    assert sorted(row.centre_lon for row in clusters) == pytest.approx(range(spots))


def test_saved_speed_model_scores_unseen_roads(spark, tmp_path):
    train_rows = [
        (id_, "lane", 50 - 20 * (id_ % 3 == 0), ["gravel"] * (id_ % 3 == 0))
        for id_ in range(200)
    ]
    SpeedModel.fit(spark.createDataFrame(train_rows, ROAD_TRAITS_SCHEMA)).save(
        str(tmp_path)
    )
    unseen_rows = [
        (1, "lane", 30, ["gravel", "new"]),
        (2, "unseen", 50, []),
        (3, None, 50, []),
    ]
    unseen_df = spark.createDataFrame(unseen_rows, ROAD_TRAITS_SCHEMA)
    assert compute_prediction_error(
        SpeedModel.load(spark, str(tmp_path)).predict(unseen_df)
    ).first() == (3, 0.0)


def test_speed_model_learns_rare_feature_among_many_common_features(spark):
    common_features = [f"common{i}" for i in range(300)]
    common_rows = [
        (id_, "lane", 50, common_features[id_ % 10 :: 10]) for id_ in range(400)
    ]
    rare_rows = [(id_, "lane", 30, ["ford"]) for id_ in range(400, 430)]
    model = SpeedModel.fit(
        spark.createDataFrame(common_rows + rare_rows, ROAD_TRAITS_SCHEMA)
    )
    assert model.weights.filter("trait = 'ford'").first().n_roads == len(rare_rows)
    assert compute_prediction_error(
        model.predict(spark.createDataFrame(rare_rows, ROAD_TRAITS_SCHEMA))
    ).first() == (30, 0.0)


def test_predicted_speed_is_null_without_training_labels(spark):
    roads_df = spark.createDataFrame([(1, "lane", None, [])], ROAD_TRAITS_SCHEMA)
    assert SpeedModel.fit(roads_df).predict(roads_df).first().predicted_kmh is None
