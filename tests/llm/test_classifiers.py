"""Tests for the language and quality classifiers: held-out accuracy and edge-case handling."""

import zlib
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest

from tallyway.llm import queries
from tallyway.llm.boosting import BoostingParams, Forest, fit_boosted_trees
from tallyway.llm.language_id import (
    LanguageModel,
    build_ecoc_codebook,
    identify_languages,
    compute_ngram_profiles,
    train_language_model,
)
from tallyway.llm.model_files import load_model, save_model
from tallyway.llm.quality import (
    FEATURE_NAMES,
    score_quality,
    compute_text_features,
    train_quality_model,
)
from tests.llm import plain
from tests.support.tables import load


def column(*texts):
    return pa.array(texts).cast(pa.binary())


@pytest.fixture(scope="module")
def language_model(table):
    """A model trained on a capped sample of a corpus heavily skewed towards one language."""
    langs = ["aa"] * 500 + ["bb", "cc", "dd"] * 20
    docs = table(
        [
            (n, plain.generate_text(n, 10 + n % 70, lang), lang)
            for n, lang in enumerate(langs)
        ]
    )
    return train_language_model(docs, max_training_rows=60)


@pytest.mark.parametrize("n_classes", [2, 3, 4, 6, 7, 20])
def test_codewords_differ_in_over_half_their_bits(n_classes):
    codebook = build_ecoc_codebook(n_classes)
    assert all(
        2 * (a != b).sum() > codebook.shape[1] for a, b in combinations(codebook, 2)
    )


def test_decode_corrects_single_bit_errors(language_model):
    for class_index, codeword in enumerate(language_model.code):
        assert (
            language_model.decode(codeword * (1 - 2 * np.eye(len(codeword))))[0]
            == class_index
        ).all()


def test_save_and_load_preserves_predictions(spark, table, language_model, tmp_path):
    docs = table(
        [
            (n, plain.generate_text(n, 30, lang))
            for n, lang in enumerate(plain.SYLLABLES)
        ]
    )
    features = np.random.default_rng(0).random((200, 3))
    tree_model = fit_boosted_trees(
        features, (features[:, 0] > 0.5).astype(int), BoostingParams(trees=5)
    )
    save_model(spark, language_model, str(tmp_path / "languages"))
    save_model(spark, tree_model, str(tmp_path / "forest"))
    loaded_model = load_model(spark, LanguageModel, str(tmp_path / "languages"))
    assert (
        identify_languages(docs, loaded_model).collect()
        == identify_languages(docs, language_model).collect()
    )
    assert (
        load_model(spark, Forest, str(tmp_path / "forest")).predict(features)
        == tree_model.predict(features)
    ).all()
    with pytest.raises(ValueError, match="does not hold a Forest"):
        load_model(spark, Forest, str(tmp_path / "languages"))


def test_ngram_profiles_are_independent_of_adjacent_rows():
    texts = ["ab", "", "Ção " * 200_000, "x"]
    assert np.array_equal(
        compute_ngram_profiles(column(*texts), 10),
        np.vstack([compute_ngram_profiles(column(t), 10) for t in texts]),
    )


def test_language_id_uses_full_text_and_flags_even_mixtures_as_ambiguous(
    table, language_model
):
    texts = [plain.generate_text("new", 25, lang) for lang in plain.SYLLABLES]
    prefixed_text = (
        f"{plain.generate_text(1, 2000, 'aa')} {plain.generate_text(1, 30_000, 'cc')}"
    )
    mixed_texts = [
        f"{plain.generate_text(2, n_words, 'aa')} {plain.generate_text(2, 200 - n_words, 'bb')}"
        for n_words in range(60, 160, 2)
    ]
    rows = sorted(
        identify_languages(
            table(enumerate([*texts, prefixed_text, *mixed_texts])), language_model
        ).collect()
    )
    assert [(row.lang_pred, row.ambiguous) for row in rows[:5]] == [
        (lang, False) for lang in [*plain.SYLLABLES, "cc"]
    ]
    assert any(row.ambiguous for row in rows) and all(
        row.score < 0.55 for row in rows if row.ambiguous
    )


def test_language_is_undetermined_only_for_texts_without_letters(
    odd_docs, odd_rows, odd_texts
):
    rows = identify_languages(odd_docs, train_language_model(odd_docs)).collect()
    langs = {row[0]: row[2] for row in odd_rows}
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in odd_texts
    )
    assert {row[:3] for row in rows if row.lang_pred == "und"} == {
        (id_, "und", 0.0) for id_ in (-7, 0, 1, 2)
    }
    assert all(
        row.lang_pred == langs[row.doc_id] and 0.5 < row.score <= 1
        for row in rows
        if row.doc_id >= 10
    )


def test_language_model_handles_zero_or_one_class(table, no_docs):
    docs = table([(1, "some words", "aa"), (2, "others")])
    empty_model = train_language_model(no_docs)
    assert {row[1:] for row in identify_languages(docs, empty_model).collect()} == {
        ("und", 0.0, False)
    }
    assert {
        row[1:]
        for row in identify_languages(docs, train_language_model(docs)).collect()
    } == {("aa", 1.0, False)}
    assert identify_languages(no_docs, empty_model).count() == 0


def test_language_accuracy_on_held_out_documents(spark, sample_folder):
    langs = {row["doc_id"]: row["lang"] for row in load(sample_folder, "documents")}
    rows = queries.document_languages(spark, sample_folder).collect()
    assert {row[:2] for row in rows} == {
        (id_, zlib.crc32(b"%d" % id_) % 5 == 0) for id_ in langs
    }
    assert (
        mean(row.lang_pred == langs[row.doc_id] for row in rows if row.held_out) > 0.97
    )


def test_text_features_match_hand_computed_values():
    first_features, features, empty_features = compute_text_features(
        column("to be", "to be\nto be\nOR 12!", "")
    )
    expected = {
        "n_bytes": 18,
        "upper_share": 2 / 18,
        "word_count": 6,
        "word_longest": 3,
        "word_distinct_share": 4 / 6,
        "word_commonest_share": 2 / 6,
        "word_repeated_pair_share": 1 / 6,
        "line_mean_length": 16 / 3,
        "line_distinct_share": 2 / 3,
    }
    assert {
        name: features[FEATURE_NAMES.index(name)] for name in expected
    } == pytest.approx(expected)
    assert not empty_features.any() and np.array_equal(
        first_features, compute_text_features(column("to be"))[0]
    )


def test_boosted_trees_learn_xor_and_match_reference_traversal():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)
    model = fit_boosted_trees(
        features[:2000], labels[:2000].astype(int), BoostingParams(trees=30, depth=3)
    )
    assert np.mean((model.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    for row in features[:20]:
        logit = model.prior
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            logit += leaf[node - len(feature)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_quality_scoring_handles_edge_case_rows_and_labels(table, odd_docs, odd_texts):
    labels = [
        *((n, int(n > 24)) for n in range(-7, 40)),
        (None, 1),
        (50, None),
        (51, 7),
        (30, 0),
        (999, 1),
    ]
    model = train_quality_model(odd_docs, table(labels, "doc_id long, quality int"))
    rows = score_quality(odd_docs, model).collect()
    scores = dict(rows)
    assert sorted(row.doc_id for row in rows) == sorted(
        doc_id for doc_id, _ in odd_texts
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[-7] == scores[0] < 0.5 < scores[38] and scores[50] == scores[51]


def test_quality_score_defaults_to_half_without_labels(table, odd_docs, no_docs):
    model = train_quality_model(no_docs, table([], "doc_id long, quality int"))
    assert {row.score for row in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(no_docs, model).count() == 0


def test_quality_recall_per_class_on_held_out_documents(spark, sample_folder):
    labels = {row["doc_id"]: row["quality"] for row in load(sample_folder, "labels")}
    rows = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    for label in (0, 1):
        assert (
            mean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            > 0.85
        )
