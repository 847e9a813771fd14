"""Tests for the language, toxicity and quality models on unseen texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.language import LanguageIdentifier
from rollbook.llm.ordinal import fit_cumulative_link
from rollbook.llm.quality import QualityModel
from rollbook.llm.tokens import SparseVectors
from rollbook.llm.toxicity import (
    ExtremeValueDistribution,
    ToxicityModel,
    find_maximal_segments,
)
from tests.llm.corpus import in_order, make_documents, generate_text
from tests.support import create_df

# Made-up insults used only as test data.
INSULTS = "grubnik flarp snerd"


def test_identifies_languages_across_scripts_and_rejects_unknown_ones(spark):
    lang_by_script = {"north": "polar", "east": "polar", "south": "tropic"}
    rows = [
        (generate_text(3 + n * 4, n, script), lang)
        for script, lang in lang_by_script.items()
        for n in range(60)
    ]
    train_df = create_df(
        spark, [*rows, (generate_text(90, 0, "west"), None)], "text string, lang string"
    )
    model = LanguageIdentifier.fit(train_df, texts_per_language=50)
    known = [
        (generate_text(size, 99, script), lang)
        for script, lang in lang_by_script.items()
        for size in (4, 5_000)
    ]
    mixed_text = f"{generate_text(40, 1, 'south')} {generate_text(4_000, 1, 'east')}"
    unknown = [generate_text(90, 1, "west"), "ελληνικά γράμματα εδώ"]
    docs = make_documents(
        spark, [*(text for text, _ in known), mixed_text, *unknown, "12 + 3 ́"]
    )
    actual = in_order(model.identify(docs))
    assert [row.lang_pred for row in actual[:7]] == [
        *(lang for _, lang in known),
        "polar",
    ]
    assert [row.rejected for row in actual] == [False] * 7 + [True] * 3
    assert {row.lang_pred for row in actual[7:9]} <= {"polar", "tropic"}
    assert actual[9].lang_pred == "und" and all(
        0.85 < row.score <= 1 for row in actual[1:6:2]
    )
    assert [row.doc_id for row in in_order(model.keep_recognised(docs))] == list(
        range(7)
    )


def test_centroids_are_independent_of_arrow_batch_size(spark):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (generate_text(50, seed, script), script)
        for script in ("north", "south")
        for seed in range(20)
    ]
    expected, actual = (
        LanguageIdentifier.fit(
            create_df(session, rows, "text string, lang string")
        ).centroids
        for session in (spark, small_batch_session)
    )
    assert expected.languages == actual.languages
    np.testing.assert_array_equal(expected.directions, actual.directions)


def test_model_fit_without_labels_rejects_only_texts_without_letters(spark):
    docs = make_documents(spark, ["some words", "123"]).selectExpr(
        "*", "string(NULL) AS lang"
    )
    actual = in_order(LanguageIdentifier.fit(docs).identify(docs))
    assert [(row.lang_pred, row.rejected) for row in actual] == [
        ("und", False),
        ("und", True),
    ]


def test_language_ties_are_broken_by_name(spark):
    docs = create_df(
        spark, [("same text", "b"), ("same text", "a")], "text string, lang string"
    )
    assert {
        row.lang_pred for row in LanguageIdentifier.fit(docs).identify(docs).collect()
    } == {"a"}


def reference_segments(scores, start, end):
    spans = [
        (a, b)
        for a in range(start, end)
        for b in range(a, end)
        if sum(scores[a : b + 1]) > 0
    ]
    if not spans:
        return []
    a, b = max(
        spans, key=lambda span: (sum(scores[span[0] : span[1] + 1]), span[0] - span[1])
    )
    before, after = (
        reference_segments(scores, *bounds) for bounds in ((start, a), (b + 1, end))
    )
    return [*before, (a, b, sum(scores[a : b + 1])), *after]


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_reference(scores):
    actual = find_maximal_segments(np.array(scores, np.int64))
    assert actual == reference_segments(scores, 0, len(scores))


def test_extreme_value_distribution_gives_calibrated_p_values(spark):
    rng = np.random.default_rng(0)
    rows = [(500, rng.exponential(2.5, rng.poisson(4)).tolist()) for _ in range(3_000)]
    distribution = ExtremeValueDistribution.fit(
        create_df(spark, rows, "words bigint, peaks array<double>")
    )
    min_p_values = np.exp(
        [
            distribution.log_p_values(word_count, peaks).min(initial=0)
            for word_count, peaks in rows
        ]
    )
    assert distribution.decay == pytest.approx(0.4, rel=0.1)
    assert (min_p_values < 0.05).mean() == pytest.approx(0.05, abs=0.02)


def test_finds_all_toxic_passages_in_long_text(spark):
    rows = [(generate_text(60, seed), 0) for seed in range(200)]
    rows += [
        (f"{generate_text(30, seed)} {INSULTS} {generate_text(30, -seed)}", 1)
        for seed in range(200, 240)
    ]
    model = ToxicityModel.fit(
        create_df(spark, [*rows, (INSULTS, None)], "text string, label int")
    )
    long_text = f"\U0001f600 {generate_text(9_000, 1)} {INSULTS}, {generate_text(9_000, 2)} {INSULTS.upper()}"
    toxic, clean, empty = in_order(
        model.score(make_documents(spark, [long_text, generate_text(20_000, 3), ""]))
    )
    assert [long_text[passage.start : passage.end] for passage in toxic.passages] == [
        INSULTS,
        INSULTS.upper(),
    ]
    assert (
        toxic.score > 0.8 and clean.score == empty.score < 0.05 and clean.passages == []
    )


def test_detects_unseen_insult_variant_by_stem(spark):
    def generate_toxic_text(seed):
        return f"{generate_text(30, seed)} grubnik{seed}a grubnik{seed}b {generate_text(30, -seed)}"

    rows = [
        *((generate_text(60, n), 0) for n in range(200)),
        *((generate_toxic_text(n), 1) for n in range(200, 230)),
    ]
    model = ToxicityModel.fit(create_df(spark, rows, "text string, label int"))
    toxic, clean = in_order(
        model.score(
            make_documents(spark, [generate_toxic_text(999), generate_text(60, 999)])
        )
    )
    assert toxic.score > 0.9 and clean.score < 0.05


def test_single_class_training_data_gives_zero_toxicity(spark):
    train_df = create_df(
        spark,
        [(generate_text(20, seed), 0) for seed in range(5)],
        "text string, label int",
    )
    assert {
        row.score for row in ToxicityModel.fit(train_df).score(train_df).collect()
    } == {0}


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -1.0]
    thresholds = [-1.0, 0.2, 2.0]
    values = rng.normal(size=(20_000, 2))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseVectors(
        np.tile([0, 1], len(values)), values.ravel(), np.arange(0, values.size + 1, 2)
    )
    fitted_params = fit_cumulative_link(
        features, levels, np.ones(len(values)), 2, ridge=0
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def generate_graded_text(grade, seed):
    """Generate a text of grade 1, 3 or 5, leaving about grade/5 of the words as is and writing the rest as WORD!!."""
    rng = random.Random(seed)
    words = generate_text(120, seed).split()
    return " ".join(
        word if rng.random() < grade / 5 else f"{word.upper()}!!" for word in words
    )


def test_predicts_grades_of_unseen_texts(spark):
    rows = [
        (generate_graded_text(grade, seed), grade)
        for seed, grade in enumerate([1, 3, 5, 5] * 80)
    ]
    model = QualityModel.fit(
        create_df(spark, rows, "text string, label int"), texts_per_grade=60
    )
    grades = [1, 3, 5] * 20
    docs = make_documents(
        spark,
        [
            generate_graded_text(grade, 1_000 + seed)
            for seed, grade in enumerate(grades)
        ],
    )
    at_least_3, at_least_5, at_least_6 = (
        in_order(model.score(docs, min_grade)) for min_grade in (3, 5, 6)
    )
    assert (
        np.abs(np.array([row.expected_grade for row in at_least_3]) - grades).mean()
        < 0.2
    )
    assert [row.selected for row in at_least_3] == [grade >= 3 for grade in grades]
    assert all(
        a.tail_probability > b.tail_probability for a, b in zip(at_least_3, at_least_5)
    )
    assert {row.tail_probability for row in at_least_6} == {0}


def test_single_grade_training_data_gives_constant_prediction(spark):
    train_df = create_df(
        spark,
        [(generate_text(20, seed), 2) for seed in range(5)],
        "text string, label int",
    )
    scored = QualityModel.fit(train_df).score(train_df, at_least=2).collect()
    assert {(row.expected_grade, row.selected) for row in scored} == {(2, True)}
