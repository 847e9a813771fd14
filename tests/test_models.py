"""Tests that models beat a constant baseline on held-out dates and do not leak future data."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from rollbook import load_tables
from rollbook.functions.text import has_text
from rollbook.models import absence_risk, forecast, note_status, queries
from rollbook.models.class_factors import adjusted_class_absence
from rollbook.models.saved import load_model
from rollbook.operators.records import homeroom_records, marked_days
from tests.schools import jan
from tests.support import assert_same_table, run_reference_sql, create_df, collect_rows

CUTOFF_DATE = queries.PREDICTION_START_DATE
DAY_SCHEMA = "student_id string, date date, is_absent boolean"
SCHOOL_DAYS = [jan(1) + timedelta(n) for n in range(28) if n % 7 < 5]


@pytest.fixture(scope="module")
def network(data_root):
    return f"{data_root}/sf0.1"


def test_risk_model_beats_mean_baseline_and_scores_match_after_reload(
    spark, network, out_dir
):
    scored = queries.absence_risk_model(spark, network, out_dir)
    days = run_reference_sql(network, "marked_days")
    is_holdout = np.array([day >= CUTOFF_DATE for day in days["date"].to_pylist()])
    assert_same_table(scored.drop("risk"), days.filter(is_holdout))
    baseline_rate = days.filter(~is_holdout)["is_absent"].to_numpy().mean()
    labels, risk = np.array(collect_rows(scored.select("is_absent", "risk"))).T
    assert ((risk >= 0) & (risk <= 1)).all()
    assert np.mean((risk - labels) ** 2) <= 0.95 * np.mean(
        (baseline_rate - labels) ** 2
    )
    features = absence_risk.risk_features(
        marked_days(homeroom_records(load_tables(spark, network)))
    )
    loaded_model = load_model(spark, f"{out_dir}/absence_risk")
    assert_same_table(
        absence_risk.score_risk(
            loaded_model, features.where(col("date") >= CUTOFF_DATE)
        ),
        scored,
    )


def test_risk_features_do_not_leak_current_or_future_labels(spark):
    rand = random.Random(1).random
    days = [(student, day, rand() < 0.3) for student in "abcdef" for day in SCHOOL_DAYS]
    flipped = [
        (student, day, absent ^ (day >= jan(17))) for student, day, absent in days
    ]
    feature_dfs = [
        absence_risk.risk_features(create_df(spark, rows, DAY_SCHEMA))
        for rows in (days, flipped)
    ]
    assert_same_table(
        *(df.where(col("date") <= jan(17)).drop("is_absent") for df in feature_dfs)
    )


def test_risk_model_trained_without_absences_scores_new_student(spark):
    days = [("a", day, False) for day in SCHOOL_DAYS] + [
        ("new", date(2024, 2, 1), True)
    ]
    features = absence_risk.risk_features(create_df(spark, days, DAY_SCHEMA))
    model = absence_risk.train_risk_model(features.where("student_id = 'a'"))
    prediction = absence_risk.score_risk(
        model, features.where("student_id = 'new'")
    ).first()
    assert 0 < prediction.risk < 0.2


def test_forecast_beats_mean_baseline(spark, network):
    forecasts = queries.grade_absence_forecast(spark, network)
    predictions = forecasts.toPandas().set_index(["grade_num", "date"])
    records = (
        run_reference_sql(network, "homeroom_records")
        .to_pandas()
        .dropna(subset="grade_num")
    )
    records["absent"], is_holdout = (
        records.status == "Absent",
        records.date >= CUTOFF_DATE,
    )
    observed = (
        records[is_holdout].groupby(["grade_num", "date"]).absent.agg(["size", "mean"])
    )
    assert np.allclose(predictions.sort_index()[["marks", "actual_rate"]], observed)

    def weighted_mae(predicted_rate):
        return np.average(
            abs(predicted_rate - predictions.actual_rate), weights=predictions.marks
        )

    assert weighted_mae(predictions.forecast_rate) <= 0.7 * weighted_mae(
        records[~is_holdout].absent.mean()
    )


def test_forecast_ignores_outlier_day_and_holdout_marks(spark):
    train_rows = [
        (9, day, "Absent" if n == 0 or day == jan(8) else "Present")
        for day in SCHOOL_DAYS
        for n in range(10)
    ]
    for status in ("Absent", "Present"):
        holdout_rows = [(grade, jan(29), status) for grade in (9, 12, None)]
        records = create_df(
            spark, train_rows + holdout_rows, "grade_num int, date date, status string"
        )
        forecasts = forecast.grade_absence_forecast(records, jan(29))
        rates = dict(collect_rows(forecasts.select("grade_num", "forecast_rate")))
        assert rates == pytest.approx({9: 0.1, 12: 0.1})


def test_note_model_beats_majority_baseline_and_predictions_match_after_reload(
    spark, data_root, out_dir
):
    data_dir = f"{data_root}/sf0.01"
    predictions = queries.status_from_note_model(spark, data_dir, out_dir)
    marks = (
        load_tables(spark, data_dir)["class_marks"]
        .where(has_text(col("note")))
        .toPandas()
    )
    holdout = marks[marks.date >= CUTOFF_DATE]
    majority_status = marks[marks.date < CUTOFF_DATE].status.mode()[0]
    notes = predictions.toPandas().set_index("note")
    assert sorted(notes.index) == sorted(set(holdout.note))
    assert notes.labelled.sum() == holdout.status.count()
    assert notes.unlabelled.sum() == holdout.status.isna().sum()
    assert (
        notes.matches.sum()
        == (holdout.note.map(notes.suggested_status) == holdout.status).sum()
    )
    assert (
        notes.matches.sum() - (holdout.status == majority_status).sum()
        >= 0.2 * notes.labelled.sum()
    )
    reloaded_predictions = note_status.predict_statuses(
        load_model(spark, f"{out_dir}/note_status"), predictions.select("note")
    )
    assert_same_table(
        reloaded_predictions, predictions.select("note", "suggested_status")
    )


def test_unseen_notes_are_classified_by_tokens(spark):
    train_rows = [("high fever", "Sick")] * 5 + [
        ("発熱", "Sick"),
        ("\t", "Late"),
        ("fever", None),
    ] * 3
    train_rows += [("bus delayed", "Late")] * 9 + [("bus", "Sick")]
    model = note_status.train_note_model(
        note_status.count_marks_by_note(
            create_df(spark, train_rows, "note string, status string")
        )
    )
    expected = {
        "FEVER (8:15)": "Sick",
        "- " * 3000 + "発熱": "Sick",
        "bus!": "Late",
        "???": "Late",
    }
    predictions = note_status.predict_statuses(
        model, create_df(spark, zip(expected), "note string")
    )
    assert dict(collect_rows(predictions)) == expected


def test_high_frequency_note_does_not_dominate_token_weights(spark):
    train_rows = [("see file", "Sick", 10**6), ("bad sore throat", "Sick", 400)]
    train_rows += [("bad sore throat", "Late", 1), ("bus", "Late", 900)]
    model = note_status.train_note_model(
        create_df(spark, train_rows, "note string, status string, marks int")
    )
    predictions = note_status.predict_statuses(
        model, create_df(spark, [("sore throat",)], "note string")
    )
    assert predictions.first().suggested_status == "Sick"


def test_class_factors_equal_one_without_absences(spark):
    marks = [
        (1, 1, jan(8), 1, "Present", ""),
        (1, 2, jan(8), 2, "absent", ""),
        (1, 3, jan(8), 3, None, ""),
    ]
    factors = adjusted_class_absence(create_df(spark, marks, "class_marks"), sweeps=2)
    assert sorted(collect_rows(factors)) == [(1, 1, 0, 1.0), (2, 1, 0, 1.0)]
