"""Fit each model on the Parquet tables in ``data_dir`` and return its results.

Predictive models train on data before ``first_day`` and predict from that date onward. Fitted
models are saved to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.functions.dates import date_literal
from rollbook.models import absence_risk, class_factors, forecast, note_status
from rollbook.models.saved import save_model
from rollbook.operators.records import class_records, homeroom_records, marked_days
from rollbook.sources.folders import stage, new_work_folder
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import load_tables

PREDICTION_START_DATE = dt.date(2024, 2, 21)


def _resolve_model_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or new_work_folder(spark, 'models')}/{name}"


def absence_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: dt.date = PREDICTION_START_DATE,
) -> DataFrame:
    """Predict each student's daily absence probability and save the model as ``absence_risk``."""
    days = marked_days(homeroom_records(load_tables(spark, data_dir)))
    features = stage(absence_risk.risk_features(days))
    is_training = col("date") < date_literal(first_day)
    model = absence_risk.train_risk_model(features.where(is_training))
    save_model(spark, model, _resolve_model_path(spark, out_dir, "absence_risk"))
    return absence_risk.score_risk(model, features.where(~is_training))


def grade_absence_forecast(
    spark: SparkSession, data_dir: str, first_day: dt.date = PREDICTION_START_DATE
) -> DataFrame:
    """Return each grade's forecast and actual homeroom absence rates from ``first_day`` onward."""
    homeroom = homeroom_records(load_tables(spark, data_dir))
    return forecast.grade_absence_forecast(homeroom, first_day)


def status_from_note_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_day: dt.date = PREDICTION_START_DATE,
) -> DataFrame:
    """Predict a status for each held-out note and save the model, if any, as ``note_status``."""
    marks = load_tables(spark, data_dir)["class_marks"]
    is_training = col("date") < date_literal(first_day)
    model = note_status.train_note_model(
        note_status.count_marks_by_note(marks.where(is_training))
    )
    if model is not None:
        save_model(spark, model, _resolve_model_path(spark, out_dir, "note_status"))
    return note_status.evaluate_predictions(
        model, note_status.count_marks_by_note(marks.where(~is_training))
    )


def adjusted_class_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each class's absence factor, adjusted for its students' absence propensity."""
    return class_factors.adjusted_class_absence(
        load_tables(spark, data_dir)["class_marks"]
    )
