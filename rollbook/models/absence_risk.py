"""Predict a student's probability of absence on a school day from their attendance history.

Features cover the student's absence propensity, any ongoing absence streak, and the weekday.
Absences on days with high network-wide absence say little about the individual student, so they
are down-weighted.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, count, lag, lit, log

from rollbook.functions.dates import SCHOOL_DAYS_PER_WEEK, days_into_week
from rollbook.options import WorkWeek
from rollbook.sources.folders import stage

FEATURES = (
    "habit",
    "absent_1_back",
    "absent_2_back",
    "shared_absence",
    "opens_week",
    "ends_week",
)


def risk_features(days: DataFrame, work_week: str = WorkWeek.MON_FRI) -> DataFrame:
    """Compute ``FEATURES`` per marked day, excluding same-day and later marks to avoid leakage."""
    days = stage(days).withColumn("absent", col("is_absent").cast("double"))
    # Safe to broadcast: one row per date, regardless of the number of students.
    network_rates = broadcast(
        days.groupBy("date").agg(avg("absent").alias("network_share"))
    )
    student_window = Window.partitionBy("student_id").orderBy("date")
    history_window = student_window.rowsBetween(Window.unboundedPreceding, -1)
    observed, expected = (
        F.sum(name).over(history_window) + 1 for name in ("absent", "network_share")
    )
    feature_exprs = (
        coalesce(log(observed / expected), lit(0.0)),
        lag("absent", 1, 0.0).over(student_window),
        lag("absent", 2, 0.0).over(student_window),
        lag(col("absent") * col("network_share"), 1, 0.0).over(student_window),
        (days_into_week("date", work_week) == 0).cast("double"),
        (days_into_week("date", work_week) == SCHOOL_DAYS_PER_WEEK - 1).cast("double"),
    )
    # Round to two decimals to bound the number of distinct feature vectors as the data grows.
    features = [
        F.round(expr, 2).alias(name)
        for name, expr in zip(FEATURES, feature_exprs, strict=True)
    ]
    return days.join(network_rates, "date").select(
        "student_id", "date", "is_absent", *features
    )


def train_risk_model(features: DataFrame) -> PipelineModel:
    """Fit a logistic regression on distinct training examples, weighted by their day counts."""
    # Add one all-zero example per label so the fit is defined for single-class or empty input.
    dummy_examples = features.sparkSession.range(2).select(
        (col("id") == 1).alias("is_absent"),
        *(lit(0.0).alias(name) for name in FEATURES),
    )
    training_df = (
        features.select(dummy_examples.columns)
        .unionByName(dummy_examples)
        .groupBy(col("is_absent").cast("double").alias("label"), *FEATURES)
        .agg(count("*").alias("days"))
    )
    regression = LogisticRegression(
        weightCol="days", regParam=1e-4, tol=1e-5, family="binomial"
    )
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(stage(training_df))


def score_risk(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return the actual outcome and predicted ``risk`` for each student and day."""
    risk = vector_to_array("probability")[1].alias("risk")
    return model.transform(features).select("student_id", "date", "is_absent", risk)
