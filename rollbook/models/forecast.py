"""Forecast each grade's daily homeroom absence rate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, median, weekday

from rollbook.functions.dates import date_literal
from rollbook.functions.statuses import absence_rate, mark_counts
from rollbook.options import ABSENT
from rollbook.sources.folders import stage

# A grade needs about this many absences before its own history outweighs the network-wide prior.
_PRIOR_ABSENCES = 50


def grade_absence_forecast(
    homeroom: DataFrame, first_day: dt.date, absent_status: str = ABSENT
) -> DataFrame:
    """Compare each grade's actual rate from ``first_day`` onward to a forecast from earlier marks.

    The forecast is the network-wide baseline rate for the weekday, multiplied by the grade's
    historical rate relative to the network. The baseline is a median, so it is robust to outliers
    such as snow days or strikes.
    """
    daily_counts = stage(
        homeroom.dropna(subset="grade_num")
        .groupBy("grade_num", "date")
        .agg(*mark_counts(absent_status))
        .withColumn("weekday", weekday("date"))
    )
    is_training = col("date") < date_literal(first_day)
    date_window = Window.partitionBy("date")
    training_df = daily_counts.where(is_training).withColumn(
        "network_rate",
        F.sum("absent_marks").over(date_window) / F.sum("marks").over(date_window),
    )
    network_rates = training_df.select("date", "weekday", "network_rate").distinct()
    weekday_medians = network_rates.groupBy("weekday").agg(
        median("network_rate").alias("usual_rate")
    )
    (overall_median,) = network_rates.agg(median("network_rate")).first()
    observed = F.sum("absent_marks")
    expected = F.sum(col("marks") * col("network_rate"))
    grade_factors = training_df.groupBy("grade_num").agg(
        ((observed + _PRIOR_ABSENCES) / (expected + _PRIOR_ABSENCES)).alias(
            "grade_factor"
        )
    )
    forecast = least(col("usual_rate") * col("grade_factor"), lit(1.0))
    return (
        daily_counts.where(~is_training)
        .join(weekday_medians, "weekday", "left")
        .join(grade_factors, "grade_num", "left")
        .fillna({"usual_rate": overall_median or 0.0, "grade_factor": 1.0})
        .withColumns({"actual_rate": absence_rate(), "forecast_rate": forecast})
        .select("grade_num", "date", "marks", "actual_rate", "forecast_rate")
    )
