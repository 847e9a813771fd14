"""School calendar generation and report window coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence, when

from rollbook.functions.dates import (
    date_literal,
    day_labels,
    is_school_day,
    week_start,
    window_start,
)
from rollbook.operators.joins import union_all
from rollbook.options import InvalidOption, Scope, WorkWeek
from rollbook.session import shuffle_partitions


def _explode_choices(choices: type[Scope] | type[WorkWeek]) -> Column:
    return explode(lit([choice.value for choice in choices]))


def _add_calendar_columns(days: DataFrame) -> DataFrame:
    date = col("date")
    work_week = col("work_week")
    return days.select("work_week", "date").withColumns(
        {
            **day_labels(date),
            "is_school_day": is_school_day(date, work_week),
            "week_start": week_start(date, work_week),
        }
    )


def _explode_date_range(start: dt.date, end: dt.date) -> Column:
    if start > end:
        raise InvalidOption(f"The period starts on {start}, after its end on {end}")
    return explode(sequence(date_literal(start), date_literal(end))).alias("date")


def school_calendar(
    spark: SparkSession, start: dt.date, end: dt.date, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Return one row per date from ``start`` to ``end``. Weekends are included and flagged."""
    work_week_col = lit(WorkWeek(work_week).value).alias("work_week")
    return _add_calendar_columns(
        spark.range(1).select(work_week_col, _explode_date_range(start, end))
    )


def get_mark_date_range(*mark_tables: DataFrame) -> DataFrame:
    """Return one row with the ``first`` and ``last`` mark dates, both null for empty input."""
    dates = union_all(df.select("date") for df in mark_tables)
    return dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))


def build_calendar_from_marks(*mark_tables: DataFrame) -> DataFrame:
    """Build the calendar for both work weeks over the date range of the marks."""
    days = get_mark_date_range(*mark_tables).select(
        explode(sequence("first", "last")).alias("date")
    )
    return _add_calendar_columns(
        days.withColumn("work_week", _explode_choices(WorkWeek))
    )


def expand_roster_by_day(
    roster: DataFrame, start: dt.date, end: dt.date, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Repeat each roster row for every school day from ``start`` to ``end``, without a join."""
    # The explode multiplies the row count, so repartition first even if the roster is small.
    repartitioned = roster.repartition(
        shuffle_partitions(roster.sparkSession), *roster.columns
    )
    return repartitioned.select("*", _explode_date_range(start, end)).where(
        is_school_day("date", work_week)
    )


def compute_window_coverage(marks: DataFrame) -> DataFrame:
    """Count school days and marks in the window for each marked date, scope and work week."""
    daily_counts = marks.groupBy("date").agg(count("status").alias("recorded"))
    work_week = col("work_week")
    window_days = (
        daily_counts.select(
            col("date").alias("as_of"), _explode_choices(Scope).alias("scope")
        )
        .withColumn("work_week", _explode_choices(WorkWeek))
        .withColumn("start_date", window_start(col("as_of"), col("scope"), work_week))
        .withColumn("date", explode(sequence("start_date", "as_of")))
    )
    on_school_day = is_school_day("date", work_week)
    return (
        window_days.join(daily_counts, "date", "left")
        .fillna({"recorded": 0})
        .groupBy("as_of", "scope", "work_week", "start_date")
        .agg(
            count_if(on_school_day).cast("int").alias("school_days"),
            F.sum(when(on_school_day, col("recorded")).otherwise(0)).alias(
                "recorded_marks"
            ),
        )
    )
