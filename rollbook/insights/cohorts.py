"""Absence trends by grade, year group and program."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lag,
    lead,
    try_divide,
    unix_date,
    when,
)

from rollbook.functions.dates import school_day_number, week_start
from rollbook.functions.statuses import (
    absence_rate,
    has_status,
    is_absent,
    mark_counts,
    sum_columns,
)
from rollbook.options import ABSENT, LATE, SICK, WorkWeek


def compute_weekly_grade_trend(
    homeroom: DataFrame, absent_status: str = ABSENT, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Compute each grade's weekly absence rate and its week-over-week ratio."""
    weekly_rates = (
        homeroom.dropna(subset="grade_num")
        .groupBy("grade_num", week_start("date", work_week).alias("week_start"))
        .agg(*mark_counts(absent_status))
        .withColumn("absence_rate", absence_rate())
    )
    grade_window = Window.partitionBy("grade_num").orderBy(unix_date("week_start"))
    previous_rate = F.max("absence_rate").over(grade_window.rangeBetween(-7, -7))
    trend_df = weekly_rates.withColumn("previous_rate", previous_rate)
    return trend_df.withColumn(
        "rate_ratio", try_divide("absence_rate", "previous_rate")
    )


def compute_period_weekday_absence(
    classes: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Aggregate lesson absence and lateness by program, weekday and period."""
    absent_student_id = when(is_absent(absent_status), col("student_id"))
    period_counts = classes.groupBy("program", "day", "period").agg(
        *mark_counts(absent_status),
        count_if(has_status(LATE)).alias("late_marks"),
        count_distinct(absent_student_id).alias("absent_students"),
    )
    return period_counts.withColumn("absence_rate", absence_rate())


def compute_attendance_rollup(
    homeroom: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Roll up attendance to each ``level``: advisor, year group, program and network."""
    hierarchy = ["program", "year_group", "homeroom_advisor"]
    # Pre-aggregate by student, because a rollup replicates each input row once per level.
    student_counts = homeroom.groupBy(*hierarchy, "student_id").agg(
        *mark_counts(absent_status)
    )
    level = (
        when(grouping("program") == 1, "network")
        .when(grouping("year_group") == 1, "program")
        .when(grouping("homeroom_advisor") == 1, "year_group")
        .otherwise("advisor")
    )
    rollup_df = student_counts.rollup(*hierarchy).agg(
        level.alias("level"),
        count_distinct("student_id").alias("students"),
        *sum_columns("marks", "absent_marks"),
    )
    rate = absence_rate().alias("absence_rate")
    return rollup_df.select(
        "level", *hierarchy, "students", "marks", "absent_marks", rate
    )


def absence_return_curve(
    days: DataFrame, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Compute the share of absence spells that end the next day, by ``absent_days`` so far.

    This shows when students become unlikely to return unprompted and a call home is needed. Spells
    that reach an unmarked day or the end of the data are right-censored: they count only for the
    days observed.
    """
    window = Window.partitionBy("student_id").orderBy("date")
    day_no = school_day_number("date", work_week)
    follows_absence = lag("is_absent").over(window) & (
        lag(day_no).over(window) == day_no - 1
    )
    has_next_day = lead(day_no).over(window) == day_no + 1
    return (
        days.withColumn("began", when(~follows_absence.eqNullSafe(True), day_no))
        .withColumn("is_back", when(has_next_day, ~lead("is_absent").over(window)))
        .withColumn(
            "absent_days", (day_no - F.max("began").over(window) + 1).cast("int")
        )
        .where("is_absent AND is_back IS NOT NULL")
        .groupBy("absent_days")
        .agg(count("*").alias("spells"), count_if("is_back").alias("returns"))
        .withColumn("return_rate", col("returns") / col("spells"))
    )


def find_absence_spike_days(
    homeroom: DataFrame,
    baseline_days: int = 14,
    factor: int = 2,
    min_out_marks: int = 3,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Find days when a year group's absent or sick rate is at least ``factor`` times baseline."""
    daily_counts = (
        homeroom.dropna(subset="year_group")
        .groupBy("year_group", "date")
        .agg(
            count("*").alias("marks"),
            count_if(has_status(absent_status, SICK)).alias("out_marks"),
        )
    )
    year_group_window = Window.partitionBy("year_group").orderBy(unix_date("date"))
    baseline_window = year_group_window.rangeBetween(-baseline_days, -1)
    with_baseline_df = daily_counts.withColumns(
        {
            f"base_{name}": F.sum(name).over(baseline_window)
            for name in ("marks", "out_marks")
        }
    )
    # Cross-multiply to compare rates exactly. Use decimals, as the products can overflow a bigint.
    out, base_out = (
        col(name).cast("decimal(19)") for name in ("out_marks", "base_out_marks")
    )
    is_spike = out * col("base_marks") >= base_out * col("marks") * factor
    return with_baseline_df.where((col("out_marks") >= min_out_marks) & is_spike)
