"""Audits of register conventions and missing marks, which report grids would show as present."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    when,
)

from rollbook.functions.bits import bit_mask, block_index
from rollbook.functions.dates import day_name
from rollbook.functions.statuses import has_status, sum_columns
from rollbook.operators.calendar import get_mark_date_range, expand_roster_by_day
from rollbook.operators.joins import salted_join, sized_shuffles
from rollbook.operators.records import (
    ENROLMENT_KEYS,
    LESSON_KEYS,
    homeroom_roster,
    with_student_key,
    marks_in_window,
    recorded_marks,
    reportable_enrolments,
)
from rollbook.operators.sequences import order_within_groups
from rollbook.options import ABSENT, AWAY, WorkWeek
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables

# Gap reasons, indexed by the highest quality level among a student's marks for the day.
_GAP_REASONS = ("no_mark", "no_status", "other_year_group")
_NO_MARK, _NO_STATUS, _OTHER_YEAR_GROUP, _USABLE = range(4)


def unmarked_homeroom_days(
    tables: Tables, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Find each rostered student's school days with no usable homeroom mark.

    Only days within the date range of the homeroom marks are checked.
    """
    roster = homeroom_roster(
        tables["students"], tables["year_groups"], tables["teachers"]
    )
    roster_year_group = col("year_group_id").alias("own_group")
    roster = stage(roster.select("student_key", "advisor_id", roster_year_group))
    marks = with_student_key(
        marks_in_window(tables["homeroom_marks"], work_week=work_week)
    )
    quality = (
        when(col("status").isNull(), _NO_STATUS)
        .when(col("year_group_id") != col("own_group"), _OTHER_YEAR_GROUP)
        .otherwise(_USABLE)
    )
    key_cols = ["student_key", "date", "advisor_id"]
    student_days = salted_join(marks, roster, ["student_key"]).select(
        *key_cols, quality.alias("quality")
    )
    start_date, end_date = get_mark_date_range(tables["homeroom_marks"]).first()
    if start_date is not None:
        expected = expand_roster_by_day(roster, start_date, end_date, work_week)
        student_days = student_days.unionByName(
            expected.select(*key_cols, lit(_NO_MARK).alias("quality"))
        )
    gaps = (
        student_days.groupBy(key_cols)
        .agg(F.max("quality").alias("best"))
        .where(col("best") < _USABLE)
    )
    return gaps.select(*key_cols, get(lit(list(_GAP_REASONS)), "best").alias("reason"))


def find_missing_homeroom_registers(
    tables: Tables, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Find school days on which none of an advisor's ``students`` has a usable homeroom mark.

    This allows a single reminder to the advisor instead of one follow-up per student.
    """
    roster = homeroom_roster(
        tables["students"], tables["year_groups"], tables["teachers"]
    )
    homeroom_sizes = roster.groupBy("advisor_id", "homeroom_advisor").agg(
        count("*").alias("students")
    )
    gap_counts = (
        unmarked_homeroom_days(tables, work_week).groupBy("advisor_id", "date").count()
    )
    missing_registers = gap_counts.join(homeroom_sizes, "advisor_id").where(
        col("count") == col("students")
    )
    return missing_registers.select(
        "advisor_id", "homeroom_advisor", "date", "students"
    )


def infer_homeroom_work_weeks(
    tables: Tables, absent_statuses: Sequence[str] = (ABSENT, AWAY)
) -> DataFrame:
    """Infer each advisor's ``work_week`` and ``absent_status`` from their homeroom marks.

    A homeroom runs Sunday to Thursday if it has more marks on Sundays than on Fridays. Reporting
    with the wrong work week drops those marks, and the wrong absent status finds no absences.
    The most frequent of ``absent_statuses`` is chosen (the first on a tie, null if none occurs).
    """
    status_by_column = {
        f"_uses_{index}": status for index, status in enumerate(absent_statuses)
    }
    student_counts = (
        with_student_key(recorded_marks(tables["homeroom_marks"]))
        .groupBy("student_key")
        .agg(
            count("*").alias("marks"),
            count_if(day_name("date") == "Friday").alias("friday_marks"),
            count_if(day_name("date") == "Sunday").alias("sunday_marks"),
            *(
                count_if(has_status(status)).alias(name)
                for name, status in status_by_column.items()
            ),
        )
    )
    roster = homeroom_roster(
        tables["students"], tables["year_groups"], tables["teachers"]
    )
    advisor_counts = (
        student_counts.join(roster, "student_key")
        .groupBy("advisor_id", "homeroom_advisor")
        .agg(*sum_columns("marks", "friday_marks", "sunday_marks", *status_by_column))
    )
    starts_on_sunday = col("sunday_marks") > col("friday_marks")
    work_week = when(starts_on_sunday, WorkWeek.SUN_THURS.value).otherwise(
        WorkWeek.MON_FRI.value
    )
    max_count = greatest(lit(1), *status_by_column)
    top_status = coalesce(
        *(
            when(col(name) == max_count, status)
            for name, status in status_by_column.items()
        )
    )
    return advisor_counts.withColumns(
        {"work_week": work_week, "absent_status": top_status}
    ).drop(*status_by_column)


def _compute_class_register_coverage(tables: Tables, work_week: str) -> DataFrame:
    """Count the ``enrolled``, ``marked`` and ``unmarked`` students for each lesson.

    Students are indexed within each class so that a lesson's marked students fit in a small bitmap.
    """
    enrolments = order_within_groups(
        reportable_enrolments(tables), ["student_key"], within=["class_id"]
    )
    indexed_enrolments = stage(enrolments.row_number("seat").rows())
    class_sizes = indexed_enrolments.groupBy("class_id").agg(
        count("*").alias("enrolled")
    )
    marks = with_student_key(
        marks_in_window(tables["class_marks"], work_week=work_week)
    )
    marked_index = when(col("status").isNotNull(), col("seat"))
    lessons = (
        salted_join(
            marks.dropna(subset="period"), indexed_enrolments, ENROLMENT_KEYS, "left"
        )
        .groupBy(*LESSON_KEYS, block_index(marked_index))
        .agg(bit_or(coalesce(bit_mask(marked_index), lit(0))).alias("seats"))
        .groupBy(LESSON_KEYS)
        .agg(F.sum(bit_count("seats")).alias("marked"))
    )
    unmarked = (col("enrolled") - col("marked")).alias("unmarked")
    return lessons.join(class_sizes, "class_id").select(
        *LESSON_KEYS, "enrolled", "marked", unmarked
    )


def find_incomplete_class_registers(
    tables: Tables, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Find lessons whose register was started but has no status for some enrolled students."""
    with sized_shuffles(tables["class_marks"]) as finalise:
        return finalise(
            _compute_class_register_coverage(tables, work_week).where(
                col("unmarked") > 0
            )
        )
