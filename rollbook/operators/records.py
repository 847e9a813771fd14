"""Build attendance records by joining reportable marks to the current roster.

The current roster also filters historical marks: those for a former year group, a student without
an advisor, an archived class or a dropped enrolment are excluded. Marks are not deduplicated.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    broadcast,
    col,
    collect_set,
    to_date,
)

from rollbook.functions.dates import between_dates, day_name, is_school_day
from rollbook.functions.statuses import is_absent
from rollbook.functions.text import quoted_summary
from rollbook.operators.joins import fits_broadcast, lookup_join, salted_join
from rollbook.options import ABSENT, PRESENT, Command, WorkWeek
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables

STUDENT_COLUMNS = ("student_id", "student_name", "grade", "grade_num")
STUDENT_DAY_KEYS = ["student_id", "date"]
ENROLMENT_KEYS = ["student_key", "class_id"]
LESSON_KEYS = ["class_id", "date", "period"]
_HOMEROOM_JOIN_KEYS = ["student_key", "year_group_id"]
_SELECTED_DATES_COLUMN = "_chosen_dates"

HOMEROOM_COLUMNS = (
    "student_id",
    "student_name",
    "year_group",
    "homeroom_advisor",
    "grade",
    "grade_num",
    "program",
    "date",
    "day",
    "status",
    "note",
)
CLASS_COLUMNS = (
    "student_id",
    "student_name",
    "class_name",
    "grade",
    "grade_num",
    "program",
    "date",
    "day",
    "period",
    "status",
    "note",
)


def with_student_key(marks: DataFrame) -> DataFrame:
    """Rename ``student_id`` to ``student_key`` to distinguish it from the school number."""
    return marks.withColumnRenamed("student_id", "student_key")


def marks_in_window(
    marks: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    work_week: str = WorkWeek.MON_FRI,
) -> DataFrame:
    """Filter marks to school days from ``start`` to ``end``. The bounds prune partitions."""
    date = col("date")
    return marks.where(between_dates(date, start, end) & is_school_day(date, work_week))


def recorded_marks(marks: DataFrame) -> DataFrame:
    """Return the marks with a non-null status."""
    return marks.where(col("status").isNotNull())


def filter_valid_marks(
    marks: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    work_week: str = WorkWeek.MON_FRI,
) -> DataFrame:
    """Keep marks with a status on the window's school days, and apply :func:`with_student_key`."""
    return with_student_key(
        recorded_marks(marks_in_window(marks, start, end, work_week))
    )


def split_by_absence(
    records: DataFrame, absent_status: str = ABSENT
) -> tuple[DataFrame, DataFrame]:
    """Split records into those marked absent and those with any other status."""
    absent = is_absent(absent_status)
    return records.where(absent), records.where(~absent)


def non_present_marks(records: DataFrame, present_status: str = PRESENT) -> DataFrame:
    """Return the records with a status other than ``present_status``."""
    return records.where(col("status") != present_status)


def with_summary(records: DataFrame) -> DataFrame:
    """Add ``summary``: the status followed by the note in quotes."""
    return records.withColumn("summary", quoted_summary(col("status"), col("note")))


def grade_number(class_grade_number: Column) -> Column:
    """Convert a stored grade to its display number. The school database stores Grade 9 as 10."""
    return class_grade_number - 1


def student_details(students: DataFrame) -> DataFrame:
    """Select student columns, renamed to match the record schema."""
    optional_cols = (
        [_SELECTED_DATES_COLUMN] if _SELECTED_DATES_COLUMN in students.columns else []
    )
    return students.select(
        col("id").alias("student_key"),
        "student_id",
        col("display_name").alias("student_name"),
        col("class_grade").alias("grade"),
        grade_number(col("class_grade_number")).alias("grade_num"),
        "year_group_id",
        col("homeroom_advisor_id").alias("advisor_id"),
        *optional_cols,
    )


def advisor_names(teachers: DataFrame) -> DataFrame:
    """Select teacher IDs and names, renamed to match the record schema."""
    return teachers.select(
        col("id").alias("advisor_id"), col("full_name").alias("homeroom_advisor")
    )


def class_details(classes: DataFrame) -> DataFrame:
    """Select class columns, renamed to match the record schema. Null ``archived`` is inactive."""
    return classes.select(
        col("id").alias("class_id"),
        col("name").alias("class_name"),
        col("program_code").alias("program"),
        col("archived").eqNullSafe(False).alias("is_active"),
    )


def active_classes(classes: DataFrame) -> DataFrame:
    """Return :func:`class_details` for classes where ``archived`` is explicitly false."""
    return class_details(classes).where("is_active").drop("is_active")


def active_memberships(memberships: DataFrame) -> DataFrame:
    """Return the student and class keys of enrolments that have not been soft-deleted."""
    active = memberships.where(col("deleted_at").isNull())
    return active.select(col("user_id").alias("student_key"), "class_id")


def enrolment_states(memberships: DataFrame) -> DataFrame:
    """Compute the active flag ``is_live`` and latest drop date ``last_day`` per student and class."""
    return memberships.groupBy(col("user_id").alias("student_key"), "class_id").agg(
        bool_or(col("deleted_at").isNull()).alias("is_live"),
        F.max(to_date("deleted_at")).alias("last_day"),
    )


def homeroom_roster(
    students: DataFrame, year_groups: DataFrame, teachers: DataFrame
) -> DataFrame:
    """Join students to their year group and advisor, dropping students who lack either."""
    year_group_details = year_groups.select(
        col("id").alias("year_group_id"), col("name").alias("year_group"), "program"
    )
    enriched_students = student_details(students).join(
        year_group_details, "year_group_id"
    )
    return enriched_students.join(advisor_names(teachers), "advisor_id")


def join_homeroom_marks(roster: DataFrame, marks: DataFrame) -> DataFrame:
    """Join marks from :func:`with_student_key` to the roster on student and current year group."""
    return salted_join(marks, roster, _HOMEROOM_JOIN_KEYS)


def join_class_marks(
    students: DataFrame, classes: DataFrame, marks: DataFrame
) -> DataFrame:
    """Join marks from :func:`with_student_key`, or enrolments, to students and active classes."""
    active_class_marks = marks.join(active_classes(classes), "class_id")
    return active_class_marks.join(student_details(students), "student_key")


def enrolled_marks(marks: DataFrame, memberships: DataFrame) -> DataFrame:
    """Filter marks from :func:`with_student_key` to those with an active enrolment.

    The semi join prevents duplicate enrolments from duplicating marks.
    """
    return marks.join(active_memberships(memberships), ENROLMENT_KEYS, "left_semi")


def _join_active_enrolments(tables: Tables, how: str) -> DataFrame:
    """Return distinct active enrolments in active classes, salting skewed school-wide classes."""
    enrolments = active_memberships(tables["memberships"])
    classes = active_classes(tables["classes"])
    return salted_join(enrolments, classes, ["class_id"], how).distinct()


def reportable_enrolments(tables: Tables) -> DataFrame:
    """Return the distinct active enrolments of known students in active classes."""
    enrolments = _join_active_enrolments(tables, "left_semi")
    return enrolments.join(
        student_details(tables["students"]), "student_key", "left_semi"
    )


def filter_to_student_days(tables: Tables, marks: DataFrame) -> Tables:
    """Return tables that produce records only for the school numbers and dates in ``marks``.

    ``marks`` must come from :func:`with_student_key`. Each student's dates are added to the roster
    as an array, whose size is bounded by the calendar. The join that builds records then filters
    out all other dates without an extra shuffle of the marks.
    """
    students = tables["students"]
    days = marks.select("student_key", "date").distinct()
    student_days = days.join(student_details(students), "student_key")
    selected_dates = student_days.groupBy("student_id").agg(
        collect_set("date").alias(_SELECTED_DATES_COLUMN)
    )
    return ChainMap(
        {"students": stage(lookup_join(students, selected_dates, ["student_id"]))},
        tables,
    )


def _as_records(joined: DataFrame, columns: Sequence[str]) -> DataFrame:
    if _SELECTED_DATES_COLUMN in joined.columns:
        joined = joined.where(array_contains(_SELECTED_DATES_COLUMN, col("date")))
    return joined.withColumn("day", day_name("date")).select(*columns)


def homeroom_records(
    tables: Tables,
    start: dt.date | None = None,
    end: dt.date | None = None,
    work_week: str = WorkWeek.MON_FRI,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return one row per reportable homeroom mark. ``extra`` adds IDs, such as ``advisor_id``."""
    roster_tables = [tables[name] for name in ("students", "year_groups", "teachers")]
    roster = homeroom_roster(*roster_tables)
    marks = filter_valid_marks(tables["homeroom_marks"], start, end, work_week)
    # Broadcast explicitly: the planner cannot infer that the roster has at most one row per student.
    if fits_broadcast(*roster_tables):
        records = marks.join(broadcast(roster), _HOMEROOM_JOIN_KEYS)
    else:
        records = join_homeroom_marks(roster, marks)
    return _as_records(records, [*HOMEROOM_COLUMNS, *extra])


def class_records(
    tables: Tables,
    start: dt.date | None = None,
    end: dt.date | None = None,
    work_week: str = WorkWeek.MON_FRI,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Return one row per reportable class mark. ``extra`` adds IDs, such as ``class_id``.

    If the roster tables are small enough to broadcast, the marks are joined to each in turn.
    Otherwise the roster is built first, so the marks are shuffled only once, by student and class.
    This composite join key also avoids skew from school-wide classes.
    """
    students, classes, memberships = (
        tables[name] for name in ("students", "classes", "memberships")
    )
    marks = filter_valid_marks(tables["class_marks"], start, end, work_week)
    if fits_broadcast(students, classes, memberships):
        records = join_class_marks(
            students, classes, enrolled_marks(marks, memberships)
        )
    else:
        enrolments = _join_active_enrolments(tables, "inner")
        roster = enrolments.join(student_details(students), "student_key")
        records = salted_join(marks, roster, ENROLMENT_KEYS)
    return _as_records(records, [*CLASS_COLUMNS, *extra])


RECORDS_OF = {
    Command.HOMEROOM.value: homeroom_records,
    Command.CLASS.value: class_records,
}


def marked_days(records: DataFrame, absent_status: str = ABSENT) -> DataFrame:
    """Aggregate by school number and date, setting ``is_absent`` if any record is absent."""
    days = records.dropna(subset="student_id").groupBy(STUDENT_DAY_KEYS)
    return days.agg(bool_or(is_absent(absent_status)).alias("is_absent"))
