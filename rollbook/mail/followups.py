"""Build teacher follow-ups for mismatched and incomplete attendance registers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, nvl2

from rollbook.audits.registers import find_incomplete_class_registers
from rollbook.functions.dates import week_start
from rollbook.functions.statuses import sum_columns
from rollbook.mail.addresses import get_class_teachers, with_recipients
from rollbook.operators.joins import lookup_join, sized_shuffles
from rollbook.operators.reconcile import MISMATCH_DAY_KEYS, find_mismatched_registers
from rollbook.options import ABSENT, ALL_DATES, ReportWindow, WorkWeek
from rollbook.sources.tables import Tables


def build_mismatch_followups(
    tables: Tables, window: ReportWindow = ALL_DATES, absent_status: str = ABSENT
) -> DataFrame:
    """Return a row per mismatched student-day and responsible person, with a ``lessons`` count.

    The student's ``advisor`` is responsible for all mismatched lessons, and a ``class_teacher`` for
    those in their own classes. Lessons in classes without a teacher share an ``unassigned`` row.
    """
    homeroom_mismatches, lesson_mismatches = find_mismatched_registers(
        tables, window, absent_status
    )
    advisor_followups = homeroom_mismatches.withColumnRenamed(
        "advisor_id", "teacher_id"
    )
    teacher_followups = (
        lookup_join(lesson_mismatches, get_class_teachers(tables), ["class_id"], "left")
        .groupBy(*MISMATCH_DAY_KEYS, "teacher_id")
        .agg(*sum_columns("lessons"))
        .withColumn("role", nvl2("teacher_id", lit("class_teacher"), lit("unassigned")))
    )
    followups = advisor_followups.withColumn("role", lit("advisor")).unionByName(
        teacher_followups
    )
    return with_recipients(followups, tables["teacher_contacts"]).select(
        "report", "date", "student_id", "role", "teacher_id", "recipients", "lessons"
    )


def build_register_reminders(
    tables: Tables, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Aggregate partially completed registers by class teacher and week.

    Co-teachers are each reminded of a shared lesson. Classes without a teacher share a row whose
    ``teacher_id`` is null.
    """
    with sized_shuffles(tables["class_marks"]) as finalize:
        by_class = (
            find_incomplete_class_registers(tables, work_week)
            .groupBy("class_id", week_start("date", work_week).alias("week_start"))
            .agg(
                count("*").alias("lessons"),
                *sum_columns("unmarked"),
                F.min("date").alias("date"),
            )
        )
        by_teacher = (
            lookup_join(by_class, get_class_teachers(tables), ["class_id"], "left")
            .groupBy("week_start", "teacher_id")
            .agg(
                count("*").alias("class_count"),
                *sum_columns("lessons", "unmarked"),
                F.min("date").alias("first_date"),
            )
        )
        return finalize(with_recipients(by_teacher, tables["teacher_contacts"]))
