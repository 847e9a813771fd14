"""Checks for roster issues that exclude a student from reports or merge two students into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, when

from rollbook.operators.joins import lookup_join
from rollbook.operators.records import (
    ENROLMENT_KEYS,
    join_class_marks,
    enrolment_states,
    with_student_key,
    recorded_marks,
    reportable_enrolments,
    student_details,
)
from rollbook.sources.tables import Tables


def _with_exists_flag(
    df: DataFrame, join_key: str, lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows whose ``join_key`` is in ``lookup_df``, a single column of distinct values."""
    flagged_keys = lookup_df.toDF(join_key).withColumn(flag_col, lit(True))
    return lookup_join(df, flagged_keys, [join_key], "left").fillna({flag_col: False})


def check_placements(tables: Tables) -> DataFrame:
    """Return student details with ``has_year_group`` and ``has_advisor`` flags."""
    students = student_details(tables["students"])
    year_group_ids = tables["year_groups"].select("id")
    teacher_ids = tables["teachers"].select("id")
    students = _with_exists_flag(
        students, "year_group_id", year_group_ids, "has_year_group"
    )
    return _with_exists_flag(students, "advisor_id", teacher_ids, "has_advisor")


def find_roster_issues(tables: Tables) -> DataFrame:
    """Return one row per student and ``problem``. Students with no issues are omitted."""
    id_counts = tables["students"].groupBy("student_id").count()
    duplicate_ids = id_counts.where(col("count") > 1).select("student_id")
    enrolled = reportable_enrolments(tables).select("student_key").distinct()
    students = _with_exists_flag(
        check_placements(tables), "student_key", enrolled, "has_class"
    )
    students = _with_exists_flag(students, "student_id", duplicate_ids, "shares_number")
    checks = {
        "no_number": col("student_id").isNull(),
        "shared_number": col("shares_number"),
        "no_name": col("student_name").isNull(),
        "no_grade": col("grade").isNull() | col("grade_num").isNull(),
        "no_year_group": ~col("has_year_group"),
        "no_advisor": ~col("has_advisor"),
        "no_class": ~col("has_class"),
    }
    failed_checks = array(
        *(when(condition, problem) for problem, condition in checks.items())
    )
    issues = students.select(
        "student_key", "student_id", explode(failed_checks).alias("problem")
    )
    return issues.dropna(subset="problem")


def find_enrolment_mismatches(tables: Tables) -> DataFrame:
    """Find mismatches between enrolments and registers for known students and active classes.

    Reports exclude the ``marks`` of students flagged ``never_enrolled`` or ``marked_after_drop``.
    An enrolled student who is ``never_marked`` makes all of the class's registers incomplete.
    """
    grouped_marks = with_student_key(recorded_marks(tables["class_marks"])).groupBy(
        ENROLMENT_KEYS
    )
    counts = grouped_marks.agg(
        count("*").alias("marks"), F.max("date").alias("last_marked")
    )
    is_live = col("is_live")
    last_marked = col("last_marked")
    problem = (
        when(is_live.isNull(), "never_enrolled")
        .when(is_live & last_marked.isNull(), "never_marked")
        .when(~is_live & (last_marked > col("last_day")), "marked_after_drop")
    )
    mismatches = (
        counts.join(enrolment_states(tables["memberships"]), ENROLMENT_KEYS, "full")
        .withColumn("problem", problem)
        .dropna(subset="problem")
        .fillna({"marks": 0})
    )
    enriched = join_class_marks(tables["students"], tables["classes"], mismatches)
    return enriched.select(
        *ENROLMENT_KEYS, "student_id", "class_name", "problem", "marks", "last_marked"
    )
