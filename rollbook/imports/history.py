"""Build roster history and compute how an import would restate previously issued reports."""

from __future__ import annotations

from collections import ChainMap

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    lead,
    lit,
    struct,
    to_date,
)

from rollbook.functions.dates import week_start
from rollbook.functions.statuses import is_absent
from rollbook.imports.feeds import check_student_changes, is_valid, latest_changes
from rollbook.imports.merge import MERGE_SPECS, upsert, get_latest_changes
from rollbook.operators.joins import union_all
from rollbook.operators.records import homeroom_records
from rollbook.operators.sequences import order_within_groups
from rollbook.options import ABSENT, WorkWeek
from rollbook.session import run_concurrently
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables

ROSTER_VALUES = (
    "student_id",
    "display_name",
    "class_grade",
    "class_grade_number",
    "year_group_id",
    "homeroom_advisor_id",
)


def _union_roster_changes(students: DataFrame, student_feed: DataFrame) -> DataFrame:
    """Union all valid changes with the stored rows, which get a null ``changed_at``."""
    changes = check_student_changes(student_feed).where(is_valid()).drop("verdict")
    return changes.unionByName(students, allowMissingColumns=True)


def student_history(students: DataFrame, student_feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a student's roster entry.

    The stored row is the first version and has a null ``valid_from``; the current version has a
    null ``valid_to``. A change with the same values as the previous version is ignored.
    """
    entries = latest_changes(
        _union_roster_changes(students, student_feed), ["id", "changed_at"]
    )
    tracked_values = struct(*ROSTER_VALUES)
    versions = (
        order_within_groups(
            entries, ["changed_at"], within=["id"], direction=asc_nulls_first
        )
        .previous("before", tracked_values)
        .where(~col("before").eqNullSafe(tracked_values))
        .row_number("version_no")
        .following("valid_to", col("changed_at"))
    )
    return versions.rows().select(
        "id",
        col("version_no").cast("int"),
        *ROSTER_VALUES,
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def build_placement_history(students: DataFrame, student_feed: DataFrame) -> DataFrame:
    """Return each student's year group and advisor per ``[first_day, next_day)`` interval.

    Only the latest change of each day applies, so a student has at most one row per date. A null
    bound means the interval is open-ended.
    """
    entries = _union_roster_changes(students, student_feed).select(
        "change_id",
        "changed_at",
        col("id").alias("student_key"),
        to_date("changed_at").alias("first_day"),
        "year_group_id",
        col("homeroom_advisor_id").alias("advisor_id"),
    )
    daily_df = latest_changes(entries, ["student_key", "first_day"]).drop(
        "change_id", "changed_at"
    )
    student_window = Window.partitionBy("student_key").orderBy("first_day")
    return daily_df.withColumn("next_day", lead("first_day").over(student_window))


def compute_import_restatement(
    tables: Tables,
    feeds: Tables,
    absent_status: str = ABSENT,
    work_week: str = WorkWeek.MON_FRI,
) -> DataFrame:
    """Return before and after homeroom counts for student-weeks that a full import would change."""

    def apply_changes(name: str) -> DataFrame:
        return upsert(
            tables[name], stage(get_latest_changes(feeds, name)), MERGE_SPECS[name].keys
        )

    merged_tables = run_concurrently(
        tables["students"].sparkSession,
        {
            "students": lambda: stage(apply_changes("students")),
            "homeroom_marks": lambda: apply_changes("homeroom_marks"),
        },
    )
    combined_df = union_all(
        homeroom_records(snapshot, work_week=work_week).withColumn(
            "after", lit(is_after)
        )
        for is_after, snapshot in (
            (False, tables),
            (True, ChainMap(merged_tables, tables)),
        )
    )
    after = col("after")
    absent = is_absent(absent_status)
    return (
        combined_df.dropna(subset="student_id")
        .groupBy(week_start("date", work_week).alias("week_start"), "student_id")
        .agg(
            count_if(~after).alias("marks_before"),
            count_if(after).alias("marks_after"),
            count_if(absent & ~after).alias("absent_before"),
            count_if(absent & after).alias("absent_after"),
        )
        .where("marks_before != marks_after OR absent_before != absent_after")
    )
