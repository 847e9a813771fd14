"""Point-in-time counts using the roster as of each mark's date. Reports use the current roster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from rollbook.functions.statuses import mark_counts
from rollbook.operators.joins import salted_join
from rollbook.operators.records import (
    ENROLMENT_KEYS,
    class_details,
    enrolment_states,
    join_homeroom_marks,
    student_details,
    filter_valid_marks,
)
from rollbook.options import ABSENT, WorkWeek
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables


def count_homeroom_marks_by_placement(
    homeroom_marks: DataFrame, placements: DataFrame, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Count marks by year group, advisor and status, using the placement as of each mark's date.

    ``placements`` is the output of :func:`rollbook.imports.history.build_placement_history`.
    """
    date = col("date")
    has_started = col("first_day").isNull() | (col("first_day") <= date)
    has_not_ended = col("next_day").isNull() | (date < col("next_day"))
    marks = filter_valid_marks(homeroom_marks, work_week=work_week)
    joined_df = join_homeroom_marks(stage(placements), marks)
    grouped = joined_df.where(has_started & has_not_ended).groupBy(
        "year_group_id", "advisor_id", "status"
    )
    return grouped.agg(count("*").alias("marks"))


def class_counts_dated_enrolment(
    tables: Tables, absent_status: str = ABSENT, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Count marks per class for students who were enrolled on the mark's date.

    ``hidden_marks`` counts those now excluded from reports because the enrolment has since been
    dropped or the class archived.
    """
    students = student_details(tables["students"])
    enrolments = enrolment_states(tables["memberships"]).join(
        students, "student_key", "left_semi"
    )
    counts = (
        salted_join(
            filter_valid_marks(tables["class_marks"], work_week=work_week),
            enrolments,
            ENROLMENT_KEYS,
        )
        .where(col("is_live") | (col("date") <= col("last_day")))
        .groupBy("class_id")
        .agg(*mark_counts(absent_status), count_if(~col("is_live")).alias("dropped"))
    )
    hidden_count = when(col("is_active"), col("dropped")).otherwise(col("marks"))
    return counts.join(class_details(tables["classes"]), "class_id").select(
        "class_id",
        "class_name",
        "marks",
        "absent_marks",
        hidden_count.alias("hidden_marks"),
    )
