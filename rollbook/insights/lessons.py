"""Lesson-skipping and student contact analyses, computed from marks without joining the roster.

A lesson is keyed by class, date and period. Lessons with marks for more than ``max_students`` are
treated as assemblies: shared attendance or absence is uninformative, so they link no students.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    posexplode,
    sort_array,
)

from rollbook.functions.bits import distinct_count_lower_bound
from rollbook.functions.dates import between_dates
from rollbook.functions.statuses import has_status, is_absent
from rollbook.operators.graphs import connected_components, hops_from_sources
from rollbook.operators.joins import lookup_join, salted_join
from rollbook.operators.records import (
    LESSON_KEYS,
    active_classes,
    with_student_key,
    recorded_marks,
)
from rollbook.operators.sequences import with_rank
from rollbook.options import ABSENT, IN_SCHOOL, SICK
from rollbook.sources.folders import stage

MAX_LESSON_STUDENTS = 60


def _filter_in_school_marks(
    class_marks: DataFrame, homeroom_marks: DataFrame
) -> DataFrame:
    """Filter class marks to students who were present or late in homeroom on the same date."""
    in_school_df = (
        homeroom_marks.where(has_status(*IN_SCHOOL))
        .select("student_id", "date")
        .distinct()
    )
    return with_student_key(
        salted_join(class_marks, in_school_df, ["student_id", "date"], "left_semi")
    )


def _find_oversized_lessons(class_marks: DataFrame, max_students: int) -> DataFrame:
    """Find lessons that have marks for more than ``max_students`` distinct students.

    An upper bound (the mark count) and a lower bound both aggregate efficiently before the shuffle
    and classify nearly every lesson. The exact distinct count runs only where they are inconclusive.
    """
    marks = class_marks.dropna(subset="period")
    bounds = marks.groupBy(LESSON_KEYS).agg(
        count("*").alias("at_most"),
        distinct_count_lower_bound(col("student_id")).alias("students"),
    )
    candidates = stage(bounds.where(col("at_most") > max_students).drop("at_most"))
    is_oversized = col("students") > max_students
    unresolved_df = salted_join(
        marks, candidates.where(~is_oversized), LESSON_KEYS, "left_semi"
    )
    exact_counts = unresolved_df.groupBy(LESSON_KEYS).agg(
        count_distinct("student_id").alias("students")
    )
    return stage(candidates.unionByName(exact_counts).where(is_oversized))


def _exclude_oversized_lessons(
    df: DataFrame, class_marks: DataFrame, max_students: int
) -> DataFrame:
    """Return the distinct student-lesson pairs in ``df``, excluding oversized lessons."""
    student_lessons = (
        df.dropna(subset="period").select("student_key", *LESSON_KEYS).distinct()
    )
    return lookup_join(
        student_lessons,
        _find_oversized_lessons(class_marks, max_students),
        LESSON_KEYS,
        "left_anti",
    )


def rank_class_skipping_hotspots(
    class_marks: DataFrame,
    homeroom_marks: DataFrame,
    classes: DataFrame,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Rank each program's active classes by the absence rate of students who were in school."""
    counts = (
        _filter_in_school_marks(recorded_marks(class_marks), homeroom_marks)
        .groupBy("class_id")
        .agg(
            count("*").alias("in_school_marks"),
            count_if(is_absent(absent_status)).alias("skips"),
        )
        .withColumn("skip_rate", col("skips") / col("in_school_marks"))
    )
    class_rates = active_classes(classes).join(counts, "class_id")
    return with_rank(
        class_rates, "skip_rank", ["skip_rate"], within=["program"], direction=desc
    )


def find_skipping_pairs(
    class_marks: DataFrame,
    homeroom_marks: DataFrame,
    min_days: int = 2,
    max_students: int = MAX_LESSON_STUDENTS,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Find pairs of students who skipped the same lesson on at least ``min_days`` dates.

    Oversized lessons are excluded first, so each skip produces fewer than ``max_students`` pairs
    and the cost is linear in the number of skips.
    """
    skips = _filter_in_school_marks(
        class_marks.where(is_absent(absent_status)), homeroom_marks
    )
    lessons = (
        _exclude_oversized_lessons(skips, class_marks, max_students)
        .groupBy(LESSON_KEYS)
        .agg(sort_array(collect_list("student_key")).alias("skippers"))
    )
    remaining_students = F.slice("skippers", col("place") + 2, max_students)
    return (
        lessons.select(
            "date", "skippers", posexplode("skippers").alias("place", "student_a")
        )
        .select("date", "student_a", explode(remaining_students).alias("student_b"))
        .groupBy("student_a", "student_b")
        .agg(
            count("*").alias("shared_lessons"),
            count_distinct("date").alias("shared_days"),
            F.max("date").alias("last_date"),
        )
        .where(col("shared_days") >= min_days)
    )


def find_skipping_groups(pairs: DataFrame) -> DataFrame:
    """Group students into connected components, using :func:`find_skipping_pairs` as edges."""
    components = connected_components(pairs.select("student_a", "student_b"))
    return components.toDF("student_key", "group_key", "group_size")


def compute_illness_contact_hops(
    class_marks: DataFrame,
    homeroom_marks: DataFrame,
    start: dt.date,
    end: dt.date,
    max_students: int = MAX_LESSON_STUDENTS,
) -> DataFrame:
    """Compute shared-lesson hops from each student to one reported sick in the date range."""
    in_range = between_dates(col("date"), start, end)
    sick_df = (
        with_student_key(homeroom_marks)
        .where(in_range & has_status(SICK))
        .select("student_key")
    )
    marks = class_marks.where(in_range)
    attended_df = with_student_key(marks).where(has_status(*IN_SCHOOL))
    return hops_from_sources(
        sick_df,
        _exclude_oversized_lessons(attended_df, marks, max_students),
        LESSON_KEYS,
    )
