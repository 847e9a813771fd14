"""Mark audits: dropped rows, duplicates, status spelling variants and spot-check sampling."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    translate,
    trim,
    when,
    xxhash64,
)

from rollbook.audits.roster import check_placements
from rollbook.functions.dates import is_school_day
from rollbook.functions.statuses import has_status, is_absent, mark_counts, sum_columns
from rollbook.operators.joins import lookup_join, salted_join
from rollbook.operators.records import (
    ENROLMENT_KEYS,
    class_details,
    with_student_key,
    recorded_marks,
    reportable_enrolments,
    student_details,
)
from rollbook.operators.sequences import order_within_groups
from rollbook.options import ABSENT, IN_SCHOOL, WorkWeek
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables

KEPT = "kept"


def _row_level_drop_reason(work_week: str) -> Column:
    """Return the drop reason that can be determined without a join, or null if there is none."""
    on_weekend = ~is_school_day("date", work_week)
    return when(on_weekend, "weekend").when(col("status").isNull(), "no_status")


def _count_homeroom_drop_reasons(
    tables: Tables, absent_status: str, work_week: str
) -> DataFrame:
    students = check_placements(tables).select(
        "student_key",
        col("year_group_id").alias("own_group"),
        "has_year_group",
        "has_advisor",
    )
    reason = (
        _row_level_drop_reason(work_week)
        .when(col("has_year_group").isNull(), "unknown_student")
        .when(~col("has_year_group"), "no_year_group")
        .when(~col("has_advisor"), "no_advisor")
        .when(col("year_group_id") != col("own_group"), "other_year_group")
        .otherwise(KEPT)
    )
    marks = with_student_key(tables["homeroom_marks"])
    joined = salted_join(marks, stage(students), ["student_key"], "left")
    return joined.groupBy("date", reason.alias("reason")).agg(
        *mark_counts(absent_status)
    )


def _count_class_drop_reasons(
    tables: Tables, absent_status: str, work_week: str
) -> DataFrame:
    """Count class marks by date and drop reason.

    The enrolment join resolves nearly all marks. Only the rest keep their ids for further lookups.
    """
    enrolled = reportable_enrolments(tables).withColumn("outcome", lit(KEPT))
    marks = salted_join(
        with_student_key(tables["class_marks"]), enrolled, ENROLMENT_KEYS, "left"
    )
    unresolved_ids = [
        when(col("outcome").isNull(), col(key)).alias(key) for key in ENROLMENT_KEYS
    ]
    outcome_counts = (
        marks.withColumn(
            "outcome", coalesce(_row_level_drop_reason(work_week), "outcome")
        )
        .groupBy("date", "outcome", *unresolved_ids)
        .agg(*mark_counts(absent_status))
    )
    students = student_details(tables["students"]).select(
        "student_key", lit(True).alias("known")
    )
    reason = (
        when(col("outcome").isNotNull(), col("outcome"))
        .when(col("known").isNull(), "unknown_student")
        .when(col("is_active").isNull(), "unknown_class")
        .when(~col("is_active"), "inactive_class")
        .otherwise("not_enrolled")
    )
    return (
        outcome_counts.join(students, "student_key", "left")
        .join(class_details(tables["classes"]), "class_id", "left")
        .groupBy("date", reason.alias("reason"))
        .agg(*sum_columns("marks", "absent_marks"))
    )


def _union_sources(homeroom_df: DataFrame, class_df: DataFrame) -> DataFrame:
    return class_df.select(lit("class").alias("source"), "*").unionByName(
        homeroom_df.select(lit("homeroom").alias("source"), "*"),
        allowMissingColumns=True,
    )


def dropped_marks(
    tables: Tables, absent_status: str = ABSENT, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Count marks by source, date and the first reason that excludes them from reports."""
    return _union_sources(
        _count_homeroom_drop_reasons(tables, absent_status, work_week),
        _count_class_drop_reasons(tables, absent_status, work_week),
    )


def _union_keyed_marks(homeroom_marks: DataFrame, class_marks: DataFrame) -> DataFrame:
    return _union_sources(
        with_student_key(homeroom_marks).withColumnRenamed(
            "year_group_id", "target_id"
        ),
        with_student_key(class_marks).withColumnRenamed("class_id", "target_id"),
    )


def _find_duplicate_candidates(marks: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return marks with a repeated key hash: all duplicate keys, plus rare hash collisions."""
    hashed = marks.withColumn("key_hash", xxhash64(*key_cols))
    duplicate_hashes = stage(hashed.groupBy("key_hash").count().where(col("count") > 1))
    return salted_join(hashed, duplicate_hashes, ["key_hash"], "left_semi").drop(
        "key_hash"
    )


def find_duplicate_marks(
    homeroom_marks: DataFrame, class_marks: DataFrame
) -> DataFrame:
    """Return each duplicate mark's row count, distinct version count and status conflict flag."""
    key_cols = ["source", "student_key", "target_id", "date", "period"]
    candidates = _find_duplicate_candidates(
        _union_keyed_marks(homeroom_marks, class_marks), key_cols
    )
    versions = candidates.groupBy(*key_cols, "status", "note").count()
    return (
        versions.groupBy(*key_cols)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            (~F.min("status").eqNullSafe(F.max("status"))).alias("status_conflict"),
        )
        .where(col("copies") > 1)
    )


def find_timetable_conflicts(
    class_marks: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Find timetable slots where a student has a status in multiple classes or the period is null.

    A mark with a null period may conflict with any other. If the student attended one of the
    ``classes``, ``excusable_absences`` counts the other classes that marked them absent.
    """
    slot_keys = ["student_key", "date", "period"]
    period_is_null = col("period").isNull()
    marks = with_student_key(recorded_marks(class_marks))
    class_attendance = (
        _find_duplicate_candidates(marks.where(~period_is_null), slot_keys)
        .unionByName(marks.where(period_is_null))
        .groupBy(*slot_keys, "class_id")
        .agg(
            bool_or(is_absent(absent_status)).alias("absent"),
            bool_or(has_status(*IN_SCHOOL)).alias("attended"),
        )
    )
    absence_count = count_if(col("absent") & ~col("attended"))
    slots = class_attendance.groupBy(slot_keys).agg(
        count("*").alias("classes"),
        when(bool_or("attended"), absence_count)
        .otherwise(0)
        .alias("excusable_absences"),
    )
    return slots.where(period_is_null | (col("classes") > 1))


def find_status_variants(
    homeroom_marks: DataFrame, class_marks: DataFrame
) -> DataFrame:
    """List each status with its most frequent spelling, ignoring case and surrounding spaces."""
    is_class_mark = col("source") == "class"
    status_counts = stage(
        _union_keyed_marks(homeroom_marks, class_marks)
        .dropna(subset="status")
        .groupBy("status")
        .agg(
            count_if(~is_class_mark).alias("homeroom_uses"),
            count_if(is_class_mark).alias("class_uses"),
        )
        .withColumn(
            "folded",
            translate(trim("status"), string.ascii_uppercase, string.ascii_lowercase),
        )
    )
    negated_count = -(col("homeroom_uses") + col("class_uses"))
    canonical_spelling = min_by("status", struct(negated_count, "status")).alias(
        "usual_spelling"
    )
    return status_counts.join(
        status_counts.groupBy("folded").agg(canonical_spelling), "folded"
    ).select(*status_counts.columns, "usual_spelling")


def sample_absences(
    records: DataFrame,
    sampling_interval: int = 20,
    seed: int = 0,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Sample one in ``sampling_interval`` absent days per year group, rounding the sample size up.

    Rows with the lowest hashes are selected, so the sample is deterministic for a given seed
    regardless of row order or partitioning.
    """
    key_cols = ["year_group", "student_id", "date"]
    population = stage(
        records.where(is_absent(absent_status)).select(key_cols).dropna().distinct()
    )
    sample_sizes = population.groupBy("year_group").agg(
        count("*").alias("population"),
        ceil(count("*") / sampling_interval).alias("drawn"),
    )
    hashed = population.withColumn("lot", xxhash64(lit(seed), *key_cols))
    ordered = order_within_groups(
        hashed, ["lot", "student_id", "date"], within=["year_group"]
    )
    ranked = lookup_join(
        ordered.row_number("place").rows(), sample_sizes, ["year_group"]
    )
    return ranked.where(col("place") <= col("drawn")).select(
        *key_cols, "population", "drawn"
    )
