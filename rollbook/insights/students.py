"""Per-student absence patterns, keyed by the school-issued ``student_id``.

Window functions run over :func:`rollbook.operators.records.marked_days`, which has one row per
student and date. Partition size is bounded by the calendar, however many marks share a student ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    shiftleft,
    trunc,
    unix_date,
    when,
)

from rollbook.functions.bits import BITS_PER_BLOCK, bit_mask, block_index
from rollbook.functions.dates import school_day_number
from rollbook.functions.statuses import is_absent
from rollbook.functions.text import has_text
from rollbook.operators.records import STUDENT_DAY_KEYS
from rollbook.options import ABSENT, WorkWeek


def compute_running_absence_totals(days: DataFrame) -> DataFrame:
    """Add cumulative counts of marked and absent days, and a rolling 14-day absence count."""
    student_window = Window.partitionBy("student_id").orderBy("day_no")
    cumulative_window = student_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rolling_window = student_window.rangeBetween(-13, Window.currentRow)
    return days.withColumn("day_no", unix_date("date")).select(
        *days.columns,
        count("*").over(cumulative_window).alias("marked_to_date"),
        count_if("is_absent").over(cumulative_window).alias("absent_to_date"),
        count_if("is_absent").over(rolling_window).alias("absent_last_14"),
    )


def find_chronic_absentees(days: DataFrame, rate_denominator: int = 10) -> DataFrame:
    """Find students who missed at least ``1 / rate_denominator`` of their marked days, per month."""
    monthly_totals = days.groupBy(
        "student_id", trunc("date", "month").alias("month_start")
    ).agg(count("*").alias("marked_days"), count_if("is_absent").alias("absent_days"))
    absent = col("absent_days")
    marked = col("marked_days")
    return monthly_totals.where(absent * rate_denominator >= marked).withColumn(
        "absence_rate", absent / marked
    )


def absence_streaks(
    days: DataFrame, min_days: int = 3, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Find streaks of consecutive absent school days. Weekends do not break a streak.

    Uses the gaps-and-islands technique: the school day number minus the absence's row number is
    constant within a streak, so it serves as the grouping key.
    """
    row_number = F.row_number().over(Window.partitionBy("student_id").orderBy("date"))
    return (
        days.where("is_absent")
        .withColumn("run", school_day_number("date", work_week) - row_number)
        .groupBy("student_id", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("school_days"),
        )
        .where(col("school_days") >= min_days)
        .drop("run")
    )


def absence_spell_scores(
    days: DataFrame, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Compute each absentee's Bradford factor: spell count squared, times absent days.

    The score distinguishes frequent short absences, which need follow-up, from a single long
    illness with the same number of days.
    """
    streaks_by_student = absence_streaks(days, min_days=1, work_week=work_week).groupBy(
        "student_id"
    )
    totals = streaks_by_student.agg(
        count("*").alias("spells"),
        F.sum("school_days").alias("absent_days"),
        F.max("school_days").alias("longest_spell"),
    )
    return totals.withColumn(
        "score", col("spells") * col("spells") * col("absent_days")
    )


def find_unexplained_absences(
    homeroom: DataFrame, classes: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Find students with homeroom absences that have no homeroom or class note that day."""
    has_note = has_text(col("note")).alias("noted")
    homeroom_flags = homeroom.select(
        *STUDENT_DAY_KEYS, is_absent(absent_status).alias("absent"), has_note
    )
    class_flags = classes.select(
        *STUDENT_DAY_KEYS, lit(False).alias("absent"), has_note
    )
    absent_days = (
        homeroom_flags.unionByName(class_flags)
        .where("student_id IS NOT NULL AND (absent OR noted)")
        .groupBy(STUDENT_DAY_KEYS)
        .agg(bool_or("absent").alias("absent"), bool_or("noted").alias("noted"))
        .where("absent")
    )
    unexplained_date = when(~col("noted"), col("date"))
    student_totals = absent_days.groupBy("student_id").agg(
        count("*").alias("absent_days"),
        count(unexplained_date).alias("unexplained_days"),
        F.max(unexplained_date).alias("last_unexplained"),
    )
    return student_totals.where(col("unexplained_days") > 0)


def find_top_absentees(
    homeroom: DataFrame, top_n: int = 10, absent_status: str = ABSENT
) -> DataFrame:
    """Find the ``top_n`` students by absent days in each year group. Ties can add extra rows."""
    student_totals = (
        homeroom.where(is_absent(absent_status))
        .dropna(subset=["year_group", "student_id"])
        .groupBy("year_group", "student_id")
        .agg(count_distinct("date").alias("absent_days"))
    )
    # Spark pushes the rank filter down to each task, so only each task's top rows are shuffled.
    rank = F.rank().over(Window.partitionBy("year_group").orderBy(desc("absent_days")))
    return student_totals.withColumn("absence_rank", rank).where(
        col("absence_rank") <= top_n
    )


def classify_partial_days(classes: DataFrame, absent_status: str = ABSENT) -> DataFrame:
    """Classify each student-day with an absence by the order of its missed and attended periods.

    A day's periods are aggregated into bitmasks, so they are shuffled as one row.
    """
    period_bit = bit_mask(col("period"))
    period_masks = (
        classes.dropna(subset=["student_id", "period"])
        .groupBy(*STUDENT_DAY_KEYS, block_index(col("period")))
        .agg(
            bit_or(period_bit).alias("marked"),
            bit_or(when(is_absent(absent_status), period_bit).otherwise(0)).alias(
                "missed"
            ),
        )
    )
    missed_mask = col("missed")
    attended_mask = col("marked") - col("missed")

    def all_bits_precede(early_mask: Column, late_mask: Column) -> Column:
        """Check whether every set bit in ``early_mask`` is below the lowest in ``late_mask``."""
        block_offset = shiftleft("block", BITS_PER_BLOCK)
        lowest_late_bit = when(
            late_mask > 0, block_offset + late_mask.bitwiseAND(-late_mask)
        )
        return F.max(when(early_mask > 0, block_offset + early_mask)) < F.min(
            lowest_late_bit
        )

    pattern = (
        when(F.max(attended_mask) == 0, "whole_day")
        .when(all_bits_precede(missed_mask, attended_mask), "came_late")
        .when(all_bits_precede(attended_mask, missed_mask), "left_early")
        .otherwise("scattered")
    )
    days = period_masks.groupBy(STUDENT_DAY_KEYS).agg(
        F.sum(bit_count("marked")).cast("int").alias("marked_periods"),
        F.sum(bit_count("missed")).cast("int").alias("missed_periods"),
        pattern.alias("pattern"),
    )
    return days.where(col("missed_periods") > 0)
