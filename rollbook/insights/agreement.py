"""Measure agreement between homeroom and class attendance records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rollbook.functions.statuses import sum_columns
from rollbook.operators.reconcile import DAY_COUNTS, union_with_count_columns
from rollbook.operators.records import STUDENT_DAY_KEYS, advisor_names
from rollbook.options import ABSENT


def _count_daily_statuses(records: DataFrame, prefix: str) -> DataFrame:
    status = col("status").alias(f"{prefix}_status")
    grouped = records.dropna(subset="student_id").groupBy(*STUDENT_DAY_KEYS, status)
    return grouped.agg(count("*").alias(f"{prefix}_marks"))


def compute_homeroom_class_agreement(
    homeroom: DataFrame, classes: DataFrame
) -> DataFrame:
    """Cross-tabulate homeroom statuses against class statuses for the same student and day.

    Pairs are counted by multiplying the daily counts from each side, without materializing them.
    """
    daily_counts = _count_daily_statuses(homeroom, "homeroom").join(
        _count_daily_statuses(classes, "class"), STUDENT_DAY_KEYS
    )
    crosstab_df = daily_counts.groupBy("homeroom_status", "class_status").agg(
        F.sum(col("homeroom_marks") * col("class_marks")).alias("pairs"),
        count("*").alias("student_days"),
    )
    total_pairs = F.sum("pairs").over(Window.partitionBy("homeroom_status"))
    return crosstab_df.withColumn("share", col("pairs") / total_pairs)


def compute_advisor_mismatch_rates(
    homeroom: DataFrame,
    classes: DataFrame,
    teachers: DataFrame,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Compute the mismatch rate between homeroom and class marks for each advisor.

    ``homeroom`` must include ``advisor_id``. Only student-days with exactly one homeroom record and
    at least one class record are compared.
    """
    student_days = (
        union_with_count_columns(homeroom, classes, absent_status)
        .groupBy(STUDENT_DAY_KEYS)
        .agg(*sum_columns(*DAY_COUNTS), F.max("advisor_id").alias("advisor_id"))
        .where("homeroom_absent + homeroom_not_absent = 1")
        .where("classes_absent + classes_not_absent > 0")
    )
    absent = col("homeroom_absent") == 1
    counts = student_days.groupBy("advisor_id").agg(
        count("*").alias("compared_days"),
        count_if(absent & (col("classes_not_absent") > 0)).alias("absent_but_in_class"),
        count_if(~absent & (col("classes_absent") > 0)).alias("in_but_absent"),
    )
    rate = (col("absent_but_in_class") + col("in_but_absent")) / col("compared_days")
    return (
        advisor_names(teachers)
        .join(counts, "advisor_id")
        .withColumn("mismatch_rate", rate)
    )
