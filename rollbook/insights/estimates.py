"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from rollbook.functions.dates import window_start
from rollbook.functions.statuses import (
    absence_rate,
    is_absent,
    mark_counts,
    sum_columns,
)
from rollbook.functions.text import has_text
from rollbook.options import ABSENT, Scope, WorkWeek

# 2**15 HLL registers give a standard error of 0.6% and near-exact counts up to about 3,000.
_DISTINCT_LOG_REGISTERS = 15
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With 3,000 counters, the error in a note's count is below 0.1% of the total note count.
_NOTE_COUNTERS = 3_000
# Merge per-task note sketches into this many groups first, so no single task receives them all.
_MERGE_GROUPS = 256


def absent_students(
    classes: DataFrame, absent_status: str = ABSENT, work_week: str = WorkWeek.MON_FRI
) -> DataFrame:
    """Estimate the distinct students in each grade who missed lessons per day, week and month.

    A single scan builds daily HLL sketches, which are unioned into weekly and monthly ones.
    """
    # Hash first so that an empty student ID is counted; the sketch skips empty strings.
    sketch = hll_sketch_agg(xxhash64("student_id"), _DISTINCT_LOG_REGISTERS)
    daily_sketches = (
        classes.where(is_absent(absent_status))
        .dropna(subset=["student_id", "grade_num"])
        .groupBy("date", "grade_num")
        .agg(count("*").alias("absent_marks"), sketch.alias("sketch"))
    )
    scope_sketches = (
        daily_sketches.withColumn(
            "scope", explode(lit([scope.value for scope in Scope]))
        )
        .withColumn("start_date", window_start(col("date"), col("scope"), work_week))
        .groupBy("scope", "start_date", "grade_num")
        .agg(*sum_columns("absent_marks"), hll_union_agg("sketch").alias("sketch"))
    )
    # Union the sketch with itself to make the estimate independent of insertion order.
    student_count = hll_sketch_estimate(hll_union("sketch", "sketch"))
    return scope_sketches.withColumn("students", student_count).drop("sketch")


def estimate_absence_rate_quantiles(
    classes: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    absent_status: str = ABSENT,
) -> DataFrame:
    """Estimate percentiles of the students' lesson absence rates in each grade."""
    student_counts = (
        classes.dropna(subset=["student_id", "grade_num"])
        .groupBy("grade_num", "student_id")
        .agg(*mark_counts(absent_status))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    grade_quantiles = student_counts.groupBy("grade_num").agg(
        count("*").alias("students"),
        percentile_approx(absence_rate(), fractions, _QUANTILE_ACCURACY).alias("rates"),
    )
    percentile_rates = explode(map_from_arrays(lit(list(percentiles)), "rates"))
    return grade_quantiles.select(
        "*", percentile_rates.alias("percentile", "absence_rate")
    ).select("grade_num", "percentile", "students", "absence_rate")


def estimate_frequent_notes(
    class_marks: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Return the notes that account for about 1% or more of all lesson absence notes.

    The sketch never undercounts, so every note at or above 1% is included and none below 0.9% is.
    """
    notes = class_marks.where(is_absent(absent_status) & has_text(col("note")))
    counters = lit(_NOTE_COUNTERS)
    partial_sketches = (
        notes.withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            count("*").alias("total_notes"),
            call_function("approx_top_k_accumulate", col("note"), counters).alias(
                "sketch"
            ),
        )
    )
    merged = call_function("approx_top_k_combine", col("sketch"), counters).alias(
        "sketch"
    )
    totals_df = partial_sketches.groupBy(lit("all")).agg(
        *sum_columns("total_notes"), merged
    )
    top_notes = call_function("approx_top_k_estimate", col("sketch"), counters)
    return totals_df.select(
        inline(top_notes).alias("note", "marks"), "total_notes"
    ).where(col("marks") * 100 >= col("total_notes"))
