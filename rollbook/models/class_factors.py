"""Estimate each class's relative absence rate, adjusted for its students' absence propensity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rollbook.functions.statuses import mark_counts, sum_columns
from rollbook.operators.joins import lookup_join
from rollbook.operators.records import ENROLMENT_KEYS, with_student_key, recorded_marks
from rollbook.options import ABSENT
from rollbook.sources.folders import stage

# Iterations in one query plan reuse shuffles of the counts, but longer plans add planning time.
_ITERATIONS_PER_PLAN = 5


def _fit_factors(counts: DataFrame, key: str, base_rate: float) -> DataFrame:
    """Return the smoothed observed/expected absence ratio per key, with the other ``factor`` fixed."""
    expected = base_rate * F.sum(col("marks") * col("factor"))
    return counts.groupBy(key).agg(
        ((F.sum("absent_marks") + 1) / (expected + 1)).alias("factor")
    )


def adjusted_class_absence(
    class_marks: DataFrame, sweeps: int = 10, absent_status: str = ABSENT
) -> DataFrame:
    """Fit ``P(absence) = base rate x student factor x class factor`` and return the class factors.

    Each of the ``sweeps`` iterations updates the student factors and then the class factors, using
    counts per student and class. Both sets of factors remain distributed DataFrames.
    """
    marks = with_student_key(recorded_marks(class_marks))
    counts = stage(marks.groupBy(ENROLMENT_KEYS).agg(*mark_counts(absent_status)))
    base_rate = counts.agg(F.sum("absent_marks") / F.sum("marks")).first()[0] or 0.0
    totals = counts.groupBy("class_id").agg(*sum_columns("marks", "absent_marks"))
    class_factors = totals.select("class_id", lit(1.0).alias("factor"))
    for iteration in range(1, sweeps + 1):
        student_factors = _fit_factors(
            lookup_join(counts, class_factors, ["class_id"]), "student_key", base_rate
        )
        class_factors = _fit_factors(
            lookup_join(counts, student_factors, ["student_key"]), "class_id", base_rate
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            class_factors = stage(class_factors)
    return totals.join(
        class_factors.withColumnRenamed("factor", "class_factor"), "class_id"
    )
