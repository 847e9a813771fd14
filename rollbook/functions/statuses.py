"""Predicates and aggregates on the ``status`` column. Statuses are always matched exactly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rollbook.options import ABSENT


def has_status(*statuses: str) -> Column:
    """Check whether the mark has one of the given statuses."""
    return col("status").isin(*statuses)


def is_absent(absent_status: str = ABSENT) -> Column:
    """Check whether the status is ``absent_status``. ``Late`` and ``Excused`` are not absences."""
    return col("status") == absent_status


def mark_counts(absent_status: str = ABSENT) -> list[Column]:
    """Return the ``marks`` and ``absent_marks`` count aggregates."""
    return [
        count("*").alias("marks"),
        count_if(is_absent(absent_status)).alias("absent_marks"),
    ]


def absence_rate() -> Column:
    """Compute the fraction of absent marks from the :func:`mark_counts` columns."""
    return col("absent_marks") / col("marks")


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in columns]
