"""Mark counts per status. "Cumulative" means the report window's total, not a running sum."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, lit, posexplode, when

from rollbook.functions.columns import named, string_array_literal
from rollbook.functions.statuses import has_status, is_absent
from rollbook.operators.pivot import (
    alias_value_columns,
    find_column_by_header,
    densify_cells,
    collect_header_rows,
    key_columns,
    pivot_cells,
    value_columns,
)
from rollbook.operators.records import STUDENT_COLUMNS
from rollbook.operators.sequences import order_within_groups, with_rank
from rollbook.options import ABSENT
from rollbook.session import run_concurrently
from rollbook.sources.folders import stage


def status_counts(
    records: DataFrame, keys: Sequence[str] = STUDENT_COLUMNS
) -> DataFrame:
    """Count ``marks`` per key and status in long format, dropping records with a null key."""
    valid_records = records.dropna(subset=list(keys))
    return valid_records.groupBy(*keys, "status").agg(count("*").alias("marks"))


def collect_statuses(df: DataFrame, absent_status: str = ABSENT) -> list[str]:
    """Collect the distinct statuses, sorted by code point. Always includes ``absent_status``."""
    status_rows = collect_header_rows(df.select("status").distinct().orderBy("status"))
    return sorted({absent_status, *(status for (status,) in status_rows)})


def pivot_statuses(
    counts: DataFrame, keys: Sequence[str], statuses: Sequence[str]
) -> DataFrame:
    """Pivot :func:`status_counts` to one column per status, filling missing counts with 0."""
    headers = {status: status for status in statuses}
    return pivot_cells(counts, keys, col("status"), headers, "marks", missing=0)


def cumulative_status_counts(
    records: DataFrame,
    keys: Sequence[str] = STUDENT_COLUMNS,
    statuses: Sequence[str] | None = None,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Count marks per key with one column per status. ``statuses`` defaults to all in use."""
    counts = status_counts(records, keys)
    if statuses is None:
        counts = stage(counts)
        statuses = collect_statuses(counts, absent_status)
    return pivot_statuses(counts, keys, statuses)


def add_missing_status_columns(
    counts: DataFrame, manual_statuses: Sequence[str]
) -> DataFrame:
    """Append a column of zeros for each of the statuses that has no column yet."""
    existing_headers = {field.metadata["header"] for field in value_columns(counts)}
    headers = {
        status: status for status in manual_statuses if status not in existing_headers
    }
    zeros = [lit(0).cast("long")] * len(headers)
    return counts.select("*", *alias_value_columns(zeros, headers, counts.columns))


def order_by_absences(counts: DataFrame, absent_status: str = ABSENT) -> DataFrame:
    """Sort by absences and then grade, both descending, breaking ties on the other keys."""
    absences = named(find_column_by_header(counts, absent_status))
    return counts.orderBy(absences.desc(), desc("grade_num"), *key_columns(counts))


def rank_by_absences(counts: DataFrame, absent_column: str) -> DataFrame:
    """Add ``sort_rank`` by absences and grade, as in :func:`order_by_absences`. Ties share a rank."""
    return with_rank(counts, "sort_rank", [absent_column, "grade_num"], direction=desc)


def _index_status_columns(counts: DataFrame, always_shown: Sequence[str]) -> DataFrame:
    """Assign ``column_no``: statuses in use and ``always_shown[0]`` first, then the rest in order."""
    required_statuses = counts.sparkSession.range(1, numPartitions=1).select(
        posexplode(string_array_literal(always_shown)).alias("turn", "status")
    )
    statuses = counts.select(lit(0).alias("turn"), "status").union(required_statuses)
    priorities = statuses.groupBy("status").agg(F.min("turn").alias("turn"))
    return (
        order_within_groups(priorities, ["turn", "status"])
        .row_number("column_no")
        .rows()
        .drop("turn")
    )


def ranked_status_cells(
    records: DataFrame, manual_statuses: Sequence[str] = (), absent_status: str = ABSENT
) -> DataFrame:
    """Return a count for every student and status, with ``column_no`` and ``sort_rank``.

    The result is in long format, so there is no limit on the number of statuses.
    """
    counts = stage(status_counts(records))
    absences = F.sum(when(is_absent(absent_status), col("marks")).otherwise(0))
    students = counts.groupBy(*STUDENT_COLUMNS).agg(absences.alias("absences"))
    axis_jobs = {
        "rows": partial(rank_by_absences, students, "absences"),
        "columns": partial(
            _index_status_columns, counts, [absent_status, *manual_statuses]
        ),
    }
    keys = [*STUDENT_COLUMNS, "status"]
    cells = densify_cells(
        *run_concurrently(counts.sparkSession, axis_jobs).values(), counts, keys
    )
    return cells.select(*keys, "marks", col("column_no").cast("int"), "sort_rank")


def count_selected_statuses(
    records: DataFrame, keys: Sequence[str], statuses: Sequence[str]
) -> DataFrame:
    """Count marks with a fixed schema: a lowercase column per given status, plus ``other_marks``."""
    selected_counts = [
        count_if(has_status(status)).alias(status.lower()) for status in statuses
    ]
    other_count = count_if(~has_status(*statuses)).alias("other_marks")
    return (
        records.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(*selected_counts, other_count)
    )
