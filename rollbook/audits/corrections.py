"""Audits of the mark change feed: status corrections and late register updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, to_date, when

from rollbook.imports.feeds import MARK_KEY, parse_mark_feed
from rollbook.imports.merge import MERGE_SPECS, join_on_key, get_latest_changes
from rollbook.operators.joins import union_all
from rollbook.sources.folders import stage
from rollbook.sources.schemas import MARK_TABLES
from rollbook.sources.tables import Tables


def count_status_corrections(tables: Tables, feeds: Tables) -> DataFrame:
    """Count the stored marks whose status a full import would change, by old and new status.

    For example, many absent-to-late corrections indicate that registers are closed too early.
    """

    def count_table_corrections(table_name: str) -> DataFrame:
        spec = MERGE_SPECS[table_name]
        stored = tables[table_name].select(
            *spec.keys, col("status").alias("old_status")
        )
        latest_changes = get_latest_changes(feeds, table_name).select(
            *spec.keys, col("status").alias("new_status")
        )
        return (
            join_on_key(stored, stage(latest_changes), spec.keys)
            .where(~col("old_status").eqNullSafe(col("new_status")))
            .groupBy(lit(spec.kind).alias("kind"), "old_status", "new_status")
            .agg(count("*").alias("marks"))
        )

    return union_all(map(count_table_corrections, MARK_TABLES))


def compute_register_timeliness(mark_feed: DataFrame) -> DataFrame:
    """Count the marks last updated after their attendance date, per year group or class.

    ``mean_days_late`` and ``most_days_late`` indicate how long reports remain provisional.
    """
    days_late = datediff(F.max(to_date("changed_at")), "date").alias("days_late")
    marks = parse_mark_feed(mark_feed).groupBy(*MARK_KEY).agg(days_late)
    delay = when(col("days_late") > 0, col("days_late"))
    return marks.groupBy("kind", "target_id").agg(
        count("*").alias("marks"),
        count(delay).alias("late_marks"),
        avg(delay).alias("mean_days_late"),
        F.max(delay).alias("most_days_late"),
    )
