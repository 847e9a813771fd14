"""Streaming jobs over homeroom and class marks. The ``roster`` tables are fixed at startup."""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from rollbook.functions.dates import week_start
from rollbook.functions.statuses import is_absent
from rollbook.operators.breakdowns import CLASS_STATUS_BREAKDOWN
from rollbook.operators.counts import count_selected_statuses
from rollbook.operators.joins import sized_shuffles
from rollbook.operators.reconcile import daily_backbone, mismatch_days
from rollbook.operators.records import (
    STUDENT_COLUMNS,
    STUDENT_DAY_KEYS,
    class_records,
    homeroom_records,
)
from rollbook.options import ABSENT, LATE, PRESENT, WorkWeek
from rollbook.sources.folders import scratch_space, stage
from rollbook.sources.stored import StoredTable, collect_distinct_dates
from rollbook.sources.tables import Tables
from rollbook.streaming.live import StreamingTable, merge_counts

_ALERT_SCHEMA = "student_id string, threshold int, reached_on date, raised_in_batch bigint, shard bigint"
_ALERT_SHARDS = 64


def _without_notes(marks: DataFrame) -> DataFrame:
    """Null out ``note`` to avoid reading it. Column pruning does not cross ``foreachBatch``."""
    return marks.withColumn("note", lit(None).cast("string"))


def _homeroom_records(marks: DataFrame, roster: Tables, work_week: str) -> DataFrame:
    return homeroom_records(
        ChainMap({"homeroom_marks": marks}, roster), work_week=work_week
    )


def _class_records(marks: DataFrame, roster: Tables, work_week: str) -> DataFrame:
    return class_records(ChainMap({"class_marks": marks}, roster), work_week=work_week)


def _streaming_counts(
    marks: DataFrame,
    count_batch: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    path: str,
    partition_by: str | None = None,
) -> StreamingTable:
    """Maintain running totals of ``count_batch`` per ``keys`` in the table at ``path``."""
    table = StoredTable(
        marks.sparkSession, path, partition_by, count_batch(marks).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_counts(table, count_batch(batch_df), keys, batch_id)

    return StreamingTable(_without_notes(marks), table, process_batch)


def weekly_counts(
    marks: DataFrame,
    roster: Tables,
    out_dir: str,
    statuses: Sequence[str] = (ABSENT, LATE, PRESENT),
    work_week: str = WorkWeek.MON_FRI,
) -> StreamingTable:
    """Maintain weekly homeroom counts per student: one column per status, plus ``other_marks``."""
    keys = ["week_start", *STUDENT_COLUMNS]

    def count_batch(batch_df: DataFrame) -> DataFrame:
        records = _homeroom_records(batch_df, roster, work_week)
        records_with_week = records.withColumn(
            "week_start", week_start("date", work_week)
        )
        return count_selected_statuses(records_with_week, keys, statuses)

    return _streaming_counts(
        marks, count_batch, keys, f"{out_dir}/weekly_counts", "week_start"
    )


def class_breakdown(
    marks: DataFrame, roster: Tables, out_dir: str, work_week: str = WorkWeek.MON_FRI
) -> StreamingTable:
    """Maintain class mark counts by date, status and grade."""

    def count_batch(batch_df: DataFrame) -> DataFrame:
        return CLASS_STATUS_BREAKDOWN.inner_cells(
            _class_records(batch_df, roster, work_week)
        )

    return _streaming_counts(
        marks, count_batch, CLASS_STATUS_BREAKDOWN.columns, f"{out_dir}/class_breakdown"
    )


def flagged_days(
    homeroom_marks: DataFrame,
    class_marks: DataFrame,
    roster: Tables,
    out_dir: str,
    absent_status: str = ABSENT,
    work_week: str = WorkWeek.MON_FRI,
) -> StreamingTable:
    """Flag the days on which homeroom and class marks disagree, regardless of arrival order.

    Each batch updates the stored counts per student and day. Flags for the affected dates are then
    recomputed from those counts, which retracts any flag that a later mark has resolved.
    """
    spark = homeroom_marks.sparkSession
    all_marks = homeroom_marks.withColumn("in_class", lit(False)).unionByName(
        class_marks.withColumn("in_class", lit(True)), allowMissingColumns=True
    )

    def count_batch(batch_df: DataFrame) -> DataFrame:
        homeroom_df = batch_df.where("NOT in_class").select(homeroom_marks.columns)
        class_df = batch_df.where("in_class").select(class_marks.columns)
        records = _homeroom_records(homeroom_df, roster, work_week)
        return daily_backbone(
            records, _class_records(class_df, roster, work_week), absent_status
        )

    daily_counts = count_batch(all_marks)
    counts_table = StoredTable(
        spark, f"{out_dir}/flagged_days_counts", "date", daily_counts.schema
    )
    flags_table = StoredTable(
        spark, f"{out_dir}/flagged_days", "date", mismatch_days(daily_counts).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with sized_shuffles(batch_df):
            dates = merge_counts(
                counts_table, count_batch(batch_df), STUDENT_DAY_KEYS, batch_id
            )
        flags_table.replace(mismatch_days(counts_table.read(dates)), dates, batch_id)

    return StreamingTable(_without_notes(all_marks), flags_table, process_batch)


def absence_alerts(
    marks: DataFrame,
    roster: Tables,
    out_dir: str,
    thresholds: Sequence[int] = (3, 5, 10),
    absent_status: str = ABSENT,
    work_week: str = WorkWeek.MON_FRI,
) -> StreamingTable:
    """Store an alert, with its batch ID, when a student's absent days reach a threshold.

    A late-arriving mark can change the date a threshold was reached, which updates the alert.
    Only a student's earliest absences affect alerts, so only those are kept as state. The state is
    sharded by a hash of the student ID. Each batch reads only its students' shards and rewrites
    those that change.
    """
    spark = marks.sparkSession
    day_columns = ["shard", "student_id", "reached_on"]

    def get_absent_days(batch_df: DataFrame) -> DataFrame:
        records = _homeroom_records(batch_df, roster, work_week).dropna(
            subset="student_id"
        )
        shard = pmod(xxhash64("student_id"), lit(_ALERT_SHARDS))
        return records.select(shard, *STUDENT_DAY_KEYS).toDF(*day_columns).distinct()

    def merge_earliest_days(
        stored_df: DataFrame, new_df: DataFrame, batch_id: int
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy("student_id").orderBy("reached_on"))
        ranked_df = (
            stored_df.select(day_columns)
            .union(new_df)
            .distinct()
            .withColumn("threshold", rank)
        )
        previous_df = stored_df.drop("shard").withColumnRenamed(
            "reached_on", "stored_on"
        )
        return (
            ranked_df.where(col("threshold") <= max(thresholds))
            .join(previous_df, ["student_id", "threshold"], "left")
            .fillna({"raised_in_batch": batch_id})
        )

    schema = StructType.fromDDL(_ALERT_SCHEMA)
    path = f"{out_dir}/absence_alerts"
    state_table, alerts_table = (
        StoredTable(spark, p, "shard", schema) for p in (f"{path}_days", path)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark):
            new_df = stage(get_absent_days(batch_df))
            state_df = stage(
                merge_earliest_days(
                    state_table.read(collect_distinct_dates(new_df, "shard")),
                    new_df,
                    batch_id,
                )
            )
            has_changed = ~col("reached_on").eqNullSafe(col("stored_on"))
            # Write the state last: until it is committed, a replayed batch finds the same changes.
            for table, df in (
                (alerts_table, state_df.where(state_df.threshold.isin(*thresholds))),
                (state_table, state_df),
            ):
                if shards := collect_distinct_dates(df.where(has_changed), "shard"):
                    table.replace(
                        df.where(df.shard.isin(shards)).select(schema.names), shards
                    )

    return StreamingTable(
        _without_notes(marks.where(is_absent(absent_status))),
        alerts_table,
        process_batch,
    )
