"""Backfill weekly status counts per student in a single pass over the marks."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from rollbook.functions.columns import named
from rollbook.functions.dates import (
    SCHOOL_DAYS_PER_WEEK,
    date_literal,
    on_dates,
    week_start,
)
from rollbook.operators.counts import (
    order_by_absences,
    pivot_statuses,
    status_counts,
    collect_statuses,
)
from rollbook.operators.joins import union_all
from rollbook.operators.pivot import (
    find_column_by_header,
    row_total,
    with_display_names,
)
from rollbook.operators.records import RECORDS_OF, STUDENT_COLUMNS
from rollbook.options import ABSENT, WorkWeek
from rollbook.session import run_concurrently
from rollbook.sources.bundles import (
    Bundle,
    list_published_bundles,
    publish_bundle,
    write_parquet,
)
from rollbook.sources.folders import new_work_folder
from rollbook.sources.stored import StoredTable, empty_table
from rollbook.sources.tables import Tables

_TABLE_NAME = "cumulative_absences"
_SUMMARY_SCHEMA = (
    "job string, week_start date, week_end date, "
    "report_rows bigint, marks bigint, absent_marks bigint, absent_rows bigint"
)


def _publish_week(
    counts: StoredTable, week: str, path: str, absent_status: str
) -> Bundle:
    week_counts = counts.read([week])
    pivoted = pivot_statuses(
        week_counts, STUDENT_COLUMNS, collect_statuses(week_counts, absent_status)
    )
    writer = partial(
        write_parquet, with_display_names(order_by_absences(pivoted, absent_status))
    )
    start = dt.date.fromisoformat(week)
    end = start + dt.timedelta(days=SCHOOL_DAYS_PER_WEEK - 1)
    return publish_bundle(counts.spark, {_TABLE_NAME: writer}, path, start, end)


def publish_missing_weeks(
    records: DataFrame,
    path: str,
    work_week: str = WorkWeek.MON_FRI,
    absent_status: str = ABSENT,
) -> list[Bundle]:
    """Publish counts for each week that has records but no bundle yet, and return all bundles.

    A week is complete only once its bundle is committed, so partially written weeks are rerun.
    """
    spark = records.sparkSession
    published = list_published_bundles(spark, path)
    pending_records = records.withColumn(
        "week_start", week_start("date", work_week)
    ).where(~on_dates(col("week_start"), [bundle.start_date for bundle in published]))
    counts = StoredTable(
        spark, new_work_folder(spark, "weekly-counts"), partition_by="week_start"
    )
    counts.replace(status_counts(pending_records, ["week_start", *STUDENT_COLUMNS]))
    jobs = {
        week: partial(_publish_week, counts, week, path, absent_status)
        for week in counts.dates()
    }
    return [*published, *run_concurrently(spark, jobs).values()]


def _summarize_bundle(job: str, bundle: Bundle, absent_status: str) -> DataFrame:
    df = bundle.read(_TABLE_NAME)
    absences = named(find_column_by_header(df, absent_status))
    return df.agg(
        lit(job).alias("job"),
        date_literal(bundle.start_date).alias("week_start"),
        date_literal(bundle.end_date).alias("week_end"),
        count("*").alias("report_rows"),
        F.sum(row_total(df)).alias("marks"),
        F.sum(absences).alias("absent_marks"),
        count_if(absences > 0).alias("absent_rows"),
    )


def backfill_weekly_counts(
    spark: SparkSession,
    tables: Tables,
    out_dir: str,
    work_week: str = WorkWeek.MON_FRI,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Backfill homeroom and class weeks under ``out_dir`` and return one summary row per table."""

    def backfill(job: str) -> list[DataFrame]:
        records = RECORDS_OF[job](tables, work_week=work_week)
        path = f"{out_dir}/weekly-{job}"
        bundles = publish_missing_weeks(records, path, work_week, absent_status)
        return [_summarize_bundle(job, bundle, absent_status) for bundle in bundles]

    results = run_concurrently(
        spark, {job: partial(backfill, job) for job in RECORDS_OF}
    )
    empty_summary = empty_table(spark, StructType.fromDDL(_SUMMARY_SCHEMA))
    return union_all(
        [
            empty_summary,
            *(summary for summaries in results.values() for summary in summaries),
        ]
    )
