"""Preconfigured entry points for running the report jobs on the Parquet tables in ``data_dir``.

Each entry point publishes to ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``, and returns the published output as a single DataFrame.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.imports.store import SchoolStore
from rollbook.operators.breakdowns import CLASS_STATUS_BREAKDOWN
from rollbook.operators.counts import count_selected_statuses, rank_by_absences
from rollbook.operators.grids import HOMEROOM_ROW_KEYS
from rollbook.operators.joins import union_all
from rollbook.operators.records import STUDENT_COLUMNS
from rollbook.options import (
    ABSENT,
    EXCUSED,
    LATE,
    PRESENT,
    SUSPENDED,
    Command,
    ReportOptions,
)
from rollbook.plans import nightly, reports
from rollbook.plans.backfill import backfill_weekly_counts
from rollbook.plans.cells import bundle_cells, diff_bundles, sheet_records, table_cells
from rollbook.plans.requests import run_requests
from rollbook.sources.bundles import Bundle
from rollbook.sources.folders import scratch_space, new_work_folder
from rollbook.sources.tables import load_tables

STORED_WEEK = ReportOptions(as_of="2024-02-18", manual_statuses=(EXCUSED, SUSPENDED))
IMPORTED_WEEK = replace(STORED_WEEK, as_of="2024-03-01")
WEEK_WITH_CONTEXT = replace(STORED_WEEK, match_date=False)
SUN_THURS_MONTH = ReportOptions(
    "2024-02-24", "monthly", "sun-thurs", absent_status="Away"
)


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_folder(spark, "reports")


def _publish(
    command: Command,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: ReportOptions,
    import_first: bool = False,
) -> reports.Published:
    tables = load_tables(spark, data_dir)
    out_dir = _resolve_output_dir(spark, out_dir)
    if import_first:
        store = SchoolStore(spark, f"{out_dir}/store", tables)
        tables = reports.import_for_report(command, store, tables, options)
    return reports.publish_report(command, tables, options, out_dir)


def _publish_bundle(
    command: Command,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: ReportOptions,
    import_first: bool = False,
) -> Bundle:
    """Publish a report, clean up intermediate data, and return the published bundle."""
    with scratch_space(spark):
        return _publish(command, spark, data_dir, out_dir, options, import_first).bundle


def homeroom_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Publish the four homeroom tables and return their cells."""
    return bundle_cells(
        _publish_bundle(Command.HOMEROOM, spark, data_dir, out_dir, options)
    )


def class_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Publish the five class tables and return their cells."""
    return bundle_cells(
        _publish_bundle(Command.CLASS, spark, data_dir, out_dir, options)
    )


def combined_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Publish the two homeroom/class attendance mismatch sheets and return their CSV records."""
    report, _ = _publish(Command.COMBINED, spark, data_dir, out_dir, options)
    return union_all(map(sheet_records, report.sheets))


def combined_report_window_context(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = WEEK_WITH_CONTEXT,
) -> DataFrame:
    """Publish both mismatch sheets, joining each day to all matching homeroom entries that week."""
    return combined_report(spark, data_dir, out_dir, options)


def monthly_sun_thurs_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = SUN_THURS_MONTH,
) -> DataFrame:
    """Publish a monthly homeroom report for Sunday-to-Thursday schools; return its absence grid."""
    bundle = _publish_bundle(Command.HOMEROOM, spark, data_dir, out_dir, options)
    cells = table_cells(bundle, "absent_days")
    return cells.select(
        *HOMEROOM_ROW_KEYS, col("header").cast("date").alias("date"), "cell"
    )


def import_then_homeroom_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = IMPORTED_WEEK,
) -> DataFrame:
    """Run the import, publish the homeroom report, and return ranked status counts per student."""
    report, _ = _publish(
        Command.HOMEROOM, spark, data_dir, out_dir, options, import_first=True
    )
    counts = count_selected_statuses(
        report.records, STUDENT_COLUMNS, [ABSENT, EXCUSED, LATE, PRESENT]
    )
    return rank_by_absences(counts, "absent")


def import_then_class_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = IMPORTED_WEEK,
) -> DataFrame:
    """Run the import and publish the class report; return its breakdown without totals or zeros."""
    report, _ = _publish(
        Command.CLASS, spark, data_dir, out_dir, options, import_first=True
    )
    return CLASS_STATUS_BREAKDOWN.inner_cells(report.records)


def import_then_combined_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = IMPORTED_WEEK,
) -> DataFrame:
    """Run the import, publish the combined report, and return the remaining mismatched days."""
    report, _ = _publish(
        Command.COMBINED, spark, data_dir, out_dir, options, import_first=True
    )
    return union_all(
        sheet.lines.select(
            lit(sheet.rule.name).alias("report"),
            "date",
            "student_id",
            "hr_summary",
            "total_classes",
            col(sheet.rule.class_count).alias("contradicting_classes"),
        )
        for sheet in report.sheets
    )


def report_differences(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Publish the homeroom report before and after an import and return the changed cells."""
    run = partial(
        _publish_bundle,
        Command.HOMEROOM,
        spark,
        data_dir,
        _resolve_output_dir(spark, out_dir),
        options,
    )
    old_bundle = run()
    new_bundle = run(import_first=True)
    return diff_bundles(old_bundle, new_bundle, options.present_status)


def run_report_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run every request in ``report_requests`` and return the outcome of each."""
    tables = load_tables(spark, data_dir)
    return run_requests(
        tables["report_requests"], tables, _resolve_output_dir(spark, out_dir)
    )


def weekly_report_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the homeroom and class counts for every week and return a summary of each table."""
    return backfill_weekly_counts(
        spark, load_tables(spark, data_dir), _resolve_output_dir(spark, out_dir)
    )


def nightly_report_runs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = IMPORTED_WEEK,
) -> DataFrame:
    """Run the nightly job for each date in the report window and return each run's counts."""
    tables, out_dir = load_tables(spark, data_dir), _resolve_output_dir(spark, out_dir)
    store = SchoolStore(spark, f"{out_dir}/store", tables)
    nightly_runs = [
        nightly.run_nightly_job(
            store, tables, replace(options, as_of=run_date), out_dir
        )
        for run_date in options.window.dates()
    ]
    return nightly.ranked_totals(nightly_runs, options.absent_status)
