"""Build and publish the homeroom, class and combined reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.imports.merge import import_changes
from rollbook.imports.store import SchoolStore
from rollbook.operators import grids, reconcile
from rollbook.operators.breakdowns import (
    CLASS_STATUS_BREAKDOWN,
    HOMEROOM_STATUS_BREAKDOWN,
)
from rollbook.operators.counts import (
    cumulative_status_counts,
    add_missing_status_columns,
    order_by_absences,
)
from rollbook.operators.joins import union_all
from rollbook.operators.pivot import with_display_names, with_exact_headers
from rollbook.operators.records import class_records, homeroom_records, with_summary
from rollbook.options import Command, ReportOptions, ReportWindow
from rollbook.session import run_concurrently
from rollbook.sources.bundles import Bundle, BundleDraft, write_parquet
from rollbook.sources.csv_files import csv_export, write_spreadsheet_csv
from rollbook.sources.folders import scratch_space, stage
from rollbook.sources.tables import Tables

SHEET_TEXT_COLUMNS = ("student_id",)

_RAW_DATA = "raw_data"
_IMPORT_TABLES_BY_COMMAND = {
    Command.HOMEROOM: ("students", "homeroom_marks"),
    Command.CLASS: ("students", "memberships", "class_marks"),
    Command.COMBINED: ("students", "memberships", "homeroom_marks", "class_marks"),
}


@dataclass(frozen=True)
class Report:
    """A report for one window, holding ``sheets`` or ``tables`` with their source ``records``."""

    command: Command
    window: ReportWindow
    records: DataFrame | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    sheets: Sequence[reconcile.Sheet] = ()

    def publish(self, out_dir: str, format: str = "parquet") -> Bundle:
        """Write to ``<out_dir>/<command>/<start>_<end>``. Sheets are always written as CSV."""
        spark = (self.sheets[0].lines if self.sheets else self.records).sparkSession
        return _publish(
            self, _create_draft(spark, self.command, self.window, out_dir), format
        )


class Published(NamedTuple):
    """A published ``report`` and its output ``bundle``."""

    report: Report
    bundle: Bundle


def _create_draft(
    spark: SparkSession, command: str, window: ReportWindow, out_dir: str
) -> BundleDraft:
    return BundleDraft(spark, f"{out_dir}/{Command(command)}", window.start, window.end)


def _publish(report: Report, draft: BundleDraft, format: str) -> Bundle:
    write_table = {"parquet": write_parquet, "csv": _write_csv}[format]
    writers = {
        name: partial(write_table, with_display_names(df))
        for name, df in report.tables.items()
    }
    writers |= {
        sheet.rule.file_name: partial(_write_sheet, sheet) for sheet in report.sheets
    }
    bundle = draft.publish(writers)
    if grids.CONFLICTS in report.tables:
        grids.warn_of_conflicts(
            report.tables[grids.CONFLICTS], bundle.paths[grids.CONFLICTS]
        )
    return bundle


def _write_csv(table: DataFrame, path: str) -> None:
    csv_export(with_exact_headers(table), path)


def _write_sheet(sheet: reconcile.Sheet, path: str) -> None:
    write_spreadsheet_csv(
        sheet.in_order(), path, SHEET_TEXT_COLUMNS, sheet.headers, tail="slots"
    )


def cumulative_absences(records: DataFrame, options: ReportOptions) -> DataFrame:
    """Return status counts per student, sorted by absences in descending order."""
    counts_df = cumulative_status_counts(records, absent_status=options.absent_status)
    counts_df = add_missing_status_columns(counts_df, options.manual_statuses)
    return order_by_absences(counts_df, options.absent_status)


def _build_summary_tables(
    records: DataFrame,
    options: ReportOptions,
    row_keys: Sequence[str],
    not_present_name: str,
    build_breakdown: Callable[[DataFrame], DataFrame],
) -> dict[str, DataFrame]:
    """Build the four tables common to homeroom and class reports, plus the grid conflicts table."""
    not_present = grids.not_present(records, row_keys, options.present_status)
    absent_days = grids.absent_days(records, row_keys, options.absent_status)
    results = run_concurrently(
        records.sparkSession,
        {
            "cumulative_absences": partial(cumulative_absences, records, options),
            not_present_name: partial(not_present.in_window, options.window),
            "status_breakdown": partial(build_breakdown, records),
            "absent_days": partial(absent_days.in_window, options.window),
        },
    )
    grids_by_name = {name: results[name] for name in (not_present_name, "absent_days")}
    conflicts_df = union_all(
        grid.conflicts.select(lit(name).alias("grid"), "*")
        for name, grid in grids_by_name.items()
    )
    return (
        results
        | {name: grid.table for name, grid in grids_by_name.items()}
        | {grids.CONFLICTS: conflicts_df}
    )


def homeroom_report(tables: Tables, options: ReportOptions) -> Report:
    """Build the per-student counts, status breakdown, and absence and not-present grids."""
    records = stage(homeroom_records(tables, *options.window))
    layout = HOMEROOM_STATUS_BREAKDOWN
    build_breakdown = (
        layout.wide_table if options.advisor_columns else layout.long_table
    )
    summaries = _build_summary_tables(
        records, options, grids.HOMEROOM_ROW_KEYS, "not_present", build_breakdown
    )
    return Report(Command.HOMEROOM, options.window, records, summaries)


def _build_class_report(raw_df: DataFrame, options: ReportOptions) -> Report:
    records = raw_df.drop("summary")
    summaries = _build_summary_tables(
        records,
        options,
        grids.CLASS_ROW_KEYS,
        "non_presents",
        CLASS_STATUS_BREAKDOWN.wide_table,
    )
    return Report(
        Command.CLASS, options.window, records, summaries | {_RAW_DATA: raw_df}
    )


def class_report(tables: Tables, options: ReportOptions) -> Report:
    """Build the four summary tables for class marks, plus the source records as ``raw_data``."""
    return _build_class_report(
        with_summary(stage(class_records(tables, *options.window))), options
    )


def combined_report(tables: Tables, options: ReportOptions) -> Report:
    """Build the two sheets listing days with mismatched homeroom and class marks."""
    window = options.window
    absent_status = options.absent_status
    with scratch_space(tables["students"].sparkSession) as stage_result:
        lessons_df = reconcile.find_mismatched_lessons(
            tables, window, absent_status=absent_status
        )
        days_df = reconcile.render_class_slots(lessons_df)
        if not options.match_date:
            days_df = reconcile.mismatch_homeroom_context(
                days_df.drop(*reconcile.HOMEROOM_CONTEXT),
                homeroom_records(tables, *window),
                absent_status=absent_status,
                same=lit("whole window"),
            )
        return Report(
            Command.COMBINED,
            window,
            sheets=reconcile.build_mismatch_sheets(stage_result(days_df)),
        )


def build_report(command: str, tables: Tables, options: ReportOptions) -> Report:
    """Build the report specified by ``command``."""
    builder = {
        Command.HOMEROOM: homeroom_report,
        Command.CLASS: class_report,
        Command.COMBINED: combined_report,
    }[Command(command)]
    return builder(tables, options)


def publish_report(
    command: str,
    tables: Tables,
    options: ReportOptions,
    out_dir: str,
    format: str = "parquet",
) -> Published:
    """Build the report specified by ``command`` and write it as :meth:`Report.publish` does.

    For a Parquet class report, knowing the output path up front avoids an extra copy of the largest
    table: records are written directly to ``raw_data``, and the other tables are derived from it.
    """
    draft = _create_draft(
        tables["students"].sparkSession, command, options.window, out_dir
    )
    if command == Command.CLASS and format == "parquet":
        raw_df = with_summary(class_records(tables, *options.window))
        staged_df = draft.keep(_RAW_DATA, with_display_names(raw_df))
        report = _build_class_report(staged_df.toDF(*raw_df.columns), options)
    else:
        report = build_report(command, tables, options)
    return Published(report, _publish(report, draft, format))


def import_for_report(
    command: str, store: SchoolStore, feeds: Tables, options: ReportOptions
) -> Tables:
    """Import the roster changes and in-window marks a report needs; return the updated tables."""
    start, end, _ = options.window
    import_changes(
        store, feeds, _IMPORT_TABLES_BY_COMMAND[Command(command)], start, end
    )
    return store.tables()
