"""Report queries over the whole term, each reading the Parquet tables in ``data_dir``.

Reports with data-dependent columns are returned in long format, so their schema is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import week_start
from rollbook.functions.text import status_note
from rollbook.operators import breakdowns, calendar, counts, grids, reconcile, records
from rollbook.operators.joins import sized_shuffles, union_all
from rollbook.options import ABSENT, EXCUSED, LATE, PRESENT, SUSPENDED
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import csv_export, read_csv
from rollbook.sources.folders import new_work_folder
from rollbook.sources.schemas import DISPLAY_NAMES
from rollbook.sources.stored import StoredTable, write_version
from rollbook.sources.tables import load_tables


def school_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar for both work weeks over the date range of the marks."""
    tables = load_tables(spark, data_dir)
    return calendar.build_calendar_from_marks(
        tables["homeroom_marks"], tables["class_marks"]
    )


def report_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every possible report window with the number of homeroom marks it covers."""
    return calendar.compute_window_coverage(
        load_tables(spark, data_dir)["homeroom_marks"]
    )


def homeroom_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students eligible for homeroom reports, including those without marks."""
    tables = load_tables(spark, data_dir)
    roster = records.homeroom_roster(
        tables["students"], tables["year_groups"], tables["teachers"]
    )
    placement_columns = ["year_group", "program", "advisor_id", "homeroom_advisor"]
    return roster.select("student_key", *records.STUDENT_COLUMNS, *placement_columns)


def homeroom_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable homeroom marks, enriched with roster details."""
    return records.homeroom_records(load_tables(spark, data_dir))


def class_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reportable lesson marks, enriched with student and class details."""
    return records.class_records(load_tables(spark, data_dir))


def records_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the class records as plain CSV and read the files back as a DataFrame."""
    path = out_dir or new_work_folder(spark, "class-records-csv")
    export_df = records.with_summary(class_records(spark, data_dir))
    display_df = export_df.withColumnsRenamed(DISPLAY_NAMES)
    version_path = write_version(spark, path, partial(csv_export, display_df))
    return read_csv(spark, version_path, display_df.schema).toDF(*export_df.columns)


def homeroom_cumulative_absences(
    spark: SparkSession,
    data_dir: str,
    manual_statuses: Sequence[str] = (EXCUSED, SUSPENDED),
) -> DataFrame:
    """Count homeroom marks per student and status, ranked by absences."""
    return counts.ranked_status_cells(
        homeroom_records(spark, data_dir), manual_statuses
    )


def class_cumulative_absences(
    spark: SparkSession,
    data_dir: str,
    manual_statuses: Sequence[str] = (EXCUSED, SUSPENDED),
) -> DataFrame:
    """Count lesson marks per student and status, ranked by absences."""
    return counts.ranked_status_cells(class_records(spark, data_dir), manual_statuses)


def status_counts_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lesson marks per class and grade for five fixed statuses, ranked by absences."""
    class_counts = counts.count_selected_statuses(
        class_records(spark, data_dir),
        keys=["class_name", "program", "grade", "grade_num"],
        statuses=[ABSENT, EXCUSED, LATE, PRESENT, SUSPENDED],
    )
    return counts.rank_by_absences(class_counts, "absent")


def status_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count marks by status and grade, with totals, separately for homeroom and classes."""
    loaders = {"homeroom": homeroom_records, "class": class_records}
    cells_by_source = run_concurrently(
        spark,
        {
            source: partial(
                breakdowns.STATUS_BY_GRADE.all_numbered_cells, load(spark, data_dir)
            )
            for source, load in loaders.items()
        },
    )
    return union_all(
        cells.select(lit(source).alias("source"), "*")
        for source, cells in cells_by_source.items()
    )


def homeroom_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homeroom marks by date, status, grade and advisor, omitting zero counts."""
    return breakdowns.HOMEROOM_STATUS_BREAKDOWN.numbered_cells(
        homeroom_records(spark, data_dir)
    )


def class_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lesson marks by date, status and grade, including zero counts."""
    return breakdowns.CLASS_STATUS_BREAKDOWN.all_numbered_cells(
        class_records(spark, data_dir)
    )


def _weekly_grids(entries: grids.GridEntries, out_dir: str | None) -> DataFrame:
    grid = entries.by_weekday()
    spark = grid.table.sparkSession
    conflicts = StoredTable(
        spark, f"{out_dir or new_work_folder(spark, 'grid')}/{grids.CONFLICTS}"
    )
    conflicts.replace(grid.conflicts)
    grids.warn_of_conflicts(conflicts.read(), conflicts.path)
    return grid.table


def homeroom_absent_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build weekly grids of homeroom absences, writing cells with multiple records to ``out_dir``."""
    entries = grids.absent_days(
        homeroom_records(spark, data_dir), grids.HOMEROOM_ROW_KEYS
    )
    return _weekly_grids(entries, out_dir)


def class_absent_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build weekly grids of missed lessons, writing cells with multiple records to ``out_dir``."""
    entries = grids.absent_days(class_records(spark, data_dir), grids.CLASS_ROW_KEYS)
    return _weekly_grids(entries, out_dir)


def homeroom_not_present(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build grids like :func:`homeroom_absent_days` for every status except ``Present``."""
    entries = grids.not_present(
        homeroom_records(spark, data_dir), grids.HOMEROOM_ROW_KEYS
    )
    return _weekly_grids(entries, out_dir)


def class_non_presents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build grids like :func:`class_absent_days` for every status except ``Present``."""
    entries = grids.not_present(class_records(spark, data_dir), grids.CLASS_ROW_KEYS)
    return _weekly_grids(entries, out_dir)


def daily_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count absent and non-absent marks per student and day, for homeroom and for classes."""
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["homeroom_marks"], tables["class_marks"]) as materialize:
        homeroom = records.homeroom_records(tables)
        classes = records.class_records(tables)
        return materialize(reconcile.daily_backbone(homeroom, classes))


def _load_mismatched_lessons(
    spark: SparkSession, data_dir: str, rule: reconcile.MismatchRule
) -> DataFrame:
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["homeroom_marks"], tables["class_marks"]) as materialize:
        mismatches = reconcile.find_mismatched_lessons(tables, rules=[rule])
        lessons = materialize(reconcile.assign_class_slots(mismatches))
    text = status_note(col("status"), col("note")).alias("status_note")
    return lessons.select(*reconcile.day_columns(rule), "slot_no", "class_name", text)


def absent_in_homeroom_but_in_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lessons students attended on days they were marked absent in homeroom."""
    return _load_mismatched_lessons(spark, data_dir, reconcile.ABSENT_BUT_IN_CLASS)


def in_homeroom_but_absent_from_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lessons students missed on days they were not marked absent in homeroom."""
    return _load_mismatched_lessons(spark, data_dir, reconcile.IN_BUT_ABSENT_FROM_CLASS)


def mismatch_week_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each mismatched day to the student's homeroom entries of the same kind for that week."""
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["homeroom_marks"], tables["class_marks"]) as materialize:
        days = reconcile.flagged_days(tables)
        homeroom = records.homeroom_records(tables)
        context = materialize(
            reconcile.mismatch_homeroom_context(days, homeroom, same=week_start("date"))
        )
    return context.select(
        "report",
        "date",
        "student_id",
        *reconcile.HOMEROOM_CONTEXT,
        "total_classes",
        "contradicting_classes",
    )
