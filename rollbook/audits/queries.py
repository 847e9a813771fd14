"""Audit queries over the Parquet tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.audits import corrections, marks, registers, roster
from rollbook.operators.records import homeroom_records
from rollbook.sources.tables import load_tables


def dropped_marks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the marks excluded from reports, by reason."""
    return marks.dropped_marks(load_tables(spark, data_dir))


def repeated_marks_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate marks, which inflate counts and cause conflicts in grids."""
    tables = load_tables(spark, data_dir)
    return marks.find_duplicate_marks(tables["homeroom_marks"], tables["class_marks"])


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the statuses in use and their spelling variants."""
    tables = load_tables(spark, data_dir)
    return marks.find_status_variants(tables["homeroom_marks"], tables["class_marks"])


def absence_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 5% sample of each year group's absences to check against paperwork."""
    return marks.sample_absences(homeroom_records(load_tables(spark, data_dir)))


def roster_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster issues that exclude a student from reports or merge two students."""
    return roster.find_roster_issues(load_tables(spark, data_dir))


def enrolment_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students marked in a class without being enrolled, or enrolled but never marked."""
    return roster.find_enrolment_mismatches(load_tables(spark, data_dir))


def unmarked_homeroom_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school days on which a rostered student has no usable homeroom mark."""
    return registers.unmarked_homeroom_days(load_tables(spark, data_dir))


def incomplete_class_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lessons whose register was started but not completed."""
    return registers.find_incomplete_class_registers(load_tables(spark, data_dir))


def untaken_homeroom_registers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school days on which an advisor's entire homeroom is unmarked."""
    return registers.find_missing_homeroom_registers(load_tables(spark, data_dir))


def homeroom_work_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the work week and absent status to use in each homeroom's reports."""
    return registers.infer_homeroom_work_weeks(load_tables(spark, data_dir))


def timetable_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students marked in multiple classes at once, or possibly so due to a null period."""
    return marks.find_timetable_conflicts(load_tables(spark, data_dir)["class_marks"])


def status_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending corrections to stored marks, by old and new status."""
    tables = load_tables(spark, data_dir)
    return corrections.count_status_corrections(tables, feeds=tables)


def register_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from a mark's date to its last update, per year group and class."""
    return corrections.compute_register_timeliness(
        load_tables(spark, data_dir)["mark_feed"]
    )
