"""Full-term attendance queries. Each one reads the Parquet tables in ``data_dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollbook.imports.history import build_placement_history
from rollbook.insights import agreement, cohorts, dated, estimates, lessons, students
from rollbook.operators.joins import sized_shuffles
from rollbook.operators.records import (
    split_by_absence,
    class_records,
    homeroom_records,
    marked_days,
)
from rollbook.sources.tables import load_tables


def running_absence_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each student's term-to-date and rolling 14-day absence totals by day."""
    days = marked_days(homeroom_records(load_tables(spark, data_dir)))
    return students.compute_running_absence_totals(days)


def chronic_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who missed at least 10% of their marked days, per month."""
    return students.find_chronic_absentees(
        marked_days(homeroom_records(load_tables(spark, data_dir)))
    )


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find absence streaks of three or more consecutive school days."""
    absences, _ = split_by_absence(homeroom_records(load_tables(spark, data_dir)))
    return students.absence_streaks(marked_days(absences))


def absence_spell_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each absentee's spell count and Bradford factor, which weights frequent spells most."""
    absences, _ = split_by_absence(homeroom_records(load_tables(spark, data_dir)))
    return students.absence_spell_scores(marked_days(absences))


def unexplained_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students with homeroom absences that have no homeroom or class note that day."""
    tables = load_tables(spark, data_dir)
    return students.find_unexplained_absences(
        homeroom_records(tables), class_records(tables)
    )


def top_absentees_by_year_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten students with the most absences in each year group, including ties."""
    return students.find_top_absentees(homeroom_records(load_tables(spark, data_dir)))


def partial_day_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify absences as whole-day, late arrival, early departure or scattered periods."""
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["class_marks"]) as finalize:
        return finalize(students.classify_partial_days(class_records(tables)))


def weekly_grade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly homeroom absence rate for each grade."""
    return cohorts.compute_weekly_grade_trend(
        homeroom_records(load_tables(spark, data_dir))
    )


def period_weekday_absence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each program's lesson absences by period and weekday."""
    return cohorts.compute_period_weekday_absence(
        class_records(load_tables(spark, data_dir))
    )


def attendance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homeroom attendance per advisor, year group, program and for the whole network."""
    return cohorts.compute_attendance_rollup(
        homeroom_records(load_tables(spark, data_dir))
    )


def absence_return_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-day return rate by length of absence so far."""
    return cohorts.absence_return_curve(
        marked_days(homeroom_records(load_tables(spark, data_dir)))
    )


def absence_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a year group's absence and sickness doubled within two weeks."""
    return cohorts.find_absence_spike_days(
        homeroom_records(load_tables(spark, data_dir))
    )


def homeroom_class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of class marks for each homeroom status."""
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["homeroom_marks"], tables["class_marks"]) as finalize:
        homeroom = homeroom_records(tables)
        classes = class_records(tables)
        return finalize(agreement.compute_homeroom_class_agreement(homeroom, classes))


def advisor_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mismatch rate between homeroom and class marks for each advisor."""
    tables = load_tables(spark, data_dir)
    with sized_shuffles(tables["homeroom_marks"], tables["class_marks"]) as finalize:
        homeroom = homeroom_records(tables, extra=["advisor_id"])
        classes = class_records(tables)
        return finalize(
            agreement.compute_advisor_mismatch_rates(
                homeroom, classes, tables["teachers"]
            )
        )


def homeroom_counts_dated_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homeroom marks by the student's year group and advisor as of the mark date."""
    tables = load_tables(spark, data_dir)
    placements = build_placement_history(tables["students"], tables["student_feed"])
    return dated.count_homeroom_marks_by_placement(tables["homeroom_marks"], placements)


def class_counts_dated_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each class's marks by enrolment as of the mark date, and those omitted from reports."""
    return dated.class_counts_dated_enrolment(load_tables(spark, data_dir))


def class_skipping_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank classes by how often students who were in school that morning miss them."""
    tables = load_tables(spark, data_dir)
    marks = tables["class_marks"], tables["homeroom_marks"]
    return lessons.rank_class_skipping_hotspots(*marks, tables["classes"])


def skipping_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of students who repeatedly miss the same lesson while both are in school."""
    tables = load_tables(spark, data_dir)
    return lessons.find_skipping_pairs(tables["class_marks"], tables["homeroom_marks"])


def skipping_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of students who skip lessons together."""
    return lessons.find_skipping_groups(skipping_pairs(spark, data_dir))


def illness_contact_hops(
    spark: SparkSession,
    data_dir: str,
    start_date: dt.date = dt.date(2024, 2, 5),
    end_date: dt.date = dt.date(2024, 2, 9),
) -> DataFrame:
    """Compute each student's hop distance to a sick student via shared lessons in the date range."""
    tables = load_tables(spark, data_dir)
    return lessons.compute_illness_contact_hops(
        tables["class_marks"], tables["homeroom_marks"], start_date, end_date
    )


def approx_absent_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of students who missed lessons per grade by day, week and month."""
    return estimates.absent_students(class_records(load_tables(spark, data_dir)))


def approx_absence_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of students' lesson absence rates per grade."""
    return estimates.estimate_absence_rate_quantiles(
        class_records(load_tables(spark, data_dir))
    )


def approx_frequent_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent notes on lesson absences."""
    return estimates.estimate_frequent_notes(
        load_tables(spark, data_dir)["class_marks"]
    )
