"""Test that Sunday-Thursday results match Monday-Friday results when dates shift back a day."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

import pytest
from pyspark.sql.functions import date_add

from rollbook import WorkWeek, load_tables
from rollbook.audits.marks import dropped_marks
from rollbook.audits.registers import infer_homeroom_work_weeks, unmarked_homeroom_days
from rollbook.imports.history import build_placement_history, compute_import_restatement
from rollbook.insights import cohorts, dated, estimates, students
from rollbook.models.absence_risk import risk_features
from rollbook.operators.records import class_records, homeroom_records, marked_days
from rollbook.session import run_concurrently
from rollbook.streaming import marks
from rollbook.streaming.live import read_stream
from tests.schools import jan, generate_dirty_school
from tests.support import assert_same_table, collect_rows, write_tables


@pytest.fixture(scope="module")
def assert_alike(spark, tmp_path_factory):
    """Compare ``job(data_dir, work_week)`` on a school's data and a copy shifted back one day."""
    school = generate_dirty_school(seed=7) | {"mark_feed": []}
    shifted_school = {
        name: [
            [v - timedelta(days=1) if isinstance(v, date) else v for v in row]
            for row in rows
        ]
        for name, rows in school.items()
    }
    data_dirs = {
        work_week: write_tables(tmp_path_factory.mktemp("school"), tables)
        for work_week, tables in {
            WorkWeek.MON_FRI: school,
            WorkWeek.SUN_THURS: shifted_school,
        }.items()
    }

    def assert_equivalent_results(job):
        jobs = {
            work_week: partial(job, data_dir, work_week)
            for work_week, data_dir in data_dirs.items()
        }
        mon_fri_df, sun_thurs_df = run_concurrently(spark, jobs).values()
        realigned_date_cols = {
            name: date_add(name, 1)
            for name, dtype in sun_thurs_df.dtypes
            if dtype == "date"
        }
        expected = mon_fri_df.toArrow()
        assert expected.num_rows > 0
        assert_same_table(sun_thurs_df.withColumns(realigned_date_cols), expected)

    return assert_equivalent_results


def grade_trend(tables, work_week):
    records_df = homeroom_records(tables, work_week=work_week)
    return cohorts.compute_weekly_grade_trend(records_df, work_week=work_week)


def weekly_absentees(tables, work_week):
    records_df = class_records(tables, work_week=work_week)
    return estimates.absent_students(records_df, work_week=work_week).where(
        "scope = 'weekly'"
    )


def restated_weeks(tables, work_week):
    return compute_import_restatement(tables, feeds=tables, work_week=work_week)


def counts_by_placement(tables, work_week):
    placements_df = build_placement_history(tables["students"], tables["student_feed"])
    return dated.count_homeroom_marks_by_placement(
        tables["homeroom_marks"], placements_df, work_week
    )


@pytest.mark.parametrize(
    "analysis",
    [
        dropped_marks,
        unmarked_homeroom_days,
        restated_weeks,
        dated.class_counts_dated_enrolment,
        counts_by_placement,
        grade_trend,
        weekly_absentees,
    ],
)
def test_table_analyses_match_across_work_weeks(spark, assert_alike, analysis):
    assert_alike(
        lambda data_dir, work_week: analysis(
            load_tables(spark, data_dir), work_week=work_week
        )
    )


@pytest.mark.parametrize(
    "analysis",
    [
        students.absence_streaks,
        students.absence_spell_scores,
        cohorts.absence_return_curve,
        risk_features,
    ],
)
def test_marked_day_analyses_match_across_work_weeks(spark, assert_alike, analysis):
    def job(data_dir, work_week):
        records_df = homeroom_records(load_tables(spark, data_dir), work_week=work_week)
        return analysis(marked_days(records_df), work_week=work_week)

    assert_alike(job)


@pytest.mark.parametrize(
    ("live_table", "registers"),
    [
        (marks.weekly_counts, ["homeroom_marks"]),
        (marks.absence_alerts, ["homeroom_marks"]),
        (marks.class_breakdown, ["class_marks"]),
        (marks.flagged_days, ["homeroom_marks", "class_marks"]),
    ],
)
def test_streaming_results_match_across_work_weeks(
    spark, assert_alike, out_dir, live_table, registers
):
    def job(data_dir, work_week):
        streams = [read_stream(spark, data_dir, name) for name in registers]
        roster = load_tables(spark, data_dir)
        return live_table(
            *streams, roster, f"{out_dir}/{work_week}", work_week=work_week
        ).catch_up()

    assert_alike(job)


def test_infers_homeroom_work_week_and_absent_status_from_marks(school):
    sunday_marks = [(1, 1, jan(7), "Away", ""), (1, 1, jan(14), "Away", "")]
    friday_outlier = (1, 1, jan(12), "Absent", "")
    present_mark = (2, 2, jan(8), "Present", "")
    inferred_df = infer_homeroom_work_weeks(
        school(homeroom_marks=[*sunday_marks, friday_outlier, present_mark])
    )
    assert sorted(
        collect_rows(inferred_df.select("advisor_id", "work_week", "absent_status"))
    ) == [
        (1, "sun-thurs", "Away"),
        (2, "mon-fri", None),
    ]
