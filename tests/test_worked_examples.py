"""Test audits and analyses on small datasets against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest

from rollbook.audits import queries as audits
from rollbook.insights import queries as insights
from tests.schools import SMALL_SCHOOL, jan
from tests.support import collect_rows

MARKS_WITH_DUPLICATE = [*SMALL_SCHOOL["homeroom_marks"], (3, 2, jan(8), "Present", "")]


@pytest.fixture
def check(spark, school_dir):
    """Assert a query's output rows on the small school dataset, with optional table overrides."""

    def assert_rows(query, expected, **table_overrides):
        assert Counter(
            collect_rows(query(spark, school_dir(**table_overrides)))
        ) == Counter(expected)

    return assert_rows


def make_change_row(change_id, timestamp_parts, kind, day, status):
    return (
        change_id,
        datetime(2024, 1, *timestamp_parts),
        kind,
        1,
        1,
        1,
        str(jan(day)),
        "1",
        status,
        "",
    )


def test_register_without_valid_marks_is_missing_except_on_weekends(check):
    friday_marks = [
        (1, 1, jan(5), "Present", ""),
        (2, 2, jan(5), None, ""),
        (3, 1, jan(5), "Late", ""),
    ]
    monday_marks = [(2, 2, jan(8), "Late", ""), (3, 2, jan(8), "Absent", "")]
    check(
        audits.untaken_homeroom_registers,
        [
            (1, "A. Rivera", jan(8), 1),
            (2, "B. Chen", jan(5), 1),
            (3, "C. Okafor", jan(5), 1),
        ],
        homeroom_marks=friday_marks + monday_marks,
    )


def test_timetable_conflict_requires_multiple_classes_or_null_period(check):
    marks = [
        *(
            (1, 1, 1, "Present"),
            (1, 2, 1, "Absent"),
            (1, 1, 2, "Present"),
            (1, 1, 2, "Absent"),
        ),
        *((2, 1, 1, "Absent"), (2, 2, 1, "Absent"), (3, 1, None, "Late")),
        *((4, 1, 1, "Present"), (4, 2, 1, None)),
    ]
    check(
        audits.timetable_clashes,
        [(1, jan(8), 1, 2, 1), (2, jan(8), 1, 2, 0), (3, jan(8), None, 1, 0)],
        class_marks=[(*mark[:2], jan(8), *mark[2:], "") for mark in marks],
    )


def test_corrections_count_only_latest_changes_that_alter_stored_status(check):
    check(
        audits.status_corrections,
        [("homeroom", "Absent", "Excused", 1), ("class", "Present", None, 1)],
        mark_feed=[
            make_change_row(1, (21,), "homeroom", 8, "Excused"),
            make_change_row(2, (20,), "homeroom", 8, "Late"),
            make_change_row(3, (20,), "homeroom", 9, "Absent"),
            make_change_row(4, (20,), "homeroom", 10, "Late"),
            make_change_row(5, (20,), "class", 8, None),
        ],
    )


def test_register_timeliness_uses_midnight_cutoff(check):
    check(
        audits.register_timeliness,
        [("homeroom", 1, 3, 2, 2.5, 4), ("class", 1, 1, 0, None, None)],
        mark_feed=[
            make_change_row(1, (8, 23, 59, 59), "homeroom", 8, "Late"),
            make_change_row(2, (10, 0, 0, 0), "homeroom", 9, "Late"),
            make_change_row(3, (10, 9), "homeroom", 10, "Late"),
            make_change_row(4, (14, 9), "homeroom", 10, "Absent"),
            make_change_row(5, (8, 9), "class", 8, "Late"),
        ],
    )


def test_mark_on_drop_date_is_not_an_enrolment_mismatch(check):
    dropped_at = datetime(2024, 1, 10)
    check(
        audits.enrolment_mismatches,
        [
            (1, 1, "001", "Math", "never_marked", 0, None),
            (3, 1, "003", "Math", "marked_after_drop", 1, jan(11)),
            (4, 2, "004", "Art", "never_enrolled", 1, jan(12)),
        ],
        memberships=[
            (1, 1, None),
            (1, 3, None),
            (2, 1, dropped_at),
            (3, 1, dropped_at),
        ],
        class_marks=[
            (key, 1 + key // 4, jan(8 + key), 1, "Late", "") for key in (2, 3, 4)
        ],
    )


def test_duplicate_audit_distinguishes_null_from_empty_and_groups_null_periods(check):
    lessons = [(None, "Late"), (None, "late"), (1, "Late"), (1, "Late"), (2, "Late")]
    check(
        audits.repeated_marks_audit,
        [
            ("homeroom", 1, 1, jan(8), None, 2, 2, False),
            ("class", 1, 1, jan(8), None, 2, 2, True),
            ("class", 1, 1, jan(8), 1, 2, 1, False),
        ],
        homeroom_marks=[(1, 1, jan(8), "Late", ""), (1, 1, jan(8), "Late", None)],
        class_marks=[(1, 1, jan(8), *lesson, "") for lesson in lessons],
    )


def test_status_variants_break_ties_by_code_point_and_are_accent_sensitive(check):
    statuses = ["Late", "late ", " LATE", " LATE", "Láte", None]
    check(
        audits.status_spellings,
        [
            ("Late", 1, 1, "late", " LATE"),
            ("late ", 1, 0, "late", " LATE"),
            (" LATE", 2, 0, "late", " LATE"),
            ("Láte", 1, 0, "láte", "Láte"),
        ],
        homeroom_marks=[(1, 1, jan(6), status, "") for status in statuses],
        class_marks=[(1, 1, jan(8), 1, "Late", "")],
    )


def test_roster_audit_reports_each_violation_and_allows_empty_strings(check):
    check(
        audits.roster_integrity_audit,
        [
            (1, "001", "shared_number"),
            *(
                (2, "001", violation)
                for violation in ("shared_number", "no_name", "no_grade")
            ),
            *(
                (5, None, f"no_{field}")
                for field in ("number", "year_group", "advisor", "class")
            ),
        ],
        students=[
            (1, "001", "", "Grade 9", 10, 1, 1),
            (2, "001", None, "Grade 9", None, 1, 1),
            (3, "001 ", "Cy", "", 10, 1, 1),
            (5, None, "Eli", "Grade 9", 10, 9, None),
        ],
    )


def test_dropped_student_mark_counts_toward_register_existence_but_not_completeness(
    check,
):
    expected_math_rows = [
        (1, jan(8), 1, 4, 3, 1),
        (1, jan(8), 3, 4, 1, 3),
        (1, jan(9), 1, 4, 2, 2),
    ]
    check(
        audits.incomplete_class_registers,
        [*expected_math_rows, (2, jan(9), 2, 1, 0, 1)],
    )


def test_absence_expires_from_rolling_window_after_14_days(check):
    day_statuses = [(9, "Absent"), (9, "Late"), (22, "Present"), (23, "Absent")]
    check(
        insights.running_absence_totals,
        [
            ("001", jan(9), True, 1, 1, 1),
            ("001", jan(22), False, 2, 1, 1),
            ("001", jan(23), True, 3, 2, 1),
        ],
        homeroom_marks=[(1, 1, jan(day), status, "") for day, status in day_statuses],
    )


def test_unexplained_absences_exclude_days_with_non_blank_class_note(check):
    check(
        insights.unexplained_absences,
        [("002", 1, 1, jan(5)), ("003", 1, 1, jan(9))],
        class_marks=[*SMALL_SCHOOL["class_marks"], (3, 1, jan(9), 1, "Late", "　")],
    )


def test_top_absentees_include_ties_for_tenth_place(check):
    absent_days = dict(enumerate([3] * 9 + [2, 2, 1]))
    check(
        insights.top_absentees_by_year_group,
        [
            ("Year 9", str(key), absent_days[key], 1 if key < 9 else 10)
            for key in range(11)
        ],
        students=[(key, str(key), "Ari", "Grade 9", 10, 1, 1) for key in absent_days],
        homeroom_marks=[
            (key, 1, jan(8 + day % num_days), "Absent", "")
            for key, num_days in absent_days.items()
            for day in range(4)
        ],
    )


def test_period_absence_counts_duplicate_marks_and_distinct_students(check):
    check(
        insights.period_weekday_absence,
        [
            ("mid", "Monday", 1, 5, 2, 0, 1, 0.4),
            ("mid", "Monday", 2, 1, 0, 1, 0, 0.0),
            ("mid", "Monday", 3, 1, 1, 0, 1, 1.0),
            ("mid", "Tuesday", 1, 2, 2, 0, 2, 1.0),
        ],
        class_marks=[
            *SMALL_SCHOOL["class_marks"],
            *[(2, 1, jan(15), 1, "Absent", "")] * 2,
        ],
    )


def test_rollup_distinguishes_null_advisor_name_from_subtotal(check):
    check(
        insights.attendance_rollup,
        [
            ("advisor", "Middle", "Year 9", "A. Rivera", 1, 2, 2, 1.0),
            ("advisor", "Middle", "Year 10", "B. Chen", 1, 3, 1, 1 / 3),
            ("advisor", "Middle", "Year 10", None, 1, 2, 1, 0.5),
            ("year_group", "Middle", "Year 9", None, 1, 2, 2, 1.0),
            ("year_group", "Middle", "Year 10", None, 2, 5, 2, 0.4),
            ("program", "Middle", None, None, 3, 7, 4, 4 / 7),
            ("network", None, None, None, 3, 7, 4, 4 / 7),
        ],
        teachers=[*SMALL_SCHOOL["teachers"][:2], (3, None)],
    )


def test_absence_spike_requires_at_least_double_the_prior_two_week_rate(check):
    def make_marks(key, present_count):
        baseline_marks = [(8, "Absent"), *[(8, "Present")] * 3]
        current_marks = [*[(22, "Sick")] * 3, *[(22, "Present")] * present_count]
        return [
            (key, key, jan(day), status, "")
            for day, status in baseline_marks + current_marks
        ]

    check(
        insights.absence_spike_days,
        [("Year 9", jan(22), 6, 3, 4, 1)],
        homeroom_marks=make_marks(1, present_count=3) + make_marks(2, present_count=4),
    )


def test_duplicate_mark_increases_pair_count_but_not_day_count(check):
    check(
        insights.homeroom_class_agreement,
        [
            ("Absent", "Absent", 2, 2, 0.5),
            ("Absent", "Late", 1, 1, 0.25),
            ("Absent", "Present", 1, 1, 0.25),
            ("Late", "Absent", 1, 1, 1.0),
            ("Present", "Present", 2, 1, 1.0),
        ],
        homeroom_marks=MARKS_WITH_DUPLICATE,
    )


def test_mismatch_rates_exclude_days_with_duplicate_homeroom_marks(check):
    check(
        insights.advisor_mismatch_rates,
        [(1, "A. Rivera", 2, 1, 0, 0.5), (2, "B. Chen", 1, 0, 1, 1.0)],
        homeroom_marks=MARKS_WITH_DUPLICATE,
    )


def test_skipping_hotspots_include_late_students_and_dropped_classes(check):
    check(
        insights.class_skipping_hotspots,
        [(1, "Math", "mid", 2, 1, 0.5, 2), (2, "Art", "mid", 1, 1, 1.0, 1)],
    )
