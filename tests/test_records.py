from __future__ import annotations

import pytest

from rollbook import ReportOptions, load_tables
from rollbook.operators.records import class_records, homeroom_records
from tests.schools import SMALL_SCHOOL, jan
from tests.support import assert_same_table, collect_rows

WEEK_WINDOW = ReportOptions(jan(14)).window


def test_homeroom_records_use_current_roster(school):
    records_df = homeroom_records(school(), *WEEK_WINDOW)
    assert sorted(collect_rows(records_df.select("student_id", "date"))) == [
        (student_id, jan(day)) for student_id in ("001", "002", "003") for day in (8, 9)
    ]
    assert collect_rows(records_df.where("status = 'Late'")) == [
        (
            "002",
            "Bo",
            "Year 10",
            "B. Chen",
            "Grade 10",
            10,
            "Middle",
            jan(9),
            "Tuesday",
            "Late",
            "bus",
        )
    ]


def test_class_records_require_current_enrolment_in_active_class(school):
    records_df = class_records(school(), *WEEK_WINDOW)
    assert sorted(
        collect_rows(records_df.select("student_id", "class_name", "period"))
    ) == [
        ("001", "Art", 2),
        ("001", "Math", 1),
        ("001", "Math", 1),
        ("001", "Math", 3),
        ("002", "Math", 1),
        ("003", "Math", 1),
        ("004", "Math", 1),
    ]


@pytest.mark.parametrize(
    ("options", "homeroom", "classes"),
    [
        (ReportOptions(jan(14), "monthly"), 7, 7),
        (ReportOptions(jan(14), "monthly", "sun-thurs"), 6, 7),
        (ReportOptions(jan(9), "daily"), 3, 2),
        (ReportOptions(jan(13), "daily"), 0, 0),
    ],
)
def test_marks_are_filtered_by_scope_and_work_week(school, options, homeroom, classes):
    tables = school()
    assert homeroom_records(tables, *options.window).count() == homeroom
    assert class_records(tables, *options.window).count() == classes


def test_duplicate_enrolments_do_not_duplicate_marks_at_any_scale(
    spark, spark_at_scale, school, school_dir
):
    data_dir = school_dir(memberships=SMALL_SCHOOL["memberships"] * 2)
    for session in (spark, spark_at_scale):
        assert_same_table(
            class_records(load_tables(session, data_dir)), class_records(school())
        )


def test_class_with_null_state_is_treated_as_inactive(school):
    assert class_records(school(classes=[(1, "Math", "mid", None)])).isEmpty()
