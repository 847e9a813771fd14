"""Test the small school's weekly report tables against hand-computed results."""

from __future__ import annotations

import pytest

from rollbook import ReportOptions, load_tables
from rollbook.operators import counts, grids
from rollbook.operators.breakdowns import (
    CLASS_STATUS_BREAKDOWN,
    HOMEROOM_STATUS_BREAKDOWN,
    STATUS_BY_GRADE,
)
from rollbook.operators.pivot import TooManyColumns, unpivot_cells, with_display_names
from rollbook.operators.records import class_records, homeroom_records
from rollbook.sources.folders import stage
from tests.schools import EDGE_CASE_STATUSES, SMALL_SCHOOL, jan
from tests.support import collect_rows

WEEK_WINDOW = ReportOptions(jan(14)).window


@pytest.fixture(scope="module")
def homeroom(school):
    return homeroom_records(school(), *WEEK_WINDOW)


def test_counts_put_most_absences_first_and_manual_statuses_last(homeroom):
    df = counts.cumulative_status_counts(homeroom)
    df = counts.order_by_absences(
        counts.add_missing_status_columns(df, ["Excused", "Late", "Excused"])
    )
    assert df.columns[4:] == ["Absent", "Late", "Present", "Excused"]
    assert collect_rows(df) == [
        ("001", "Ari", "Grade 9", 9, 2, 0, 0, 0),
        ("003", "Cy", "Grade 10", 10, 1, 0, 1, 0),
        ("002", "Bo", "Grade 10", 10, 0, 1, 1, 0),
    ]
    assert {dtype for _, dtype in df.dtypes[4:]} == {"bigint"}


def test_counts_keep_absent_column_without_absences(homeroom):
    counts_df = counts.cumulative_status_counts(homeroom, absent_status="Away")
    ordered_df = counts.order_by_absences(counts_df, "Away")
    assert collect_rows(ordered_df.select("student_id", "Away")) == [
        ("002", 0),
        ("003", 0),
        ("001", 0),
    ]


def test_counts_accept_custom_keys_and_statuses(homeroom):
    counts_df = counts.cumulative_status_counts(
        homeroom, ["year_group"], ["Late", "Gone"]
    )
    assert sorted(collect_rows(counts_df)) == [("Year 10", 1, 0), ("Year 9", 0, 0)]


def test_edge_case_statuses_get_distinct_columns_and_keep_headers(school):
    statuses = [status for status in EDGE_CASE_STATUSES if status is not None] + [
        "Absent",
        "absent (2)",
    ]
    marks = [
        (1, 1, jan(8), s, "") for n, s in enumerate(statuses) for _ in range(n + 1)
    ]
    counts_df = counts.cumulative_status_counts(
        homeroom_records(school(homeroom_marks=marks))
    )
    cells_df = unpivot_cells(stage(with_display_names(counts_df)), "marks", "bigint")
    expected = sorted((status, n + 1) for n, status in enumerate(statuses))
    assert (
        collect_rows(cells_df.orderBy("column_no").select("header", "marks"))
        == expected
    )


def test_exceeding_pivot_limit_raises_instead_of_truncating(spark, school_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.pivotMaxValues", "2")
    records_df = homeroom_records(load_tables(session, school_dir()))
    with pytest.raises(TooManyColumns):
        counts.cumulative_status_counts(records_df)
    assert (
        HOMEROOM_STATUS_BREAKDOWN.long_table(records_df)
        .select("header")
        .distinct()
        .count()
        == 4
    )


def test_long_format_supports_more_columns_than_pivot_limit(spark):
    df = spark.range(10_001).selectExpr(
        *("'001' student_id", "'Ari' student_name", "'Grade 9' grade", "9 grade_num"),
        *(
            "DATE '2024-01-08' date",
            "format_string('s%05d', id) status",
            "int(id) number",
        ),
    )
    cells_df = counts.ranked_status_cells(df, ["s00007", "Excused"]).orderBy(
        "column_no"
    )
    assert collect_rows(
        cells_df.select("column_no", "status", "marks", "sort_rank")
    ) == [
        (1, "Absent", 0, 1),
        *((i + 2, f"s{i:05d}", 1, 1) for i in range(10_001)),
        (10_003, "Excused", 0, 1),
    ]
    many_grades_df = df.withColumns({"grade_num": df.number, "status": df.student_name})
    for breakdown in (STATUS_BY_GRADE, CLASS_STATUS_BREAKDOWN):
        cells_df = breakdown.all_numbered_cells(many_grades_df).orderBy(
            "row_no", "column_no"
        )
        expected_cells = [
            *((i + 1, i, 1) for i in range(10_001)),
            (10_002, None, 10_001),
        ]
        assert (
            collect_rows(cells_df.select("column_no", "grade_num", "marks"))
            == expected_cells * 2
        )


def test_grade_columns_are_sorted_numerically_with_matching_counts(homeroom):
    df = STATUS_BY_GRADE.wide_table(homeroom)
    assert df.columns == ["status", "Grade 9", "Grade 10", "Total"]
    assert collect_rows(df) == [
        ("Absent", 2, 1, 3),
        ("Late", 0, 1, 1),
        ("Present", 0, 2, 2),
        ("Total", 2, 4, 6),
    ]


def test_total_row_is_last_regardless_of_status_sort_order(homeroom):
    df = STATUS_BY_GRADE.wide_table(homeroom.replace("Late", "Unexcused"))
    assert [row.status for row in df.collect()] == [
        "Absent",
        "Present",
        "Unexcused",
        "Total",
    ]


def test_advisors_in_same_grade_get_separate_columns(homeroom):
    df = HOMEROOM_STATUS_BREAKDOWN.wide_table(homeroom)
    assert df.columns[2:] == [
        "Grade 9/A. Rivera",
        "Grade 10/B. Chen",
        "Grade 10/C. Okafor",
        "Total",
    ]
    assert collect_rows(df) == [
        ("2024-01-08", "Absent", 1, 0, 0, 1),
        ("2024-01-08", "Present", 0, 1, 1, 2),
        ("2024-01-09", "Absent", 1, 0, 1, 2),
        ("2024-01-09", "Late", 0, 1, 0, 1),
        ("Total", "", 2, 2, 2, 6),
    ]


def test_class_breakdown_counts_marks_not_students(school):
    marks = [(1, 1, jan(8), period, "Absent", "") for period in (1, 2, 3)]
    df = CLASS_STATUS_BREAKDOWN.wide_table(class_records(school(class_marks=marks)))
    assert collect_rows(df) == [("2024-01-08", "Absent", 3, 3), ("Total", "", 3, 3)]


def test_student_with_null_grade_has_records_but_is_not_counted(school):
    students = [*SMALL_SCHOOL["students"][:2], (3, "003", "Cy", None, 11, 2, 3)]
    records_df = homeroom_records(school(students=students), *WEEK_WINDOW)
    assert records_df.count() == 6
    assert counts.cumulative_status_counts(records_df).count() == 2
    assert collect_rows(STATUS_BY_GRADE.wide_table(records_df))[-1] == (
        "Total",
        2,
        2,
        4,
    )


def test_absence_without_note_falls_back_to_status(homeroom):
    grid_df = grids.absent_days(homeroom, grids.HOMEROOM_ROW_KEYS).by_date().table
    assert collect_rows(grid_df.select("student_id", "2024-01-08", "2024-01-09")) == [
        ("001", "sick", '"Absent"'),
        ("003", "-", '"Absent"'),
    ]


def test_not_present_grid_shows_status_and_note(homeroom):
    grid_df = (
        grids.not_present(homeroom, grids.HOMEROOM_ROW_KEYS)
        .by_date([jan(8), jan(9), jan(10)])
        .table
    )
    assert collect_rows(grid_df.drop(*grids.HOMEROOM_ROW_KEYS[1:])) == [
        ("001", 'Absent "sick"', 'Absent ""', "Present"),
        ("002", "Present", 'Late "bus"', "Present"),
        ("003", "Present", 'Absent ""', "Present"),
    ]


def test_grids_use_custom_status_labels(homeroom):
    df = homeroom.replace({"Absent": "Away", "Present": "Here"}).where(
        "student_id = '003'"
    )
    absences_df = grids.absent_days(df, grids.HOMEROOM_ROW_KEYS, "Away").by_date().table
    not_present_df = (
        grids.not_present(df, grids.HOMEROOM_ROW_KEYS, "Here")
        .by_date([jan(8), jan(9)])
        .table
    )
    assert [row[5:] for row in collect_rows(absences_df)] == [('"Away"',)]
    assert [row[5:] for row in collect_rows(not_present_df)] == [("Here", 'Away ""')]


def test_weekly_grids_use_configured_work_week(school):
    tables = school(
        homeroom_marks=[(1, 1, jan(7), "Absent", "a"), (1, 1, jan(11), "Absent", "b")]
    )
    grid = grids.absent_days(
        homeroom_records(tables, work_week="sun-thurs"), grids.HOMEROOM_ROW_KEYS
    )
    weekly_df = grid.by_weekday("sun-thurs").table.select(
        "week_start", "sunday", "monday", "thursday"
    )
    assert collect_rows(weekly_df) == [(jan(7), "a", "-", "b")]


def test_conflicting_cell_uses_min_value_and_is_reported(school):
    marks = [*SMALL_SCHOOL["homeroom_marks"], (1, 1, jan(8), "Absent", "dentist")]
    records_df = homeroom_records(school(homeroom_marks=marks), *WEEK_WINDOW)
    grid = grids.absent_days(records_df, grids.HOMEROOM_ROW_KEYS).by_date()
    assert grid.table.first()["2024-01-08"] == "dentist"
    assert collect_rows(grid.conflicts.select("student_id", "date", "records")) == [
        ("001", jan(8), 2)
    ]
