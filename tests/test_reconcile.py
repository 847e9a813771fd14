from __future__ import annotations

import csv
from datetime import datetime

from rollbook import ReportOptions
from rollbook.cli import main
from rollbook.operators import reconcile
from rollbook.operators.records import class_records, homeroom_records
from rollbook.plans.reports import combined_report
from rollbook.sources.bundles import list_published_bundles
from tests.schools import SMALL_SCHOOL, jan
from tests.support import data_files, collect_rows

OPTIONS = ReportOptions(jan(14))


def homeroom_and_class_records(tables):
    return homeroom_records(tables, *OPTIONS.window), class_records(
        tables, *OPTIONS.window
    )


def test_daily_backbone_includes_days_from_both_sources(school):
    assert sorted(
        collect_rows(reconcile.daily_backbone(*homeroom_and_class_records(school())))
    ) == [
        ("001", jan(8), 2, 1, 0, 1, 3),
        ("001", jan(9), 0, 1, 0, 1, 1),
        ("002", jan(8), 0, 0, 1, 0, 0),
        ("002", jan(9), 0, 1, 1, 0, 1),
        ("003", jan(8), 1, 0, 1, 0, 1),
        ("003", jan(9), 0, 0, 0, 1, 0),
        ("004", jan(8), 1, 0, 0, 0, 1),
    ]


def test_each_sheet_lists_mismatched_class_marks(school):
    absent_df, present_df = (
        sheet.wide() for sheet in combined_report(school(), OPTIONS).sheets
    )
    ari = (jan(8), "001", "Ari", "Year 9", "A. Rivera", "Grade 9", 9, 'Absent: "sick"')
    bo = (jan(9), "002", "Bo", "Year 10", "B. Chen", "Grade 10", 10, 'Late: "bus"')
    assert collect_rows(absent_df) == [
        (*ari, 3, 2, "Math", "Present", "Art", 'Late: "nurse"')
    ]
    assert collect_rows(present_df) == [(*bo, 1, 1, "Math", "Absent")]
    assert present_df.columns[-4:] == [
        "total_classes",
        "classes_absent",
        "class_1",
        "status_note_1",
    ]


def test_slots_are_ordered_by_period_and_keep_duplicates(school):
    marks = [(1, 2, jan(8), 2, "Late", ""), (1, 1, jan(8), None, "Present", "")]
    tables = school(class_marks=[*marks, marks[0], (1, 1, jan(9), 5, "Remote", None)])
    sheet_df = combined_report(tables, OPTIONS).sheets[0].wide()
    assert [row[10:] for row in collect_rows(sheet_df)] == [
        ("Math", "Present", "Art", "Late", "Art", "Late"),
        ("Math", "Remote", "", "", "", ""),
    ]


def test_day_with_many_marks_is_written_as_one_csv_record(spark, school_dir, out_dir):
    marks = [
        *[(1, 1, jan(8), 1, "Present", "")] * 16_374,
        (1, 1, jan(9), 5, "Remote", None),
    ]
    request = (1, datetime(2024, 1, 14), "combined", *[None] * 5)
    io_args = [
        "--source",
        school_dir(class_marks=marks, report_requests=[request]),
        "--out",
        out_dir,
    ]
    main(["combined", *io_args, "--date", "2024-01-14", "--skip-import"])
    main(["requests", *io_args])
    for report_dir in (out_dir, f"{out_dir}/requests/request-1"):
        (bundle,) = list_published_bundles(spark, f"{report_dir}/combined")
        files = data_files(bundle.paths[reconcile.ABSENT_BUT_IN_CLASS.file_name])
        lines = [line for file in files for line in file.read_text().splitlines()[1:]]
        assert [record[10:] for record in csv.reader(lines)] == [
            ["Math", "Present"] * 16_374,
            ["Math", "Remote", *["", ""] * 16_373],
        ]


def test_mismatch_rule_requires_exactly_one_matching_homeroom_mark(school):
    def get_flagged_reports(*extra_marks):
        tables = school(
            homeroom_marks=[SMALL_SCHOOL["homeroom_marks"][0], *extra_marks]
        )
        days_df = reconcile.mismatch_days(
            reconcile.daily_backbone(*homeroom_and_class_records(tables))
        )
        return {row.report for row in days_df.collect()}

    assert get_flagged_reports() == {reconcile.ABSENT_BUT_IN_CLASS.name}
    assert get_flagged_reports((1, 1, jan(8), "Absent", "sick")) == set()
    assert get_flagged_reports((1, 1, jan(8), "Late", "")) == {
        rule.name for rule in reconcile.RULES
    }


def test_match_date_false_joins_matching_homeroom_entries_across_window(school):
    repeated_entry = (2, 2, jan(10), "Present", None)
    tables = school(homeroom_marks=[*SMALL_SCHOOL["homeroom_marks"], repeated_entry])
    sheets = combined_report(tables, ReportOptions(jan(14), match_date=False)).sheets
    summary_dfs = (
        sheet.wide().select("student_id", "date", "hr_summary") for sheet in sheets
    )
    assert [sorted(collect_rows(df)) for df in summary_dfs] == [
        [("001", jan(8), "Absent"), ("001", jan(8), 'Absent: "sick"')],
        [("002", jan(9), 'Late: "bus"'), ("002", jan(9), "Present")],
    ]


def test_students_with_same_student_number_are_reconciled_together(school):
    same_number_student = (5, "001", "Eli", "Grade 9", 10, 1, 1)
    tables = school(
        students=[*SMALL_SCHOOL["students"], same_number_student],
        memberships=[(5, 1, None)],
        class_marks=[(5, 1, jan(day), 1, "Present", "") for day in (9, 10)],
    )
    expected_row = (reconcile.ABSENT_BUT_IN_CLASS.name, jan(9), "001", 1, 1)
    assert collect_rows(reconcile.flagged_days(tables)) == [expected_row]
