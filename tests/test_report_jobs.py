from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest

from rollbook import Command, InvalidOption, ReportOptions
from rollbook.cli import main
from rollbook.plans import backfill, queries, reports, requests
from rollbook.plans.cells import diff_bundles
from rollbook.sources.bundles import open_bundle, list_published_bundles
from rollbook.sources.stored import StoredTable
from tests.schools import SMALL_SCHOOL, jan, generate_dirty_school
from tests.support import (
    Stopped,
    assert_same_table,
    data_files,
    create_df,
    collect_rows,
    read_parquet_rows,
    write_tables,
)

WEEKLY_OPTIONS = ReportOptions(jan(14), manual_statuses=("Excused",))


def test_homeroom_report_publishes_sorted_tables_to_window_path(
    spark, school, out_dir, caplog
):
    marks = [*SMALL_SCHOOL["homeroom_marks"], (2, 2, jan(9), "Late", "train")]
    reports.homeroom_report(school(homeroom_marks=marks), WEEKLY_OPTIONS).publish(
        out_dir
    )
    bundle = open_bundle(spark, f"{out_dir}/homeroom/2024-01-08_2024-01-14")
    assert (bundle.start_date, bundle.end_date) == ("2024-01-08", "2024-01-14")
    tables = {name: read_parquet_rows(path) for name, path in bundle.paths.items()}
    assert list(tables)[:4] == [
        "cumulative_absences",
        "not_present",
        "status_breakdown",
        "absent_days",
    ]
    assert list(tables["cumulative_absences"][0]) == [
        *(
            "Student Id",
            "Student Name",
            "Grade",
            "Grade #",
            "Absent",
            "Late",
            "Present",
            "Excused",
        )
    ]
    assert [row["Student Name"] for row in tables["cumulative_absences"]] == [
        "Ari",
        "Cy",
        "Bo",
    ]
    assert [row["Student Name"] for row in tables["not_present"]] == ["Ari", "Bo", "Cy"]
    last_cell = tables["status_breakdown"][-1]
    assert (last_cell["Date"], last_cell["Column"], last_cell["Marks"]) == (
        "Total",
        "Total",
        7,
    )
    (conflict,) = tables["grid_conflicts"]
    assert (conflict["grid"], conflict["Student Id"]) == ("not_present", "002")
    assert "1 grid cells hold more than one record" in caplog.text


def test_advisor_columns_flag_adds_column_per_advisor(spark, school_dir, out_dir):
    io_args = ["--source", school_dir(), "--out", out_dir, "--skip-import"]
    main(
        [
            "homeroom",
            *io_args,
            "--date",
            "2024-01-14",
            "--advisor-columns",
            "--manual-status",
            "Ill",
        ]
    )
    (bundle,) = list_published_bundles(spark, f"{out_dir}/homeroom")
    totals = read_parquet_rows(bundle.paths["status_breakdown"])[-1]
    assert (totals["Date"], totals["Grade 9/A. Rivera"], totals["Total"]) == (
        "Total",
        2,
        6,
    )
    assert bundle.read("cumulative_absences").columns[-1] == "Ill"


def test_class_report_includes_raw_records(school, out_dir):
    bundle = reports.class_report(school(), WEEKLY_OPTIONS).publish(out_dir)
    assert bundle.read("raw_data").columns == [
        *("Student Id", "Student Name", "Class", "Grade", "Grade #", "Program"),
        *("Date", "Day", "Period", "Status", "Note", "Summary"),
    ]
    assert bundle.read("raw_data").count() == 7
    totals = read_parquet_rows(bundle.paths["status_breakdown"])[-1]
    assert totals == {
        "Date": "Total",
        "Status": "",
        "Grade 9": 5,
        "Grade 10": 2,
        "Total": 7,
    }
    assert bundle.read("non_presents").columns[-2:] == ["2024-01-08", "2024-01-09"]


def test_class_report_derived_from_raw_data_matches_staged_report(school, out_dir):
    tables = school()
    staged_bundle = reports.class_report(tables, WEEKLY_OPTIONS).publish(out_dir)
    report, direct_bundle = reports.publish_report(
        "class", tables, WEEKLY_OPTIONS, out_dir
    )
    assert all(
        direct_bundle.paths["raw_data"] in file for file in report.records.inputFiles()
    )
    assert list(direct_bundle.paths) == list(staged_bundle.paths)
    for name in staged_bundle.paths:
        assert_same_table(direct_bundle.read(name), staged_bundle.read(name))


def test_diff_between_runs_lists_only_changed_cells(spark, school_dir, out_dir):
    change = (
        1,
        datetime(2024, 1, 10),
        "class",
        3,
        None,
        1,
        "2024-01-10",
        "1",
        "Sick",
        "flu",
    )
    report_args = ["--out", out_dir, "--date", "2024-01-14"]
    source_args = ["--source", school_dir(mark_feed=[change])]
    main(["class", *report_args, *source_args, "--skip-import"])
    with pytest.raises(SystemExit, match="fewer than two runs"):
        main(["differences", "class", *report_args])
    main(["class", *report_args, *source_args])
    main(["differences", "class", *report_args])
    diff_df = StoredTable(
        spark, f"{out_dir}/class/2024-01-08_2024-01-14/differences"
    ).read()
    assert sorted(collect_rows(diff_df)) == [
        ("cumulative_absences", "003", "Sick", "0", "1"),
        ("non_presents", "003/Math/Wednesday/1", "2024-01-10", "Present", 'Sick "flu"'),
        ("status_breakdown", "2024-01-10/Sick", "Grade 10", "0", "1"),
        ("status_breakdown", "2024-01-10/Sick", "Total", "0", "1"),
        ("status_breakdown", "Total", "Grade 10", "2", "3"),
        ("status_breakdown", "Total", "Total", "7", "8"),
    ]


def test_diff_lists_roster_change_once_without_unrelated_cells(spark, school_dir):
    name_change = (1, datetime(2024, 1, 10), 1, "001", "Arianna", "Grade 9", 10, 1, 1)
    advisor_change = (2, datetime(2024, 1, 10), 2, "002", "Bo", "Grade 10", 11, 2, 1)
    data_dir = school_dir(
        student_feed=[name_change, advisor_change],
        students=[*SMALL_SCHOOL["students"], (5, "001", "Eli", "Grade 9", 10, 1, 1)],
        homeroom_marks=[
            (key, 2 - key % 2, jan(8), "Absent", str(key)) for key in (1, 2, 5)
        ],
    )
    assert sorted(
        collect_rows(
            queries.report_differences(spark, data_dir, options=WEEKLY_OPTIONS)
        )
    ) == [
        ("roster", "001", "Student Name", "Ari | Eli", "Arianna | Eli"),
        ("roster", "002", "Homeroom Advisor", "B. Chen", "A. Rivera"),
        ("status_breakdown", "2024-01-08/Absent", "Grade 10/A. Rivera", "0", "1"),
        ("status_breakdown", "2024-01-08/Absent", "Grade 10/B. Chen", "1", "0"),
        ("status_breakdown", "Total", "Grade 10/A. Rivera", "0", "1"),
        ("status_breakdown", "Total", "Grade 10/B. Chen", "1", "0"),
    ]


def test_diff_rejects_bundles_with_different_layouts(school, out_dir):
    layout_options = (
        ReportOptions(jan(14), advisor_columns=wide) for wide in (False, True)
    )
    bundles = [
        reports.homeroom_report(school(), options).publish(out_dir)
        for options in layout_options
    ]
    with pytest.raises(InvalidOption, match="status_breakdown"):
        diff_bundles(*bundles)


def test_written_sheets_match_returned_records(spark_at_scale, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, generate_dirty_school(seed=2))
    result_df = queries.combined_report(spark_at_scale, data_dir, out_dir)
    records = result_df.orderBy("report", "date", "student_id").collect()
    (bundle,) = list_published_bundles(spark_at_scale, f"{out_dir}/combined")
    report_names = sorted({row.report for row in records})
    for name, path in zip(report_names, bundle.paths.values(), strict=True):
        header, *lines = [
            row.csv_record + "\n" for row in records if row.report == name
        ]
        file_contents = [file.read_bytes().decode() for file in data_files(path)]
        assert len(file_contents) > 1 and all(
            text.startswith(header) for text in file_contents
        )
        assert "".join(text.removeprefix(header) for text in file_contents) == "".join(
            lines
        )


@pytest.mark.parametrize("command", Command)
def test_empty_window_writes_header_only_tables(school, out_dir, command):
    report = reports.build_report(command, school(), ReportOptions(jan(13), "daily"))
    for path in report.publish(out_dir, "csv").paths.values():
        (file,) = data_files(path)
        (header,) = csv.reader(file.read_text().splitlines())
        assert {"Student Id", "Date"} & set(header)


def test_csv_headers_preserve_colliding_status_names(school, out_dir):
    marks = [(1, 1, jan(8), status, "") for status in ("absent", "Grade")]
    bundle = reports.homeroom_report(
        school(homeroom_marks=marks), WEEKLY_OPTIONS
    ).publish(out_dir, "csv")
    (file,) = data_files(bundle.paths["cumulative_absences"])
    assert file.read_text().splitlines() == [
        "Student Id,Student Name,Grade,Grade #,Absent,Grade,absent,Excused",
        "001,Ari,Grade 9,9,0,1,1,0",
    ]


def test_rerun_atomically_overwrites_only_its_own_window(
    spark, school, out_dir, monkeypatch
):
    def count_students_by_window():
        bundles = list_published_bundles(spark, f"{out_dir}/homeroom")
        return {b.end_date: b.read("cumulative_absences").count() for b in bundles}

    def fail_on_one_table(df, path):
        if path.endswith("absent_days"):
            raise Stopped
        df.write.parquet(path)

    for as_of in (jan(7), jan(14)):
        reports.homeroom_report(school(), ReportOptions(as_of)).publish(out_dir)
    corrected_report = reports.homeroom_report(
        school(homeroom_marks=[]), WEEKLY_OPTIONS
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reports, "write_parquet", fail_on_one_table)
        corrected_report.publish(out_dir)
    assert count_students_by_window() == {"2024-01-07": 1, "2024-01-14": 3}
    corrected_report.publish(out_dir)
    assert count_students_by_window() == {"2024-01-07": 1, "2024-01-14": 0}


def test_restart_runs_only_unfinished_requests(spark, school, out_dir, monkeypatch):
    submitted_at = datetime(2024, 1, 9, 16)
    rows = [
        (1, submitted_at, "homeroom", None, None, None, None, ["Suspended"]),
        (2, submitted_at, "combined", "daily", "2024-01-08", None, None, None),
        (3, submitted_at, "exams", None, None, None, None, None),
    ]
    requests_df = create_df(spark, rows, "report_requests")
    tables = school()
    started_commands = []
    failing_commands = {"combined"}

    def publish_report(command, *args):
        started_commands.append(command)
        if command in failing_commands:
            raise Stopped
        return reports.publish_report(command, *args)

    monkeypatch.setattr(requests, "publish_report", publish_report)
    with pytest.raises(Stopped):
        requests.run_requests(requests_df, tables, out_dir)
    failing_commands.clear()
    assert sorted(
        collect_rows(requests.run_requests(requests_df, tables, out_dir))
    ) == [
        (1, "done", jan(8), jan(9), 6, 3),
        (2, "done", jan(8), jan(8), 8, 2),
        (3, "bad_command", None, None, None, None),
    ]
    assert sorted(started_commands) == ["combined", "combined", "homeroom"]
    (bundle,) = list_published_bundles(spark, f"{out_dir}/request-1/homeroom")
    assert bundle.read("cumulative_absences").columns[-1] == "Suspended"


def test_request_backlog_is_processed_in_batches(spark, school, out_dir, monkeypatch):
    monkeypatch.setattr(requests, "_REQUESTS_PER_FETCH", 2)
    rows = [
        (day, datetime(2024, 1, day), "homeroom", "daily", *[None] * 4)
        for day in (5, 8, 9)
    ]
    outcomes_df = requests.run_requests(
        create_df(spark, rows, "report_requests"), school(), out_dir
    )
    assert sorted(collect_rows(outcomes_df.select("request_id", "records"))) == [
        (5, 1),
        (8, 3),
        (9, 3),
    ]


def test_failing_request_does_not_block_later_batches(
    spark, school, out_dir, monkeypatch
):
    def publish_report(command, tables, options, path):
        if options.as_of == jan(5):
            raise ValueError("too wide")
        return reports.publish_report(command, tables, options, path)

    monkeypatch.setattr(requests, "_REQUESTS_PER_FETCH", 1)
    monkeypatch.setattr(requests, "publish_report", publish_report)
    rows = [
        (day, datetime(2024, 1, day), "homeroom", "daily", *[None] * 4)
        for day in (5, 8, 9)
    ]
    with pytest.raises(ValueError, match="too wide"):
        requests.run_requests(
            create_df(spark, rows, "report_requests"), school(), out_dir
        )
    outcomes_df = StoredTable(spark, f"{out_dir}/outcomes").read()
    assert sorted(
        collect_rows(outcomes_df.select("request_id", "outcome", "records"))
    ) == [*((5, "failed", None), (8, "done", 3), (9, "done", 3))]


def test_backfill_completes_partial_week_and_skips_published_weeks(
    spark, school, out_dir, monkeypatch
):
    def fail_after_partial_write(df, path):
        df.write.parquet(path)
        if "weekly-homeroom/2024-01-08" in path:
            raise Stopped

    def get_published_paths():
        return {
            b.start_date: b.paths
            for b in list_published_bundles(spark, f"{out_dir}/weekly-homeroom")
        }

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(backfill, "write_parquet", fail_after_partial_write)
        backfill.backfill_weekly_counts(spark, school(), out_dir)
    previous_paths = get_published_paths()
    assert list(previous_paths) == ["2024-01-01"]
    for _ in range(2):
        assert sorted(
            collect_rows(backfill.backfill_weekly_counts(spark, school(), out_dir))
        ) == [
            ("class", jan(8), jan(12), 4, 7, 3, 2),
            ("homeroom", jan(1), jan(5), 1, 1, 1, 1),
            ("homeroom", jan(8), jan(12), 3, 6, 3, 2),
        ]
        assert previous_paths.items() <= get_published_paths().items()
        previous_paths = get_published_paths()


def test_cli_loads_imports_and_reports(spark, school_dir, out_dir):
    change = (
        1,
        datetime(2024, 1, 9),
        "homeroom",
        1,
        1,
        None,
        "2024-01-09",
        None,
        "Away",
        "trip",
    )
    source_dir = school_dir(mark_feed=[change])
    out_args = ["--out", out_dir]
    report_args = [
        "homeroom",
        *out_args,
        "--date",
        "2024-01-09",
        "--scope",
        "daily",
        "--absent-status",
        "Away",
    ]

    def read_absences():
        (bundle,) = list_published_bundles(spark, f"{out_dir}/homeroom")
        return [
            row["2024-01-09"] for row in read_parquet_rows(bundle.paths["absent_days"])
        ]

    main(["load", *out_args, "--source", source_dir])
    main(report_args)
    assert read_absences() == []
    main([*report_args, "--source", source_dir])
    assert read_absences() == ["trip"]


def test_cli_rejects_invalid_date(out_dir):
    with pytest.raises(SystemExit):
        main(["class", "--out", out_dir, "--date", "2024-02-30"])
    assert not list(Path(out_dir).iterdir())
