from __future__ import annotations

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from rollbook import InvalidOption, ReportOptions, load_tables
from rollbook.imports import merge, queries
from rollbook.imports.feeds import CHANGE_ORDER
from rollbook.imports.history import student_history
from rollbook.imports.merge import MERGE_SPECS, import_changes
from rollbook.imports.store import SchoolStore
from rollbook.operators.records import class_records
from rollbook.plans import nightly, reports
from rollbook.plans.queries import (
    import_then_class_report,
    import_then_homeroom_report,
    nightly_report_runs,
)
from rollbook.sources.schemas import SCHOOL_TABLES, SchemaMismatch
from rollbook.sources.stored import VersionLog
from tests.schools import SMALL_SCHOOL, jan, generate_dirty_school
from tests.support import (
    Stopped,
    assert_same_table,
    run_reference_sql,
    create_df,
    collect_rows,
    write_tables,
)


def at(hour: int) -> datetime:
    return datetime(2024, 1, 20, hour)


def homeroom_change(change_id, hour, date_text, status):
    return (change_id, at(hour), "homeroom", 1, 1, None, date_text, None, status, None)


@pytest.fixture(scope="module")
def untidy_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("untidy"), generate_dirty_school(seed=4)
    )


def test_import_keeps_latest_change_and_rewrites_only_partitions_in_window(
    spark, school, out_dir
):
    changes = [
        homeroom_change(1, 10, "2024-01-08", "Late"),
        homeroom_change(2, 10, "2024-01-08", "Excused"),
        homeroom_change(3, 9, "2024-01-08", "Present"),
        homeroom_change(4, 9, "2024-01-12", None),
        homeroom_change(5, 9, "2024-01-05", "Late"),
    ]
    store = SchoolStore(spark, out_dir)
    store.load(school(homeroom_marks=SMALL_SCHOOL["homeroom_marks"] * 2))
    initial_paths = set(store.table("homeroom_marks").folders())
    import_changes(
        store, school(mark_feed=changes), ["homeroom_marks"], jan(8), jan(14)
    )
    marks = store.read("homeroom_marks").where("student_id = 1").orderBy("date")
    assert collect_rows(marks.select("date", "status")) == [
        (jan(8), "Excused"),
        (jan(9), "Absent"),
        (jan(9), "Absent"),
        (jan(12), None),
    ]
    new_paths = set(store.table("homeroom_marks").folders()) - initial_paths
    assert sorted(Path(path).name for path in new_paths) == [
        "date=2024-01-08",
        "date=2024-01-12",
    ]


def test_late_arriving_change_does_not_overwrite_newer_record(spark, school, out_dir):
    first_batch = [homeroom_change(n, 10, f"2024-01-0{n}", "Late") for n in (8, 9)]
    second_batch = [
        homeroom_change(10, 9, "2024-01-08", "Older"),
        homeroom_change(11, 11, "2024-01-09", "Newer"),
    ]
    store = SchoolStore(spark, out_dir, school())
    for changes in (first_batch, second_batch):
        import_changes(store, school(mark_feed=changes), ["homeroom_marks"])
    marks = store.read("homeroom_marks").where("student_id = 1").orderBy("date")
    assert collect_rows(marks) == [
        (1, 1, jan(8), "Late", None),
        (1, 1, jan(9), "Newer", None),
    ]


def test_incremental_import_selects_latest_changes_in_one_pass(
    spark, school, out_dir, monkeypatch
):
    first_batch, second_batch = (
        [homeroom_change(n, n, "2024-01-08", f"Status {n}")] for n in (9, 10)
    )
    store = SchoolStore(spark, out_dir, school())
    staged = []
    original_stage = merge.stage
    import_changes(store, school(mark_feed=first_batch), ["homeroom_marks"])
    monkeypatch.setattr(
        merge, "stage", lambda df: staged.append(df) or original_stage(df)
    )
    import_changes(store, school(mark_feed=second_batch), ["homeroom_marks"])
    marks = store.read("homeroom_marks").where("student_id = 1 AND date = '2024-01-08'")
    assert len(staged) == 1 and collect_rows(marks.select("status")) == [("Status 10",)]


class FakeDatabase:
    """Test double for the school database, backed by a mapping of DataFrames."""

    def __init__(self, tables):
        self.read = tables.__getitem__

    def read_marks(self, name, dates):
        return self.read(name).where(col("date").isin(dates))


def test_rerun_with_late_arriving_source_rows_matches_fresh_run(
    spark, tmp_path, out_dir
):
    change = homeroom_change(1, 9, "2024-01-08", "Late")
    options = ReportOptions(jan(14))
    data_dir = write_tables(tmp_path, SMALL_SCHOOL | {"mark_feed": [change]})
    import_then_homeroom_report(spark, data_dir, out_dir, options)
    late_marks = [(5, 1, jan(8), "Absent", ""), (1, 1, jan(9), "Absent", "again")]
    new_student = (5, "005", "Eli", "Grade 9", 10, 1, 1)
    write_tables(tmp_path, {"homeroom_marks": late_marks, "students": [new_student]})
    rerun = import_then_homeroom_report(spark, data_dir, out_dir, options)
    assert_same_table(
        rerun, import_then_homeroom_report(spark, data_dir, options=options)
    )
    absences = dict(collect_rows(rerun.select("student_id", "absent")))
    assert absences == {"001": 2, "002": 0, "003": 1, "005": 1}


def test_repeated_upsert_reports_same_origins(spark, school_dir, out_dir):
    data_dir = school_dir(
        mark_feed=[homeroom_change(n, 9, f"2024-01-0{n}", "X") for n in (2, 8)]
    )
    for _ in range(2):
        changed = queries.homeroom_marks_upsert(spark, data_dir, out_dir).where(
            "origin != 'kept'"
        )
        origins = dict(collect_rows(changed.select("date", "origin")))
        assert origins == {jan(2): "inserted", jan(8): "updated"}


def test_nightly_runs_import_incrementally_and_resume_after_failure(
    spark, school, school_dir, out_dir, monkeypatch
):
    def make_change(day, change_id, date_text, status):
        mark = homeroom_change(0, 0, date_text, status)[2:]
        return (change_id, datetime(2024, 1, day, 23), *mark)

    def import_and_fail_on_second_call(store, feeds, **kwargs):
        imported_ids.append(
            sorted(row.change_id for row in feeds["mark_feed"].collect())
        )
        import_changes(store, feeds, **kwargs)
        if len(imported_ids) == 2:
            raise Stopped

    changes = [
        make_change(9, 1, "2024-01-08", "Late"),
        make_change(8, 2, "2024-01-10", "Absent"),
    ]
    data_dir = school_dir(mark_feed=[*changes, make_change(8, 3, "soon", "Late")])
    imported_ids = []
    monkeypatch.setattr(nightly, "import_changes", import_and_fail_on_second_call)
    with pytest.raises(Stopped):
        nightly_report_runs(spark, data_dir, out_dir, ReportOptions(jan(10)))
    write_tables(
        Path(data_dir), {"mark_feed": [make_change(8, 4, "2024-01-08", "Absent")]}
    )
    runs = nightly_report_runs(spark, data_dir, out_dir, ReportOptions(jan(10)))
    student_runs = runs.where("job = 'homeroom' AND student_id = '001'").orderBy(
        "as_of"
    )
    assert collect_rows(student_runs.select("marks", "absent_marks")) == [
        (1, 1),
        (2, 1),
        (3, 2),
    ]
    assert imported_ids == [[3], [1], [1, 4], [2]]
    store = SchoolStore(spark, f"{out_dir}/store", school())
    assert collect_rows(store.quarantine("mark_feed").read().select("verdict")) == [
        ("bad_date",)
    ]
    with pytest.raises(InvalidOption, match="2024-01-10"):
        nightly.run_nightly_job(store, school(), ReportOptions(jan(5)), out_dir)


def test_import_is_idempotent_for_target_and_quarantine_tables(
    spark, untidy_dir, out_dir
):
    source = load_tables(spark, untidy_dir)
    store = SchoolStore(spark, out_dir, source)
    validation_results = run_reference_sql(
        untidy_dir, "mark_feed_validation"
    ).to_pylist()
    invalid = sorted(
        (row["change_id"], row["verdict"])
        for row in validation_results
        if row["verdict"] != "valid"
    )
    null_id_df = source["student_feed"].where("id IS NULL").distinct()
    first_run_tables = {}
    for _ in range(2):
        import_changes(store, source)
        for name in MERGE_SPECS:
            expected = run_reference_sql(untidy_dir, f"{name}_upsert").drop_columns(
                "origin"
            )
            actual = store.table(name).read()
            assert_same_table(actual.drop(*CHANGE_ORDER), expected)
            assert_same_table(actual, first_run_tables.setdefault(name, actual))
        quarantined = store.quarantine("mark_feed").read()
        assert quarantined.columns == [*source["mark_feed"].columns, "verdict"]
        assert (
            sorted(collect_rows(quarantined.select("change_id", "verdict"))) == invalid
        )
        assert_same_table(
            store.quarantine("student_feed").read().drop("verdict"), null_id_df
        )
        reasons = store.quarantine("membership_feed").read().select("verdict")
        assert sorted(collect_rows(reasons)) == [("no_class",), ("no_student",)]


def test_failed_import_leaves_existing_marks_unchanged(
    spark, school, out_dir, monkeypatch
):
    def fail_commit(*_):
        raise Stopped

    source = school(
        mark_feed=[homeroom_change(n, 9, f"2024-01-0{n}", "Late") for n in (8, 9)]
    )
    store = SchoolStore(spark, out_dir, source)
    monkeypatch.setattr(VersionLog, "commit", fail_commit)
    with pytest.raises(Stopped):
        import_changes(store, source, ["homeroom_marks"])
    assert_same_table(store.read("homeroom_marks"), source["homeroom_marks"])


def test_restart_between_import_and_report_produces_same_report(
    spark, untidy_dir, out_dir, monkeypatch
):
    def fail_publish(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(reports, "publish_report", fail_publish)
        import_then_class_report(spark, untidy_dir, out_dir)
    result = import_then_class_report(spark, untidy_dir, out_dir)
    assert_same_table(result, run_reference_sql(untidy_dir, "import_then_class_report"))
    source = load_tables(spark, untidy_dir)
    outside_window = "date NOT BETWEEN '2024-02-26' AND '2024-03-01'"
    marks = SchoolStore(spark, f"{out_dir}/store", source).read("class_marks")
    assert_same_table(
        marks.where(outside_window), source["class_marks"].where(outside_window)
    )


def test_every_change_is_either_parsed_or_quarantined(spark, untidy_dir, out_dir):
    validation_results = queries.mark_feed_validation(spark, untidy_dir, out_dir)
    store = SchoolStore(spark, out_dir)
    is_valid = col("verdict") == "valid"
    parsed = store.table("mark_changes").read()
    quarantined = store.quarantine("mark_feed").read()
    assert_same_table(
        parsed.select("change_id"),
        validation_results.where(is_valid).select("change_id"),
    )
    assert_same_table(
        quarantined.select("change_id"),
        validation_results.where(~is_valid).select("change_id"),
    )


def test_full_load_overwrites_previous_load(spark, school, school_dir, out_dir):
    queries.load_school_tables(
        spark, school_dir(class_marks=[(1, 1, jan(2), 1, "Late", "")]), out_dir
    )
    queries.load_school_tables(spark, school_dir(), out_dir)
    expected = school()
    for name in SCHOOL_TABLES:
        assert_same_table(SchoolStore(spark, out_dir).read(name), expected[name])


def test_schema_mismatch_in_one_table_aborts_entire_load(
    spark, school, tmp_path, out_dir
):
    data_dir = write_tables(
        tmp_path,
        {name: rows for name, rows in SMALL_SCHOOL.items() if name != "classes"},
    )
    school()["classes"].drop("archived").write.parquet(f"{data_dir}/classes.parquet")
    with pytest.raises(SchemaMismatch, match="classes: column archived is missing"):
        queries.load_school_tables(spark, data_dir, out_dir)
    assert not list(Path(out_dir).iterdir())


def test_history_skips_duplicates_and_tracks_reverted_values(spark):
    original = SMALL_SCHOOL["students"][3]
    updated = (*original[:-1], 2)
    feed = [
        (1, at(8), *original),
        (2, at(9), *original),
        (3, at(9), *updated),
        (4, at(11), *original),
    ]
    history = student_history(
        create_df(spark, [original], "students"),
        create_df(spark, feed * 2, "student_feed"),
    )
    versions = history.orderBy("version_no").select(
        "homeroom_advisor_id", "valid_from", "valid_to"
    )
    assert collect_rows(versions) == [
        (None, None, at(9)),
        (2, at(9), at(11)),
        (None, at(11), None),
    ]
