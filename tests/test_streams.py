"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from rollbook import load_tables
from rollbook.sources.stored import StoredTable
from rollbook.streaming import feed, live, marks, queries
from rollbook.streaming.live import read_stream
from tests.schools import SMALL_SCHOOL, jan
from tests.support import Stopped, collect_rows, write_tables

STREAMING_TABLES = ("homeroom_marks", "class_marks", "mark_feed")
SCHOOL_WITHOUT_MARKS = SMALL_SCHOOL | {name: [] for name in STREAMING_TABLES}


def make_change_row(change_id, hour, status, kind="homeroom"):
    return (
        change_id,
        datetime(2024, 1, 9, hour),
        kind,
        1,
        1,
        None,
        "2024-01-08",
        None,
        status,
        "",
    )


def test_late_arriving_change_does_not_overwrite_newer_mark(spark, tmp_path, out_dir):
    invalid_row = make_change_row(9, 8, "Late", kind="exam")
    for batch in (
        [make_change_row(1, 10, None), invalid_row],
        [make_change_row(2, 9, "Late"), invalid_row],
    ):
        data_dir = write_tables(tmp_path, {"mark_feed": batch})
        latest_df = queries.stream_latest_marks(spark, data_dir, out_dir)
    assert collect_rows(latest_df.select("change_id", "status")) == [(1, None)]
    quarantine_df = StoredTable(spark, f"{out_dir}/latest_marks_quarantine").read()
    assert collect_rows(quarantine_df.select("change_id", "kind", "verdict")) == [
        (9, "exam", "bad_kind")
    ]


def test_feed_activity_counts_once_after_failed_dedup_state_write(
    spark, tmp_path, out_dir, monkeypatch
):
    def failing_append(*_):
        raise Stopped

    data_dir = write_tables(tmp_path, {"mark_feed": [make_change_row(1, 10, "Late")]})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(StoredTable, "append", failing_append)
        queries.stream_feed_activity(spark, data_dir, out_dir)
    write_tables(tmp_path, {"mark_feed": [make_change_row(1, 10, "Late")]})
    windows_df = queries.stream_feed_activity(spark, data_dir, out_dir)
    assert collect_rows(windows_df.drop("window_start")) == [(1, 0, 1)] * 4


def test_stream_ingests_files_regardless_of_modification_time(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path, {"mark_feed": [make_change_row(1, 10, "Late")]})
    change_log = feed.change_log(read_stream(spark, data_dir, "mark_feed"), out_dir)
    change_log.catch_up()
    write_tables(tmp_path, {"mark_feed": [make_change_row(2, 9, "Late")]})
    os.utime(tmp_path / "mark_feed.parquet" / "part-0001.parquet", (10**9, 10**9))
    query = change_log.start(every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(collect_rows(change_log.table.read().select("change_id"))) == [
        (1,),
        (2,),
    ]


def test_mismatch_flag_requires_both_streams_and_can_be_retracted(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, SCHOOL_WITHOUT_MARKS)
    absence = (1, 1, jan(8), "Absent", "")

    def ingest_and_collect_flags(**batch):
        write_tables(tmp_path, batch)
        return collect_rows(queries.stream_mismatch_days(spark, data_dir, out_dir))

    assert (
        ingest_and_collect_flags(class_marks=[(1, 1, jan(8), 1, "Present", "")]) == []
    )
    expected_flag = ("absent_in_homeroom_but_in_class", jan(8), "001", 1, 1)
    assert ingest_and_collect_flags(homeroom_marks=[absence]) == [expected_flag]
    assert ingest_and_collect_flags(homeroom_marks=[absence]) == []


def test_alert_is_emitted_once_and_late_data_corrects_its_date(
    spark, tmp_path, out_dir
):
    data_dir = write_tables(tmp_path, SCHOOL_WITHOUT_MARKS)
    homeroom_stream = read_stream(spark, data_dir, "homeroom_marks")
    alerts = marks.absence_alerts(
        homeroom_stream, load_tables(spark, data_dir), out_dir
    )

    def ingest_and_collect_alerts(*days):
        write_tables(
            tmp_path,
            {"homeroom_marks": [(1, 1, jan(day), "Absent", "") for day in days]},
        )
        return sorted(collect_rows(alerts.catch_up().drop("shard")))

    assert ingest_and_collect_alerts(15, 16, 16) == []
    assert ingest_and_collect_alerts(17) == [("001", 3, jan(17), 1)]
    assert ingest_and_collect_alerts(8, 9) == [
        ("001", 3, jan(15), 1),
        ("001", 5, jan(17), 2),
    ]
    folders = alerts.table.folders()
    assert len(ingest_and_collect_alerts(22)) == 2
    assert alerts.table.folders() == folders


def test_single_student_batch_reads_only_affected_shard(
    spark, tmp_path, out_dir, monkeypatch
):
    absences = [
        (key, min(key, 2), jan(d), "Absent", "")
        for key in (1, 2, 3)
        for d in range(8, 27)
    ]
    data_dir = write_tables(
        tmp_path, SCHOOL_WITHOUT_MARKS | {"homeroom_marks": absences}
    )
    assert queries.stream_absence_alerts(spark, data_dir, out_dir).count() == 9
    write_tables(tmp_path, {"homeroom_marks": [(1, 1, jan(5), "Absent", "")]})
    scanned_student_ids = []
    original_read = StoredTable.read

    def spy_read(table, *shards):
        scanned_student_ids.extend(
            row.student_id for row in original_read(table, *shards).collect()
        )
        return original_read(table, *shards)

    monkeypatch.setattr(StoredTable, "read", spy_read)
    homeroom_stream = read_stream(spark, data_dir, "homeroom_marks")
    marks.absence_alerts(
        homeroom_stream, load_tables(spark, data_dir), out_dir
    ).start().awaitTermination()
    assert scanned_student_ids == ["001"] * 10


def test_change_log_compacts_past_date_partitions(
    spark, tmp_path, out_dir, monkeypatch
):
    monkeypatch.setattr(live, "FOLDERS_PER_DATE", 1)
    change_log = StoredTable(spark, f"{out_dir}/change_log", "changed_on")

    def ingest_and_count_folders(*changes):
        queries.stream_feed_ingest(
            spark, write_tables(tmp_path, {"mark_feed": changes}), out_dir
        )
        return change_log.folders_per_date()

    ingest_and_count_folders(make_change_row(1, 9, "Late"))
    assert ingest_and_count_folders(make_change_row(2, 10, "Late")) == {"2024-01-09": 2}
    next_day_row = (3, datetime(2024, 1, 10), *make_change_row(3, 0, "Late")[2:])
    assert ingest_and_count_folders(next_day_row, make_change_row(1, 9, "Late")) == {
        "2024-01-09": 1,
        "2024-01-10": 1,
    }
    assert sorted(collect_rows(change_log.read().select("change_id"))) == [
        (1,),
        (2,),
        (3,),
    ]
