from __future__ import annotations

import csv
import io
from itertools import chain, product
from pathlib import Path
from urllib.parse import urlparse
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, raise_error, when

from rollbook import load_tables
from rollbook.session import run_concurrently
from rollbook.sources.csv_files import csv_export, read_csv, write_spreadsheet_csv
from rollbook.sources.folders import scratch_space, shared_folder, stage
from rollbook.sources.schemas import SchemaMismatch, enforce_schema
from rollbook.sources.stored import StoredTable, VersionLog
from tests.schools import EDGE_CASE_NOTES, jan
from tests.support import (
    Stopped,
    assert_same_table,
    data_files,
    create_df,
    collect_rows,
)

DATE_VALUE_SCHEMA = "date date, value int"


def read_file_text(file: Path) -> str:
    return file.read_bytes().decode("utf-8")


@pytest.mark.parametrize("format", ["orc", "json", "csv"])
def test_tables_load_from_other_file_formats(spark, school, out_dir, format):
    for name in ("students", "memberships"):
        df = school()[name]
        df.write.format(format).option("header", True).save(
            f"{out_dir}/{name}.{format}"
        )
        assert_same_table(load_tables(spark, out_dir, format, verify=True)[name], df)


def test_tables_load_from_catalog(spark, school):
    school()["teachers"].withColumn("room", lit(4)).createOrReplaceGlobalTempView(
        "teachers"
    )
    assert_same_table(
        load_tables(spark, "global_temp", "catalog")["teachers"], school()["teachers"]
    )


def test_enforce_schema_widens_narrower_types(spark):
    teachers_df = enforce_schema(
        create_df(spark, [("Chen", 1)], "FULL_NAME string, id smallint"), "teachers"
    )
    assert teachers_df.dtypes == [("id", "bigint"), ("full_name", "string")]


def test_enforce_schema_reports_all_mismatches(spark):
    with pytest.raises(
        SchemaMismatch, match="teachers: column id is string.*full_name is missing"
    ):
        enforce_schema(create_df(spark, [("1",)], "id string"), "teachers")


def test_stage_writes_to_session_checkpoint_dir(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    files = stage(spark.range(3)).inputFiles()
    checkpoint_dir = (
        configured_dir or spark.sparkContext.getCheckpointDir()
    ).removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_job_does_not_cancel_other_jobs(spark):
    def failing_job():
        raise Stopped

    completed = []
    with pytest.raises(Stopped):
        run_concurrently(
            spark, {"a": failing_job, "b": lambda: completed.append("b")}, at_once=1
        )
    assert completed == ["b"]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, out_dir):
    table = StoredTable(spark, out_dir, "date")
    table.replace(
        create_df(spark, [(jan(8), 1), (jan(9), 2), (jan(10), 3)], DATE_VALUE_SCHEMA)
    )
    snapshot_df = table.read()
    untouched_files = table.read(["2024-01-08"]).inputFiles()
    table.replace(
        create_df(spark, [(jan(9), 20)], DATE_VALUE_SCHEMA),
        ["2024-01-09", "2024-01-10"],
    )
    table.append(create_df(spark, [(jan(9), 21)], DATE_VALUE_SCHEMA))
    assert sorted(collect_rows(table.read())) == [
        (jan(8), 1),
        (jan(9), 20),
        (jan(9), 21),
    ]
    assert table.read(["2024-01-08"]).inputFiles() == untouched_files
    assert sorted(collect_rows(snapshot_df)) == [(jan(8), 1), (jan(9), 2), (jan(10), 3)]


def test_compaction_preserves_rows_and_last_batch_id(spark, out_dir):
    table = StoredTable(spark, out_dir, "date")
    table.replace(
        create_df(spark, [(jan(8), 1), (jan(9), 2)], DATE_VALUE_SCHEMA), batch_id=4
    )
    table.append(create_df(spark, [(jan(8), 3)], DATE_VALUE_SCHEMA))
    table.compact(["2024-01-08"])
    assert sorted(collect_rows(table.read())) == [(jan(8), 1), (jan(8), 3), (jan(9), 2)]
    assert len(table.folders()) == 2
    assert table.has_batch(4) and not table.has_batch(5)


def test_version_log_loads_latest_version(spark, out_dir):
    for version in range(20):
        version_log = VersionLog(spark, out_dir)
        assert version_log.current.get("number", -1) == version - 1
        version_log.commit({"number": version})


def test_failed_write_preserves_previous_table_version(spark, out_dir):
    table = StoredTable(spark, out_dir)
    table.replace(spark.range(1))
    failing_col = (
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(spark.range(8, numPartitions=8).select(failing_col))
    assert collect_rows(table.read()) == [(0,)]


def test_version_log_rejects_conflicting_commit(spark, out_dir):
    first_writer = VersionLog(spark, out_dir)
    second_writer = VersionLog(spark, out_dir)
    first_writer.commit({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({"by": "second"})
    assert VersionLog(spark, out_dir).current == {"by": "first"}


def test_reading_missing_table_raises_file_not_found(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, out_dir).read()


def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, out_dir):
    rows = [
        (f"{n:03d}", jan(8), note)
        for n, note in enumerate([*EDGE_CASE_NOTES, "id,date,note"])
    ]
    notes_df = create_df(spark, rows, "id string, date date, note string")
    csv_export(notes_df.repartition(3), f"{out_dir}/notes")
    actual_rows = collect_rows(read_csv(spark, f"{out_dir}/notes", notes_df.schema))
    assert sorted(actual_rows) == [
        (row_id, day, note or None) for row_id, day, note in rows
    ]
    file_contents = [read_file_text(file) for file in data_files(f"{out_dir}/notes")]
    parsed_rows = [
        row
        for text in file_contents
        for row in csv.DictReader(io.StringIO(text, newline=""))
    ]
    assert sorted((r["id"], r["note"]) for r in parsed_rows) == [
        (row_id, note or "") for row_id, _, note in rows
    ]
    assert "008,2024-01-08, fever \n" in "".join(file_contents)


def test_csv_round_trips_special_character_combinations(spark, out_dir):
    combinations = (product('\0",\n\r\\ a#', repeat=length) for length in range(1, 5))
    df = create_df(
        spark,
        [("".join(chars),) * 2 for chars in chain(*combinations)],
        "first string, last string",
    )
    csv_export(df, f"{out_dir}/texts")
    assert_same_table(read_csv(spark, f"{out_dir}/texts", df.schema), df)


def test_csv_export_fails_if_path_exists(spark, out_dir):
    with pytest.raises(AnalysisException):
        csv_export(spark.range(1), out_dir)


def test_spreadsheet_csv_quotes_by_type_and_writes_header_per_file(
    spark_at_scale, out_dir
):
    rows = [(f"{n:03d}", n or None, note) for n, note in enumerate(EDGE_CASE_NOTES)]
    df = create_df(spark_at_scale, rows, "id string, n int, note string").orderBy("id")
    write_spreadsheet_csv(
        df, f"{out_dir}/sheet", text_columns=["id"], headers=["Id", "#", 'A "note"']
    )
    expected, header = io.StringIO(newline=""), '"Id","#","A ""note"""\n'
    writer = csv.writer(expected, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\n")
    writer.writerows((f'="{row_id}"', n, note) for row_id, n, note in rows)
    file_contents = [read_file_text(file) for file in data_files(f"{out_dir}/sheet")]
    assert len(file_contents) > 1 and all(
        text.startswith(header) for text in file_contents
    )
    assert (
        "".join(text.removeprefix(header) for text in file_contents)
        == expected.getvalue()
    )


def test_scratch_space_cleans_up_only_its_own_staged_files(spark, out_dir):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    preexisting_df = stage(spark.range(3))
    with scratch_space(spark) as retain_outer:
        (threaded_df,) = run_concurrently(
            spark, {"job": lambda: stage(preexisting_df)}
        ).values()
        with scratch_space(spark) as retain_inner:
            inner_df = retain_inner(stage(threaded_df))
        retained_df = retain_outer(inner_df)
        explicit_path_df = stage(inner_df, f"{out_dir}/placed")
    dfs = (preexisting_df, threaded_df, inner_df, retained_df, explicit_path_df)
    assert list(map(input_files_exist, dfs)) == [True, False, False, True, True]
