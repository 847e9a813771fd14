"""Test query plans for large tables: shuffle counts, scan pruning and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, lit, spark_partition_id

from rollbook import ReportOptions, load_tables
from rollbook.cli import main
from rollbook.imports.queries import class_marks_upsert
from rollbook.imports.store import SchoolStore
from rollbook.operators.counts import status_counts
from rollbook.operators.joins import lookup_join, salted_join, sized_shuffles
from rollbook.operators.reconcile import daily_backbone, flagged_days
from rollbook.operators.records import (
    class_records,
    homeroom_records,
    reportable_enrolments,
)
from rollbook.operators.sequences import (
    order_within_groups,
    concat_text_chunks,
    merge_text_chunks,
)
from rollbook.options import ALL_DATES
from rollbook.session import MAX_GROUP_ROWS_CONF, TASK_ROWS_CONF, overridden
from rollbook.sources.stored import StoredTable
from rollbook.streaming.live import merge_counts
from tests.schools import SMALL_SCHOOL, jan
from tests.support import Stopped, assert_same_table, create_df, physical_plan


@pytest.mark.parametrize("window", [ALL_DATES, ReportOptions("2024-02-18").window])
@pytest.mark.parametrize("records", [homeroom_records, class_records])
def test_marks_are_not_shuffled_with_small_roster(spark, data_root, records, window):
    plan = physical_plan(records(load_tables(spark, f"{data_root}/sf0.001"), *window))
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.parametrize("records", [homeroom_records, class_records])
def test_marks_are_shuffled_once_with_large_roster(
    spark_at_scale, school_dir, records, capsys
):
    records(load_tables(spark_at_scale, school_dir())).explain("formatted")
    plan = capsys.readouterr().out
    assert "Broadcast" not in plan
    assert len(re.findall(r"\) Exchange\nInput .*status#", plan)) == 1


def test_archived_marks_are_not_shuffled_with_large_roster(
    spark, school_dir, out_dir, capsys
):
    source_dir = school_dir()
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for _ in range(2):
        main(
            [
                "archive",
                "past_term",
                "--source",
                source_dir,
                "--out",
                out_dir,
                "--buckets",
                "3",
            ]
        )
    for build_records in (homeroom_records, class_records):
        archived_df = build_records(load_tables(session, "past_term", "catalog"))
        archived_df.explain("formatted")
        plan = capsys.readouterr().out
        assert "Broadcast" not in plan and not re.search(
            r"\) Exchange\nInput .*status#", plan
        )
        assert_same_table(archived_df, build_records(load_tables(session, source_dir)))


def test_reconciliation_shuffles_each_marks_table_once(
    spark_at_scale, school_dir, capsys
):
    flagged_days(load_tables(spark_at_scale, school_dir())).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"\) Exchange\nInput .*status#", plan)) == 2
    assert plan.count("Join condition: array_contains") == 2


def test_date_window_scan_prunes_partitions_and_columns(spark, school, out_dir, capsys):
    store = SchoolStore(spark, out_dir)
    store.load(school())
    records_df = class_records(store.tables(), *ReportOptions(jan(9), "daily").window)
    status_counts(records_df).explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(r"PartitionFilters: .*>= 2024-01-09.*<= 2024-01-09", plan)
    assert "ReadSchema: struct<student_id:bigint,class_id:bigint,status:string>" in plan


def test_skewed_enrolment_key_is_split_across_tasks(spark, school_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    tables = load_tables(session, school_dir())
    tables["class_marks"] = session.range(40_000, numPartitions=8).selectExpr(
        "1L AS student_id",
        "1L AS class_id",
        "DATE '2024-01-08' AS date",
        "1 AS period",
        "'Late' AS status",
        "string(id) AS note",
    )
    by_partition = class_records(tables).groupBy(spark_partition_id())
    partition_sizes = [
        row.n for row in by_partition.agg(count("note").alias("n")).collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) <= 10_000


def test_skewed_class_key_is_salted(spark_at_scale, school_dir):
    memberships = [(student_id, 1, None) for student_id in range(5_000)]
    baseline = load_tables(spark_at_scale, school_dir(memberships=memberships[:100]))
    skewed = load_tables(spark_at_scale, school_dir(memberships=memberships * 2))
    for query in (reportable_enrolments, class_records):
        assert re.search(
            r"hashpartitioning\(.*class_id.*_salt", physical_plan(query(skewed))
        )
        assert_same_table(query(skewed), query(baseline))


def test_row_number_splits_large_duplicate_group_across_tasks(spark_at_scale):
    duplicates_df = spark_at_scale.range(20_000, numPartitions=1).selectExpr(
        "'a' student", "1 period"
    )
    numbered_df = (
        order_within_groups(duplicates_df, ["period"], ["student"])
        .row_number("slot")
        .rows()
    )
    slots_pdf = numbered_df.select(
        spark_partition_id().alias("task"), "slot"
    ).toPandas()
    assert sorted(slots_pdf.slot) == list(range(1, 20_001))
    assert slots_pdf.task.value_counts().max() < 10_000


def test_ordered_text_concat_splits_large_group_across_tasks(spark_at_scale):
    lines_df = spark_at_scale.range(20_000, numPartitions=1).selectExpr(
        "'a' AS student", "-id AS place", "concat(id, ';') AS text", "1 AS lines"
    )
    chunks_df = concat_text_chunks(lines_df, ["place"], ["student"], ["lines"])
    chunk_sizes_pdf = chunks_df.select(
        spark_partition_id().alias("task"), "lines"
    ).toPandas()
    assert chunk_sizes_pdf.task.nunique() > 1 and chunk_sizes_pdf.lines.max() < 10_000
    (merged_row,) = merge_text_chunks(chunks_df, ["student"]).collect()
    assert merged_row.text == "".join(f"{i};" for i in reversed(range(20_000)))


def test_upsert_scans_stored_marks_once(spark_at_scale, school_dir, monkeypatch):
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(physical_plan(class_marks_upsert(spark_at_scale, school_dir())))
    marks_scan_pattern = (
        r"FileScan parquet \[student_id#\d+L,class_id#(?![^\]]*change_id)"
    )
    assert len(re.findall(marks_scan_pattern, "".join(plans))) == 1


def test_highly_compressible_duplicate_marks_are_split_across_tasks(spark, school_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    tables = load_tables(session, school_dir())
    field_values = zip(
        tables["class_marks"].schema, SMALL_SCHOOL["class_marks"][0], strict=True
    )
    tables["class_marks"] = session.range(400_000, numPartitions=8).select(
        [
            lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        ]
    )
    partition_sizes = [
        size
        for _, size in class_records(tables)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) <= 150_000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    df = spark_at_scale.range(4000, numPartitions=7).selectExpr(
        "nullif(int(id % 4), 3) AS key", "id"
    )
    lookup_df = create_df(
        spark_at_scale,
        [(0, "a"), (1, "b"), (1, "c"), (None, "d")],
        "key bigint, value string",
    )
    unsalted_df = lookup_join(df, lookup_df, ["key"], how, nullable=["key"])
    salted_df = salted_join(df, lookup_df, ["key"], how, nullable=["key"])
    assert "_salt" in physical_plan(salted_df)
    assert_same_table(salted_df, unsalted_df)


@pytest.fixture
def small_tasks(spark):
    """Return a session targeting 2,000 rows per task, where AQE alone would use a single task."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set(MAX_GROUP_ROWS_CONF, "1000")
    session.conf.set(TASK_ROWS_CONF, "2000")
    return session


@pytest.mark.parametrize("rows", [20_000, 60_000])
@pytest.mark.parametrize("key", ["id % 5000", "if(id % 8 = 0, 0, id % 5000)"])
def test_join_partition_size_stays_bounded_as_input_grows(small_tasks, rows, key):
    marks_df = small_tasks.range(rows, numPartitions=8).selectExpr(f"{key} AS key")
    joined_df = salted_join(
        marks_df, small_tasks.range(5000).selectExpr("id AS key"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) <= 4000


def test_large_bucketed_marks_table_is_not_shuffled(
    small_tasks, school_dir, out_dir, capsys
):
    tables = load_tables(small_tasks, school_dir())
    expected_df = daily_backbone(homeroom_records(tables), class_records(tables))
    unmatched_df = small_tasks.range(1000, 31_000).selectExpr(
        "id", "1L", "DATE '2024-01-08'", "1", "'Late'", "''"
    )
    writer = (
        tables["class_marks"]
        .union(unmatched_df)
        .write.option("path", f"{out_dir}/marks")
    )
    writer.bucketBy(3, "student_id", "class_id").saveAsTable("many_marks")
    tables["class_marks"] = small_tasks.table("many_marks")
    actual_df = daily_backbone(homeroom_records(tables), class_records(tables))
    actual_df.explain("formatted")
    assert not re.search(
        r"\) Exchange\nInput .*class_id#.*status#", capsys.readouterr().out
    )
    assert_same_table(actual_df, expected_df)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "readers, partitions, tasks",
    [(2, 8, [200]), (150, 8, range(250, 350)), (2, 201, range(250, 350))],
)
def test_join_partitions_exceed_bypass_merge_threshold_only_to_reduce_buffering(
    small_tasks, readers, partitions, tasks
):
    small_tasks.conf.set(TASK_ROWS_CONF, "1000")
    small_tasks.conf.set("spark.sql.shuffle.partitions", partitions)
    marks_df = small_tasks.range(300_000, numPartitions=readers).selectExpr(
        "id % 50000 AS key"
    )
    joined_df = salted_join(
        marks_df, small_tasks.range(50_000).selectExpr("id AS key"), ["key"]
    )
    (num_partitions,) = re.findall(
        r"hashpartitioning\(key#\d+L, (\d+)\)", physical_plan(joined_df)
    )
    assert int(num_partitions) in tasks


@pytest.mark.parametrize("rows", [40_000, 120_000])
def test_aggregate_partition_size_stays_bounded_as_input_grows(small_tasks, rows):
    marks_df = small_tasks.range(rows, numPartitions=8).selectExpr(
        "xxhash64(id) AS key"
    )
    with sized_shuffles(marks_df) as materialize:
        counts_df = materialize(
            marks_df.groupBy("key").count().withColumn("task", spark_partition_id())
        )
    partition_sizes = [size for _, size in counts_df.groupBy("task").count().collect()]
    assert sum(partition_sizes) == rows and max(partition_sizes) <= 4000


def test_sized_shuffles_skips_staging_for_small_input(small_tasks):
    for marks_df in (small_tasks.range(0), small_tasks.range(5000)):
        with sized_shuffles(marks_df) as materialize:
            assert materialize(marks_df) is marks_df


def test_sized_shuffles_restores_session_conf_on_failure(small_tasks):
    small_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "3m")
    original_conf = small_tasks.conf.getAll
    with pytest.raises(Stopped), sized_shuffles(small_tasks.range(40_000)):
        assert small_tasks.conf.getAll != original_conf
        raise Stopped
    assert small_tasks.conf.getAll == original_conf


def test_overlapping_overrides_restore_conf_regardless_of_exit_order(small_tasks):
    overrides = [
        overridden(small_tasks, {TASK_ROWS_CONF: task_rows}) for task_rows in (1, 2)
    ]
    for override in overrides:
        override.__enter__()
    for override in overrides:
        override.__exit__(None, None, None)
    assert small_tasks.conf.get(TASK_ROWS_CONF) == "2000"


def test_merge_counts_skips_first_batch_aggregation_and_ignores_replays(
    spark, out_dir, written_plans
):
    schema = "student_id string, date date, marks bigint"
    counts_df = create_df(spark, [("a", jan(8), 2), (None, jan(9), 1)], schema)
    table = StoredTable(spark, out_dir, "date", counts_df.schema)
    merge_counts(table, counts_df, ["student_id", "date"], 0)
    assert len(written_plans) == 1 and "Aggregate" not in written_plans[0]
    for batch_id in (0, 1, 1):
        merge_counts(table, counts_df, ["student_id", "date"], batch_id)
    assert_same_table(
        table.read(), create_df(spark, [("a", jan(8), 4), (None, jan(9), 2)], schema)
    )
