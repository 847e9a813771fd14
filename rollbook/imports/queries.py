"""Load and import jobs for the Parquet tables in ``data_dir``.

Jobs write to the store in ``out_dir``, by default a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.imports import feeds, history
from rollbook.imports.merge import import_changes, set_aside, with_origin
from rollbook.imports.store import SchoolStore
from rollbook.session import run_concurrently
from rollbook.sources.folders import stage, new_work_folder
from rollbook.sources.tables import Tables, load_tables


def _open_store(
    spark: SparkSession, out_dir: str | None, source: Tables | None = None
) -> SchoolStore:
    return SchoolStore(spark, out_dir or new_work_folder(spark, "store"), source)


def load_school_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the seven school tables into the store, and profile the stored copy."""
    store = _open_store(spark, out_dir)
    store.load(load_tables(spark, data_dir, verify=True))
    return store.profile()


def mark_feed_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store valid, typed mark changes, quarantine the rest, and return each change's verdict."""
    store = _open_store(spark, out_dir)
    feed = load_tables(spark, data_dir)["mark_feed"]
    validated_df = stage(feeds.check_mark_changes(feeds.deduplicate_changes(feed)))
    typed_df = feeds.cast_mark_changes(validated_df)
    rejected_df = feeds.get_rejected_changes(validated_df, feed.columns)
    run_concurrently(
        spark,
        {
            "valid": partial(store.table("mark_changes").replace, typed_df),
            "invalid": partial(set_aside, store.quarantine("mark_feed"), rejected_df),
        },
    )
    return validated_df.select("change_id", "deliveries", "verdict", "date", "period")


def _run_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None, name: str
) -> DataFrame:
    source = load_tables(spark, data_dir)
    store = _open_store(spark, out_dir, source)
    replaced_df = import_changes(store, source, [name])[name]
    return with_origin(store.table(name).read(), replaced_df)


def homeroom_marks_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected homeroom marks; return the table with each row's ``origin``."""
    return _run_upsert(spark, data_dir, out_dir, "homeroom_marks")


def class_marks_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected lesson marks; return the table with each row's ``origin``."""
    return _run_upsert(spark, data_dir, out_dir, "class_marks")


def students_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the roster changes; return the table with each row's ``origin``."""
    return _run_upsert(spark, data_dir, out_dir, "students")


def memberships_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, dropped and restored enrolments; return the table with each row's ``origin``."""
    return _run_upsert(spark, data_dir, out_dir, "memberships")


def student_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store and return every version of each student's roster entry."""
    tables = load_tables(spark, data_dir)
    table = _open_store(spark, out_dir).table("student_history")
    table.replace(history.student_history(tables["students"], tables["student_feed"]))
    return table.read()


def import_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly homeroom counts a full import would change, so reports can be reissued."""
    tables = load_tables(spark, data_dir)
    return history.compute_import_restatement(tables, feeds=tables)
