"""Run a streaming job over all available data in ``data_dir`` and return its output table.

Tables and checkpoints go to ``out_dir``, by default a new folder under ``spark.checkpoint.dir``.
A second call with the same ``out_dir`` processes only the files added since the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.imports.feeds import MARK_KEY
from rollbook.sources.folders import new_work_folder
from rollbook.sources.tables import load_tables
from rollbook.streaming import feed, marks
from rollbook.streaming.live import read_stream


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_folder(spark, "live")


def stream_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the typed, deduplicated log of valid mark changes."""
    changes = read_stream(spark, data_dir, "mark_feed")
    return (
        feed.change_log(changes, _resolve_output_dir(spark, out_dir))
        .catch_up()
        .drop("changed_on")
    )


def stream_latest_marks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest value of each mark in the feed."""
    changes = read_stream(spark, data_dir, "mark_feed")
    latest_df = feed.latest_marks(
        changes, _resolve_output_dir(spark, out_dir)
    ).catch_up()
    return latest_df.select(*MARK_KEY, "change_id", "status", "note")


def stream_feed_activity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return total, invalid and backdated change counts in one-hour sliding windows."""
    changes = read_stream(spark, data_dir, "mark_feed")
    return feed.feed_activity(changes, _resolve_output_dir(spark, out_dir)).catch_up()


def stream_cumulative_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each student's weekly homeroom counts."""
    homeroom = read_stream(spark, data_dir, "homeroom_marks")
    roster = load_tables(spark, data_dir)
    return marks.weekly_counts(
        homeroom, roster, _resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_class_breakdown(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return class mark counts by date, status and grade."""
    class_marks = read_stream(spark, data_dir, "class_marks")
    roster = load_tables(spark, data_dir)
    return marks.class_breakdown(
        class_marks, roster, _resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_mismatch_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the days on which the homeroom and class streams disagree."""
    streams = [
        read_stream(spark, data_dir, name) for name in ("homeroom_marks", "class_marks")
    ]
    roster = load_tables(spark, data_dir)
    return marks.flagged_days(
        *streams, roster, _resolve_output_dir(spark, out_dir)
    ).catch_up()


def stream_absence_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the dates on which each student reached 3, 5 and 10 absent days."""
    homeroom = read_stream(spark, data_dir, "homeroom_marks")
    roster = load_tables(spark, data_dir)
    alerts = marks.absence_alerts(
        homeroom, roster, _resolve_output_dir(spark, out_dir)
    ).catch_up()
    return alerts.drop("raised_in_batch", "shard")
