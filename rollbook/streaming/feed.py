"""Streaming jobs over the mark change feed."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, to_date, window

from rollbook.functions.dates import week_start
from rollbook.imports.feeds import (
    MARK_KEY,
    check_mark_changes,
    is_valid,
    latest_changes,
    get_rejected_changes,
    parse_mark_feed,
)
from rollbook.operators.joins import lookup_join
from rollbook.session import run_concurrently
from rollbook.sources.stored import StoredTable, collect_distinct_dates
from rollbook.streaming.live import (
    StreamingTable,
    merge_counts,
    append_to_log,
    cached,
    merge_batch,
)


def _with_change_date(changes: DataFrame) -> DataFrame:
    return changes.withColumn("changed_on", to_date("changed_at"))


def _deduplicate_against_log(changes: DataFrame, log: StoredTable) -> DataFrame:
    """Return the distinct changes that are not yet in the log.

    Duplicates share a partition, so only the partitions present in ``changes`` are read.
    """
    if not log.exists():
        return changes.distinct()
    logged_ids = log.read(collect_distinct_dates(changes, log.partition_by)).select(
        "change_id"
    )
    return lookup_join(changes.distinct(), logged_ids, ["change_id"], "left_anti")


def _append_new(log: StoredTable, changes: DataFrame) -> None:
    append_to_log(log, _deduplicate_against_log(changes, log))


def _with_quarantine(
    feed: DataFrame, table: StoredTable, apply_valid: Callable[[DataFrame, int], object]
) -> StreamingTable:
    """Apply each batch's valid changes and quarantine the rest with their validation result."""
    quarantine = StoredTable(table.spark, f"{table.path}_quarantine", "week_changed")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rejected_df = get_rejected_changes(check_mark_changes(batch_df), feed.columns)
        rejected_df = rejected_df.withColumn(
            "week_changed", week_start(to_date("changed_at"))
        )
        jobs = {
            "valid": partial(apply_valid, parse_mark_feed(batch_df), batch_id),
            "invalid": partial(_append_new, quarantine, rejected_df),
        }
        run_concurrently(table.spark, jobs)

    return StreamingTable(feed, table, process_batch)


def change_log(feed: DataFrame, out_dir: str) -> StreamingTable:
    """Append each valid change to a typed log exactly once, even if it is late or redelivered.

    Invalid changes go to ``<out_dir>/change_log_quarantine``.
    """
    schema = _with_change_date(parse_mark_feed(feed)).schema
    log = StoredTable(feed.sparkSession, f"{out_dir}/change_log", "changed_on", schema)
    return _with_quarantine(
        feed, log, lambda df, _: _append_new(log, _with_change_date(df))
    )


def latest_marks(feed: DataFrame, out_dir: str) -> StreamingTable:
    """Upsert the latest value of each mark. Out-of-order changes never overwrite newer ones.

    Invalid changes go to ``<out_dir>/latest_marks_quarantine``.
    """
    schema = parse_mark_feed(feed).schema
    marks_table = StoredTable(
        feed.sparkSession, f"{out_dir}/latest_marks", "date", schema
    )

    def upsert_changes(changes: DataFrame, batch_id: int) -> None:
        merge_batch(
            marks_table, changes, partial(latest_changes, keys=MARK_KEY), batch_id
        )

    return _with_quarantine(feed, marks_table, upsert_changes)


def _flag_changes(feed: DataFrame) -> DataFrame:
    checked_df = _with_change_date(check_mark_changes(feed))
    return checked_df.select(
        "change_id",
        "changed_at",
        "changed_on",
        (~is_valid()).alias("is_invalid"),
        (is_valid() & (col("date") < col("changed_on"))).alias("is_backdated"),
    )


def _sliding_window_counts(changes: DataFrame, duration: str, slide: str) -> DataFrame:
    start = window("changed_at", duration, slide)["start"].alias("window_start")
    return (
        changes.select(start, "is_invalid", "is_backdated")
        .groupBy("window_start")
        .agg(
            count("*").alias("changes"),
            count_if("is_invalid").alias("invalid_changes"),
            count_if("is_backdated").alias("backdated_changes"),
        )
    )


def feed_activity(
    feed: DataFrame, out_dir: str, duration: str = "1 hour", slide: str = "15 minutes"
) -> StreamingTable:
    """Count total, invalid and backdated changes in sliding event-time windows."""
    spark = feed.sparkSession
    flagged_df = _flag_changes(feed)
    seen_log = StoredTable(
        spark, f"{out_dir}/feed_activity_seen", "changed_on", flagged_df.schema
    )
    schema = _sliding_window_counts(flagged_df, duration, slide).schema
    counts_table = StoredTable(spark, f"{out_dir}/feed_activity", schema=schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Commit the counts first. If the job stops between the two writes, the replay finds the
        # same new changes, and the counts table skips the batch it has already committed.
        with cached(_deduplicate_against_log(batch_df, seen_log)) as new_changes:
            counts = _sliding_window_counts(new_changes, duration, slide)
            merge_counts(counts_table, counts, ["window_start"], batch_id)
            append_to_log(seen_log, new_changes)

    return StreamingTable(flagged_df, counts_table, process_batch)
