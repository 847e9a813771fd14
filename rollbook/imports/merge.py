"""Merge the change feeds into the store.

Imports are idempotent and safe to restart. Each row records the change that last set it, so a
late-arriving older change cannot overwrite it. Rows added to the source since the last import are
picked up by the next one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import between_dates, on_dates
from rollbook.imports.feeds import (
    CHANGE_ORDER,
    CLASS,
    FEED_CHECKS,
    HOMEROOM,
    is_valid,
    latest_changes,
    get_rejected_changes,
)
from rollbook.imports.store import SchoolStore
from rollbook.operators.joins import lookup_join, salted_join, union_all
from rollbook.session import run_concurrently
from rollbook.sources.folders import scratch_space, stage
from rollbook.sources.schemas import declared_schema
from rollbook.sources.stored import StoredTable, collect_distinct_dates
from rollbook.sources.tables import Tables


@dataclass(frozen=True)
class MergeSpec:
    """A table's change feed, merge keys and optional filter on the mark kind."""

    feed: str
    keys: tuple[str, ...]
    kind: str | None = None


MERGE_SPECS = {
    "students": MergeSpec("student_feed", ("id",)),
    "memberships": MergeSpec("membership_feed", ("user_id", "class_id")),
    "homeroom_marks": MergeSpec(
        "mark_feed", ("student_id", "year_group_id", "date"), HOMEROOM
    ),
    "class_marks": MergeSpec(
        "mark_feed", ("student_id", "class_id", "date", "period"), CLASS
    ),
}


def _get_valid_changes(
    feeds: Tables, name: str, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    spec = MERGE_SPECS[name]
    columns = declared_schema(name).names
    changes = FEED_CHECKS[spec.feed](feeds[spec.feed])
    if spec.kind is not None:
        changes = changes.where(col("kind") == spec.kind)
        changes = changes.where(between_dates(col("date"), start, end))
    return changes.where(is_valid()).select(*columns, *CHANGE_ORDER)


def get_latest_changes(
    feeds: Tables, name: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Return the latest valid change per merge key. The date range applies only to marks."""
    return latest_changes(
        _get_valid_changes(feeds, name, start, end), MERGE_SPECS[name].keys
    )


def join_on_key(
    rows: DataFrame, latest_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join stored rows to their latest change, null-safe on ``period``, the only nullable key."""
    return salted_join(rows, latest_df, keys, how, nullable=["period"])


def upsert(
    target_df: DataFrame, latest_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert changes, replacing all rows with a matching key. Unmatched duplicates are retained."""
    unchanged_df = join_on_key(target_df, latest_df.select(*keys), keys, "left_anti")
    return unchanged_df.unionByName(latest_df, allowMissingColumns=True)


def with_origin(after: DataFrame, replaced_df: DataFrame) -> DataFrame:
    """Add an ``origin`` column labelling each post-import row as kept, updated or inserted."""
    updates = replaced_df.select("change_id", lit("updated").alias("origin")).distinct()
    never_changed = col("change_id").isNull()
    changed_df = lookup_join(
        after.where(~never_changed), updates, ["change_id"], "left"
    )
    unchanged_df = after.where(never_changed).withColumn("origin", lit("kept"))
    return (
        changed_df.fillna({"origin": "inserted"})
        .unionByName(unchanged_df)
        .drop(*CHANGE_ORDER)
    )


def set_aside(quarantine: StoredTable, rejected: DataFrame) -> None:
    """Append rejected changes to the quarantine table, skipping those already present."""
    if quarantine.exists():
        rejected = rejected.join(
            quarantine.read().select("change_id"), "change_id", "left_anti"
        )
        if rejected.isEmpty():
            return
    quarantine.append(rejected)


def _quarantine_feed(store: SchoolStore, feeds: Tables, feed: str) -> None:
    rejected = get_rejected_changes(FEED_CHECKS[feed](feeds[feed]), feeds[feed].columns)
    set_aside(store.quarantine(feed), rejected)


def _read_merge_target(
    store: SchoolStore,
    name: str,
    changes: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
) -> tuple[list[DataFrame], list[str] | None]:
    """Return the DataFrames that form the merge target and the date partitions to overwrite."""
    table, source = store.table(name), store.source
    owned_dates = table.dates() if source is None else table.original_dates()
    if table.partition_by is None:
        return [table.read() if owned_dates or source is None else source[name]], None
    date = col("date")
    min_date = str(start or dt.date.min)
    max_date = str(end or dt.date.max)
    dfs, dates = [], []
    if owned_dates or source is None:
        dates = collect_distinct_dates(
            changes.where(on_dates(date, owned_dates)), "date"
        )
        dfs.append(table.read(dates))
    if source is not None:
        dates += [
            d
            for d in table.dates()
            if d not in owned_dates and min_date <= d <= max_date
        ]
        dfs.append(
            source[name].where(
                between_dates(date, start, end) & ~on_dates(date, owned_dates)
            )
        )
    return dfs, dates


def _merge_table(
    store: SchoolStore,
    feeds: Tables,
    name: str,
    start: dt.date | None,
    end: dt.date | None,
) -> DataFrame:
    table = store.table(name)
    keys = MERGE_SPECS[name].keys
    columns = declared_schema(name).names
    changes = _get_valid_changes(feeds, name, start, end)
    target_dfs, dates = _read_merge_target(store, name, changes, start, end)
    if table.exists() and "change_id" in (stored_df := table.read(dates)).columns:
        # An already applied change takes precedence over a redelivery of the same change.
        applied_df = stored_df.where(col("change_id").isNotNull()).selectExpr(
            "true AS is_held", "*"
        )
        changes = applied_df.unionByName(changes.withColumn("is_held", lit(False)))
    latest_df = stage(latest_changes(changes, keys).drop("is_held"))
    target_df = union_all(df.select(columns) for df in target_dfs)
    # A single left join finds the unchanged rows and the change that replaces each matched row.
    joined_df = join_on_key(
        target_df, latest_df.select(*keys, "change_id"), keys, "left"
    )
    is_replaced = col("change_id").isNotNull() & col("changed_at").isNull()
    rows = latest_df.unionByName(joined_df, allowMissingColumns=True).select(
        *columns, *CHANGE_ORDER
    )
    return table.rewrite(rows, dates, unless=is_replaced).drop("changed_at")


def import_changes(
    store: SchoolStore,
    feeds: Tables,
    table_names: Sequence[str] = tuple(MERGE_SPECS),
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> dict[str, DataFrame]:
    """Merge the feeds into the named tables and return the replaced rows for each table.

    Each replaced row carries the ``change_id`` that replaced it. Only marks dated from ``start`` to
    ``end`` are imported, regardless of ``changed_at``. Loaded or extracted date partitions with no
    changes are not rewritten. Invalid changes go to the feed's quarantine table.
    """
    jobs = {
        name: partial(_merge_table, store, feeds, name, start, end)
        for name in table_names
    }
    for feed in {MERGE_SPECS[name].feed for name in table_names}:
        jobs[feed] = partial(_quarantine_feed, store, feeds, feed)
    with scratch_space(store.spark):
        results = run_concurrently(store.spark, jobs)
    return {name: results[name] for name in table_names}
