"""Nightly job: import new changes incrementally, then publish a snapshot of attendance counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, to_date

from rollbook.functions.columns import named
from rollbook.functions.dates import date_literal
from rollbook.imports.feeds import FEED_CHECKS, is_valid
from rollbook.imports.merge import import_changes
from rollbook.imports.store import SchoolStore
from rollbook.operators.joins import union_all
from rollbook.operators.pivot import (
    find_column_by_header,
    row_total,
    with_display_names,
)
from rollbook.operators.records import RECORDS_OF, STUDENT_COLUMNS
from rollbook.operators.sequences import with_rank
from rollbook.options import ABSENT, InvalidOption, ReportOptions, ReportWindow
from rollbook.plans.reports import cumulative_absences
from rollbook.session import run_concurrently
from rollbook.sources.bundles import (
    Bundle,
    open_bundle,
    publish_bundle,
    window_folder,
    write_parquet,
)
from rollbook.sources.folders import scratch_space, stage
from rollbook.sources.schemas import DISPLAY_NAMES
from rollbook.sources.stored import StoredTable, VersionLog
from rollbook.sources.tables import Tables


def _stage_pending_changes(
    feed: str, changes: DataFrame, ledger: StoredTable, window: ReportWindow
) -> DataFrame:
    """Stage changes made on or before the window's end date that are not yet in the ledger.

    Valid changes to marks outside the window are deferred until a run's window covers their date.
    """
    pending_df = FEED_CHECKS[feed](
        changes.where(to_date("changed_at") <= date_literal(window.end))
    )
    if "date" in pending_df.columns:
        # Valid dates sort lexicographically, so in-window changes need no validation here.
        in_window = col("date_text").between(str(window.start), str(window.end))
        pending_df = pending_df.where(in_window | ~is_valid())
    if ledger.exists():
        pending_df = pending_df.join(ledger.read(), "change_id", "left_anti")
    return stage(pending_df.select(changes.columns))


def _import_new_changes(
    store: SchoolStore, feeds: Tables, window: ReportWindow
) -> None:
    """Import pending changes and record their IDs in each feed's ledger.

    Ledgers are written last. The import is idempotent, so an interrupted run can safely replay it.
    """
    ledgers = {feed: store.table(f"applied/{feed}") for feed in FEED_CHECKS}
    jobs = {
        feed: partial(_stage_pending_changes, feed, feeds[feed], ledgers[feed], window)
        for feed in ledgers
    }
    pending = run_concurrently(store.spark, jobs)
    import_changes(store, pending, start=window.start, end=window.end)
    change_ids = {
        feed: changes.select("change_id") for feed, changes in pending.items()
    }
    run_concurrently(
        store.spark,
        {feed: partial(ledgers[feed].append, change_ids[feed]) for feed in ledgers},
    )


def _write_counts(job: str, tables: Tables, options: ReportOptions, path: str) -> None:
    records = RECORDS_OF[job](tables, *options.window)
    write_parquet(with_display_names(cumulative_absences(records, options)), path)


def run_nightly_job(
    store: SchoolStore, feeds: Tables, options: ReportOptions, out_dir: str
) -> Bundle:
    """Publish the homeroom and class counts for ``options.as_of`` under ``<out_dir>/nightly``.

    Includes changes made through the end of that day. If the date is already published, returns
    the existing bundle. Otherwise, raises ``InvalidOption`` if the store is at a later date.
    """
    (start, end, _), spark, path = options.window, store.spark, f"{out_dir}/nightly"
    if existing_bundle := open_bundle(spark, window_folder(path, start, end)):
        return existing_bundle
    run_log = VersionLog(spark, f"{store.path}/applied")
    if (latest_as_of := run_log.current.get("as_of", "")) > str(end):
        raise InvalidOption(f"The store already knows the changes up to {latest_as_of}")
    run_log.commit({"as_of": str(end)})
    with scratch_space(spark):
        _import_new_changes(store, feeds, options.window)
        tables = store.tables()
        writers = {
            _table(job): partial(_write_counts, job, tables, options)
            for job in RECORDS_OF
        }
        return publish_bundle(spark, writers, path, start, end)


def _table(job: str) -> str:
    return f"{job}_cumulative_absences"


def ranked_totals(bundles: Sequence[Bundle], absent_status: str = ABSENT) -> DataFrame:
    """Return each student's published mark and absence totals, ranked per run date and job."""

    def read_totals(bundle: Bundle, job: str) -> DataFrame:
        counts_df = bundle.read(_table(job))
        return counts_df.select(
            date_literal(bundle.end_date).alias("as_of"),
            lit(job).alias("job"),
            *(named(DISPLAY_NAMES[column]).alias(column) for column in STUDENT_COLUMNS),
            row_total(counts_df).alias("marks"),
            named(find_column_by_header(counts_df, absent_status)).alias(
                "absent_marks"
            ),
        )

    totals_df = union_all(
        read_totals(bundle, job) for bundle in bundles for job in RECORDS_OF
    )
    return with_rank(
        totals_df, "sort_rank", ["absent_marks", "grade_num"], ["as_of", "job"], desc
    )
