"""Validate and run report requests submitted by staff."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, to_date, when
from pyspark.sql.types import StructType

from rollbook.functions.dates import parse_iso_date, window_start
from rollbook.functions.statuses import mark_counts
from rollbook.operators.joins import union_all
from rollbook.operators.records import RECORDS_OF
from rollbook.options import ABSENT, Command, ReportOptions, Scope, WorkWeek
from rollbook.plans.reports import Report, publish_report
from rollbook.session import run_concurrently
from rollbook.sources.folders import Folder, scratch_space
from rollbook.sources.stored import StoredTable, empty_table
from rollbook.sources.tables import Tables

log = logging.getLogger(__name__)

_RECEIPT_SCHEMA = "request_id bigint, records bigint, absent_records bigint"
# Limit the requests collected to the driver per batch, regardless of backlog size.
_REQUESTS_PER_FETCH = 256


def _is_invalid_choice(
    column: str, choices: type[Command] | type[Scope] | type[WorkWeek]
) -> Column:
    return col(column).isNull() | ~col(column).isin(
        [choice.value for choice in choices]
    )


def validate_requests(requests_df: DataFrame) -> DataFrame:
    """Apply defaults and record each request's first validation error in ``fault``.

    Valid requests get a ``start_date`` and ``end_date``. If ``as_of`` is null, the submission
    date is used.
    """
    with_defaults_df = requests_df.fillna(
        {
            "scope": Scope.WEEKLY.value,
            "work_week": WorkWeek.MON_FRI.value,
            "absent_status": ABSENT,
        }
    )
    as_of = col("as_of")
    end = when(as_of.isNull(), to_date("submitted_at")).otherwise(parse_iso_date(as_of))
    validation_error = (
        when(_is_invalid_choice("command", Command), "bad_command")
        .when(_is_invalid_choice("scope", Scope), "bad_scope")
        .when(end.isNull(), "bad_date")
        .when(_is_invalid_choice("work_week", WorkWeek), "bad_work_week")
    )
    start = window_start(col("end_date"), col("scope"), col("work_week"))
    return (
        with_defaults_df.withColumn("fault", validation_error)
        .withColumn("end_date", when(col("fault").isNull(), end))
        .withColumn("start_date", start)
    )


def _get_window_statuses(report: Report, tables: Tables) -> DataFrame:
    """Return the status of every record in the report's window.

    A combined report retains only mismatches, so its records are rebuilt from the source tables.
    """
    if report.records is not None:
        return report.records.select("status")
    record_dfs = (
        build_records(tables, *report.window) for build_records in RECORDS_OF.values()
    )
    return union_all(df.select("status") for df in record_dfs)


def _run_request(request: Row, tables: Tables, out_dir: str, receipts: Folder) -> None:
    options = ReportOptions(
        as_of=request.end_date,
        scope=request.scope,
        work_week=request.work_week,
        absent_status=request.absent_status,
        manual_statuses=tuple(
            s for s in request.manual_statuses or () if s is not None
        ),
    )
    name = f"request-{request.request_id}"
    with scratch_space(tables["students"].sparkSession):
        report, _ = publish_report(
            request.command, tables, options, f"{out_dir}/{name}"
        )
        statuses_df = _get_window_statuses(report, tables)
        record_count, absent_count = statuses_df.agg(
            *mark_counts(options.absent_status)
        ).first()
    counts = {"records": record_count, "absent_records": absent_count}
    receipts.create_record(name, {"request_id": request.request_id} | counts)


def run_requests(requests_df: DataFrame, tables: Tables, out_dir: str) -> DataFrame:
    """Publish each valid request's report under ``<out_dir>/request-<id>``; return all outcomes.

    Invalid requests are rejected without blocking the others. Each completed request writes a
    receipt, so reruns after an interruption or new submissions skip completed requests.

    Runtime failures do not block other requests either. The first error is re-raised after all
    outcomes are written to ``<out_dir>/outcomes``, with those requests marked ``failed``.
    """
    spark = requests_df.sparkSession
    validated_df = validate_requests(requests_df)
    receipts = Folder(spark, f"{out_dir}/receipts")

    def read_receipts() -> DataFrame:
        if not receipts.exists():
            return empty_table(spark, StructType.fromDDL(_RECEIPT_SCHEMA))
        return spark.read.schema(_RECEIPT_SCHEMA).json(receipts.path)

    errors = []

    def try_run_request(request: Row) -> None:
        try:
            _run_request(request, tables, out_dir, receipts)
        except Exception as error:
            log.error("Request %d failed: %s", request.request_id, error)
            errors.append(error)

    valid_df = validated_df.where(col("fault").isNull()).drop(
        "submitted_at", "start_date"
    )
    pending_df = remaining_df = valid_df.join(
        read_receipts(), "request_id", "left_anti"
    )
    while batch := remaining_df.orderBy("request_id").take(_REQUESTS_PER_FETCH):
        run_concurrently(
            spark,
            {
                request.request_id: partial(try_run_request, request)
                for request in batch
            },
        )
        remaining_df = pending_df.where(col("request_id") > batch[-1].request_id)
    outcome = coalesce(
        "fault", when(col("records").isNull(), "failed").otherwise("done")
    )
    outcomes = StoredTable(spark, f"{out_dir}/outcomes")
    outcomes.replace(
        validated_df.join(read_receipts(), "request_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "request_id",
            "outcome",
            "start_date",
            "end_date",
            "records",
            "absent_records",
        )
    )
    if errors:
        errors[0].add_note(
            f"{len(errors)} requests failed; all outcomes are in {outcomes.path}"
        )
        raise errors[0]
    return outcomes.read()
