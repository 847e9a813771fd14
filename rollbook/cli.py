"""Command-line interface for scheduled jobs, run via ``spark-submit`` or ``python -m rollbook``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import SparkSession

from rollbook.catalog import discover_queries
from rollbook.imports.archive import archive_tables
from rollbook.imports.extract import extract_window
from rollbook.imports.merge import import_changes
from rollbook.imports.store import SchoolStore
from rollbook.mail import digests, messages
from rollbook.mail.followups import build_mismatch_followups
from rollbook.mail.notices import Notice, queue_notice
from rollbook.operators.records import RECORDS_OF
from rollbook.options import ABSENT, Command, ReportOptions, Scope, WorkWeek, parse_date
from rollbook.plans.backfill import backfill_weekly_counts
from rollbook.plans.cells import diff_bundles
from rollbook.plans.nightly import run_nightly_job
from rollbook.plans.reports import import_for_report, publish_report
from rollbook.plans.requests import run_requests
from rollbook.session import session_builder
from rollbook.sources.bundles import open_bundle, window_folder
from rollbook.sources.database import SchoolDatabase
from rollbook.sources.folders import scratch_space
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import Tables, load_tables

log = logging.getLogger(__name__)


def _build_report_options(args: argparse.Namespace) -> ReportOptions:
    provided_fields = {option.name for option in fields(ReportOptions)} & vars(
        args
    ).keys()
    return ReportOptions(**{name: getattr(args, name) for name in provided_fields})


def _load_source_tables(spark: SparkSession, args: argparse.Namespace) -> Tables:
    return load_tables(spark, args.source, args.format, verify=True)


def _open_store(spark: SparkSession, args: argparse.Namespace) -> SchoolStore:
    source = _load_source_tables(spark, args) if args.source else None
    return SchoolStore(spark, f"{args.out}/store", source)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store(spark, args)
    options = _build_report_options(args)
    if store.source is not None and not args.skip_import:
        import_for_report(args.job, store, store.source, options)
    _, bundle = publish_report(
        args.job, store.tables(), options, args.out, args.output_format
    )
    for name, path in bundle.paths.items():
        log.info("Published %s to %s", name, path)
    if args.to:
        queue_notice(
            Notice(args.to, args.subject, args.body, args.sender), bundle, args.out
        )


def _run_differences(spark: SparkSession, args: argparse.Namespace) -> None:
    options = _build_report_options(args)
    folder = window_folder(
        f"{args.out}/{args.report}", options.window.start, options.window.end
    )
    previous = open_bundle(spark, folder, runs_ago=1)
    latest = open_bundle(spark, folder)
    if previous is None:
        raise SystemExit(f"{folder} holds fewer than two runs")
    diff_table = StoredTable(spark, f"{folder}/differences")
    diff_table.replace(diff_bundles(previous, latest, options.present_status))
    log.info(
        "%d cells differ; they are listed in %s",
        diff_table.read().count(),
        diff_table.path,
    )


def _read_subject_and_template(
    args: argparse.Namespace,
) -> tuple[str | None, str | None]:
    return args.subject, (
        args.template.read_text(encoding="utf-8") if args.template else None
    )


def _run_digests(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _open_store(spark, args).tables()
    options = _build_report_options(args)
    drafts = digests.build_advisor_digests(
        tables, options, *_read_subject_and_template(args), args.page_rows, args.report
    )
    queued = digests.queue_digests(drafts, options, args.out)
    log.info("The outbox holds %d messages for this period", queued.count())


def _run_mail(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _open_store(spark, args).tables()
    options = _build_report_options(args)
    queued = messages.queue_messages(
        args.report, tables, options, args.out, *_read_subject_and_template(args)
    )
    log.info("The outbox holds %d messages for this window", queued.messages.count())


def _run_followups(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _open_store(spark, args).tables()
    options = _build_report_options(args)
    table = StoredTable(
        spark, window_folder(f"{args.out}/followups", *options.window[:2])
    )
    table.replace(
        build_mismatch_followups(tables, options.window, options.absent_status)
    )
    log.info("%d follow-ups are listed in %s", table.read().count(), table.path)


def _run_nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    store = _open_store(spark, args)
    log.info(
        "Published to %s",
        run_nightly_job(
            store, store.source, _build_report_options(args), args.out
        ).folder,
    )


def _run_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _open_store(spark, args).tables()
    outcomes = run_requests(tables["report_requests"], tables, f"{args.out}/requests")
    outcomes.groupBy("outcome").count().show()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    tables = _open_store(spark, args).tables()
    backfill_weekly_counts(spark, tables, args.out, args.work_week, args.absent_status)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_store(spark, args).load(_load_source_tables(spark, args))


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    import_changes(_open_store(spark, args), _load_source_tables(spark, args))


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive_tables(
        spark, _open_store(spark, args).tables(), args.database, args.buckets
    )


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    jdbc_options = json.loads(args.jdbc_options.read_text(encoding="utf-8"))
    database = SchoolDatabase(
        spark, jdbc_options.pop("url"), jdbc_options, args.connections
    )
    extract_window(
        database, _open_store(spark, args), _build_report_options(args).window
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    folder = f"{args.out}/queries/{args.name}"
    query_kwargs = (
        {"out_dir": folder} if "out_dir" in inspect.signature(query).parameters else {}
    )
    result = StoredTable(spark, f"{folder}/result")
    result.replace(query(spark, args.source, **query_kwargs))
    result.read().show()


def _build_school_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--work-week", choices=list(WorkWeek), default=WorkWeek.MON_FRI)
    parser.add_argument(
        "--absent-status", default=ABSENT, help="the school's word for absence"
    )
    return parser


def _build_window_parser() -> argparse.ArgumentParser:
    """Build a parent parser whose argument names and defaults come from ``ReportOptions``."""
    parser = argparse.ArgumentParser(
        add_help=False,
        parents=[_build_school_parser()],
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument("--scope", choices=list(Scope))
    parser.add_argument(
        "--date", dest="as_of", type=parse_date, help="the last day, or today"
    )
    parser.add_argument("--present-status", help="the school's word for presence")
    parser.add_argument(
        "--manual-status",
        dest="manual_statuses",
        action="append",
        help="show even if unused",
    )
    return parser


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.partition("\n")[0]
        for name, query in discover_queries().items()
    }
    return "queries:\n" + "\n".join(
        f"  {name}: {summary}" for name, summary in summaries.items()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="School attendance jobs"
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    window_parser = _build_window_parser()

    def add_job(
        name: str,
        handler: Callable[[SparkSession, argparse.Namespace], None],
        description: str,
        *parents: argparse.ArgumentParser,
        needs_source: bool = False,
    ) -> argparse.ArgumentParser:
        job = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        job.add_argument(
            "--out", required=True, help="the folder of the store and the reports"
        )
        job.add_argument(
            "--source", required=needs_source, help="where tables and feeds lie"
        )
        job.add_argument(
            "--format", default="parquet", help="parquet, orc, json, csv or catalog"
        )
        job.set_defaults(run=handler)
        return job

    report_parsers = {
        command: add_job(
            command,
            _run_report,
            f"import, then publish the {command} report",
            window_parser,
        )
        for command in Command
    }
    for command, job in report_parsers.items():
        job.add_argument(
            "--skip-import", action="store_true", help="use the tables as they are"
        )
        job.add_argument(
            "--output-format", choices=["parquet", "csv"], default="parquet"
        )
        job.add_argument(
            "--to", action="append", help="queue a notice of the report for them"
        )
        job.add_argument("--from", dest="sender", help="the notice's sender")
        job.add_argument("--subject", default=command.subject)
        job.add_argument("--body", default="")
    report_parsers[Command.HOMEROOM].add_argument(
        "--advisor-columns",
        action="store_true",
        help="give the breakdown a column per advisor",
    )
    report_parsers[Command.COMBINED].add_argument(
        "--all-homeroom-entries",
        dest="match_date",
        action="store_false",
        help="show a day beside all the student's like homeroom entries of the window",
    )

    message_parser = argparse.ArgumentParser(add_help=False, parents=[window_parser])
    message_parser.add_argument(
        "--report", choices=RECORDS_OF, default=Command.HOMEROOM
    )
    message_parser.add_argument("--subject")
    message_parser.add_argument(
        "--template", type=Path, help="an HTML file with a ${table} field"
    )
    add_job(
        "mail",
        _run_mail,
        "queue every teacher's own report",
        message_parser,
        needs_source=True,
    )
    job = add_job(
        "digests", _run_digests, "queue the counts for every advisor", message_parser
    )
    job.add_argument(
        "--page-rows", type=int, help="cut messages into pages of so many students"
    )

    job = add_job(
        "differences",
        _run_differences,
        "compare a window's last two runs",
        window_parser,
    )
    job.add_argument("report", choices=RECORDS_OF)

    job = add_job(
        "extract",
        _run_extract,
        "copy the roster and a window's marks over JDBC",
        window_parser,
    )
    job.add_argument(
        "--jdbc-options", type=Path, required=True, help="JSON: url, user, password"
    )
    job.add_argument("--connections", type=int, default=8)

    job = add_job(
        "archive", _run_archive, "save the tables in a catalog, with the marks bucketed"
    )
    job.add_argument("database")
    job.add_argument(
        "--buckets", type=int, help="by default the session's shuffle partitions"
    )

    job = add_job(
        "query",
        _run_query,
        "run a ready-made query on Parquet tables",
        needs_source=True,
    )
    job.add_argument("name", choices=discover_queries(), metavar="name")
    job.epilog, job.formatter_class = (
        _format_query_list(),
        argparse.RawDescriptionHelpFormatter,
    )

    add_job(
        "nightly",
        _run_nightly,
        "import what is new, publish counts",
        window_parser,
        needs_source=True,
    )
    add_job(
        "followups",
        _run_followups,
        "list who must check disagreements",
        window_parser,
        needs_source=True,
    )
    add_job(
        "requests",
        _run_requests,
        "run the reports that staff asked for",
        needs_source=True,
    )
    add_job(
        "backfill",
        _run_backfill,
        "publish the counts of every missing week",
        _build_school_parser(),
    )
    add_job(
        "load",
        _run_load,
        "copy the seven school tables into the store",
        needs_source=True,
    )
    add_job("import", _run_import, "merge all feeds into the store", needs_source=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    spark = session_builder(f"rollbook {args.job}").getOrCreate()
    with scratch_space(spark):
        args.run(spark, args)
