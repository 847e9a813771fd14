"""Entry points for running the mail jobs on the Parquet tables in ``data_dir``.

Output is written to ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
None of these jobs sends email.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.mail import addresses, digests, followups
from rollbook.mail.messages import queue_messages
from rollbook.operators.joins import sized_shuffles
from rollbook.options import Command, ReportOptions
from rollbook.plans.queries import STORED_WEEK
from rollbook.sources.folders import scratch_space, new_work_folder
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import load_tables


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or new_work_folder(spark, "mail")


def _queue_report_digests(
    report: Command,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    options: ReportOptions,
    page_rows: int | None = None,
) -> DataFrame:
    with scratch_space(spark):
        tables = load_tables(spark, data_dir)
        messages = digests.build_advisor_digests(
            tables, options, page_rows=page_rows, report=report
        )
        queued_df = digests.queue_digests(
            messages, options, _resolve_output_dir(spark, out_dir)
        )
    return queued_df.where(col("report") == report.value).drop("report", "subject")


def advisor_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Queue a digest of weekly homeroom counts for each advisor and return the messages."""
    return _queue_report_digests(
        Command.HOMEROOM, spark, data_dir, out_dir, options
    ).drop("page")


def advisor_class_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
    page_rows: int = 500,
) -> DataFrame:
    """Queue a paginated digest for each advisor with their students' class marks for the week."""
    return _queue_report_digests(
        Command.CLASS, spark, data_dir, out_dir, options, page_rows
    )


def class_teacher_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Queue the class report for each class teacher, filtered to their classes, with recipients."""
    tables = load_tables(spark, data_dir)
    mail = queue_messages(
        Command.CLASS, tables, options, _resolve_output_dir(spark, out_dir)
    )
    metrics = ("class_count", "report_rows", "marks", "absent_marks")
    return mail.messages.select(
        "teacher_id", "teacher_name", "recipients", *metrics, "body"
    )


def homeroom_report_messages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: ReportOptions = STORED_WEEK,
) -> DataFrame:
    """Queue the homeroom report for each advisor and return one row per body or attachment."""
    tables = load_tables(spark, data_dir)
    mail = queue_messages(
        Command.HOMEROOM, tables, options, _resolve_output_dir(spark, out_dir)
    )
    bodies = mail.messages.selectExpr(
        "teacher_id", "recipients", "'body' part", "body content"
    )
    attachments = mail.whole_attachments().join(
        bodies.select("teacher_id", "recipients"), "teacher_id"
    )
    return bodies.unionByName(attachments, allowMissingColumns=True).selectExpr(
        "teacher_id AS advisor_id",
        "part",
        "recipients",
        "table_rows",
        "value_cells",
        "content",
    )


def mismatch_followups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the term's mismatches with their assigned reviewers and email addresses."""
    table = StoredTable(spark, f"{_resolve_output_dir(spark, out_dir)}/followups")
    tables = load_tables(spark, data_dir)
    with scratch_space(spark), sized_shuffles(
        tables["homeroom_marks"], tables["class_marks"]
    ):
        table.replace(followups.build_mismatch_followups(tables))
    return table.read()


def register_reminders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete registers per class teacher and week, with email addresses."""
    return followups.build_register_reminders(load_tables(spark, data_dir))


def mail_routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find classes without a teacher, teachers without an email address, and shared addresses."""
    return addresses.find_routing_issues(load_tables(spark, data_dir))
