"""Build report emails with recipients, reporting dates and per-teacher table attachments."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, lit

from rollbook.functions.dates import date_literal
from rollbook.mail.addresses import get_class_teachers, with_recipients
from rollbook.mail.outbox import Outbox, period_columns
from rollbook.mail.own_tables import TABLE_KEY, build_teacher_tables
from rollbook.mail.rendering import (
    COUNTS_AND_GRID_TEMPLATE,
    COUNTS_TEMPLATE,
    EmailTemplate,
    render_csv_chunks,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.records import STUDENT_COLUMNS, class_records, homeroom_records
from rollbook.operators.sequences import merge_text_chunks
from rollbook.options import Command, InvalidOption, ReportOptions, ReportWindow
from rollbook.sources.folders import scratch_space, stage
from rollbook.sources.tables import Tables

TEMPLATES = {Command.HOMEROOM: COUNTS_AND_GRID_TEMPLATE, Command.CLASS: COUNTS_TEMPLATE}


class Mail(NamedTuple):
    """One ``messages`` row per teacher, with ``attachments`` from :func:`render_csv_chunks`."""

    messages: DataFrame
    attachments: DataFrame

    def whole_attachments(self) -> DataFrame:
        """Merge chunks into one ``content`` per teacher and ``part``, with row and cell counts."""
        merged_df = merge_text_chunks(
            self.attachments, TABLE_KEY, ["table_rows", "value_cells"]
        )
        return merged_df.withColumnRenamed("text", "content")


def _records_by_teacher(report: str, tables: Tables, window: ReportWindow) -> DataFrame:
    """Assign homeroom records to the student's advisor and class records to each class teacher."""
    if report == Command.HOMEROOM:
        records = homeroom_records(tables, *window, extra=["advisor_id"])
        return records.withColumnRenamed("advisor_id", "teacher_id")
    if report == Command.CLASS:
        records = class_records(tables, *window, extra=["class_id"])
        return lookup_join(records, get_class_teachers(tables), ["class_id"])
    raise InvalidOption(
        f"Messages are of the homeroom or the class report, not {report!r}"
    )


def build_report_messages(
    report: str,
    tables: Tables,
    options: ReportOptions,
    subject: str | None = None,
    template: str | None = None,
) -> Mail:
    """Build a message for every teacher with records, including those without ``recipients``.

    See :class:`EmailTemplate` for the template fields. Class messages also include a
    ``class_count`` column.
    """
    records = _records_by_teacher(report, tables, options.window)
    email_template = EmailTemplate(
        report, options, template or TEMPLATES[report], subject
    )
    records = stage(records)
    teacher_tables = build_teacher_tables(records, report, options)
    messages = email_template.to_each(teacher_tables, tables["teachers"]).drop("page")
    if report == Command.CLASS:
        by_teacher = records.dropna(subset=list(STUDENT_COLUMNS)).groupBy("teacher_id")
        class_counts = by_teacher.agg(count_distinct("class_id").alias("class_count"))
        messages = messages.join(class_counts, "teacher_id", "left").fillna(
            0, "class_count"
        )
    return Mail(
        with_recipients(messages, tables["teacher_contacts"]),
        render_csv_chunks(teacher_tables),
    )


def queue_messages(
    report: str,
    tables: Tables,
    options: ReportOptions,
    out_dir: str,
    subject: str | None = None,
    template: str | None = None,
) -> Mail:
    """Queue report messages in ``<out_dir>/mail/<report>`` and return all mail for the window.

    Messages come from :func:`build_report_messages` and are queued once per teacher, window, scope
    and work week. Attachments are written first, with the same ``run`` ID as their message, so a
    mailer never reads a message whose attachments are missing.
    """
    report_dir = f"{out_dir}/mail/{report}"
    run_id = lit(uuid.uuid4().hex)
    period = period_columns(options) | {"end_date": date_literal(options.window.end)}
    with scratch_space(tables["teachers"].sparkSession):
        mail = build_report_messages(report, tables, options, subject, template)
        messages, attachments = (df.withColumn("run", run_id) for df in mail)
        message_outbox = Outbox(f"{report_dir}/outbox", period, messages)
        attachment_outbox = Outbox(f"{report_dir}/attachments", period, attachments)
        attachment_outbox.add(message_outbox.lacking(attachments, ["teacher_id"]))
        message_outbox.add(message_outbox.lacking(messages, ["teacher_id"]))
    queued_df = message_outbox.read()
    return Mail(
        queued_df,
        attachment_outbox.read().join(queued_df, ["teacher_id", "run"], "left_semi"),
    )
