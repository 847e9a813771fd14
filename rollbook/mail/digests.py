"""Build and queue per-advisor email digests of student attendance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.mail.outbox import Outbox, period_columns
from rollbook.mail.own_tables import build_teacher_tables
from rollbook.mail.rendering import COUNTS_TEMPLATE, EmailTemplate
from rollbook.operators.joins import lookup_join
from rollbook.operators.records import RECORDS_OF, STUDENT_COLUMNS, advisor_names
from rollbook.options import Command, InvalidOption, ReportOptions
from rollbook.sources.folders import stage
from rollbook.sources.tables import Tables


def build_advisor_digests(
    tables: Tables,
    options: ReportOptions,
    subject: str | None = None,
    template: str | None = None,
    page_rows: int | None = None,
    report: str = Command.HOMEROOM,
) -> DataFrame:
    """Build an HTML message for each advisor, with status counts for their own students only.

    ``report`` selects homeroom or class marks. See :class:`EmailTemplate` for the template fields.
    Messages are paginated only if ``page_rows``, the number of students per page, is set.
    """
    if report not in RECORDS_OF:
        raise InvalidOption(
            f"Digests are of {' or '.join(RECORDS_OF)} marks, not {report!r}"
        )
    email_template = EmailTemplate(
        report, options, template or COUNTS_TEMPLATE, subject
    )
    records = RECORDS_OF[report](tables, *options.window, extra=["advisor_id"])
    valid_records = records.dropna(subset=list(STUDENT_COLUMNS))
    records_with_advisor = lookup_join(
        valid_records, advisor_names(tables["teachers"]), ["advisor_id"], "left_semi"
    )
    teacher_records = stage(
        records_with_advisor.withColumnRenamed("advisor_id", "teacher_id")
    )
    teacher_tables = build_teacher_tables(
        teacher_records, report, options, email_template.parts
    )
    return (
        email_template.to_each(teacher_tables, tables["teachers"], page_rows)
        .withColumnsRenamed(
            {"teacher_id": "advisor_id", "teacher_name": "homeroom_advisor"}
        )
        .select(lit(str(report)).alias("report"), "*")
    )


def queue_digests(
    digests: DataFrame, options: ReportOptions, out_dir: str
) -> DataFrame:
    """Add new messages to ``<out_dir>/outbox`` and return all those queued for the run's period.

    An advisor gets one message per report, period (day, week or month) and work week setting.
    """
    outbox = Outbox(f"{out_dir}/outbox", period_columns(options), digests)
    outbox.add(outbox.lacking(digests, ["report", "advisor_id"]))
    return outbox.read()
