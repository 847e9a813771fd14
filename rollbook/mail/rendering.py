"""Render per-teacher tables as CSV attachments and HTML email bodies."""

from __future__ import annotations

import html
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_format,
    lit,
    map_from_entries,
    repeat,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rollbook.functions.dates import date_literal
from rollbook.functions.text import csv_field, wrap_text, html_escape
from rollbook.mail.addresses import with_teacher_name
from rollbook.mail.own_tables import (
    COUNTS,
    METRIC_COLUMNS,
    ROW_ORDER,
    TABLE_KEY,
    TeacherTables,
    not_present_part_name,
)
from rollbook.operators.joins import lookup_join
from rollbook.operators.sequences import (
    order_within_groups,
    concat_text_chunks,
    merge_text_chunks,
)
from rollbook.options import Command, InvalidOption, ReportOptions

_COUNTS_HTML = """\
<!DOCTYPE html>
<html>
<head><meta charset="utf-8"><title>${subject}</title></head>
<body>
<h1>${subject}</h1>
<p>${run_date}</p>
<p>Dear ${teacher},</p>
<p>These are your students' ${report} marks from ${start_date} to ${end_date}.</p>
${table}
"""
_GRID_SECTION = (
    "<p>These are the days on which they were not present.</p>\n${not_present}\n"
)
_HTML_FOOTER = "</body>\n</html>\n"
COUNTS_TEMPLATE = _COUNTS_HTML + _HTML_FOOTER
COUNTS_AND_GRID_TEMPLATE = _COUNTS_HTML + _GRID_SECTION + _HTML_FOOTER

_PLACEHOLDER_PATTERN = r"\$\{(\w+)\}"


def render_csv_chunks(tables: TeacherTables) -> DataFrame:
    """Render each table as numbered CSV ``text`` chunks with row and ``value_cells`` counts.

    The header is a separate chunk. Large tables span multiple chunks, so row size stays bounded
    regardless of how many records a teacher has.
    """

    def format_csv_row(fields: Column) -> Column:
        return concat(array_join(transform(fields, csv_field), ","), lit("\n"))

    def render_line(line: Column) -> Column:
        return repeat(
            format_csv_row(concat(line.labels, line.cells)), line.table_rows.cast("int")
        )

    cells = F.slice("fields", size("labels") + 1, size("fields"))
    lines = tables.lines.select(
        *TABLE_KEY, *ROW_ORDER, cells.alias("cells"), "table_rows"
    )
    lines = lines.withColumn("value_cells", col("table_rows") * size("cells"))
    sort_keys = [*ROW_ORDER, "cells", "table_rows"]
    chunks = concat_text_chunks(
        lines, sort_keys, TABLE_KEY, ["table_rows", "value_cells"], render_line
    )
    header = format_csv_row(col("fields"))
    return chunks.union(
        tables.heads.select(*TABLE_KEY, lit(-1), header, lit(0), lit(0))
    )


def _html_row(tag: str) -> Column:
    cells = transform(
        "fields", lambda text: wrap_text(f"<{tag}>", html_escape(text), f"</{tag}>")
    )
    return wrap_text("<tr>", array_join(cells, ""), "</tr>\n")


def _paginate(lines: DataFrame, page_rows: int | None) -> DataFrame:
    if page_rows is None:
        return lines.withColumn("page", lit(1))
    if page_rows < 1:
        raise InvalidOption(f"A page must hold at least one row, not {page_rows}")
    numbered_df = (
        order_within_groups(lines, ROW_ORDER, TABLE_KEY).row_number("page").rows()
    )
    return numbered_df.withColumn("page", ceil(col("page") / page_rows).cast("int"))


def _render_html_pages(tables: TeacherTables, page_rows: int | None) -> DataFrame:
    """Return one row per teacher and ``page``, with the counts table's ``METRIC_COLUMNS``.

    The ``heads`` and ``rows`` columns map each part name to its rendered HTML.
    """
    lines = _paginate(
        tables.lines.withColumn("text", _html_row("td")).drop("fields"), page_rows
    )
    page_keys = [*TABLE_KEY, "page"]
    html_df = merge_text_chunks(
        concat_text_chunks(lines, ROW_ORDER, page_keys, METRIC_COLUMNS),
        page_keys,
        METRIC_COLUMNS,
    )

    def collect_by_part(text: Column) -> Column:
        return map_from_entries(collect_list(struct("part", text)))

    metric_sums = (
        F.sum(when(col("part") == COUNTS, col(c))).alias(c) for c in METRIC_COLUMNS
    )
    pages = html_df.groupBy("teacher_id", "page").agg(
        collect_by_part(html_df.text).alias("rows"), *metric_sums
    )
    headers = tables.heads.groupBy("teacher_id").agg(
        collect_by_part(_html_row("th")).alias("heads")
    )
    empty_pages = headers.join(pages, "teacher_id", "left_anti").withColumn(
        "page", lit(1)
    )
    data_pages = lookup_join(pages, headers, ["teacher_id"])
    return data_pages.unionByName(empty_pages, allowMissingColumns=True).fillna(
        0, METRIC_COLUMNS
    )


class EmailTemplate:
    """Subject and HTML body template for a report's emails.

    The HTML template may use ``${subject}``, ``${report}``, ``${teacher}`` or ``${advisor}``,
    ``${start_date}``, ``${end_date}``, ``${run_date}``, ``${page}``, ``${table}`` for the counts
    and ``${not_present}`` for the grid. Substituted text and cell values are HTML-escaped.
    """

    def __init__(
        self,
        report: str,
        options: ReportOptions,
        template: str,
        subject: str | None = None,
    ) -> None:
        self.subject = subject or Command(report).subject
        self._pieces = re.split(_PLACEHOLDER_PATTERN, template)
        placeholders, (start, end, _) = set(self._pieces[1::2]), options.window
        table_parts = {"table": COUNTS, "not_present": not_present_part_name(report)}
        self.parts = sorted(
            {COUNTS, *(table_parts[name] for name in placeholders & table_parts.keys())}
        )
        self._fields = {
            "subject": lit(html.escape(self.subject)),
            "report": lit(str(report)),
            "teacher": html_escape(coalesce("teacher_name", lit("teacher"))),
            "advisor": html_escape(coalesce("teacher_name", lit("advisor"))),
            "start_date": lit(str(start)),
            "end_date": lit(str(end)),
            "run_date": date_format(date_literal(end), "EEEE d MMMM, yyyy"),
            "page": col("page").cast("string"),
            **{name: self._table(part) for name, part in table_parts.items()},
        }
        if unknown := placeholders - self._fields.keys():
            raise InvalidOption(
                f"The template has unknown fields: {', '.join(sorted(unknown))}"
            )

    @staticmethod
    def _table(part: str) -> Column:
        rows = (try_element_at(column, lit(part)) for column in ("heads", "rows"))
        return wrap_text("<table>\n", concat_ws("", *rows), "</table>")

    def to_each(
        self, tables: TeacherTables, teachers: DataFrame, page_rows: int | None = None
    ) -> DataFrame:
        """Render one message per teacher in ``tables``, or one per page if ``page_rows`` is set."""
        pages = with_teacher_name(
            _render_html_pages(tables.only(*self.parts), page_rows), teachers
        )
        fragments = (
            self._fields[token] if i % 2 else lit(token)
            for i, token in enumerate(self._pieces)
        )
        return pages.select(
            "teacher_id",
            "teacher_name",
            "page",
            col("table_rows").alias("report_rows"),
            "marks",
            "absent_marks",
            lit(self.subject).alias("subject"),
            concat(*fragments).alias("body"),
        )
