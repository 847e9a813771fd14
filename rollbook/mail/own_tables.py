"""Build report tables for all teachers at once, each from only that teacher's records.

Columns vary by teacher, so the tables cannot share a wide schema. All cells are instead stored in
one long-format DataFrame. Columns are numbered per teacher and table, and each row is then
assembled as an array of fields. Raw records have a fixed schema and skip this reshaping.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from rollbook.functions.columns import string_array_literal
from rollbook.functions.statuses import is_absent, sum_columns
from rollbook.operators import grids
from rollbook.operators.breakdowns import (
    CLASS_STATUS_BREAKDOWN,
    HOMEROOM_STATUS_BREAKDOWN,
    CrosstabLayout,
)
from rollbook.operators.counts import status_counts
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.pivot import flat_header
from rollbook.operators.records import CLASS_COLUMNS, STUDENT_COLUMNS, with_summary
from rollbook.operators.sequences import order_within_groups
from rollbook.options import Command, ReportOptions
from rollbook.sources.folders import stage
from rollbook.sources.schemas import DISPLAY_NAMES

COUNTS = "cumulative_absences"
RAW_DATA = "raw_data"
TABLE_KEY = ["teacher_id", "part"]
ROW_ORDER = ["absences_first", "row_rank", "row_text", "labels"]
METRIC_COLUMNS = ["table_rows", "marks", "absent_marks"]

_LAST_RANK = 2**63 - 1
_COLUMN_KEY = ["column_rank", "column_text", "header"]
# Defaults for cell columns that a table does not define. A null ``row_text`` sorts last.
_DEFAULTS = {
    "column_rank": 0,
    "column_text": "",
    "marks": 0,
    "absent_marks": 0,
    "copies": 1,
}


def _nulls_last(text: Column) -> Column:
    return struct(text.isNull().alias("is_null"), text.alias("row_text"))


@dataclass(frozen=True)
class _TablePart:
    """A table's ``cells``, row label columns and fill value for empty cells."""

    cells: DataFrame
    labels: Sequence[str]
    filler: str

    def in_common_form(self, name: str) -> DataFrame:
        defaults = {
            c: lit(value)
            for c, value in _DEFAULTS.items()
            if c not in self.cells.columns
        }
        return self.cells.withColumns(defaults).select(
            "teacher_id",
            lit(name).alias("part"),
            array(*(col(label).cast("string") for label in self.labels)).alias(
                "labels"
            ),
            *(
                coalesce(rank, lit(_LAST_RANK)).alias(rank)
                for rank in ("row_rank", "column_rank")
            ),
            _nulls_last(col("row_text")).alias("row_text"),
            coalesce("column_text", lit("")).alias("column_text"),
            *(col(column).cast("string") for column in ("header", "cell")),
            *(
                col(column).cast("long")
                for column in ("marks", "absent_marks", "copies")
            ),
        )


def _counts(records: DataFrame, absent_status: str) -> _TablePart:
    cells = status_counts(records, ["teacher_id", *STUDENT_COLUMNS]).withColumns(
        {
            "row_rank": -col("grade_num").cast("long"),
            "row_text": lit(""),
            "header": col("status"),
            "cell": col("marks"),
            "absent_marks": when(is_absent(absent_status), col("marks")).otherwise(0),
        }
    )
    return _TablePart(cells, STUDENT_COLUMNS, "0")


def _build_grid_part(grid: grids.GridEntries) -> _TablePart:
    by_day = grid.entries.groupBy("teacher_id", *grid.keys, col("date").alias("header"))
    sort_keys = {"row_rank": col("grade_num"), "row_text": col("student_name")}
    return _TablePart(
        by_day.agg(F.min("cell").alias("cell")).withColumns(sort_keys),
        grid.keys,
        grid.filler,
    )


def _build_breakdown_part(records: DataFrame, layout: CrosstabLayout) -> _TablePart:
    cells = layout.cells(records, within=["teacher_id"]).withColumns(
        {
            "row_rank": unix_date("date"),
            "row_text": col("status"),
            "column_rank": col("grade_num"),
            "column_text": col("grade"),
            "header": flat_header(layout.show),
        }
    )
    return _TablePart(
        layout.label_total_row(cells).withColumnRenamed("marks", "cell"),
        layout.rows,
        "0",
    )


def not_present_part_name(report: str) -> str:
    """Return the report's part name for the grid of non-present marks."""
    return "not_present" if report == Command.HOMEROOM else "non_presents"


def _get_part_builders(
    records: DataFrame, report: str, options: ReportOptions
) -> dict[str, Callable]:
    is_homeroom = report == Command.HOMEROOM
    row_keys = grids.HOMEROOM_ROW_KEYS if is_homeroom else grids.CLASS_ROW_KEYS
    layout = HOMEROOM_STATUS_BREAKDOWN if is_homeroom else CLASS_STATUS_BREAKDOWN
    present = options.present_status
    absent = options.absent_status
    return {
        COUNTS: partial(_counts, records, absent),
        not_present_part_name(report): lambda: _build_grid_part(
            grids.not_present(records, row_keys, present)
        ),
        "status_breakdown": partial(_build_breakdown_part, records, layout),
        "absent_days": lambda: _build_grid_part(
            grids.absent_days(records, row_keys, absent)
        ),
    }


def _assign_column_numbers(
    cells: DataFrame, teachers: DataFrame, options: ReportOptions
) -> DataFrame:
    """Number the columns of each teacher's tables.

    The counts table always includes the absent status, and appends any unused manual statuses.
    """
    statuses = string_array_literal([options.absent_status, *options.manual_statuses])
    required_columns = teachers.select(
        "teacher_id", lit(COUNTS), lit(0), lit(""), posexplode(statuses)
    )
    used_columns = cells.select(
        *TABLE_KEY, "column_rank", "column_text", lit(0).alias("turn"), "header"
    )
    columns = (
        used_columns.union(required_columns)
        .groupBy(*TABLE_KEY, *_COLUMN_KEY)
        .agg(F.min("turn").alias("turn"))
    )
    numbered_df = (
        order_within_groups(columns, ["turn", *_COLUMN_KEY], TABLE_KEY)
        .row_number("column_no")
        .rows()
    )
    return stage(
        numbered_df.select(*TABLE_KEY, *_COLUMN_KEY, col("column_no").cast("int"))
    )


def _collect_in_column_order(value_column: str) -> Column:
    return sort_array(collect_list(struct("column_no", value_column)))


def _fields() -> Column:
    """Concatenate a row's labels and ``filled`` cells, filling gaps and padding to ``width``."""
    sparse_cells = col("filled")
    fill_value = col("filler")

    def left_pad_cell(cell: Column, index: Column) -> Column:
        prev_column_no = coalesce(get(sparse_cells, index - 1).column_no, lit(0))
        return concat(
            array_repeat(fill_value, cell.column_no - prev_column_no - 1),
            array(cell.cell),
        )

    right_padding = array_repeat(
        fill_value, col("width") - element_at(sparse_cells, -1).column_no
    )
    return concat(
        "labels", flatten(transform(sparse_cells, left_pad_cell)), right_padding
    )


@dataclass(frozen=True)
class TeacherTables:
    """Tables keyed by ``teacher_id`` and ``part``, with each row stored as a ``fields`` array.

    ``heads`` holds the header and ``width`` (number of value columns) of every table, including
    empty ones. ``lines`` holds the data rows, to be sorted by ``ROW_ORDER``. Each line represents
    ``table_rows`` identical rows. ``marks`` and ``absent_marks`` apply to the counts table only.
    """

    heads: DataFrame
    lines: DataFrame

    def only(self, *parts: str) -> TeacherTables:
        is_selected = col("part").isin(*parts)
        return TeacherTables(
            self.heads.where(is_selected), self.lines.where(is_selected)
        )


def _build_raw_data_tables(records: DataFrame) -> TeacherTables:
    """Build the raw data tables, mapping each record to one line without a shuffle."""
    columns = [*CLASS_COLUMNS, "summary"]
    part = lit(RAW_DATA)
    header = string_array_literal(DISPLAY_NAMES[column] for column in columns)
    teachers = records.select("teacher_id").distinct()
    headers = teachers.withColumns({"part": part, "fields": header, "width": lit(1)})
    fields = [col(column).cast("string") for column in columns]
    zero = lit(0).cast("long")
    lines = with_summary(records).withColumns(
        {
            "part": part,
            "row_rank": unix_date("date").cast("long"),
            "row_text": _nulls_last(lit("")),
            "labels": array(*fields[:-1]),
            "fields": array(*fields),
            "table_rows": zero + 1,
            **dict.fromkeys(("absences_first", "marks", "absent_marks"), zero),
        }
    )
    return TeacherTables(
        headers, lines.select(*TABLE_KEY, *ROW_ORDER, "fields", *METRIC_COLUMNS)
    )


def build_teacher_tables(
    records: DataFrame,
    report: str,
    options: ReportOptions,
    part_names: Collection[str] | None = None,
) -> TeacherTables:
    """Build tables per ``teacher_id`` from staged records, optionally limited to ``part_names``."""
    tables = [_build_summary_tables(records, report, options, part_names)]
    if report == Command.CLASS and (part_names is None or RAW_DATA in part_names):
        tables.append(_build_raw_data_tables(records))
    return TeacherTables(
        union_all(t.heads for t in tables), union_all(t.lines for t in tables)
    )


def _build_summary_tables(
    records: DataFrame,
    report: str,
    options: ReportOptions,
    part_names: Collection[str] | None,
) -> TeacherTables:
    parts = {
        name: build()
        for name, build in _get_part_builders(records, report, options).items()
        if part_names is None or name in part_names
    }
    cells = stage(union_all(part.in_common_form(name) for name, part in parts.items()))
    teachers = records.select("teacher_id").distinct()
    columns = _assign_column_numbers(cells, teachers, options)
    layouts = (
        struct(
            lit(name).alias("part"),
            string_array_literal(DISPLAY_NAMES[label] for label in part.labels).alias(
                "labels"
            ),
            lit(part.filler).alias("filler"),
        )
        for name, part in parts.items()
    )
    headers_by_table = columns.groupBy(TABLE_KEY).agg(
        _collect_in_column_order("header").alias("headers")
    )
    value_headers = coalesce(col("headers")["header"], array())
    headers = stage(
        teachers.select("teacher_id", inline(array(*layouts)))
        .join(headers_by_table, TABLE_KEY, "left")
        .withColumns(
            {"fields": concat("labels", value_headers), "width": size(value_headers)}
        )
        .select(*TABLE_KEY, "fields", "width", "filler")
    )
    sparse_rows = (
        lookup_join(cells, columns, [*TABLE_KEY, *_COLUMN_KEY])
        .groupBy(*TABLE_KEY, *ROW_ORDER[1:], col("copies").alias("table_rows"))
        .agg(
            _collect_in_column_order("cell").alias("filled"),
            *sum_columns("marks", "absent_marks"),
        )
        .withColumn("absences_first", -col("absent_marks"))
    )
    lines = lookup_join(sparse_rows, headers.drop("fields"), TABLE_KEY).withColumn(
        "fields", _fields()
    )
    return TeacherTables(
        headers.drop("filler"),
        lines.select(*TABLE_KEY, *ROW_ORDER, "fields", *METRIC_COLUMNS),
    )
