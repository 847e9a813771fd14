"""Flatten published reports to a common schema for searching or for diffing two runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    concat_ws,
    count,
    lit,
    sort_array,
    when,
)

from rollbook.functions.text import fill_cell
from rollbook.operators.grids import CONFLICTS, HOMEROOM_ROW_KEYS, NO_ABSENCE
from rollbook.operators.joins import union_all
from rollbook.operators.pivot import TOTAL, unpivot_cells
from rollbook.operators.reconcile import Sheet
from rollbook.options import PRESENT, InvalidOption
from rollbook.plans.reports import SHEET_TEXT_COLUMNS
from rollbook.session import run_concurrently
from rollbook.sources.bundles import Bundle
from rollbook.sources.csv_files import spreadsheet_header, spreadsheet_record
from rollbook.sources.schemas import DISPLAY_NAMES

_COUNT_TABLES = ("cumulative_absences", "status_breakdown")
_INTERNAL_NAMES = {display_name: name for name, display_name in DISPLAY_NAMES.items()}


def table_cells(bundle: Bundle, name: str) -> DataFrame:
    """Unpivot a published table to one row per value: key columns, ``header`` and ``cell``."""
    published = bundle.read(name)
    df = published.toDF(
        *(_INTERNAL_NAMES.get(column, column) for column in published.columns)
    )
    if "summary" in df.columns:
        return df.withColumns({"header": lit("Summary"), "cell": col("summary")})
    if "marks" in df.columns:
        return df.withColumn("cell", col("marks").cast("string"))
    return unpivot_cells(df, "cell", "string")


def _row_label(columns: list[str]) -> Column:
    if "class_name" in columns:
        keys = ("student_id", "class_name", "day", "period")
        return concat_ws("/", *(fill_cell(col(key).cast("string"), "") for key in keys))
    if "student_id" in columns:
        return col("student_id")
    return when(col("date") == TOTAL, TOTAL).otherwise(concat_ws("/", "date", "status"))


def bundle_cells(bundle: Bundle) -> DataFrame:
    """Flatten a homeroom or class report to ``report, row_label, header, cell`` rows."""

    def read_labelled_cells(name: str) -> DataFrame:
        cells = table_cells(bundle, name)
        label = _row_label(cells.columns).alias("row_label")
        return cells.select(lit(name).alias("report"), label, "header", "cell")

    jobs = {
        name: partial(read_labelled_cells, name)
        for name in bundle.paths
        if name != CONFLICTS
    }
    return union_all(run_concurrently(bundle.spark, jobs).values())


def _align_run_cells(old: DataFrame, new: DataFrame, agg_fn: Callable) -> DataFrame:
    """Aggregate both runs by ``row_label`` and ``header`` into ``old_cell`` and ``new_cell``."""
    combined = old.withColumnRenamed("cell", "old_cell").unionByName(
        new.withColumnRenamed("cell", "new_cell"), allowMissingColumns=True
    )
    agg_exprs = (
        agg_fn(col(column)).alias(column) for column in ("old_cell", "new_cell")
    )
    return combined.groupBy("row_label", "header").agg(*agg_exprs)


def _sum_cells(cell: Column) -> Column:
    return F.sum(cell.cast("long")).cast("string")


def _concat_distinct_cells(cell: Column) -> Column:
    return when(count(cell) > 0, array_join(sort_array(collect_set(cell)), " | "))


def _diff_table(earlier: Bundle, later: Bundle, name: str, blank: str) -> DataFrame:
    old = table_cells(earlier, name)
    new = table_cells(later, name)
    if old.columns != new.columns:
        raise InvalidOption(f"The two runs lay out {name} differently")
    label = _row_label(old.columns).alias("row_label")
    is_non_blank = col("cell") != blank
    non_blank_cells = (
        cells.where(is_non_blank).select(label, "header", "cell")
        for cells in (old, new)
    )
    aligned = _align_run_cells(
        *non_blank_cells,
        _sum_cells if name in _COUNT_TABLES else _concat_distinct_cells,
    )
    return aligned.fillna(blank, ["old_cell", "new_cell"])


def _diff_roster(earlier: Bundle, later: Bundle, names: Sequence[str]) -> DataFrame:
    id_col, *detail_cols = (DISPLAY_NAMES[column] for column in HOMEROOM_ROW_KEYS)

    def unpivot_details(df: DataFrame) -> DataFrame:
        string_cols = (
            df[name].cast("string") for name in detail_cols if name in df.columns
        )
        details = df.select(df[id_col].alias("row_label"), *string_cols)
        return details.unpivot("row_label", None, "header", "cell").dropna()

    def read_roster_cells(bundle: Bundle) -> DataFrame:
        dfs = map(bundle.read, names)
        return union_all(unpivot_details(df) for df in dfs if id_col in df.columns)

    return _align_run_cells(
        read_roster_cells(earlier), read_roster_cells(later), _concat_distinct_cells
    )


def diff_bundles(
    earlier: Bundle, later: Bundle, present_status: str = PRESENT
) -> DataFrame:
    """Return the summary cells that differ between two Parquet runs of a homeroom or class report.

    Cells are matched on row label and header. For students who share a school number, counts are
    summed and distinct text values are concatenated. A cell missing from one run is treated as
    blank. A changed student name, grade or advisor is reported once, under the ``roster`` report,
    provided both runs have a value for it.
    """
    fill_values = dict.fromkeys(_COUNT_TABLES, "0") | {"absent_days": NO_ABSENCE}
    fill_values |= dict.fromkeys(("not_present", "non_presents"), present_status)
    names = [name for name in fill_values if name in later.paths]
    jobs = {
        name: partial(_diff_table, earlier, later, name, fill_values[name])
        for name in names
    }
    jobs["roster"] = partial(_diff_roster, earlier, later, names)
    return union_all(
        cells.where("old_cell != new_cell").select(lit(name).alias("report"), "*")
        for name, cells in run_concurrently(later.spark, jobs).items()
    )


def sheet_records(sheet: Sheet) -> DataFrame:
    """Return a sheet's CSV records keyed by date and student. Both are null for the header row."""
    report = lit(sheet.rule.name).alias("report")
    record = spreadsheet_record(sheet.lines.schema, SHEET_TEXT_COLUMNS, tail="slots")
    lines = sheet.lines.select(report, "date", "student_id", record.alias("csv_record"))
    header = lines.sparkSession.range(1, numPartitions=1).select(
        report, lit(spreadsheet_header(sheet.headers)).alias("csv_record")
    )
    return lines.unionByName(header, allowMissingColumns=True)
