"""Attendance grids with students as rows, days as columns, and mark text in each cell."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    date_add,
    inline,
    struct,
    when,
)

from rollbook.functions.dates import (
    DAY_NAMES,
    SCHOOL_DAYS_PER_WEEK,
    date_literal,
    week_start,
)
from rollbook.functions.text import fill_cell, quoted_summary
from rollbook.operators.pivot import alias_value_columns, key_columns
from rollbook.operators.records import split_by_absence, non_present_marks
from rollbook.operators.sequences import with_rank
from rollbook.options import ABSENT, PRESENT, ReportWindow, WorkWeek
from rollbook.sources.folders import stage
from rollbook.sources.stored import collect_distinct_dates

log = logging.getLogger(__name__)

CONFLICTS = "grid_conflicts"
HOMEROOM_ROW_KEYS = (
    "student_id",
    "student_name",
    "grade",
    "grade_num",
    "homeroom_advisor",
)
CLASS_ROW_KEYS = (
    "student_id",
    "student_name",
    "class_name",
    "grade",
    "grade_num",
    "day",
    "period",
)

_GRID_ORDER = ("grade_num", "student_name")
NO_ABSENCE = "-"
_CELL_TYPE = "struct<date: date, cell: string, records: bigint>"


class Grid(NamedTuple):
    """A pivoted ``table`` and its ``conflicts``, the cells with more than one record."""

    table: DataFrame
    conflicts: DataFrame


@dataclass(frozen=True)
class GridEntries:
    """Records with their ``cell`` text, ready to be pivoted into a grid.

    Cells without an entry default to ``filler``, whether or not a mark was recorded. If several
    records map to one cell, the minimum text is used. Nulls in ``keys`` group like any other value.
    """

    entries: DataFrame
    keys: Sequence[str]
    filler: str

    def by_date(self, dates: Sequence[dt.date | str] | None = None) -> Grid:
        """Pivot to one column per date, in report order. Defaults to the dates with an entry."""
        pivot_dates = (
            collect_distinct_dates(self.entries, "date")
            if dates is None
            else map(str, dates)
        )
        days = {date: date_literal(date) for date in pivot_dates}
        return self._laid_out(stage(self._spread(self.entries, self.keys, days)), days)

    def in_window(self, window: ReportWindow) -> Grid:
        """Pivot like :meth:`by_date`, in a single pass. All entries must be within ``window``."""
        days = {str(date): date_literal(date) for date in window.dates()}
        pivoted = stage(self._spread(self.entries, self.keys, days))
        record_counts = pivoted.agg(
            *(F.sum(f"_{name}").alias(name) for name in days)
        ).first()
        return self._laid_out(
            pivoted, {name: date for name, date in days.items() if record_counts[name]}
        )

    def _laid_out(self, pivoted: DataFrame, days: Mapping[str, Column]) -> Grid:
        day_columns = alias_value_columns(
            map(col, days), {date: date for date in days}, self.keys
        )
        table = order_by_grade_name(pivoted.select(*self.keys, *day_columns))
        return Grid(table, self._conflicts(pivoted, days))

    def by_weekday(self, work_week: str = WorkWeek.MON_FRI) -> Grid:
        """Pivot all weeks into one table with a column per weekday and a per-week ``sort_rank``."""
        first_weekday = WorkWeek(work_week).first_weekday
        days = {
            DAY_NAMES[(first_weekday + offset) % 7].lower(): date_add(
                "week_start", offset
            )
            for offset in range(SCHOOL_DAYS_PER_WEEK)
        }
        entries = self.entries.withColumn("week_start", week_start("date", work_week))
        pivoted = self._spread(entries, [*self.keys, "week_start"], days)
        ranked = with_rank(pivoted, "sort_rank", _GRID_ORDER, within=["week_start"])
        table = ranked.select("week_start", *self.keys, *days, "sort_rank")
        return Grid(table, self._conflicts(ranked, days))

    def _spread(
        self, entries: DataFrame, row_keys: Sequence[str], days: Mapping[str, Column]
    ) -> DataFrame:
        """Pivot to a text column and a record count column per day, in a single aggregation."""
        agg_exprs = []
        for name, date in days.items():
            text = when(col("date") == date, col("cell"))
            agg_exprs.append(fill_cell(F.min(text), self.filler).alias(name))
            agg_exprs.append(count(text).alias(f"_{name}"))
        return entries.groupBy(*row_keys).agg(count("*").alias("_records"), *agg_exprs)

    def _conflicts(self, pivoted: DataFrame, days: Mapping[str, Column]) -> DataFrame:
        cells = [
            struct(date, name, f"_{name}").cast(_CELL_TYPE)
            for name, date in days.items()
        ]
        candidates = pivoted.where(col("_records") > 1)
        unpivoted = candidates.select(
            *self.keys, inline(array(*cells).cast(f"array<{_CELL_TYPE}>"))
        )
        return unpivoted.where(col("records") > 1)


def absent_days(
    records: DataFrame, keys: Sequence[str], absent_status: str = ABSENT
) -> GridEntries:
    """Build grid entries showing each absence's note, or the quoted status if it has none."""
    absences, _ = split_by_absence(records, absent_status)
    default_text = f'"{absent_status}"'
    text = fill_cell(col("note"), missing=default_text, empty=default_text)
    return GridEntries(absences.withColumn("cell", text), keys, NO_ABSENCE)


def not_present(
    records: DataFrame, keys: Sequence[str], present_status: str = PRESENT
) -> GridEntries:
    """Build grid entries showing the status and note of each mark other than ``present_status``."""
    text = quoted_summary(col("status"), col("note"))
    non_present_records = non_present_marks(records, present_status)
    return GridEntries(
        non_present_records.withColumn("cell", text), keys, present_status
    )


def order_by_grade_name(grid: DataFrame) -> DataFrame:
    """Sort by grade and then name, both ascending, breaking ties on the other keys."""
    tiebreakers = [key for key in key_columns(grid) if key not in _GRID_ORDER]
    return grid.orderBy(*map(asc_nulls_last, (*_GRID_ORDER, *tiebreakers)))


def warn_of_conflicts(conflicts: DataFrame, path: str) -> None:
    """Log a warning with the number of conflicting cells, if any, and the path that lists them."""
    if conflict_count := conflicts.count():
        log.warning(
            "%d grid cells hold more than one record; they are listed in %s",
            conflict_count,
            path,
        )
