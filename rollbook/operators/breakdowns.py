"""Crosstabs of attendance marks with row totals, column totals and a grand total.

Cells count marks, not students: a student who misses three periods is counted three times.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit

from rollbook.functions.statuses import sum_columns
from rollbook.operators.joins import lookup_join
from rollbook.operators.pivot import TOTAL, densify_cells, flat_header, pivot_headers
from rollbook.operators.sequences import order_within_groups
from rollbook.session import run_concurrently
from rollbook.sources.folders import stage

_GRADE = ("grade", "grade_num")


@dataclass(frozen=True)
class CrosstabLayout:
    """A crosstab layout with ``rows`` as the row keys and ``levels`` as the column keys.

    Column headers display the levels listed in ``show``. Columns are sorted by grade number, then
    by header. In margins (totals), the keys that were aggregated over are null.
    """

    rows: tuple[str, ...]
    levels: tuple[str, ...]
    show: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The key columns that identify a cell."""
        return [*self.rows, *self.levels]

    @property
    def _column_order(self) -> list[str]:
        return ["grade_num", *self.show]

    def inner_cells(self, records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return nonzero cells without margins, dropping records with a null key or student ID."""
        valid_df = records.dropna(subset=["student_id", *self.columns])
        return valid_df.groupBy(*within, *self.columns).agg(count("*").alias("marks"))

    def cells(self, records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
        """Return nonzero cells with margins, optionally as one crosstab per ``within`` group."""
        grouping_sets = [
            [*within, *keys] for keys in (self.columns, self.rows, self.levels, ())
        ]
        return (
            self.inner_cells(records, within)
            .groupingSets(grouping_sets, *grouping_sets[0])
            .agg(*sum_columns("marks"))
        )

    def long_table(self, records: DataFrame) -> DataFrame:
        """Return one row per nonzero cell (long format). Suits crosstabs with many columns."""
        cells = self.cells(records).withColumn("header", flat_header(self.show))
        sorted_df = order_summary_rows(cells, [*self.rows, *self._column_order])
        return self.label_total_row(sorted_df).select(*self.columns, "header", "marks")

    def wide_table(self, records: DataFrame) -> DataFrame:
        """Pivot to wide format, with ``Total`` last on both axes. Suits crosstabs with few columns."""
        pivoted_df = pivot_headers(
            stage(self.cells(records)), self.rows, self._column_order, self.show
        )
        return self.label_total_row(order_summary_rows(pivoted_df, self.rows))

    def numbered_cells(self, records: DataFrame) -> DataFrame:
        """Return nonzero cells with ``row_no`` and ``column_no``, for a crosstab of any size."""
        cells = stage(self.cells(records))
        for axis_keys, axis_index in zip(
            (self.rows, self.levels), self._numbered_axes(cells)
        ):
            cells = lookup_join(cells, axis_index, axis_keys, nullable=axis_keys)
        return self._described(cells)

    def all_numbered_cells(self, records: DataFrame) -> DataFrame:
        """Return the dense form of :meth:`numbered_cells`, including zero-count cells."""
        cells = stage(self.cells(records))
        return self._described(
            densify_cells(*self._numbered_axes(cells), cells, self.columns)
        )

    def _numbered_axes(self, cells: DataFrame) -> list[DataFrame]:
        # The total column has one cell for each row, and the total row one for each column.
        axes = {
            "row_no": (self.rows, self.levels),
            "column_no": (self._column_order, self.rows),
        }

        def build_axis_index(name: str) -> DataFrame:
            axis_keys, other_axis_keys = axes[name]
            margin = cells.where(col(other_axis_keys[0]).isNull()).select(*axis_keys)
            return order_within_groups(margin, axis_keys).row_number(name).rows()

        jobs = {name: partial(build_axis_index, name) for name in axes}
        return list(run_concurrently(cells.sparkSession, jobs).values())

    def _described(self, cells: DataFrame) -> DataFrame:
        header = flat_header(self.show).alias("header")
        return cells.select("row_no", "column_no", *self.columns, header, "marks")

    def label_total_row(self, df: DataFrame) -> DataFrame:
        """Cast the row keys to strings and label the margin row ``Total``."""
        labels = dict.fromkeys(self.rows, "") | {self.rows[0]: TOTAL}
        return df.withColumns(
            {
                key: coalesce(col(key).cast("string"), lit(labels[key]))
                for key in self.rows
            }
        )


STATUS_BY_GRADE = CrosstabLayout(("status",), _GRADE, show=("grade",))
CLASS_STATUS_BREAKDOWN = CrosstabLayout(("date", "status"), _GRADE, show=("grade",))
HOMEROOM_STATUS_BREAKDOWN = CrosstabLayout(
    ("date", "status"),
    (*_GRADE, "homeroom_advisor"),
    show=("grade", "homeroom_advisor"),
)


def order_summary_rows(summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` with nulls last, so totals follow the detail rows."""
    return summary.orderBy(*map(asc_nulls_last, keys))
