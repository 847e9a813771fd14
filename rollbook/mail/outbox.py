"""Outbox tables for idempotently queuing messages for a mailer to send."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from rollbook.functions.dates import date_literal
from rollbook.options import ReportOptions
from rollbook.sources.stored import StoredTable


def period_columns(options: ReportOptions) -> dict[str, Column]:
    """Return columns identifying the reporting day, week or month, regardless of the run date."""
    return {
        "scope": lit(str(options.scope)),
        "work_week": lit(str(options.work_week)),
        "start_date": date_literal(options.window.start),
    }


class Outbox:
    """The table at ``path``, filtered to one ``period``, with its schema from ``reference_df``."""

    def __init__(
        self, path: str, period: Mapping[str, Column], reference_df: DataFrame
    ) -> None:
        self._period = dict(period)
        schema = reference_df.withColumns(self._period).schema
        self._table = StoredTable(reference_df.sparkSession, path, "start_date", schema)

    def read(self) -> DataFrame:
        predicates = (col(name) == value for name, value in self._period.items())
        return (
            self._table.read()
            .where(reduce(operator.and_, predicates))
            .drop(*self._period)
        )

    def lacking(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not yet in the outbox for this period."""
        return df.join(self.read(), list(join_keys), "left_anti").select(df.columns)

    def add(self, df: DataFrame) -> None:
        self._table.append(df.withColumns(self._period))
