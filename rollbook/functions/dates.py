"""Date arithmetic for school weeks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    floor,
    get,
    lit,
    map_from_arrays,
    pmod,
    trunc,
    try_element_at,
    unix_date,
    weekday,
    when,
)

from rollbook.options import ISO_DATE_PATTERN, Scope, WorkWeek

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SCHOOL_DAYS_PER_WEEK = 5


def _days_since_epoch_monday(date: Column | str) -> Column:
    """Count days since the Monday before the Unix epoch (Thursday, 1 January 1970)."""
    return unix_date(date) + 3


def days_into_week(date: Column | str, work_week: Column | str) -> Column:
    """Return the date's zero-based offset in ``work_week``, a fixed name or a column of names."""
    if isinstance(work_week, Column):
        names = lit([week.value for week in WorkWeek])
        weekdays = lit([week.first_weekday for week in WorkWeek])
        first_weekday = try_element_at(map_from_arrays(names, weekdays), work_week)
    else:
        first_weekday = lit(WorkWeek(work_week).first_weekday)
    return pmod(_days_since_epoch_monday(date) - first_weekday, lit(7))


def week_start(
    date: Column | str, work_week: Column | str = WorkWeek.MON_FRI
) -> Column:
    """Return the latest Monday (``mon-fri``) or Sunday (``sun-thurs``) on or before the date."""
    return date_sub(date, days_into_week(date, work_week))


def is_school_day(
    date: Column | str, work_week: Column | str = WorkWeek.MON_FRI
) -> Column:
    """Check whether the date is one of the work week's five days. Holidays are not excluded."""
    return days_into_week(date, work_week) < SCHOOL_DAYS_PER_WEEK


def window_start(
    as_of: Column, scope: Column, work_week: Column | str = WorkWeek.MON_FRI
) -> Column:
    """Return the start of the report window ending on ``as_of``, or null for an unknown scope."""
    return (
        when(scope == Scope.DAILY.value, as_of)
        .when(scope == Scope.WEEKLY.value, week_start(as_of, work_week))
        .when(scope == Scope.MONTHLY.value, trunc(as_of, "month"))
    )


def date_literal(date: dt.date | str) -> Column:
    """Build a date literal from a date or an ISO string. Works for any year."""
    return lit(str(date)).cast("date")


def on_dates(date: Column, dates: Iterable[dt.date | str]) -> Column:
    """Check whether ``date`` is one of ``dates``."""
    return date.isin([date_literal(value) for value in dates])


def between_dates(date: Column, start: dt.date | None, end: dt.date | None) -> Column:
    """Check whether ``date`` is between ``start`` and ``end`` inclusive. ``None`` is unbounded."""
    in_range = lit(True)
    if start is not None:
        in_range &= date >= date_literal(start)
    if end is not None:
        in_range &= date <= date_literal(end)
    return in_range


def school_day_number(date: Column | str, work_week: str = WorkWeek.MON_FRI) -> Column:
    """Number school days consecutively, skipping weekends."""
    weeks = floor(
        (_days_since_epoch_monday(date) - WorkWeek(work_week).first_weekday) / 7
    )
    return weeks * SCHOOL_DAYS_PER_WEEK + days_into_week(date, work_week)


def day_name(date: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(DAY_NAMES)), weekday(date))


def day_labels(date: Column) -> dict[str, Column]:
    """Return the ``day`` and ``date_label`` columns used to display a date in reports."""
    return {"day": day_name(date), "date_label": date.cast("string")}


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` date, returning null for invalid input, including year 0."""
    return when(text.rlike(rf"\A(?!0000){ISO_DATE_PATTERN}\z"), text.try_cast("date"))
