"""Report options and the date window they select."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from typing import NamedTuple

# Statuses are an open set. These are the values that jobs handle specially.
ABSENT = "Absent"
AWAY = "Away"
EXCUSED = "Excused"
LATE = "Late"
PRESENT = "Present"
SICK = "Sick"
SUSPENDED = "Suspended"
IN_SCHOOL = (PRESENT, LATE)

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


class InvalidOption(ValueError):
    """Raised when an option has an invalid value."""


class _Choice(StrEnum):
    @classmethod
    def _missing_(cls, value: object) -> None:
        raise InvalidOption(
            f"{cls.__name__} must be one of {', '.join(cls)}, not {value!r}"
        )


class Command(_Choice):
    """Which report to run."""

    HOMEROOM = "homeroom"
    CLASS = "class"
    COMBINED = "combined"

    @property
    def subject(self) -> str:
        """The default message subject for this report."""
        return f"{self.title()} attendance"


class Scope(_Choice):
    """The lookback period of a report, relative to its end date."""

    DAILY = "daily"
    WEEKLY = "weekly"
    MONTHLY = "monthly"


class WorkWeek(_Choice):
    """The five consecutive days of the school week."""

    MON_FRI = "mon-fri"
    SUN_THURS = "sun-thurs"

    @property
    def first_weekday(self) -> int:
        """The first day of the week, with Monday as 0 and Sunday as 6."""
        return 0 if self is WorkWeek.MON_FRI else 6


class ReportWindow(NamedTuple):
    """An inclusive range of ``work_week`` school days. A ``None`` start or end is unbounded."""

    start: dt.date | None
    end: dt.date | None
    work_week: WorkWeek

    def dates(self) -> list[dt.date]:
        """Return every date in the window, including weekends. Requires both bounds."""
        return [
            self.start + dt.timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]


ALL_DATES = ReportWindow(None, None, WorkWeek.MON_FRI)


def parse_date(value: dt.date | str) -> dt.date:
    """Convert a date object or a valid ``YYYY-MM-DD`` string to a date."""
    if isinstance(value, dt.date):
        return dt.date(value.year, value.month, value.day)
    if not isinstance(value, str) or not re.fullmatch(ISO_DATE_PATTERN, value):
        raise InvalidOption(f"A date must be written YYYY-MM-DD, not {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as error:
        raise InvalidOption(f"{value!r} is not a real date") from error


def report_window(as_of: dt.date | str, scope: str, work_week: str) -> ReportWindow:
    """Return the single-day, week-to-date or month-to-date window ending on ``as_of``."""
    end, week = parse_date(as_of), WorkWeek(work_week)
    lookback_days = {
        Scope.DAILY: 0,
        Scope.WEEKLY: (end.weekday() - week.first_weekday) % 7,
        Scope.MONTHLY: end.day - 1,
    }[Scope(scope)]
    return ReportWindow(
        dt.date.fromordinal(max(end.toordinal() - lookback_days, 1)), end, week
    )


@dataclass(frozen=True)
class ReportOptions:
    """Configuration for a report run. Invalid values raise :class:`InvalidOption` on construction.

    - ``manual_statuses`` get a count column even if no mark uses them.
    - If ``match_date`` is false, the combined report joins a flagged day to all of the student's
      homeroom entries in the window with the same absence state, not just that day's.
    - If ``advisor_columns`` is true, the homeroom breakdown is pivoted to one column per grade and
      advisor instead of one row per cell. This is intended for a single school.
    """

    as_of: dt.date | str = field(default_factory=dt.date.today)
    scope: str = Scope.WEEKLY
    work_week: str = WorkWeek.MON_FRI
    absent_status: str = ABSENT
    present_status: str = PRESENT
    manual_statuses: Sequence[str] = ()
    match_date: bool = True
    advisor_columns: bool = False

    def __post_init__(self) -> None:
        report_window(self.as_of, self.scope, self.work_week)

    @property
    def window(self) -> ReportWindow:
        return report_window(self.as_of, self.scope, self.work_week)
