from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from rollbook import InvalidOption, ReportOptions, Scope, WorkWeek
from rollbook.functions.dates import window_start
from rollbook.options import report_window
from tests.schools import jan
from tests.support import create_df


@pytest.mark.parametrize(
    ("as_of", "scope", "work_week", "start"),
    [
        (jan(14), "weekly", "mon-fri", jan(8)),
        (jan(8), "weekly", "mon-fri", jan(8)),
        (jan(13), "weekly", "sun-thurs", jan(7)),
        (jan(14), "weekly", "sun-thurs", jan(14)),
        (jan(3), "weekly", "sun-thurs", date(2023, 12, 31)),
        (jan(14), "monthly", "mon-fri", jan(1)),
        (jan(14), "daily", "sun-thurs", jan(14)),
    ],
)
def test_window_ends_on_the_run_date(as_of, scope, work_week, start):
    assert ReportOptions(as_of, scope, work_week).window == (start, as_of, work_week)


def test_default_window_is_week_to_date():
    window = ReportOptions().window
    assert window.end == date.today()
    assert (
        window.start.weekday() == 0 and len(window.dates()) == window.end.isoweekday()
    )


def test_time_of_day_is_ignored():
    assert ReportOptions(datetime(2024, 1, 9, 15, 30), "daily").window.dates() == [
        jan(9)
    ]


@pytest.mark.parametrize(
    "wrong",
    [
        {"scope": "Weekly"},
        {"scope": None},
        {"work_week": "mon-sat"},
        {"as_of": "2024-02-30"},
        {"as_of": "20240229"},
        {"as_of": "2024-02-29\n"},
        {"as_of": None},
    ],
)
def test_rejects_invalid_options_on_construction(wrong):
    with pytest.raises(InvalidOption):
        ReportOptions(**wrong)


def test_window_start_expression_matches_report_window(spark):
    days = [date(2023, 12, 20) + timedelta(n) for n in range(80)] + [date(1969, 12, 31)]
    cases = create_df(
        spark,
        product(days, map(str, Scope), map(str, WorkWeek)),
        "d date, s string, w string",
    )
    start_col = window_start(col("d"), col("s"), col("w"))
    for day, scope, work_week, actual in cases.select("*", start_col).collect():
        assert actual == report_window(day, scope, work_week).start
