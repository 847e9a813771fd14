from __future__ import annotations

import html
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from rollbook import InvalidOption
from rollbook.functions import dates, text
from rollbook.functions.bits import distinct_count_lower_bound
from rollbook.operators.calendar import expand_roster_by_day, school_calendar
from tests.schools import EDGE_CASE_NOTES, jan
from tests.support import create_df, collect_rows


def evaluate(spark, function, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"v {data_type}")
    return [value for (value,) in df.select(function(col("v"))).collect()]


def test_has_text_matches_python_whitespace_rules(spark):
    characters = [chr(code) for code in range(0x3100)] + ["\ufeff", "\U0001f600"]
    assert evaluate(spark, text.has_text, characters) == [
        not c.isspace() for c in characters
    ]
    assert evaluate(spark, text.has_text, [None, "", " \n", " a\n"]) == [
        False,
        False,
        False,
        True,
    ]


def test_notes_are_quoted_without_trimming(spark):
    notes = [None, "", " ", " bus "]
    summaries = evaluate(
        spark, lambda note: text.quoted_summary(lit("Late"), note), notes
    )
    assert summaries == ['Late ""', 'Late ""', 'Late " "', 'Late " bus "']
    status_notes = evaluate(
        spark, lambda note: text.status_note(lit("Late"), note), notes
    )
    assert status_notes == ["Late", "Late", "Late", 'Late: " bus "']


def test_spreadsheet_text_keeps_leading_zeros(spark):
    assert evaluate(spark, text.spreadsheet_text, ["007", None]) == ['="007"', None]


def test_fill_cell_distinguishes_null_from_empty(spark):
    filled = evaluate(
        spark, lambda cell: text.fill_cell(cell, "-", "none"), [None, "", " ", "x"]
    )
    assert filled == ["-", "none", " ", "x"]


def test_html_escape_matches_standard_library(spark):
    notes = [note for note in EDGE_CASE_NOTES if note is not None] + ["O'Neil"]
    assert evaluate(spark, text.html_escape, notes) == [
        html.escape(note) for note in notes
    ]


def test_parse_iso_date_returns_null_for_invalid_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T08",
        "0000-01-01",
    ]
    parsed = evaluate(spark, dates.parse_iso_date, ["2024-02-29", None, *invalid_dates])
    assert parsed == [date(2024, 2, 29)] + [None] * 7


@pytest.mark.parametrize("friday", [jan(12), date(1969, 12, 26)])
def test_school_day_number_skips_weekends(spark, friday):
    monday = date.fromordinal(friday.toordinal() + 3)
    friday_number, monday_number = evaluate(
        spark, dates.school_day_number, [friday, monday], "date"
    )
    assert monday_number == friday_number + 1


def test_calendar_flags_weekends_for_each_work_week(spark):
    assert collect_rows(
        school_calendar(spark, jan(12), jan(14), "sun-thurs").drop("work_week")
    ) == [
        (jan(12), "Friday", "2024-01-12", False, jan(7)),
        (jan(13), "Saturday", "2024-01-13", False, jan(7)),
        (jan(14), "Sunday", "2024-01-14", True, jan(14)),
    ]
    flags = school_calendar(spark, jan(12), jan(15)).select("is_school_day")
    assert collect_rows(flags) == [(True,), (False,), (False,), (True,)]


def test_calendar_rejects_reversed_date_range(spark):
    with pytest.raises(InvalidOption):
        school_calendar(spark, jan(9), jan(8))


def test_roster_expands_to_school_days_only(spark):
    days = expand_roster_by_day(spark.range(2), jan(12), jan(15))
    assert sorted(collect_rows(days)) == [
        (0, jan(12)),
        (0, jan(15)),
        (1, jan(12)),
        (1, jan(15)),
    ]


def test_distinct_count_lower_bound_holds_and_saturates(spark):
    df = spark.range(1, 1000).selectExpr("id", "explode(sequence(1, 2 * id)) AS n")
    bounds = dict(
        df.groupBy("id").agg(distinct_count_lower_bound(col("n") % col("id"))).collect()
    )
    assert all(
        1 <= bound <= min(distinct_count, 64)
        for distinct_count, bound in bounds.items()
    )
    assert bounds[999] == 64
