"""Tests for analysis edge cases, and for estimates and samples that have no SQL equivalent."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

from rollbook.audits.marks import sample_absences
from rollbook.insights import estimates, lessons, students
from rollbook.options import Scope, report_window
from tests.schools import EDGE_CASE_NOTES, jan
from tests.support import assert_same_table, create_df, collect_rows

DAY_SCHEMA = "student_id string, date date, is_absent boolean"
RECORD_SCHEMA = "student_id string, grade_num int, date date, status string"


def test_absence_streak_spans_weekends_but_not_unmarked_days(spark):
    absences = [("a", jan(day), True) for day in (11, 12, 15, 17, 18)]
    streaks = students.absence_streaks(
        create_df(spark, [*absences, ("a", jan(19), False)], DAY_SCHEMA)
    )
    assert collect_rows(streaks) == [("a", jan(11), jan(15), 3)]


def test_chronic_absence_threshold_is_inclusive(spark):
    days = [
        (student_id, jan(day), day == 1)
        for student_id, last_day in (("a", 10), ("b", 11))
        for day in range(1, last_day + 1)
    ]
    chronic = students.find_chronic_absentees(create_df(spark, days, DAY_SCHEMA))
    assert collect_rows(chronic) == [("a", jan(1), 10, 1, 0.1)]


def test_classify_partial_days_handles_arbitrary_period_numbers(spark):
    periods = (-(2**31), -1, 0, 31, 32, 2**31 - 1)
    patterns = {
        "AAAAAA": "whole_day",
        "APPPPP": "came_late",
        "AAAAPP": "came_late",
        "PPPAAA": "left_early",
        "PPPPPA": "left_early",
        "PPPAPA": "scattered",
        "APAPPP": "scattered",
    }
    rows = [
        (statuses, jan(8), *mark)
        for statuses in patterns
        for mark in zip(periods, statuses, strict=True)
    ]
    records = create_df(
        spark, rows * 2, "student_id string, date date, period int, status string"
    )
    actual = students.classify_partial_days(records, absent_status="A").drop("date")
    assert set(collect_rows(actual)) == {
        (statuses, 6, statuses.count("A"), label)
        for statuses, label in patterns.items()
    }


def test_skipping_pairs_size_limit_counts_distinct_students(spark):
    def make_class_marks(class_id, absent_ids, size):
        other_students = [(1000 + n, None) for n in range(size - len(absent_ids))]
        register = [(student, "Absent") for student in absent_ids] * 50 + other_students
        return [
            (s, class_id, jan(day), 1, status, "")
            for s, status in register
            for day in (8, 9)
        ]

    class_marks = create_df(
        spark,
        make_class_marks(1, [1, 2], 60) + make_class_marks(2, [3, 4], 61),
        "class_marks",
    )
    homeroom_rows = [
        (student, 1, jan(day), "Late", "") for student in (1, 2, 3, 4) for day in (8, 9)
    ]
    pairs = lessons.find_skipping_pairs(
        class_marks, create_df(spark, homeroom_rows, "homeroom_marks")
    )
    assert collect_rows(pairs) == [(1, 2, 2, 2, jan(9))]


def test_approx_distinct_students_is_within_tolerance_and_ignores_duplicates(spark):
    randrange = random.Random(7).randrange
    rows = [
        (str(randrange(10**grade)), grade, jan(randrange(5, 10)), "Absent")
        for grade in (1, 2, 5)
        for _ in range(40_000)
    ]
    rows += [
        ("", 0, jan(8), "Absent"),
        (None, 0, jan(9), "Absent"),
        ("a", None, jan(8), "Absent"),
    ]
    rows += [("b", 0, jan(10), "Late")]
    expected = defaultdict(list)
    window_starts = {
        (day, s): report_window(jan(day), s, "mon-fri").start
        for day in range(1, 11)
        for s in Scope
    }
    for student, grade, day, status in rows:
        for scope in (
            Scope if None not in (student, grade) and status == "Absent" else ()
        ):
            expected[scope, window_starts[day.day, scope], grade].append(student)
    records = create_df(spark, rows, RECORD_SCHEMA)
    actual = {
        tuple(row[:3]): row for row in estimates.absent_students(records).collect()
    }
    assert actual.keys() == expected.keys()
    for key, absentees in expected.items():
        assert actual[key].absent_marks == len(absentees)
        assert abs(actual[key].students - len(set(absentees))) <= 0.03 * len(
            set(absentees)
        )
    with_duplicates = estimates.absent_students(
        records.union(records).coalesce(1)
    ).collect()
    assert all(
        row.students == actual[tuple(row[:3])].students for row in with_duplicates
    )


def test_quantiles_are_observed_rates_within_one_percent_rank_error(spark):
    randrange = random.Random(8).randrange
    mark_counts = {
        (str(n), n % 2): (randrange(4), randrange(1, 9)) for n in range(3000)
    } | {("solo", 7): (0, 1)}
    rows = [
        (*student, jan(8), status)
        for student, (absent, other) in mark_counts.items()
        for status in ["Absent"] * absent + ["absent"] * other
    ]
    rows += [(None, 0, jan(8), "Absent"), ("x", None, jan(8), "Absent")]
    actual = collect_rows(
        estimates.estimate_absence_rate_quantiles(create_df(spark, rows, RECORD_SCHEMA))
    )
    assert sorted(row[:2] for row in actual) == [
        (g, p) for g in (0, 1, 7) for p in (50, 90, 99)
    ]
    for grade, percentile, count, rate in actual:
        rates = [
            absent / (absent + other)
            for (_, g), (absent, other) in mark_counts.items()
            if g == grade
        ]
        assert count == len(rates) and rate in rates
        assert 100 * sum(r < rate for r in rates) <= (percentile + 1) * count
        assert 100 * sum(r <= rate for r in rates) >= (percentile - 1) * count


def test_frequent_notes_are_detected_in_long_tailed_data(spark):
    notes = ["fever"] * 30_000 + EDGE_CASE_NOTES * 1000 + ["Fever"] * 490
    nonblank_counts = Counter(note for note in notes if note and note.strip())
    rare_notes = [f"note {n}" for n in range(100_000 - nonblank_counts.total())]
    nonblank_counts.update(rare_notes)
    notes = random.Random(9).sample(notes + rare_notes, len(notes + rare_notes))
    rows = [(1, 1, jan(8), 1, "Absent", note) for note in notes]
    rows += [(1, 1, jan(8), 1, "Late", "bus")] * 5000
    actual = collect_rows(
        estimates.estimate_frequent_notes(
            create_df(spark, rows, "class_marks").repartition(5)
        )
    )
    frequent_notes = {note for note, count in nonblank_counts.items() if count >= 1000}
    assert {note for note, *_ in actual} == frequent_notes
    assert all(
        abs(marks - nonblank_counts[note]) <= 100 and total == 100_000
        for note, marks, total in actual
    )


def test_audit_sample_has_exact_size_and_is_deterministic_and_uniform(
    spark, spark_at_scale
):
    days = [jan(1) + timedelta(n) for n in range(56) if n % 7 < 5]
    population = [("big", str(student), day) for student in range(250) for day in days]
    population += [("twenty", "a", day) for day in days[:20]]
    population += [("more", "a", day) for day in days[:21]]
    rows = [(*absence, "Absent") for absence in population + population[-50:]]
    rows += [
        (None, "a", jan(8), "Absent"),
        ("big", None, jan(8), "Absent"),
        ("late", "a", jan(8), "Late"),
    ]
    schema = "year_group string, student_id string, date date, status string"
    sample = sample_absences(create_df(spark, rows, schema))
    assert_same_table(
        sample, sample_absences(create_df(spark_at_scale, reversed(rows), schema))
    )
    sampled_rows = sample.collect()
    assert len({row[:3] for row in sampled_rows} & set(population)) == len(sampled_rows)
    stratum_sizes = Counter(
        (row.year_group, row.population, row.drawn) for row in sampled_rows
    )
    assert stratum_sizes == {
        ("big", 10_000, 500): 500,
        ("twenty", 20, 1): 1,
        ("more", 21, 2): 2,
    }
    weekday_counts = Counter(row.date.weekday() for row in sampled_rows)
    assert all(
        math.isclose(weekday_counts[day] / len(sampled_rows), 0.2, abs_tol=0.06)
        for day in range(5)
    )
