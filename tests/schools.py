"""Two synthetic school datasets: a small one that can be checked by hand, and one with dirty data."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta


def jan(day: int) -> date:
    """Return the given day of January 2024. January 8 is a Monday."""
    return date(2024, 1, day)


SMALL_SCHOOL = {
    "year_groups": [(1, "Year 9", "Middle"), (2, "Year 10", "Middle")],
    "teachers": [(1, "A. Rivera"), (2, "B. Chen"), (3, "C. Okafor")],
    "students": [
        (1, "001", "Ari", "Grade 9", 10, 1, 1),
        (2, "002", "Bo", "Grade 10", 11, 2, 2),
        (3, "003", "Cy", "Grade 10", 11, 2, 3),
        (4, "004", "Di", "Grade 9", 10, 1, None),
    ],
    "classes": [
        (1, "Math", "mid", False),
        (2, "Art", "mid", False),
        (3, "Latin", "mid", True),
    ],
    "memberships": [
        (1, 1, None),
        (1, 2, None),
        (1, 3, None),
        (2, 1, None),
        (2, 2, datetime(2024, 1, 10)),
        (3, 1, None),
        (4, 1, None),
    ],
    "homeroom_marks": [
        (1, 1, jan(8), "Absent", "sick"),
        (1, 1, jan(9), "Absent", ""),
        (2, 2, jan(5), "Absent", ""),  # previous week
        (2, 2, jan(8), "Present", ""),
        (2, 2, jan(9), "Late", "bus"),
        (2, 2, jan(13), "Absent", ""),  # Saturday
        (3, 2, jan(8), "Present", ""),
        (3, 2, jan(9), "Absent", None),
        (3, 2, jan(10), None, ""),
        (3, 1, jan(11), "Absent", ""),  # different year group
        (4, 1, jan(8), "Absent", ""),  # no advisor
    ],
    "class_marks": [
        (1, 1, jan(8), 1, "Present", ""),
        (1, 2, jan(8), 2, "Late", "nurse"),
        (1, 1, jan(8), 3, "Absent", ""),
        (1, 3, jan(8), 4, "Present", ""),  # archived class
        (1, 1, jan(9), 1, "Absent", "sick"),
        (2, 1, jan(9), 1, "Absent", " "),
        (2, 2, jan(9), 2, "Absent", ""),  # enrolment dropped later
        (3, 1, jan(8), 1, "Present", ""),
        (4, 1, jan(8), 1, "Present", ""),
    ],
    "class_teachers": [
        (1, 2, None),
        (1, 3, None),
        (1, 3, None),
        (2, 1, datetime(2024, 1, 2)),
    ],
    "teacher_contacts": [
        (1, "r@school.example"),
        (1, "A@home.example"),
        (1, " "),
        (3, None),
    ],
    "mark_feed": [],
    "student_feed": [],
    "membership_feed": [],
    "report_requests": [],
}

EMPTY_SCHOOL = {name: [] for name in SMALL_SCHOOL}

# Synthetic test strings that are deliberately unusual or malformed.
EDGE_CASE_STATUSES = [
    *(
        "absent",
        "Absent ",
        "late",
        "Présent",
        "",
        " ",
        "Total",
        "Grade",
        "student_id",
        "sort_rank",
    ),
    *(
        "header",
        "cell",
        "marks",
        "_pivot",
        "a.b`c",
        "<b>",
        "null",
        "～",
        "\U0001f600",
        None,
    ),
    *("İzinli", "izinli", "ızınlı", "Groß", "GROẞ", "two\nlines"),
]
EDGE_CASE_NOTES = [
    *(
        None,
        "",
        " ",
        "\t\u00a0\u3000",
        "\x1c\x85",
        "\u200b",
        "NULL",
        "-",
        " fever ",
        "発熱",
        "#2",
    ),
    *(
        'bus, "late"',
        "room 4\\",
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        '"',
        "<i>&amp;",
        "x" * 3000,
    ),
    *("\x00", "a\x00b", "\ufeffmark", "\u2028", '""', '\\"', "\n", ' "a" '),
]
_NAMES = [
    "Ari",
    "Ari",
    "Bo",
    'Cy "C" O\'Neil, Jr.',
    "Ζωή",
    "<script>",
    "",
    "\U0001f600",
    None,
]
_GRADES = [
    ("Grade 9", 10),
    ("Grade 10", 11),
    ("Gr. 9", 10),
    ("Grade 9", 11),
    ("Total", 3),
    ("", 0),
]
_BAD_DATES = [
    "2024-02-30",
    "2024-3-1",
    "2024-02-29 ",
    "2024-02-29\n",
    "٢٠٢٤-02-01",
    "",
    None,
]
_BAD_PERIODS = ["", " 4", "-1", "2.0", "٣", "1\n", "1234567890"]
_DAYS = [date(2024, 2, 1) + timedelta(days) for days in range(31)]


class _DirtySchoolGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.students = [self.student(student_id) for student_id in range(1, 31)]

    def mostly(self, default: object, *edge_cases: object) -> object:
        return default if self.random.random() < 0.9 else self.pick(edge_cases)

    def student(self, student_id: int | None) -> tuple:
        grade = self.mostly(self.pick(_GRADES), (None, 10), ("Grade 9", None))
        student_number = self.mostly(f"{student_id or 0:03d}", "001", "", 'a"b', None)
        year_group = self.mostly(self.random.randint(1, 4), 9, None)
        advisor = self.mostly(self.random.randint(1, 4), 9, None)
        return (
            student_id,
            student_number,
            self.pick(_NAMES),
            *grade,
            year_group,
            advisor,
        )

    def entry(self) -> tuple:
        status = self.pick(
            ["Present"] * 5 + ["Absent"] * 4 + ["Late", "Sick", "Away", "Excused"]
        )
        return self.mostly(status, *EDGE_CASE_STATUSES), self.pick(
            ["", None, self.pick(EDGE_CASE_NOTES)]
        )

    def instant(self) -> datetime:
        day = self.pick(_DAYS[::3])
        return datetime(
            day.year, day.month, day.day, *self.pick([(0, 0), (8, 15), (23, 59, 59)])
        )

    def membership(self) -> tuple:
        ids = self.random.randint(1, 32), self.random.randint(1, 7)
        return (*ids, self.pick([None, None, None, self.instant()]))

    def marks(self, marks_per_day: int, with_period: bool) -> list[tuple]:
        rows = []
        for student_id, *_, year_group, _ in [*self.students, self.student(99)]:
            for day in self.random.sample(_DAYS, 27):
                for period in range(marks_per_day):
                    if with_period:
                        mark = (
                            student_id,
                            self.random.randint(1, 7),
                            day,
                            self.mostly(period, 0, None),
                        )
                    else:
                        mark = (student_id, self.mostly(year_group or 1, 2), day)
                    rows += [
                        (*mark, *self.entry()) for _ in range(self.mostly(1, 0, 2))
                    ]
        return self.with_copies(rows)

    def mark_change(self) -> tuple:
        student_id, *_, year_group, _ = self.pick(self.students)
        return (
            self.mostly(self.pick(["homeroom", "class"]), "Class", "", None),
            self.mostly(student_id, 77, None),
            year_group,
            self.mostly(self.random.randint(1, 3), None),
            self.mostly(str(self.pick(_DAYS[22:])), "0999-01-01", *_BAD_DATES),
            self.mostly(self.pick(["0", "1", "01", None]), "999999999", *_BAD_PERIODS),
            *self.entry(),
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 20) + [self.pick(rows)] * 40
        return self.random.sample(rows, len(rows))

    def feed(self, changes: list[tuple]) -> list[tuple]:
        return self.with_copies(
            [(n, self.instant(), *change) for n, change in enumerate(changes)]
        )


def generate_dirty_school(seed: int) -> dict[str, list[tuple]]:
    """Generate February 2024 school data with nulls, duplicates, orphaned foreign keys and edge-case text."""
    generator = _DirtySchoolGenerator(seed)
    submitted_at = datetime(2024, 2, 14, 23, 30)
    student_changes = [
        generator.student(generator.pick([1, 1, 1, 2, 3, 4, 40, None]))
        for _ in range(30)
    ]
    return {
        "year_groups": [
            (1, "Nine", "Middle"),
            (2, "Nine", "Upper"),
            (3, "Ten", None),
            (4, None, None),
        ],
        "teachers": [(1, "A. Rivera"), (2, "A. Rivera"), (3, "Chen, <B>"), (4, None)],
        "students": generator.students,
        "classes": [
            (1, "Math", "mid", False),
            (2, "Math", "mid", False),
            (3, 'Art/"Design", 2', None, False),
            (4, None, "up", False),
            (5, "Latin", "up", True),
            (6, "Greek", "up", None),
        ],
        "memberships": generator.with_copies(
            [generator.membership() for _ in range(400)]
        ),
        "homeroom_marks": generator.marks(1, with_period=False),
        "class_marks": generator.marks(3, with_period=True),
        "mark_feed": generator.feed([generator.mark_change() for _ in range(800)]),
        "student_feed": generator.feed(student_changes * 2 + generator.students[:10]),
        "membership_feed": generator.feed(
            [generator.membership() for _ in range(60)]
            + [(None, 1, None), (1, None, None)]
        ),
        "class_teachers": [
            *(
                (1, 1, None),
                (1, 1, None),
                (1, 1, submitted_at),
                (1, 2, None),
                (2, 1, None),
            ),
            *(
                (3, 3, submitted_at),
                (3, 9, None),
                (4, 4, None),
                (5, 3, None),
                (8, 3, None),
            ),
        ],
        "teacher_contacts": [
            *(
                (1, "b@school.example"),
                (1, "b@school.example"),
                (1, "É@school.example "),
            ),
            *(
                (2, None),
                (2, ""),
                (2, "\u3000\x1c"),
                (4, "B@school.example"),
                (9, "gone@example"),
            ),
        ],
        "report_requests": [
            (
                1,
                submitted_at,
                "homeroom",
                None,
                None,
                None,
                None,
                ["late", None, "Gone", "Gone"],
            ),
            (2, submitted_at, "class", "daily", "2024-02-11", "sun-thurs", "a.b`c", []),
            (3, submitted_at, "combined", "monthly", "2024-02-06", None, "", None),
            (4, submitted_at, None, "yearly", "", "", None, None),
            (5, submitted_at, "class", "Weekly", "", "", None, None),
            (6, submitted_at, "class", None, "2024-02-30", "", None, None),
            (7, submitted_at, "class", None, None, "mon-sat", None, None),
            (8, submitted_at, "homeroom", None, "0001-01-01", "sun-thurs", None, None),
        ],
    }
