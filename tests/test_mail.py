"""Tests for digests, messages, notices and follow-ups. All email addresses are fictitious."""

from __future__ import annotations

import csv
import io
from collections import ChainMap
from dataclasses import replace
from html.parser import HTMLParser

import pytest

from rollbook import InvalidOption, ReportOptions, load_tables
from rollbook.cli import main
from rollbook.mail import digests, queries
from rollbook.mail.messages import queue_messages
from rollbook.mail.notices import Notice, queue_notice
from rollbook.mail.outbox import Outbox
from rollbook.mail.own_tables import build_teacher_tables
from rollbook.operators.pivot import (
    value_columns,
    with_display_names,
    with_exact_headers,
)
from rollbook.operators.records import class_records
from rollbook.operators.sequences import concat_text_chunks, merge_text_chunks
from rollbook.plans.reports import build_report
from rollbook.sources.bundles import list_published_bundles
from rollbook.sources.folders import stage
from rollbook.sources.stored import StoredTable
from tests.schools import SMALL_SCHOOL, jan, generate_dirty_school
from tests.support import (
    Stopped,
    assert_same_table,
    run_reference_sql,
    physical_plan,
    collect_rows,
    write_tables,
)

WEEKLY_OPTIONS = ReportOptions(jan(14), manual_statuses=("Excused",))


class ParsedMessage(HTMLParser):
    """Parser that collects tag names and table cell text from an HTML message."""

    def __init__(self, body: str) -> None:
        super().__init__()
        self.tags = set()
        self.table = []
        self._in_cell = False
        self.feed(body)

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)
        self._in_cell = tag in ("td", "th")
        if tag == "tr":
            self.table.append([])
        elif self._in_cell:
            self.table[-1].append("")

    def handle_endtag(self, tag):
        self._in_cell = False

    def handle_data(self, data):
        if self._in_cell:
            self.table[-1][-1] += data


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.advisor_digests, "advisor_digest_counts"),
        (queries.advisor_class_digests, "advisor_class_digest_counts"),
    ],
)
def test_digest_lists_only_advisors_students_and_escapes_html(
    spark, tmp_path, query, expected
):
    data_dir = write_tables(tmp_path, generate_dirty_school(seed=1))
    counts = [
        tuple(row.values()) for row in run_reference_sql(data_dir, expected).to_pylist()
    ]
    messages = query(spark, data_dir).drop("page").collect()
    assert sorted(row.advisor_id for row in messages) == sorted(
        {row[0] for row in counts}
    )
    for advisor_id, advisor, report_rows, marks, absent_marks, body in messages:
        expected_counts = {
            tuple(map(str, row[2:7])): row[7]
            for row in counts
            if row[:2] == (advisor_id, advisor)
        }
        message = ParsedMessage(body)
        header, *rows = message.table
        actual_counts = {
            (*row[:4], status): int(n)
            for row in rows
            for status, n in zip(header[4:], row[4:], strict=True)
        }
        assert {cell: n for cell, n in actual_counts.items() if n} == expected_counts
        sort_keys = [(actual_counts[(*row[:4], "Absent")], int(row[3])) for row in rows]
        assert sort_keys == sorted(sort_keys, reverse=True)
        assert (report_rows, marks) == (len(rows), sum(expected_counts.values()))
        assert absent_marks == sum(absences for absences, _ in sort_keys)
        assert "2024-02-12" in body and not message.tags & {"script", "b"}


def test_long_digest_is_paginated(spark_at_scale, tmp_path):
    tables = load_tables(
        spark_at_scale, write_tables(tmp_path, generate_dirty_school(seed=1))
    )

    def iter_digest_rows(page_rows):
        pages = digests.build_advisor_digests(
            tables, queries.STORED_WEEK, page_rows=page_rows
        )
        for page in pages.orderBy("advisor_id", "page").collect():
            header, *students = ParsedMessage(page.body).table
            assert page.report_rows == len(students) <= (page_rows or len(students))
            absent_index = header.index("Absent")
            yield from (
                (page.advisor_id, -int(s[absent_index]), -int(s[3]), s)
                for s in students
            )

    unpaginated = list(iter_digest_rows(None))
    paginated = list(iter_digest_rows(2))
    assert [row[:3] for row in paginated] == [row[:3] for row in unpaginated]
    assert sorted(paginated) == sorted(unpaginated) and len(unpaginated) > 8


def test_rerun_queues_only_missing_messages(school, out_dir):
    def queue_and_get_bodies(tables, subject):
        messages = digests.build_advisor_digests(
            tables, WEEKLY_OPTIONS, subject, "${subject} for ${advisor}"
        )
        return sorted(
            row.body
            for row in digests.queue_digests(
                messages, WEEKLY_OPTIONS, out_dir
            ).collect()
        )

    assert queue_and_get_bodies(school(teachers=[(1, "${table}")]), "A&B") == [
        "A&amp;B for ${table}"
    ]
    assert queue_and_get_bodies(school(), "New") == [
        "A&amp;B for ${table}",
        "New for B. Chen",
        "New for C. Okafor",
    ]


def test_homeroom_and_class_digests_share_the_outbox(spark, school_dir, out_dir):
    cli_args = ["--source", school_dir(), "--out", out_dir, "--date", "2024-01-14"]
    for report in ("homeroom", "class", "class"):
        main(["digests", *cli_args, "--report", report])
    subject_counts = (
        StoredTable(spark, f"{out_dir}/outbox").read().groupBy("subject").count()
    )
    assert dict(collect_rows(subject_counts)) == {
        "Homeroom attendance": 3,
        "Class attendance": 3,
    }


def test_rejects_template_with_unknown_placeholder(school):
    with pytest.raises(InvalidOption, match="pupils"):
        digests.build_advisor_digests(school(), WEEKLY_OPTIONS, template="${pupils}")


def test_each_recipient_is_notified_once_per_run(spark, school_dir, out_dir):
    head_email = "head@school.example"
    office_email = "office@school.example"
    cli_args = ["--source", school_dir(), "--out", out_dir, "--skip-import"]
    main(
        [
            "combined",
            *cli_args,
            "--date",
            "2024-01-14",
            "--to",
            head_email,
            "--from",
            office_email,
        ]
    )
    (bundle,) = list_published_bundles(spark, f"{out_dir}/combined")
    queued = queue_notice(
        Notice([office_email, head_email, office_email], "Again"), bundle, out_dir
    ).collect()
    assert sorted((row.recipient, row.sender, row.subject) for row in queued) == [
        (head_email, office_email, "Combined attendance"),
        (office_email, None, "Again"),
    ]
    assert all(row.attachments == list(bundle.paths.values()) for row in queued)


def test_advisor_with_many_students_gets_one_message(spark, school_dir, out_dir):
    data_dir = school_dir(
        students=[(key, str(key), "Ari", "Grade 9", 10, 1, 1) for key in range(501)],
        homeroom_marks=[(key, 1, jan(8), "Late", "") for key in range(501)],
    )
    main(["digests", "--source", data_dir, "--out", out_dir, "--date", "2024-01-14"])
    (message,) = StoredTable(spark, f"{out_dir}/outbox").read().collect()
    assert message.report_rows == len(ParsedMessage(message.body).table) - 1 == 501


def test_daily_and_weekly_windows_with_same_start_get_separate_digests(
    spark, school_dir, out_dir
):
    data_dir = school_dir()
    for options, expected_marks in [
        (ReportOptions(jan(8), "daily"), 1),
        (WEEKLY_OPTIONS, 2),
    ] * 2:
        queued = queries.advisor_digests(spark, data_dir, out_dir, options)
        assert collect_rows(queued.select("marks")) == [(expected_marks,)] * 3
    assert StoredTable(spark, f"{out_dir}/outbox").read().count() == 6


def test_digest_template_renders_not_present_grid_and_run_date(school):
    messages = digests.build_advisor_digests(
        school(), WEEKLY_OPTIONS, template="${run_date}${not_present}"
    )
    body = messages.where("advisor_id = 2").first().body
    assert body.startswith("Sunday 14 January, 2024<table>")
    assert [row[4:] for row in ParsedMessage(body).table] == [
        ["Homeroom Advisor", "2024-01-09"],
        ["B. Chen", 'Late "bus"'],
    ]


def test_advisor_message_has_body_and_four_attachments(spark, school_dir):
    parts = queries.homeroom_report_messages(
        spark, school_dir(), options=WEEKLY_OPTIONS
    ).collect()
    recipients = {row.advisor_id: row.recipients for row in parts}
    assert recipients == {1: "A@home.example,r@school.example", 2: None, 3: None}
    advisor_parts = {row.part: row[3:] for row in parts if row.advisor_id == 2}
    student_header = "Student Id,Student Name,Grade,Grade #"
    *sizes, body = advisor_parts.pop("body")
    assert advisor_parts == {
        "cumulative_absences": (
            *(1, 4),
            f"{student_header},Absent,Late,Present,Excused\n002,Bo,Grade 10,10,0,1,1,0\n",
        ),
        "not_present": (
            *(1, 1),
            f'{student_header},Homeroom Advisor,2024-01-09\n002,Bo,Grade 10,10,B. Chen,"Late ""bus"""\n',
        ),
        "status_breakdown": (
            *(3, 6),
            "Date,Status,Grade 10/B. Chen,Total\n"
            "2024-01-08,Present,1,1\n2024-01-09,Late,1,1\nTotal,,2,2\n",
        ),
        "absent_days": (0, 0, f"{student_header},Homeroom Advisor\n"),
    }
    expected_csv = (
        advisor_parts["cumulative_absences"][2] + advisor_parts["not_present"][2]
    )
    assert ParsedMessage(body).table == list(
        csv.reader(expected_csv.splitlines())
    ) and sizes == [None, None]
    assert "2024-01-08" in body and "Sunday 14 January, 2024" in body


@pytest.mark.parametrize(
    ("report", "teacher", "table", "own_rows"),
    [
        ("homeroom", 3, "teachers", "id = 3"),
        ("homeroom", 4, "teachers", "id = 4"),
        ("class", 1, "classes", "id IN (1, 2)"),
    ],
)
def test_attachments_match_report_filtered_by_teacher(
    spark, spark_at_scale, tmp_path, out_dir, report, teacher, table, own_rows
):
    data_dir = write_tables(tmp_path, generate_dirty_school(seed=1))
    options = replace(queries.STORED_WEEK, advisor_columns=True)
    mail = queue_messages(
        report, load_tables(spark_at_scale, data_dir), options, out_dir
    )
    attachments = mail.whole_attachments().where(f"teacher_id = {teacher}").collect()
    tables = load_tables(spark, data_dir)
    teacher_report = build_report(
        report, ChainMap({table: tables[table].where(own_rows)}, tables), options
    )
    assert {
        attachment.part for attachment in attachments
    } == teacher_report.tables.keys() - {"grid_conflicts"}
    for attachment in attachments:
        expected = with_display_names(teacher_report.tables[attachment.part])
        expected_rows = [
            ["" if v is None else str(v) for v in row] for row in expected.collect()
        ]
        header, *rows = csv.reader(io.StringIO(attachment.content, newline=""))
        assert header == with_exact_headers(expected).columns
        assert sorted(rows) == sorted(expected_rows) and attachment.table_rows == len(
            expected_rows
        )
        assert attachment.value_cells == len(expected_rows) * (
            len(value_columns(expected)) or 1
        )
        if attachment.part != "raw_data":
            assert [row[1] for row in rows] == [row[1] for row in expected_rows]


def test_class_teacher_digests_cover_assigned_classes_even_with_zero_counts(
    spark, school_dir
):
    data_dir = school_dir(
        students=[(1, "001", None, "Grade 9", 10, 1, 1), *SMALL_SCHOOL["students"][1:]],
        class_teachers=[
            (1, 2, None),
            (1, 2, None),
            (2, 2, None),
            (2, 1, None),
            (3, 3, None),
        ],
    )
    empty_digest, populated_digest = sorted(
        queries.class_teacher_digests(spark, data_dir, options=WEEKLY_OPTIONS).collect()
    )
    assert empty_digest[:-1] == (
        1,
        "A. Rivera",
        "A@home.example,r@school.example",
        0,
        0,
        0,
        0,
    )
    assert populated_digest[:-1] == (2, "B. Chen", None, 1, 3, 3, 1)
    assert ParsedMessage(populated_digest.body).table[1:] == [
        ["002", "Bo", "Grade 10", "10", "1", "0", "0"],
        ["003", "Cy", "Grade 10", "10", "0", "1", "0"],
        ["004", "Di", "Grade 9", "9", "0", "1", "0"],
    ]


def test_class_teacher_digest_metrics_match_reference_sql(spark, tmp_path, data_root):
    for data_dir in (
        write_tables(tmp_path, generate_dirty_school(seed=3)),
        f"{data_root}/sf0.001",
    ):
        metrics = queries.class_teacher_digests(spark, data_dir).drop("body")
        assert_same_table(
            metrics, run_reference_sql(data_dir, "class_teacher_digest_figures")
        )


def test_mail_is_queued_once_per_window_after_failure(
    spark, school_dir, out_dir, monkeypatch
):
    def fail_on_message_write(outbox, df):
        if "body" in df.columns:
            raise Stopped
        original_add(outbox, df)

    data_dir, original_add = school_dir(), Outbox.add
    cli_args = ["mail", "--source", data_dir, "--out", out_dir, "--date", "2024-01-08"]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Outbox, "add", fail_on_message_write)
        main(cli_args)
    main(cli_args)
    main([*cli_args, "--scope", "daily"])
    mail = queue_messages(
        "homeroom", load_tables(spark, data_dir), ReportOptions(jan(8)), out_dir
    )
    attachments = mail.whole_attachments().where("part = 'cumulative_absences'")
    assert collect_rows(attachments.select("table_rows")) == [(1,)] * 3
    scope_counts = (
        StoredTable(spark, f"{out_dir}/mail/homeroom/outbox")
        .read()
        .groupBy("scope")
        .count()
    )
    assert dict(collect_rows(scope_counts)) == {"weekly": 3, "daily": 3}


def test_discrepancies_are_routed_to_advisor_and_class_teachers(
    spark, school_dir, out_dir
):
    main(
        [
            "followups",
            "--source",
            school_dir(),
            "--out",
            out_dir,
            "--date",
            "2024-01-14",
        ]
    )
    followups = StoredTable(spark, f"{out_dir}/followups/2024-01-08_2024-01-14").read()
    assert sorted(collect_rows(followups.drop("report"))) == [
        (jan(8), "001", "advisor", 1, "A@home.example,r@school.example", 2),
        (jan(8), "001", "class_teacher", 2, None, 1),
        (jan(8), "001", "class_teacher", 3, None, 1),
        (jan(8), "001", "unassigned", None, None, 1),
        (jan(9), "002", "advisor", 2, None, 1),
        (jan(9), "002", "class_teacher", 2, None, 1),
        (jan(9), "002", "class_teacher", 3, None, 1),
    ]


def test_each_co_teacher_is_reminded_of_incomplete_register(spark, school_dir):
    data_dir = school_dir(teacher_contacts=[(2, "chen@school.example")])
    assert set(collect_rows(queries.register_reminders(spark, data_dir))) == {
        (jan(8), 2, 1, 3, 6, jan(8), "chen@school.example"),
        (jan(8), 3, 1, 3, 6, jan(8), None),
        (jan(8), None, 1, 1, 1, jan(9), None),
    }


def test_routing_audit_ignores_orphaned_teacher_contacts(spark, school_dir):
    office_email = "office@school.example"
    teacher_email = "r@school.example"
    data_dir = school_dir(
        teacher_contacts=[
            (1, office_email),
            (2, office_email),
            (1, teacher_email),
            (9, teacher_email),
            (3, " "),
        ]
    )
    assert sorted(collect_rows(queries.mail_routing_audit(spark, data_dir))) == [
        ("no_address", 3, None, None, 5),
        ("no_teacher", None, 2, None, 1),
        ("shared_address", 1, None, office_email, 1),
        ("shared_address", 2, None, office_email, 5),
    ]


def test_raw_data_lines_require_no_join_or_shuffle(school):
    records = stage(
        class_records(school(), *WEEKLY_OPTIONS.window).selectExpr(
            "1L AS teacher_id", "*"
        )
    )
    lines = build_teacher_tables(records, "class", WEEKLY_OPTIONS).lines
    raw_branch = physical_plan(lines).rpartition("\n   +- ")[2]
    assert "raw_data" in raw_branch and "Exchange" not in raw_branch
    assert lines.where("part = 'raw_data'").count() == records.count()


def test_only_large_attachments_are_chunked(spark_at_scale):
    lines = spark_at_scale.range(300).selectExpr(
        "if(id < 100, id, NULL) AS teacher_id", "id AS place", "concat(id, ';') AS text"
    )
    chunks = concat_text_chunks(lines, ["place"], ["teacher_id"])
    assert {row.teacher_id for row in chunks.collect() if row.piece > 0} == {None}
    long_text = "".join(f"{number};" for number in range(100, 300))
    expected = {number: f"{number};" for number in range(100)} | {None: long_text}
    assert dict(collect_rows(merge_text_chunks(chunks, ["teacher_id"]))) == expected
