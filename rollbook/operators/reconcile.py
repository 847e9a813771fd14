"""Find the days on which a student's homeroom mark and class marks disagree.

Records are matched on school number (``student_id``) and date, so students who share a number are
treated as one, and students with a null number are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    regexp_extract_all,
    repeat,
    replace,
    struct,
    when,
)

from rollbook.functions.statuses import is_absent, sum_columns
from rollbook.functions.text import csv_quoted, status_note
from rollbook.operators.joins import lookup_join, union_all
from rollbook.operators.records import (
    STUDENT_DAY_KEYS,
    class_records,
    homeroom_records,
    filter_to_student_days,
    filter_valid_marks,
)
from rollbook.operators.sequences import (
    expand_copies,
    order_within_groups,
    concat_text_chunks,
    merge_text_chunks,
)
from rollbook.options import ABSENT, ALL_DATES, ReportWindow
from rollbook.session import run_concurrently
from rollbook.sources.folders import stage
from rollbook.sources.schemas import DISPLAY_NAMES
from rollbook.sources.tables import Tables

DAY_COUNTS = (
    "classes_not_absent",
    "classes_absent",
    "homeroom_not_absent",
    "homeroom_absent",
)
HOMEROOM_CONTEXT = (
    "student_name",
    "year_group",
    "homeroom_advisor",
    "grade",
    "grade_num",
    "hr_summary",
)

MISMATCH_DAY_KEYS = [*STUDENT_DAY_KEYS, "report"]
_LESSON_ORDER = ("period", "class_name", "status", "note")
_QUOTED_FIELD = '"((?:[^"]++|"")*+)"'


@dataclass(frozen=True)
class MismatchRule:
    """Flags days where exactly one absent (or non-absent) homeroom mark has opposite class marks."""

    name: str
    file_name: str
    absent_in_homeroom: bool

    @property
    def absent_register(self) -> str:
        return "homeroom_marks" if self.absent_in_homeroom else "class_marks"

    @property
    def homeroom_count(self) -> str:
        return "homeroom_absent" if self.absent_in_homeroom else "homeroom_not_absent"

    @property
    def class_count(self) -> str:
        return "classes_not_absent" if self.absent_in_homeroom else "classes_absent"


# One rule per report. Downstream consumers depend on these exact file names, misspelling included.
ABSENT_BUT_IN_CLASS = MismatchRule(
    "absent_in_homeroom_but_in_class",
    "students_marked_absent_in_homeroom_but_not_uniformally_absent_from_classes",
    absent_in_homeroom=True,
)
IN_BUT_ABSENT_FROM_CLASS = MismatchRule(
    "in_homeroom_but_absent_from_class",
    "students_marked_not_absent_in_homeroom_but_absent_in_classes",
    absent_in_homeroom=False,
)
RULES = (ABSENT_BUT_IN_CLASS, IN_BUT_ABSENT_FROM_CLASS)


def union_with_count_columns(
    homeroom: DataFrame, classes: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Union homeroom and class records, counting each in the matching ``DAY_COUNTS`` column.

    Rows are weighted by ``copies`` if that column exists, and by 1 otherwise.
    """
    combined = homeroom.withColumn("_in_class", lit(False)).unionByName(
        classes.withColumn("_in_class", lit(True)), allowMissingColumns=True
    )
    in_class = col("_in_class")
    absent = is_absent(absent_status)
    conditions = {
        "classes_not_absent": in_class & ~absent,
        "classes_absent": in_class & absent,
        "homeroom_not_absent": ~in_class & ~absent,
        "homeroom_absent": ~in_class & absent,
    }
    weight = coalesce("copies", lit(1)) if "copies" in combined.columns else lit(1)
    counts = {
        name: condition.cast("long") * weight for name, condition in conditions.items()
    }
    return combined.dropna(subset="student_id").withColumns(counts).drop("_in_class")


def daily_backbone(
    homeroom: DataFrame, classes: DataFrame, absent_status: str = ABSENT
) -> DataFrame:
    """Compute ``DAY_COUNTS`` and ``total_classes`` for each student and date in either input.

    Aggregating the union once avoids an outer join between two separate aggregations.
    """
    counts = union_with_count_columns(homeroom, classes, absent_status)
    days = counts.groupBy(STUDENT_DAY_KEYS).agg(*sum_columns(*DAY_COUNTS))
    return days.withColumn(
        "total_classes", col("classes_absent") + col("classes_not_absent")
    )


def mismatch_days(
    daily_counts: DataFrame, rules: Sequence[MismatchRule] = RULES
) -> DataFrame:
    """Return one row per student, date and matching rule, with the rule name in ``report``."""
    rule_structs = [
        struct(
            lit(rule.name).alias("report"),
            col(rule.homeroom_count).alias("homeroom_marks"),
            col(rule.class_count).alias("contradicting_classes"),
        )
        for rule in rules
    ]
    return (
        daily_counts.select(
            *STUDENT_DAY_KEYS, "total_classes", inline(array(*rule_structs))
        )
        .where((col("homeroom_marks") == 1) & (col("contradicting_classes") > 0))
        .select(
            "report", "date", "student_id", "total_classes", "contradicting_classes"
        )
    )


def _assign_report(
    records: DataFrame, absent_in_homeroom: Column, rules: Sequence[MismatchRule]
) -> DataFrame:
    """Label each record with its candidate ``report``, keeping only those covered by ``rules``."""
    if len(rules) == 1:
        records = records.where(
            absent_in_homeroom if rules[0].absent_in_homeroom else ~absent_in_homeroom
        )
    report = when(absent_in_homeroom, ABSENT_BUT_IN_CLASS.name).otherwise(
        IN_BUT_ABSENT_FROM_CLASS.name
    )
    return records.withColumn("report", report)


def mismatch_homeroom_context(
    days: DataFrame,
    homeroom: DataFrame,
    rules: Sequence[MismatchRule] = RULES,
    absent_status: str = ABSENT,
    same: Column | None = None,
) -> DataFrame:
    """Add the ``HOMEROOM_CONTEXT`` columns from the homeroom record behind each mismatch.

    ``same`` replaces ``date`` in the join key with an expression derived from it, such as its week.
    Each day then joins to every distinct homeroom entry with the same student, report and value.
    """
    entries = _assign_report(homeroom, is_absent(absent_status), rules).withColumn(
        "hr_summary", status_note(col("status"), col("note"))
    )
    join_keys = ["student_id", "report", "_same"]
    same = col("date") if same is None else same
    entries = (
        entries.withColumn("_same", same)
        .select(*join_keys, *HOMEROOM_CONTEXT)
        .distinct()
    )
    return lookup_join(days.withColumn("_same", same), entries, join_keys).drop("_same")


def mismatch_class_detail(
    days: DataFrame,
    classes: DataFrame,
    rules: Sequence[MismatchRule] = RULES,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Join each flagged day to the class records that contradict its homeroom mark."""
    lessons = _assign_report(classes, ~is_absent(absent_status), rules)
    return lookup_join(lessons, days, MISMATCH_DAY_KEYS)


def _stage_with_duplicate_counts(*dfs: DataFrame) -> list[DataFrame]:
    deduplicated = (
        df.groupBy(df.columns).agg(F.count("*").alias("copies")) for df in dfs
    )
    jobs = {index: partial(stage, df) for index, df in enumerate(deduplicated)}
    return list(run_concurrently(dfs[0].sparkSession, jobs).values())


def _get_absence_day_records(
    tables: Tables,
    window: ReportWindow,
    rules: Sequence[MismatchRule],
    absent_status: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the homeroom and class records for student days with an absence.

    Only those days can have a mismatch. They are few, and cheap to find in the raw marks.
    """
    absences = union_all(
        filter_valid_marks(tables[rule.absent_register], *window)
        .where(is_absent(absent_status))
        .select("student_key", "date")
        for rule in rules
    )
    filtered_tables = filter_to_student_days(tables, absences)
    homeroom = homeroom_records(filtered_tables, *window, extra=["advisor_id"])
    return homeroom, class_records(filtered_tables, *window, extra=["class_id"])


def flagged_days(
    tables: Tables,
    window: ReportWindow = ALL_DATES,
    rules: Sequence[MismatchRule] = RULES,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Compute :func:`mismatch_days` for the report window."""
    homeroom, classes = _get_absence_day_records(tables, window, rules, absent_status)
    return mismatch_days(daily_backbone(homeroom, classes, absent_status), rules)


def find_mismatched_lessons(
    tables: Tables,
    window: ReportWindow = ALL_DATES,
    rules: Sequence[MismatchRule] = RULES,
    absent_status: str = ABSENT,
) -> DataFrame:
    """Return class records that contradict homeroom, with daily counts and homeroom context.

    Identical records are deduplicated, with their count in ``copies``.
    """
    homeroom, classes = _get_absence_day_records(tables, window, rules, absent_status)
    homeroom, classes = _stage_with_duplicate_counts(
        homeroom.drop("program", "day", "advisor_id"),
        classes.select(*STUDENT_DAY_KEYS, *_LESSON_ORDER),
    )
    days = mismatch_days(daily_backbone(homeroom, classes, absent_status), rules)
    enriched_days = mismatch_homeroom_context(days, homeroom, rules, absent_status)
    return mismatch_class_detail(enriched_days, classes, rules, absent_status)


def find_mismatched_registers(
    tables: Tables, window: ReportWindow = ALL_DATES, absent_status: str = ABSENT
) -> tuple[DataFrame, DataFrame]:
    """Return the advisors and classes involved in each flagged day.

    The first DataFrame has the ``advisor_id`` of the mismatched homeroom record, and the second the
    ``class_id`` of the contradicting records. In both, ``lessons`` is the row's lesson count.
    """
    homeroom, classes = _get_absence_day_records(tables, window, RULES, absent_status)
    homeroom, classes = _stage_with_duplicate_counts(
        homeroom.select(*STUDENT_DAY_KEYS, "status", "advisor_id"),
        classes.select(*STUDENT_DAY_KEYS, "status", "class_id"),
    )
    days = stage(mismatch_days(daily_backbone(homeroom, classes, absent_status)))
    homeroom_mismatches = lookup_join(
        _assign_report(homeroom, is_absent(absent_status), RULES),
        days,
        MISMATCH_DAY_KEYS,
    )
    class_mismatches = mismatch_class_detail(days, classes, RULES, absent_status)
    return (
        homeroom_mismatches.selectExpr(
            *MISMATCH_DAY_KEYS, "advisor_id", "contradicting_classes AS lessons"
        ),
        class_mismatches.selectExpr(
            *MISMATCH_DAY_KEYS, "class_id", "copies AS lessons"
        ),
    )


def assign_class_slots(lessons: DataFrame) -> DataFrame:
    """Expand :func:`find_mismatched_lessons` output to one row per record and add ``slot_no``.

    Slots are numbered from 1 within each day by period, class, status and note, nulls first.
    """
    ordered = order_within_groups(
        lessons, _LESSON_ORDER, within=MISMATCH_DAY_KEYS, direction=asc_nulls_first
    )
    records = expand_copies(
        ordered.row_number("slot_no", "copies").rows(), "slot_no", "copies"
    )
    return records.withColumn("slot_no", col("slot_no").cast("int"))


def render_class_slots(lessons: DataFrame) -> DataFrame:
    """Aggregate :func:`find_mismatched_lessons` output to one row per flagged day.

    ``slots`` holds each class and status as quoted CSV fields, each preceded by a comma. Duplicate
    lessons are rendered once and repeated, and days with many lessons are sorted across tasks.
    """
    group_cols = lessons.drop(*_LESSON_ORDER, "copies").columns
    fields = col("class_name"), status_note(col("status"), col("note"))
    slot_csv = concat_ws(",", lit(""), *map(csv_quoted, fields))
    rendered = lessons.withColumn("text", repeat(slot_csv, col("copies").cast("int")))
    days = merge_text_chunks(
        concat_text_chunks(rendered, _LESSON_ORDER, group_cols), group_cols
    )
    return days.withColumnRenamed("text", "slots")


def day_columns(rule: MismatchRule) -> list[Column | str]:
    """Return the leading columns of a rule's report."""
    count = col("contradicting_classes").alias(rule.class_count)
    return ["date", "student_id", *HOMEROOM_CONTEXT, "total_classes", count]


@dataclass(frozen=True)
class Sheet:
    """The report for one rule: :func:`render_class_slots` rows padded to ``width`` lessons."""

    rule: MismatchRule
    days: DataFrame
    width: int

    @cached_property
    def lines(self) -> DataFrame:
        """The unsorted report rows: :func:`day_columns` followed by ``slots``."""
        return self._padded(self.days)

    @property
    def headers(self) -> list[str]:
        fixed_headers = [DISPLAY_NAMES[column] for column in self.lines.columns[:-1]]
        return fixed_headers + self._slot_names("Class", "StatusNote")

    def in_order(self) -> DataFrame:
        """Return ``lines`` sorted by date and student."""
        return self._padded(self.days.orderBy("date", "student_id"))

    def wide(self) -> DataFrame:
        """Return the sheet in wide format, with slot columns ``class_1``, ``status_note_1``, etc."""
        names = self._slot_names("class_", "status_note_")
        parsed = self.in_order().withColumn(
            "slots", regexp_extract_all("slots", lit(_QUOTED_FIELD))
        )
        slot_cols = (
            replace(get("slots", index), lit('""'), lit('"')).alias(name)
            for index, name in enumerate(names)
        )
        return parsed.select(*self.lines.columns[:-1], *slot_cols)

    def _padded(self, days: DataFrame) -> DataFrame:
        pad_count = (self.width - col("contradicting_classes")).cast("int")
        slots = concat("slots", repeat(lit(',"",""'), pad_count))
        return days.select(*day_columns(self.rule), slots.alias("slots"))

    def _slot_names(self, *prefixes: str) -> list[str]:
        return [
            f"{prefix}{slot + 1}" for slot in range(self.width) for prefix in prefixes
        ]


def build_mismatch_sheets(rendered_days: DataFrame) -> list[Sheet]:
    """Build one sheet per rule from :func:`render_class_slots` output, sized to its widest row."""
    widths = dict(
        rendered_days.groupBy("report").agg(F.max("contradicting_classes")).collect()
    )
    return [
        Sheet(
            rule,
            rendered_days.where(col("report") == rule.name),
            widths.get(rule.name, 0),
        )
        for rule in RULES
    ]
