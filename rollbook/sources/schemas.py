"""Input table schemas and display names for report columns.

A student has two IDs. Marks and memberships reference ``students.id``, renamed to ``student_key``
after reading. Reports show ``students.student_id``, the school-assigned number, stored as a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ByteType,
    CharType,
    DataType,
    IntegerType,
    LongType,
    NullType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

_CHANGE_FIELDS = "change_id bigint, changed_at timestamp_ntz"
_MEMBERSHIP_FIELDS = "user_id bigint, class_id bigint, deleted_at timestamp_ntz"
_STUDENT_FIELDS = (
    "id bigint, student_id string, display_name string, class_grade string, "
    "class_grade_number int, year_group_id bigint, homeroom_advisor_id bigint"
)

SCHEMAS = {
    "year_groups": "id bigint, name string, program string",
    "teachers": "id bigint, full_name string",
    "students": _STUDENT_FIELDS,
    "classes": "id bigint, name string, program_code string, archived boolean",
    "memberships": _MEMBERSHIP_FIELDS,
    "homeroom_marks": (
        "student_id bigint, year_group_id bigint, date date, status string, note string"
    ),
    "class_marks": (
        "student_id bigint, class_id bigint, date date, period int, status string, note string"
    ),
    "class_teachers": "class_id bigint, teacher_id bigint, deleted_at timestamp_ntz",
    "teacher_contacts": "teacher_id bigint, email string",
    "mark_feed": (
        f"{_CHANGE_FIELDS}, kind string, student_id bigint, year_group_id bigint, class_id bigint, "
        "date_text string, period_text string, status string, note string"
    ),
    "student_feed": f"{_CHANGE_FIELDS}, {_STUDENT_FIELDS}",
    "membership_feed": f"{_CHANGE_FIELDS}, {_MEMBERSHIP_FIELDS}",
    "report_requests": (
        "request_id bigint, submitted_at timestamp_ntz, command string, scope string, "
        "as_of string, work_week string, absent_status string, manual_statuses array<string>"
    ),
}

ROSTER_TABLES = ("year_groups", "teachers", "students", "classes", "memberships")
MARK_TABLES = ("homeroom_marks", "class_marks")
SCHOOL_TABLES = ROSTER_TABLES + MARK_TABLES

# Column headers of published tables and CSV files.
DISPLAY_NAMES = {
    "student_id": "Student Id",
    "student_name": "Student Name",
    "year_group": "Year Group",
    "homeroom_advisor": "Homeroom Advisor",
    "class_name": "Class",
    "grade": "Grade",
    "grade_num": "Grade #",
    "program": "Program",
    "date": "Date",
    "day": "Day",
    "period": "Period",
    "status": "Status",
    "note": "Note",
    "summary": "Summary",
    "header": "Column",
    "marks": "Marks",
    "hr_summary": "HR Summary",
    "total_classes": "Total Classes",
    "classes_not_absent": "Count of Classes Not Absent",
    "classes_absent": "Count of Classes Absent",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or cannot be cast losslessly to its declared type."""


def declared_schema(name: str) -> StructType:
    """Return the declared schema of the named input table."""
    return StructType.fromDDL(SCHEMAS[name])


def _can_upcast(source_type: DataType, target_type: DataType) -> bool:
    compatible_types = {
        LongType(): (IntegerType, ShortType, ByteType),
        IntegerType(): (ShortType, ByteType),
        StringType(): (VarcharType, CharType),
        TimestampNTZType(): (TimestampType,),
    }
    is_same_type = source_type.simpleString() == target_type.simpleString()
    return is_same_type or isinstance(
        source_type, (NullType, *compatible_types.get(target_type, ()))
    )


def enforce_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns, or raise ``SchemaMismatch`` listing every error."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    expected_schema = declared_schema(name)
    errors = []
    for field in expected_schema:
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif not _can_upcast(actual_types[field.name], field.dataType):
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, "
                f"not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatch(f"Table {name}: {'; '.join(errors)}")
    return df.select(
        [col(f.name).cast(f.dataType).alias(f.name) for f in expected_schema]
    )
