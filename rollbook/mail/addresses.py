"""Look up class teachers and their email addresses, and detect mail routing issues."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit

from rollbook.functions.statuses import sum_columns
from rollbook.functions.text import has_text
from rollbook.operators.joins import lookup_join
from rollbook.operators.records import homeroom_roster, reportable_enrolments
from rollbook.operators.sequences import concat_text_chunks, merge_text_chunks
from rollbook.sources.tables import Tables


def get_class_teachers(tables: Tables) -> DataFrame:
    """Return the distinct active (``class_id``, ``teacher_id``) pairs whose teacher exists."""
    active_assignments = tables["class_teachers"].where(col("deleted_at").isNull())
    teacher_ids = tables["teachers"].select(col("id").alias("teacher_id"))
    pairs = active_assignments.select("class_id", "teacher_id").distinct()
    return lookup_join(pairs, teacher_ids, ["teacher_id"], "left_semi")


def with_teacher_name(df: DataFrame, teachers: DataFrame) -> DataFrame:
    """Add a ``teacher_name`` column, looked up by ``teacher_id``."""
    names = teachers.selectExpr("id AS teacher_id", "full_name AS teacher_name")
    return lookup_join(df, names, ["teacher_id"], "left")


def _get_distinct_emails(contacts: DataFrame) -> DataFrame:
    return (
        contacts.where(has_text(col("email"))).select("teacher_id", "email").distinct()
    )


def with_recipients(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``recipients``: the teacher's distinct emails, sorted and comma-separated, or null.

    Blank addresses are skipped, and the rest are left unmodified.
    """
    emails = _get_distinct_emails(contacts).withColumn(
        "text", concat(lit(","), "email")
    )
    email_lists = merge_text_chunks(
        concat_text_chunks(emails, ["email"], ["teacher_id"]), ["teacher_id"]
    )
    recipients = email_lists.selectExpr(
        "teacher_id", "substring(text, 2) AS recipients"
    )
    return lookup_join(df, recipients, ["teacher_id"], "left")


def find_routing_issues(tables: Tables) -> DataFrame:
    """Find issues that block or misroute reports, with the number of ``places`` each affects.

    A place is a homeroom student or a class enrolment. ``no_teacher`` is a class with places but
    no assigned teacher. ``no_address`` is a teacher with places but no usable address.
    ``shared_address`` is an address that a teacher with places shares with another teacher.
    """
    class_sizes = (
        reportable_enrolments(tables)
        .groupBy("class_id")
        .agg(count("*").alias("places"))
    )
    class_assignments = class_sizes.join(get_class_teachers(tables), "class_id", "left")
    roster = homeroom_roster(
        tables["students"], tables["year_groups"], tables["teachers"]
    )
    places_by_teacher = (
        roster.selectExpr("advisor_id AS teacher_id", "1 AS places")
        .union(class_assignments.select("teacher_id", "places").dropna())
        .groupBy("teacher_id")
        .agg(*sum_columns("places"))
    )
    teacher_ids = tables["teachers"].selectExpr("id AS teacher_id")
    emails = _get_distinct_emails(tables["teacher_contacts"]).join(
        teacher_ids, "teacher_id", "left_semi"
    )
    duplicate_emails = emails.groupBy("email").count().where(col("count") > 1)
    shared_contacts = lookup_join(emails, duplicate_emails, ["email"], "left_semi")
    issues_by_type = {
        "no_teacher": class_assignments.where(col("teacher_id").isNull()),
        "no_address": places_by_teacher.join(emails, "teacher_id", "left_anti"),
        "shared_address": lookup_join(
            shared_contacts, places_by_teacher, ["teacher_id"]
        ),
    }
    tagged_dfs = (
        df.withColumn("problem", lit(problem)) for problem, df in issues_by_type.items()
    )
    issues = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return issues.select("problem", "teacher_id", "class_id", "email", "places")
