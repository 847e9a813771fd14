"""Validate the change feeds and select the latest change for each key.

Changes can arrive out of order or more than once. Rows sharing a ``change_id`` are identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from rollbook.functions.dates import parse_iso_date

VALID = "valid"
HOMEROOM, CLASS = "homeroom", "class"
CHANGE_ORDER = ("changed_at", "change_id")
MARK_KEY = ("kind", "student_key", "target_id", "date", "period")

# Up to nine digits cannot overflow an int.
_PERIOD_PATTERN = r"\A[0-9]{1,9}\z"


def is_valid() -> Column:
    """Return true for changes that passed validation."""
    return col("verdict") == VALID


def check_mark_changes(feed: DataFrame) -> DataFrame:
    """Validate mark changes, adding ``target_id``, ``verdict`` and typed ``date`` and ``period``.

    The verdict names the first failed check. The target is the year group for a homeroom mark or
    the class for a lesson mark. Referential integrity is not checked, and a null status is valid:
    it clears the mark.
    """
    kind = col("kind")
    period_text = col("period_text")
    target = when(kind == HOMEROOM, col("year_group_id")).when(
        kind == CLASS, col("class_id")
    )
    verdict = (
        when(kind.isNull() | ~kind.isin(HOMEROOM, CLASS), "bad_kind")
        .when(col("student_id").isNull(), "no_student")
        .when(col("target_id").isNull(), "no_target")
        .when(col("date").isNull(), "bad_date")
        .when((kind == CLASS) & ~period_text.rlike(_PERIOD_PATTERN), "bad_period")
        .otherwise(VALID)
    )
    typed_columns = {
        "date": when(is_valid(), col("date")),
        "period": when(is_valid() & (kind == CLASS), period_text.try_cast("int")),
    }
    parsed_df = feed.withColumns(
        {"target_id": target, "date": parse_iso_date(col("date_text"))}
    )
    return parsed_df.withColumn("verdict", verdict).withColumns(typed_columns)


def check_student_changes(feed: DataFrame) -> DataFrame:
    """Add a ``verdict`` column that flags changes with a null student ``id``."""
    return feed.withColumn(
        "verdict", when(col("id").isNull(), "no_student").otherwise(VALID)
    )


def check_membership_changes(feed: DataFrame) -> DataFrame:
    """Add a ``verdict`` column that flags changes with a null ``user_id`` or ``class_id``."""
    verdict = (
        when(col("user_id").isNull(), "no_student")
        .when(col("class_id").isNull(), "no_class")
        .otherwise(VALID)
    )
    return feed.withColumn("verdict", verdict)


FEED_CHECKS = {
    "mark_feed": check_mark_changes,
    "student_feed": check_student_changes,
    "membership_feed": check_membership_changes,
}


def deduplicate_changes(feed: DataFrame) -> DataFrame:
    """Deduplicate the feed, counting the occurrences of each change in ``deliveries``."""
    return feed.groupBy(*feed.columns).agg(count("*").alias("deliveries"))


def get_rejected_changes(
    validated_df: DataFrame, raw_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct invalid changes with their raw columns and verdict."""
    return validated_df.where(~is_valid()).select(*raw_columns, "verdict").distinct()


def cast_mark_changes(validated_df: DataFrame) -> DataFrame:
    """Project valid homeroom and class mark changes onto a common typed schema."""
    return validated_df.where(is_valid()).select(
        "change_id",
        "changed_at",
        "kind",
        col("student_id").alias("student_key"),
        "target_id",
        "date",
        "period",
        "status",
        "note",
    )


def parse_mark_feed(feed: DataFrame) -> DataFrame:
    """Validate a raw mark feed and apply :func:`cast_mark_changes`."""
    return cast_mark_changes(check_mark_changes(feed))


def latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key, breaking timestamp ties by the highest ``change_id``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    sort_columns = dict.fromkeys([*CHANGE_ORDER, *changes.columns])
    latest = F.max(struct(*(name for name in sort_columns if name not in keys))).alias(
        "latest"
    )
    return (
        changes.groupBy(*keys)
        .agg(latest)
        .select(*keys, "latest.*")
        .select(changes.columns)
    )
