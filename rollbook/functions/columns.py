"""Helpers for columns whose names or literal values come from data."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, from_json, lit, monotonically_increasing_id


def named(name: str) -> Column:
    """Reference a column by its exact name, quoted to allow dots as in ``A. Rivera``."""
    return col("`" + name.replace("`", "``") + "`")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal. Unlike ``lit``, planning stays fast for thousands of values."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def row_index_in_partition() -> Column:
    """Return the row's zero-based index in its partition: the lower 33 bits of its monotonic id."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
