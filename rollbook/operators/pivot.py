"""Pivot helpers for wide tables whose columns come from the data: statuses, dates or grades.

Spark column names are case-insensitive, but ``Late`` and ``late`` are distinct statuses, and a
status may be called ``Grade``. Colliding names get a numeric suffix, such as ``late (2)``. Every
value column stores its exact header in its metadata, which is preserved in Parquet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    col,
    concat_ws,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField

from rollbook.functions.columns import named, string_array_literal
from rollbook.functions.text import fill_cell
from rollbook.operators.joins import lookup_join
from rollbook.sources.schemas import DISPLAY_NAMES

TOTAL = "Total"

# Column names reserved for downstream steps.
_RESERVED_COLUMNS = (*DISPLAY_NAMES.values(), "sort_rank", "row_no")


class TooManyColumns(ValueError):
    """A wide table would exceed ``spark.sql.pivotMaxValues``. Its long form has no limit."""


def collect_header_rows(headers: DataFrame) -> list[Row]:
    """Collect one row per pivot column, raising :class:`TooManyColumns` if over the limit."""
    limit = int(headers.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = headers.take(limit + 1)
    if len(rows) > limit:
        raise TooManyColumns(
            f"The table would have over {limit} columns. "
            "Use its long form, or raise spark.sql.pivotMaxValues."
        )
    return rows


def value_columns(df: DataFrame) -> list[StructField]:
    """Return the fields of the pivoted value columns, in schema order."""
    return [field for field in df.schema if "header" in field.metadata]


def key_columns(df: DataFrame) -> list[str]:
    """Return the names of the row key columns."""
    return [field.name for field in df.schema if "header" not in field.metadata]


def find_column_by_header(df: DataFrame, header: str) -> str:
    """Return the name of the value column with exactly this header."""
    return {field.metadata["header"]: field.name for field in value_columns(df)}[header]


def row_total(df: DataFrame) -> Column:
    """Return an expression that sums the value columns of each row."""
    counts = array(*(named(field.name) for field in value_columns(df)))
    return aggregate(counts, lit(0).cast("long"), lambda total, count: total + count)


def _fold_case(name: str) -> str:
    """Normalize case so names Spark treats as equal match, such as ``İzinli`` and ``izinli``."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def alias_value_columns(
    values: Iterable[Column], headers: Mapping[str, str], existing_names: Sequence[str]
) -> list[Column]:
    """Alias ``values`` using ``headers`` (pivot value to header), avoiding ``existing_names``."""
    used_names = {_fold_case(name) for name in (*existing_names, *_RESERVED_COLUMNS)}
    columns = []
    for value, (key, header) in zip(values, headers.items(), strict=True):
        # Leading underscores are reserved for helper columns, and names cannot be empty.
        base_name = f"[{header}]" if header[:1] in ("", "_") else header
        suffixed_names = (f"{base_name} ({suffix})" for suffix in itertools.count(2))
        name = next(
            n
            for n in itertools.chain([base_name], suffixed_names)
            if _fold_case(n) not in used_names
        )
        used_names.add(_fold_case(name))
        columns.append(value.alias(name, metadata={"header": header, "key": key}))
    return columns


def pivot_cells(
    cells: DataFrame,
    row_keys: Sequence[str],
    pivot_key: Column,
    headers: Mapping[str, str],
    value_column: str,
    missing: str | int,
) -> DataFrame:
    """Pivot long-format cells to one column for each ``pivot_key`` value in ``headers``."""
    keyed = cells.select(
        *row_keys, pivot_key.cast("string").alias("_pivot"), value_column
    )
    # A pivot runs two aggregations. Repartition so they share one shuffle, of one record per cell.
    grouped = keyed.repartition(*row_keys).groupBy(*row_keys)
    pivoted = grouped.pivot("_pivot", list(headers)).agg(F.min(value_column))
    temp_names = [f"_value_{index}" for index in range(len(headers))]
    filled = (fill_cell(col(name), missing) for name in temp_names)
    return pivoted.toDF(*row_keys, *temp_names).select(
        *row_keys, *alias_value_columns(filled, headers, row_keys)
    )


def flat_header(display_levels: Sequence[str]) -> Column:
    """Join the header levels with slashes, or return ``Total`` for a total, whose levels are null."""
    return when(col(display_levels[0]).isNull(), TOTAL).otherwise(
        concat_ws("/", *display_levels)
    )


def pivot_headers(
    cells: DataFrame,
    row_keys: Sequence[str],
    levels: Sequence[str],
    display_levels: Sequence[str],
) -> DataFrame:
    """Pivot ``marks`` counts on multiple ``levels``, building headers from ``display_levels``.

    Columns are sorted by ``levels`` in the order given, with the total last.
    """
    pivot_key = to_json(struct(*levels))
    level_values = (
        cells.select(*levels).distinct().orderBy(*map(asc_nulls_last, levels))
    )
    headers = dict(
        collect_header_rows(level_values.select(pivot_key, flat_header(display_levels)))
    )
    return pivot_cells(cells, row_keys, pivot_key, headers, "marks", missing=0)


def unpivot_cells(df: DataFrame, value_column: str, value_type: str) -> DataFrame:
    """Unpivot to one row per cell: keys, ``column_no``, ``header``, ``column_key`` and value."""
    fields = value_columns(df)
    keys = [named(name) for name in key_columns(df)]
    values = array(*(named(field.name) for field in fields)).cast(
        f"array<{value_type}>"
    )

    def get_metadata(metadata_key: str) -> Column:
        return get(
            string_array_literal(field.metadata[metadata_key] for field in fields),
            "_place",
        )

    return df.select(*keys, posexplode(values).alias("_place", value_column)).select(
        *keys,
        (col("_place") + 1).alias("column_no"),
        get_metadata("header").alias("header"),
        get_metadata("key").alias("column_key"),
        value_column,
    )


def densify_cells(
    row_axis: DataFrame, column_axis: DataFrame, cells: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``marks`` for every row and column combination in long format, filling gaps with 0.

    ``column_axis`` has a 1-based ``column_no``, and ``cells`` holds the non-zero counts by
    ``keys``, any of which may be null. The query plan is the same for any number of columns.
    """
    column_numbers = sequence(lit(1).cast("long"), lit(max(column_axis.count(), 1)))
    all_cells = lookup_join(
        row_axis.withColumn("column_no", explode(column_numbers)),
        column_axis,
        ["column_no"],
    )
    return lookup_join(all_cells, cells, keys, "left", nullable=keys).fillna(0, "marks")


def with_display_names(df: DataFrame) -> DataFrame:
    """Rename the key columns to their display names, such as ``Student Id``."""
    keys = set(key_columns(df))
    return df.toDF(*(DISPLAY_NAMES.get(n, n) if n in keys else n for n in df.columns))


def with_exact_headers(df: DataFrame) -> DataFrame:
    """Rename the value columns to their exact headers, for formats that allow duplicate names."""
    return df.toDF(*(field.metadata.get("header", field.name) for field in df.schema))
