"""Plain and spreadsheet-compatible CSV. Both formats are UTF-8, with a header in every file."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, when
from pyspark.sql.types import NumericType, StructField, StructType

from rollbook.functions.columns import named, row_index_in_partition
from rollbook.functions.text import csv_quoted, spreadsheet_text

# Spark's defaults would escape quotes with a backslash, trim whitespace and drop NUL characters.
_PLAIN_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def csv_export(table: DataFrame, path: str) -> None:
    """Write plain CSV to a new folder, quoting only the fields that need it."""
    table.write.options(**_PLAIN_CSV_OPTIONS, emptyValue="").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read plain CSV with empty strings as null. Fail on a header mismatch or malformed record."""
    options = {
        **_PLAIN_CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)


def spreadsheet_header(headers: Sequence[str]) -> str:
    """Return the quoted header row for a spreadsheet CSV."""
    return ",".join('"' + header.replace('"', '""') + '"' for header in headers)


def spreadsheet_record(
    schema: StructType, text_columns: Collection[str] = (), tail: str | None = None
) -> Column:
    """Serialize a row as a CSV record, quoting everything except numbers.

    ``text_columns`` are escaped so spreadsheets do not parse them as numbers. The ``tail`` column
    holds preformatted, comma-prefixed fields, so a very wide sheet does not need a wide schema.
    """

    def format_field(field: StructField) -> Column:
        value = named(field.name)
        if field.name in text_columns:
            return csv_quoted(spreadsheet_text(value))
        if isinstance(field.dataType, NumericType):
            return coalesce(value.cast("string"), lit('""'))
        return csv_quoted(value)

    record = concat_ws(
        ",", *(format_field(field) for field in schema if field.name != tail)
    )
    return concat(record, named(tail)) if tail else record


def write_spreadsheet_csv(
    table: DataFrame,
    path: str,
    text_columns: Collection[str] = (),
    headers: Sequence[str] | None = None,
    tail: str | None = None,
) -> None:
    """Write :func:`spreadsheet_record` rows to a new folder, preserving row order.

    Spark's CSV writer cannot quote by type, so records are written as text, with the header
    prepended to the first record of each partition. ``headers`` defaults to the column names.
    """
    header = spreadsheet_header(headers or table.columns)
    if table.isEmpty():
        lines_df = table.sparkSession.range(1, numPartitions=1).select(lit(header))
    else:
        is_first_row = row_index_in_partition() == 0
        record = spreadsheet_record(table.schema, text_columns, tail)
        lines_df = table.select(concat_ws("\n", when(is_first_row, header), record))
    lines_df.write.option("maxRecordsPerFile", 0).text(path)
