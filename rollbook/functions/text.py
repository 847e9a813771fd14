"""Column expressions for formatting and escaping report cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, when

# Matches any character except Unicode whitespace and the four ASCII separator characters.
_VISIBLE_CHARACTER = r"(?U)[^\s\x1c-\x1f]"

# Replace the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#x27;"}


def wrap_text(prefix: str, text: Column, suffix: str) -> Column:
    """Add a prefix and suffix to ``text``, treating null as an empty string."""
    return concat(lit(prefix), coalesce(text.cast("string"), lit("")), lit(suffix))


def has_text(note: Column) -> Column:
    """Return true unless the note is null, empty or whitespace-only."""
    return note.isNotNull() & (note != "") & note.rlike(_VISIBLE_CHARACTER)


def quoted_summary(status: Column, note: Column) -> Column:
    """Format a status and note as ``Late "bus"``, or ``Late ""`` if there is no note."""
    return concat(status, wrap_text(' "', note, '"'))


def status_note(status: Column, note: Column) -> Column:
    """Format a status and untrimmed note as ``Late: "bus"``, or ``Late`` if the note is blank."""
    return when(has_text(note), concat(status, wrap_text(': "', note, '"'))).otherwise(
        status
    )


def spreadsheet_text(value: Column) -> Column:
    """Format ``007`` as ``="007"`` so that spreadsheets preserve leading zeros."""
    return concat(lit('="'), value, lit('"'))


def csv_quoted(value: Column) -> Column:
    """Wrap a CSV field in double quotes, escaping embedded quotes by doubling them."""
    return wrap_text('"', replace(value.cast("string"), lit('"'), lit('""')), '"')


def csv_field(text: Column) -> Column:
    """Format a CSV field, quoting only when required. Null becomes an empty field."""
    return when(text.rlike(r'[",\r\n]'), csv_quoted(text)).otherwise(
        coalesce(text, lit(""))
    )


def fill_cell(cell: Column, missing: str | int, empty: str | None = None) -> Column:
    """Replace nulls with ``missing``, and empty strings with ``empty`` if it is provided."""
    filled = coalesce(cell, lit(missing))
    return filled if empty is None else when(cell == "", empty).otherwise(filled)


def html_escape(value: Column) -> Column:
    """Escape HTML special characters so that the value renders as plain text."""
    text = value.cast("string")
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text
