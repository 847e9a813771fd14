"""School attendance reporting and analytics on Apache Spark."""

from rollbook.options import Command, InvalidOption, ReportOptions, Scope, WorkWeek
from rollbook.session import session_builder
from rollbook.sources.tables import load_tables

__all__ = [
    "Command",
    "InvalidOption",
    "ReportOptions",
    "Scope",
    "WorkWeek",
    "load_tables",
    "session_builder",
]
