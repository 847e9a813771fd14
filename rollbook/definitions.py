"""Reference SQL definitions of the queries, in DuckDB's dialect, used to validate results.

Each is stored in the ``sql`` folder next to its query. An optional first line ``-- uses: a, b``
declares dependencies on other definitions, which it can then read as tables.
"""

from __future__ import annotations

from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_DEPENDENCY_PREFIX = "-- uses: "


def has_definition(name: str) -> bool:
    """Return whether the query has a reference SQL definition.

    Results that SQL cannot express, such as estimates or fitted models, have none.
    """
    return name in _SQL_FILES


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    first_line = sql.partition("\n")[0]
    statements: dict[str, str] = {}
    if first_line.startswith(_DEPENDENCY_PREFIX):
        for dependency in first_line.removeprefix(_DEPENDENCY_PREFIX).split(", "):
            statements |= _resolve_dependencies(dependency)
    return statements | {name: sql}


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    ctes = (
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
