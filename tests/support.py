"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.definitions import build_sql_definition
from rollbook.sources.schemas import SCHEMAS


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _arrow_table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = _arrow_schema(ddl)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Append rows to each table in ``data_dir`` as a new part file, simulating an incremental load."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        pq.write_table(_arrow_table(rows, SCHEMAS[name]), part_file)
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(table_name)
        return conn.sql(build_sql_definition(name)).to_arrow_table()


def _row_multiset(table: pa.Table) -> Counter:
    # Cast dates to strings because Python cannot represent dates before year 1.
    columns = [
        c.cast(pa.string()) if pa.types.is_date(c.type) else c for c in table.columns
    ]
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in zip(*(column.to_pylist() for column in columns), strict=True)
    )


def assert_same_table(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    extra = _row_multiset(actual) - _row_multiset(expected)
    missing = _row_multiset(expected) - _row_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:3]}, missing: {list(missing)[:3]}"


def data_files(table_dir: str) -> list[Path]:
    """Return a table's part files, sorted by name."""
    return sorted(Path(table_dir).glob("part-*"))


def read_parquet_rows(table_dir: str) -> list[dict]:
    """Read a Parquet table's rows in write order."""
    return [
        row
        for file in data_files(table_dir)
        for row in pq.ParquetFile(file).read().to_pylist()
    ]


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class Stopped(Exception):
    """Raised to simulate a killed job."""
