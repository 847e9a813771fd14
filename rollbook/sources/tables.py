"""Read the school's tables from files or from a catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.csv_files import read_csv
from rollbook.sources.schemas import SCHEMAS, enforce_schema

Tables = Mapping[str, DataFrame]
"""Input tables by name. Any mapping works, such as a plain dict of DataFrames."""


class LazyTables(dict[str, DataFrame]):
    """Loads each table on first access, so a job only requires the tables it reads."""

    def __init__(self, read_table: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._read = read_table

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._read(name))


def load_tables(
    spark: SparkSession, location: str, format: str = "parquet", verify: bool = False
) -> Tables:
    """Lazily load the tables at ``<location>/<table>.<format>`` with their declared schemas.

    ``format`` is ``parquet``, ``orc``, ``json`` or ``csv``; with ``catalog``, ``location`` names
    a database in the session catalog. ``verify`` first validates the schema of Parquet or ORC
    files against the declared one. Without it, a missing column is read as nulls.
    """

    def read_table(name: str) -> DataFrame:
        if format == "catalog":
            return enforce_schema(spark.table(f"{location}.{name}"), name)
        path = f"{location}/{name}.{format}"
        if format == "csv":
            return read_csv(spark, path, SCHEMAS[name])
        reader = spark.read.format(format).option("mode", "FAILFAST")
        if verify and format in ("parquet", "orc"):
            return enforce_schema(reader.load(path), name)
        return reader.schema(SCHEMAS[name]).load(path)

    return LazyTables(read_table)
