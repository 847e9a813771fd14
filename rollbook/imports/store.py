"""The reporting store for the seven school tables, with marks partitioned by date."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_distinct, inline, lit, struct

from rollbook.functions.dates import on_dates
from rollbook.imports.feeds import CHANGE_ORDER
from rollbook.operators.joins import union_all
from rollbook.session import run_concurrently
from rollbook.sources.schemas import MARK_TABLES, SCHOOL_TABLES, enforce_schema
from rollbook.sources.stored import StoredTable
from rollbook.sources.tables import LazyTables, Tables


@dataclass(frozen=True)
class SchoolStore:
    """The school tables stored under ``path``.

    A store backed by a ``source`` needs no initial load. It persists the data that imports rewrite
    and falls back to the source for all other tables and dates. Each import re-reads its date range
    from the source. The store is authoritative only for data that was loaded or extracted.
    """

    spark: SparkSession
    path: str
    source: Tables | None = None

    def table(self, name: str) -> StoredTable:
        partition_by = "date" if name in MARK_TABLES else None
        return StoredTable(self.spark, f"{self.path}/{name}", partition_by)

    def quarantine(self, feed: str) -> StoredTable:
        """Return the quarantine table for a feed's invalid changes."""
        return StoredTable(self.spark, f"{self.path}/quarantine/{feed}")

    def read(self, name: str) -> DataFrame:
        """Read a table with only its declared columns."""
        return self.read_with_provenance(name).drop(*CHANGE_ORDER)

    def read_with_provenance(self, name: str) -> DataFrame:
        """Read a table, including ``changed_at`` and ``change_id`` if an import has added them."""
        table = self.table(name)
        if self.source is None:
            return table.read()
        if not table.exists():
            return self.source[name]
        if table.partition_by is None:
            return table.read()
        fallback_df = self.source[name].where(~on_dates(col("date"), table.dates()))
        return table.read().unionByName(fallback_df, allowMissingColumns=True)

    def tables(self) -> Tables:
        """Return lazily loaded tables for one job. Each is a snapshot as of its first access."""
        return LazyTables(self.read)

    def load(self, tables: Tables) -> None:
        """Overwrite all seven tables. Nothing is written if any table fails schema validation."""
        conformed = run_concurrently(
            self.spark,
            {name: partial(_conform_table, tables, name) for name in SCHOOL_TABLES},
        )
        run_concurrently(
            self.spark,
            {
                name: partial(self.table(name).replace, df)
                for name, df in conformed.items()
            },
        )

    def profile(self) -> DataFrame:
        """Return exact row, null and distinct counts for each column of each stored table."""
        profiles = run_concurrently(
            self.spark, {name: partial(self._profile, name) for name in SCHOOL_TABLES}
        )
        return union_all(profiles.values())

    def _profile(self, name: str) -> DataFrame:
        df = self.read(name)
        column_stats = [
            struct(
                lit(name).alias("table_name"),
                lit(column).alias("column_name"),
                count("*").alias("row_count"),
                (count("*") - count(column)).alias("null_count"),
                count_distinct(column).alias("distinct_count"),
            )
            for column in df.columns
        ]
        return df.agg(array(*column_stats).alias("figures")).select(inline("figures"))


def _conform_table(tables: Tables, name: str) -> DataFrame:
    return enforce_schema(tables[name], name)
