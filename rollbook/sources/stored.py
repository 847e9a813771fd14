"""Versioned Parquet tables with atomic commits, so readers never see a partial write.

Each write goes to a new folder and then commits a numbered version record that lists the active
folders. Nothing is overwritten or deleted, so a job can read a table while replacing it.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from rollbook.sources.folders import Folder
from rollbook.sources.layout import rebalance


class VersionLog:
    """A sequentially numbered commit log for one output. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._records = Folder(spark, f"{path}/_versions")
        # Streams commit too many records to list, so binary search for the first unused version.
        upper = next(2**power for power in count() if self._is_free(2**power))
        self._next = bisect_left(
            range(upper), True, lo=upper // 2 + 1, key=self._is_free
        )
        self.current = self.earlier(0)

    def earlier(self, steps: int) -> dict[str, Any]:
        """Return the record ``steps`` versions before the current one, or ``{}`` if none exists."""
        version = self._next - 1 - steps
        return self._records.read_record(f"{version:010d}") if version > 0 else {}

    def commit(self, record: dict[str, Any]) -> None:
        """Commit the record, unless another one has been committed since ``current`` was read."""
        self._records.create_record(f"{self._next:010d}", record)

    def _is_free(self, version: int) -> bool:
        return not self._records.has_record(f"{version:010d}")


def unique_folder_name() -> str:
    """Return a unique folder name for a write."""
    return f"write=w{uuid.uuid4().hex}"


def write_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Call ``write`` on a new folder under ``path``, commit the folder and return its path."""
    versions = VersionLog(spark, path)
    write_dir = unique_folder_name()
    write(f"{path}/{write_dir}")
    versions.commit({"write": write_dir})
    return f"{path}/{write_dir}"


def current_version(spark: SparkSession, path: str) -> str:
    """Return the folder most recently committed by :func:`write_version`."""
    if current := VersionLog(spark, path).current:
        return f"{path}/{current['write']}"
    raise FileNotFoundError(f"Nothing has been written to {path}")


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).where(lit(False))


def collect_distinct_dates(df: DataFrame, column: str) -> list[str]:
    """Collect a column's distinct dates as sorted ISO strings.

    This is safe to collect because the result is bounded by the date range, not the row count.
    """
    dates_df = df.select(column).distinct().select(col(column).cast("string"))
    return sorted(date for (date,) in dates_df.collect())


@dataclass(frozen=True)
class StoredTable:
    """A versioned table at ``path``, optionally partitioned by the column ``partition_by``.

    The partition column is nearly always a date, so partition values are called ``dates`` here.
    ``schema`` lets the table be read as empty before its first write. Streams pass a
    ``batch_id`` with each write to detect replayed batches.
    """

    spark: SparkSession
    path: str
    partition_by: str | None = None
    schema: StructType | None = None

    def exists(self) -> bool:
        return bool(self._versions().current)

    def dates(self) -> list[str]:
        """Return the table's partition values, sorted."""
        return sorted(self.folders_per_date())

    def folders_per_date(self) -> Counter[str]:
        """Count the active folders (one per write) in each partition."""
        return Counter(map(_parse_partition_value, self.folders()))

    def folders(self) -> list[str]:
        """Return the active folders, relative to ``path``. A retention job may delete the rest."""
        return self._versions().current.get("folders", [])

    def original_dates(self) -> list[str]:
        """Return the partitions set by ``replace``, excluding those set only by ``rewrite``.

        For an unpartitioned table, this is empty unless ``replace`` has written the table.
        """
        return self._versions().current.get("original", [])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this micro-batch has already been committed."""
        return batch_id <= self._versions().current.get("batch_id", -1)

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions in ``dates``."""
        current = self._versions().current
        schema = StructType.fromJson(current["schema"]) if current else self.schema
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        folders = current.get("folders", [])
        return self._read(
            [f for f in folders if dates is None or _parse_partition_value(f) in dates],
            schema,
        )

    def replace(
        self,
        df: DataFrame,
        dates: Collection[str] | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Replace the whole table, or only the partitions in ``dates``, with ``df``.

        Retained partitions keep all their columns; rows that lack a column read it as null.
        """
        versions = self._versions()
        write_dir = unique_folder_name()
        self._dealt(df).write.partitionBy(*self._partition).parquet(
            f"{self.path}/{write_dir}"
        )
        record = self._record(versions.current, df.schema, write_dir, dates)
        original_dates = (
            [] if dates is None else [*versions.current.get("original", []), *dates]
        )
        new_folders = (
            folder for folder in record["folders"] if folder.startswith(write_dir)
        )
        record["original"] = sorted(
            {*original_dates, *map(_parse_partition_value, new_folders)}
        )
        versions.commit(record if batch_id is None else record | {"batch_id": batch_id})

    def rewrite(
        self, df: DataFrame, dates: Collection[str] | None, unless: Column
    ) -> DataFrame:
        """Like ``replace``, but for derived rows, and excluding those that match ``unless``.

        Excluded rows are written to an uncommitted folder in the same pass and returned.
        """
        versions = self._versions()
        write_dir = unique_folder_name()
        excluded_dir = unique_folder_name()
        write_id = when(unless, _parse_partition_value(excluded_dir)).otherwise(
            _parse_partition_value(write_dir)
        )
        writer = self._dealt(df).withColumn("write", write_id).write.mode("append")
        writer.partitionBy("write", *self._partition).parquet(self.path)
        versions.commit(self._record(versions.current, df.schema, write_dir, dates))
        return self._read(self._folders_of(excluded_dir), df.schema)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self.replace(df, dates=())

    def compact(self, dates: Collection[str] | None = None) -> None:
        """Compact the small files left by appends, in the whole table or only in ``dates``."""
        self.replace(self.read(dates), dates)

    def _versions(self) -> VersionLog:
        return VersionLog(self.spark, self.path)

    @property
    def _partition(self) -> list[str]:
        return [] if self.partition_by is None else [self.partition_by]

    def _dealt(self, df: DataFrame) -> DataFrame:
        return rebalance(df, self.partition_by) if self._partition else df

    def _folders_of(self, write_dir: str) -> list[str]:
        folder = Folder(self.spark, f"{self.path}/{write_dir}")
        if not self._partition:
            return [write_dir] if folder.exists() else []
        return [
            f"{write_dir}/{partition}"
            for partition in folder.names(f"{self.partition_by}=*")
        ]

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return empty_table(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).select(
            schema.names
        )

    def _record(
        self,
        current: dict[str, Any],
        schema: StructType,
        write_dir: str,
        dates: Collection[str] | None,
    ) -> dict[str, Any]:
        """Build the version record for a write that replaces the whole table or only ``dates``."""
        folders = [] if dates is None else current.get("folders", [])
        retained = [
            folder for folder in folders if _parse_partition_value(folder) not in dates
        ]
        if retained:
            stored_schema = StructType.fromJson(current["schema"])
            schema = StructType(
                [*schema, *(c for c in stored_schema if c.name not in schema.names)]
            )
        return current | {
            "schema": schema.jsonValue(),
            "folders": retained + self._folders_of(write_dir),
        }


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
