"""Atomically publish the tables of a report run to a folder for the report's window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import run_concurrently
from rollbook.sources.folders import Folder, stage
from rollbook.sources.stored import VersionLog, unique_folder_name


@dataclass(frozen=True)
class Bundle:
    """A published report's folder, window dates in ISO format, and table paths."""

    spark: SparkSession
    folder: str
    start_date: str
    end_date: str
    paths: Mapping[str, str]

    def read(self, name: str) -> DataFrame:
        """Read the named Parquet table from the bundle."""
        return self.spark.read.parquet(self.paths[name])


def window_folder(path: str, start: dt.date, end: dt.date) -> str:
    """Return the bundle folder path for a report window."""
    return f"{path}/{start}_{end}"


def open_bundle(spark: SparkSession, folder: str, runs_ago: int = 0) -> Bundle | None:
    """Return the bundle committed ``runs_ago`` runs before the latest, or ``None`` if not found."""
    manifest = VersionLog(spark, folder).earlier(runs_ago)
    if not manifest:
        return None
    paths = {
        name: f"{folder}/{manifest['write']}/{name}" for name in manifest["tables"]
    }
    return Bundle(spark, folder, manifest["start_date"], manifest["end_date"], paths)


def list_published_bundles(spark: SparkSession, path: str) -> list[Bundle]:
    """Return the latest bundle for each window under ``path`` that has a committed run."""
    bundles = (
        open_bundle(spark, f"{path}/{name}")
        for name in Folder(spark, path).names("*_*")
    )
    return [bundle for bundle in bundles if bundle is not None]


def write_parquet(table: DataFrame, path: str) -> None:
    """Write Parquet to a new folder. Reading the files in name order preserves the row order."""
    table.write.parquet(path)


class BundleDraft:
    """An uncommitted run in a window's folder, invisible to readers until it is published."""

    def __init__(
        self, spark: SparkSession, path: str, start: dt.date, end: dt.date
    ) -> None:
        self._spark = spark
        self._folder = window_folder(path, start, end)
        self._versions = VersionLog(spark, self._folder)
        self._run = {
            "start_date": str(start),
            "end_date": str(end),
            "write": unique_folder_name(),
        }
        self._kept: list[str] = []

    def keep(self, name: str, table: DataFrame) -> DataFrame:
        """Write a table immediately and read it back so other tables can be derived from it."""
        self._kept.append(name)
        return stage(table, self._path_of(name))

    def publish(self, writers: Mapping[str, Callable[[str], None]]) -> Bundle:
        """Write any tables not already staged, then commit the whole bundle atomically."""
        paths = {name: self._path_of(name) for name in (*writers, *self._kept)}
        pending = (name for name in writers if name not in self._kept)
        run_concurrently(
            self._spark, {name: partial(writers[name], paths[name]) for name in pending}
        )
        self._versions.commit(self._run | {"tables": list(paths)})
        dates = self._run["start_date"], self._run["end_date"]
        return Bundle(self._spark, self._folder, *dates, paths)

    def _path_of(self, name: str) -> str:
        return f"{self._folder}/{self._run['write']}/{name}"


def publish_bundle(
    spark: SparkSession,
    writers: Mapping[str, Callable[[str], None]],
    path: str,
    start: dt.date,
    end: dt.date,
) -> Bundle:
    """Write each named table to its own folder, then commit the whole bundle atomically.

    The bundle supersedes earlier runs for the same window and does not affect other windows.
    An interrupted run publishes nothing.
    """
    return BundleDraft(spark, path, start, end).publish(writers)
