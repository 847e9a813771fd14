"""Shared storage utilities for small JSON records, work folders and staged tables."""

from __future__ import annotations

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rollbook.session import is_local

_STAGING_OPTIONS = {
    # Cap the Parquet row group size so staged files can be split across tasks.
    "parquet.block.row.count.limit": "25000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_checkpoint_dir_lock = threading.Lock()
_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(path).getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path(self.path))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of entries matching a glob pattern."""
        file_statuses = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{pattern}")) or []
        )
        return sorted(status.getPath().getName() for status in file_statuses)

    def has_record(self, name: str) -> bool:
        return self._files.exists(self._record_path(name))

    def read_record(self, name: str) -> dict[str, Any]:
        stream = self._files.open(self._record_path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_file(self, name: str, content: bytes) -> str:
        """Write a new file and return its path."""
        stream = self._files.create(self._hadoop_path(f"{self.path}/{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return f"{self.path}/{name}"

    def create_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a JSON record atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = self.create_file(
            f".{uuid.uuid4().hex}.draft", json.dumps(record).encode()
        )
        temp_path = self._hadoop_path(temp_file)
        if self.has_record(name) or not self._files.rename(
            temp_path, self._record_path(name)
        ):
            raise FileExistsError(f"Another run has written {self.path}/{name}.json")

    def _record_path(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}.json")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            if not is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
        return sc.getCheckpointDir()


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/rollbook-{app_id}/{prefix}-{uuid.uuid4().hex}"


def _staging_path(spark: SparkSession, scratch_path: str | None) -> str:
    return (
        f"{scratch_path}/{uuid.uuid4().hex}"
        if scratch_path
        else new_work_folder(spark, "staged")
    )


def stage(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared folder or at ``path``, and read it back.

    Unlike a cache, this survives executor loss. Unlike ``checkpoint()``, it is columnar and gives
    the planner accurate size statistics for choosing downstream join strategies.
    """
    spark = rows.sparkSession
    path = path or _staging_path(spark, _scratch_folder.get())
    rows.write.options(**_STAGING_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete tables staged in this context on exit, and clean up shuffle files after each job.

    Yields a function that stages a result in the enclosing scope, so it outlives this context.
    """
    parent_path = _scratch_folder.get()
    scratch_folder = Folder(spark, new_work_folder(spark, "scratch"))
    original_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    token = _scratch_folder.set(scratch_folder.path)
    try:
        yield lambda rows: stage(rows, _staging_path(spark, parent_path))
    finally:
        _scratch_folder.reset(token)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_cleanup)
        scratch_folder._files.delete(
            scratch_folder._hadoop_path(scratch_folder.path), True
        )
