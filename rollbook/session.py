"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_GROUP_ROWS_CONF = "spark.rollbook.maxGroupRows"
TASK_ROWS_CONF = "spark.rollbook.taskRows"

SETTINGS = {
    # Joins rely on adaptive query execution to split skewed partitions, even if it adds a shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions, Spark would otherwise average shuffle block sizes and hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Use a shuffled hash join to avoid a sort when all roster partitions are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    # Weekly runs, requests and micro-batches repeat the same plans, so share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression makes wide tables slow to plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_overrides_lock = threading.Lock()
_overrides: set[tuple[SparkSession, str]] = set()


def session_builder(app_name: str = "rollbook") -> SparkSession.Builder:
    """Return a builder with the recommended settings, leaving master and sizing to the cluster."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for one task. Larger groups count as skewed and are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS_CONF, "50000"))


def target_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of mark rows per join task, regardless of compressed size."""
    return int(spark.conf.get(TASK_ROWS_CONF, "500000"))


def shuffle_bypass_threshold(spark: SparkSession) -> int:
    """Return the maximum partition count at which shuffle writes bypass the in-memory sort."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit.

    The first active context to override a setting owns it, so contexts may exit in any order.
    """
    original_values: dict[str, str | None] = {}
    try:
        with _overrides_lock:
            for key, value in settings.items():
                if (spark, key) not in _overrides:
                    original_values[key] = spark.conf.get(key, None)
                    _overrides.add((spark, key))
                    spark.conf.set(key, value)
        yield
    finally:
        with _overrides_lock:
            for key, original_value in original_values.items():
                _overrides.discard((spark, key))
                if original_value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def run_concurrently(
    spark: SparkSession, jobs: Mapping[Key, Callable[[], Result]], at_once: int = 8
) -> dict[Key, Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave executors idle.

    A failing job does not stop the others. Its error is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = {
            key: pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for key, job in jobs.items()
        }
    return {key: future.result() for key, future in futures.items()}
