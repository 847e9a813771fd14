"""Skew-aware joins that split hot keys across tasks.

With :func:`lookup_join`, adaptive query execution (AQE) can split keys that are large in bytes.
Duplicate rows compress too well for AQE to detect, so raw marks use :func:`salted_join`, which
detects skew by row count. :func:`sized_shuffles` sizes the downstream shuffles by row count too.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rollbook.functions.columns import named, row_index_in_partition
from rollbook.session import (
    max_group_rows,
    overridden,
    shuffle_partitions,
    target_rows_per_task,
    shuffle_bypass_threshold,
)
from rollbook.sources.folders import stage

_SAMPLE_FRACTION = 0.01
# Keys beyond this limit each hold under 0.1% of the rows and are not salted.
_MAX_HOT_KEYS = 1000
# Up to this many tasks' worth of rows is safe even if Spark coalesces them into one task.
_SMALL_JOIN_TASKS = 4
# A join task holds each row in memory twice: once to sort it and once to aggregate it.
_JOIN_MEMORY_FACTOR = 2
# Approximate compressed shuffle size of one mark or its aggregated row.
_SHUFFLED_ROW_BYTES = 16

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_SIZE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def fits_broadcast(*dfs: DataFrame) -> bool:
    """Whether every table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    conf = dfs[0].sparkSession._jsparkSession.sessionState().conf()
    sizes = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() for df in dfs
    )
    return all(int(str(size)) <= conf.autoBroadcastJoinThreshold() for size in sizes)


def _as_expression(key: Column) -> Column:
    return coalesce(key, key)


def _equi_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    nullable: Collection[str],
    key_expr: Callable[[Column], Column] = lambda key: key,
    tasks: int | None = None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}

    def join_condition(key: str) -> Column:
        left, right = named(key), col(key_aliases[key])
        return (
            left.eqNullSafe(right)
            if key in nullable
            else key_expr(left) == key_expr(right)
        )

    lookup = lookup.withColumnsRenamed(key_aliases)
    # Spark rewrites null-safe join keys before hashing, so a repartition would not match the join.
    if tasks and key_aliases.keys().isdisjoint(nullable):
        # Spark shuffles the left side to the same partition count, unless it is already bucketed.
        lookup = lookup.repartition(
            tasks, *(key_expr(col(name)) for name in key_aliases.values())
        )
    return df.join(lookup, reduce(operator.and_, map(join_condition, keys)), how).drop(
        *key_aliases.values()
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Perform an inner or left-sided join that lets AQE split hot keys in ``df`` across tasks.

    AQE only handles skew if the join has its own shuffles, rather than sharing one with an
    upstream or downstream aggregation. Joining on expressions instead of bare columns prevents
    that sharing. Keys in ``nullable`` use null-safe equality.
    """
    return _equi_join(df, lookup, keys, how, nullable, _as_expression)


class _TableStats(NamedTuple):
    rows: float
    most_in_a_task: int
    hot_hashes: list[int]


def _estimate_stats(df: DataFrame, key_hash: Column) -> _TableStats:
    """Estimate row counts and hot keys by sampling. Input too small for a hot key counts as empty."""
    hashed = df.select(key_hash.alias("key"), row_index_in_partition().alias("place"))
    grouped = hashed.sample(_SAMPLE_FRACTION, 0).rollup("key")
    counts = grouped.agg(count("*").alias("sampled"), F.max("place").alias("place"))
    hot_keys = counts.where(
        col("sampled") > max_group_rows(df.sparkSession) * _SAMPLE_FRACTION
    )
    top_keys = hot_keys.orderBy(desc("sampled")).take(_MAX_HOT_KEYS + 1)
    stats_by_key = {
        key: (sample_count, max_index + 1) for key, sample_count, max_index in top_keys
    }
    sample_count, max_partition_rows = stats_by_key.pop(None, (0, 0))
    return _TableStats(
        sample_count / _SAMPLE_FRACTION, max_partition_rows, list(stats_by_key)
    )


def _estimate_num_partitions(spark: SparkSession, stats: _TableStats) -> int | None:
    """Return a partition count for the input, or None if it is small enough to leave to Spark.

    Above :func:`shuffle_bypass_threshold`, each map task buffers all of its rows. The count is
    only raised past that threshold if the join tasks would otherwise use even more memory.
    """
    required_partitions = math.ceil(stats.rows / target_rows_per_task(spark))
    if required_partitions <= _SMALL_JOIN_TASKS:
        return None
    min_partitions = shuffle_partitions(spark)
    bypass_threshold = shuffle_bypass_threshold(spark)
    map_uses_more_memory = (
        stats.most_in_a_task * bypass_threshold > stats.rows * _JOIN_MEMORY_FACTOR
    )
    if (
        min_partitions <= bypass_threshold < required_partitions
        and map_uses_more_memory
    ):
        return bypass_threshold
    return max(required_partitions, min_partitions)


def salted_join(
    marks: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nullable: Collection[str] = (),
) -> DataFrame:
    """Join ``marks`` to a lookup table, salting hot keys. ``marks`` should be cheap to scan.

    Unless the lookup will be broadcast, the join keys are sampled first to find hot keys. Sampling
    only affects partitioning, never the result. The salt is derived from the input partition ID,
    so it is stable across task retries. Without hot keys this is a plain join, which does not
    shuffle marks that are already bucketed by the join keys.

    The sample also sets the partition count. Marks compress so well that AQE would otherwise put
    millions in each partition, all of which one task would sort and aggregate in memory.
    """
    if marks.isStreaming or fits_broadcast(lookup):
        return _equi_join(marks, lookup, keys, how, nullable)
    key_hash = xxhash64(*(named(key).cast(marks.schema[key].dataType) for key in keys))
    stats = _estimate_stats(marks, key_hash)
    hot_hashes = stats.hot_hashes
    tasks = _estimate_num_partitions(marks.sparkSession, stats)
    if not hot_hashes:
        return _equi_join(marks, lookup, keys, how, nullable, tasks=tasks)
    num_salts = when(
        key_hash.isin(hot_hashes), shuffle_partitions(marks.sparkSession)
    ).otherwise(1)
    salted_marks = marks.withColumn("_salt", spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    joined = _equi_join(
        salted_marks,
        salted_lookup,
        [*keys, "_salt"],
        how,
        nullable,
        _as_expression,
        tasks,
    )
    return joined.drop("_salt")


def _compute_row_stats(df: DataFrame) -> _TableStats:
    """Count rows in total and in the largest partition. Reads only columns that filters need."""
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    return _TableStats(total_rows or 0, max_partition_rows or 0, [])


@contextmanager
def sized_shuffles(*registers: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Size the block's shuffles as :func:`salted_join` would for the largest of ``registers``.

    Spark aggregates over a fixed number of partitions, so each holds more days or lessons as the
    data grows. An explicit repartition would send a hot key to a single task. Overriding the
    config instead preserves map-side partial aggregation and lets AQE coalesce small partitions.

    Yields a function to apply to the block's result. Shuffle settings are read at execution time,
    so it stages the result, unless the input is small enough for the session's own settings.
    """
    spark = registers[0].sparkSession
    large_tables = (marks for marks in registers if not fits_broadcast(marks))
    tasks = max(
        (
            _estimate_num_partitions(spark, _compute_row_stats(marks)) or 0
            for marks in large_tables
        ),
        default=0,
    )
    if not tasks:
        yield lambda df: df
        return
    partition_bytes = target_rows_per_task(spark) * _SHUFFLED_ROW_BYTES
    settings = {
        _INITIAL_PARTITIONS_CONF: max(
            tasks, int(spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or 0)
        ),
        _ADVISORY_PARTITION_SIZE_CONF: partition_bytes,
        _MIN_PARTITION_SIZE_CONF: partition_bytes // 8,
    }
    with overridden(spark, settings):
        yield stage


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
