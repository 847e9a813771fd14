"""Incrementally maintain a stored table from a stream.

Marks must be counted no matter how late they arrive, so no watermark could ever evict streaming
state. State is kept in tables instead, and each batch reads and rewrites only the date partitions
it touches. This also preserves adaptive query execution and its skew handling, which are not
available to stateful streaming queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.statuses import sum_columns
from rollbook.sources.folders import Folder
from rollbook.sources.schemas import SCHEMAS
from rollbook.sources.stored import StoredTable, collect_distinct_dates

BYTES_PER_BATCH = 256 << 30
FOLDERS_PER_DATE = 16


def read_stream(
    spark: SparkSession,
    location: str,
    name: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream the files that land in ``<location>/<name>.parquet``, using the declared schema."""
    path = f"{location}/{name}.parquet"
    if not Folder(spark, path).exists():
        # The streaming file source only accepts a single-file table as a glob pattern.
        path = f"{location}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class StreamingTable:
    """A source ``stream``, its target ``table``, and the function that applies each micro-batch.

    The checkpoint is stored in the table's folder, so a restart resumes where it stopped.
    ``apply`` must be idempotent, because a batch can be replayed.
    """

    stream: DataFrame
    table: StoredTable
    apply: Callable[[DataFrame, int], None]

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, such as ``"1 minute"``.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.table.path}/_progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start().awaitTermination()
        return self.table.read()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block, leaving an existing cache untouched."""
    already_cached = rows.is_cached
    try:
        yield rows if already_cached else rows.persist()
    finally:
        if not already_cached:
            rows.unpersist()


def append_to_log(log: StoredTable, rows: DataFrame) -> None:
    """Append a batch, then compact any fragmented partitions that it did not write to.

    Without compaction, each batch would have to open one folder per earlier batch.
    """
    counts_before = log.folders_per_date()
    log.append(rows)
    added_counts = log.folders_per_date() - counts_before
    fragmented_dates = {
        date for date, count in counts_before.items() if count > FOLDERS_PER_DATE
    }
    if dates_to_compact := fragmented_dates - added_counts.keys():
        log.compact(dates_to_compact)


def merge_batch(
    table: StoredTable,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    batch_id: int,
) -> list[str]:
    """Merge a batch into the partitions it touches, exactly once, and return their dates.

    A table that stays small regardless of input size can be unpartitioned and is rewritten in full.
    """
    if table.partition_by is None:
        if not table.has_batch(batch_id):
            table.replace(combine(table.read().unionByName(rows)), batch_id=batch_id)
        return []
    with cached(rows):
        dates = collect_distinct_dates(rows, table.partition_by)
        if dates and not table.has_batch(batch_id):
            table.replace(combine(table.read(dates).unionByName(rows)), dates, batch_id)
    return dates


def merge_counts(
    table: StoredTable, counts: DataFrame, keys: Sequence[str], batch_id: int
) -> list[str]:
    """Add a batch's counts to the stored totals exactly once and return the affected dates.

    ``counts`` must have one row per key. The first batch contains the whole backlog and has no
    stored totals to merge with, so it is written without re-aggregating.
    """
    value_columns = [column for column in counts.columns if column not in keys]

    def sum_counts(rows: DataFrame) -> DataFrame:
        if not table.exists():
            return rows.select(*keys, *value_columns)
        return rows.groupBy(*keys).agg(*sum_columns(*value_columns))

    return merge_batch(table, counts, sum_counts, batch_id)
