"""Utilities for running NumPy code over text columns in size-limited batches."""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

import rollbook
from rollbook.functions.columns import named
from rollbook.session import is_local
from rollbook.sources.folders import Folder, new_work_folder

Batches = Iterator[pa.RecordBatch]
TextBatchFunction = Callable[[list[str]], Sequence]

_BATCH_BYTES = 4 << 20
# NumPy is fastest on arrays that fit in the CPU cache.
_CHUNK_CHARACTERS = 1 << 17
_COUNTERS_PER_ROW = 1 << 10


@cache
def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, once per session.

    A package imported from an archive was already distributed with the application.
    """
    package_dir = Path(rollbook.__file__).resolve().parent
    sc = spark.sparkContext
    if is_local(spark):
        paths = (str(package_dir.parent), sc.environment.get("PYTHONPATH"))
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    elif package_dir.is_dir():
        zip_buffer = io.BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        folder = Folder(spark, new_work_folder(spark, "library"))
        name = f"rollbook-{uuid.uuid4().hex}.zip"
        sc.addPyFile(folder.create_file(name, zip_buffer.getvalue()))


def prepare_python_tasks(spark: SparkSession) -> None:
    """Ship this package to executors and cap the size of Arrow batches, which are held off-heap."""
    _ship_package(spark)
    if (
        spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
        > _BATCH_BYTES
    ):
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)


def iter_text_chunks(
    texts: pa.Array, target_chars: int = _CHUNK_CHARACTERS
) -> Iterator[list[str]]:
    """Yield texts in order, in chunks of about ``target_chars`` characters.

    Texts are never split. Nulls become empty strings.
    """
    chunk, chunk_chars = [], 0
    for text in texts.to_pylist():
        chunk.append(text or "")
        chunk_chars += len(chunk[-1]) + 1
        if chunk_chars >= target_chars:
            yield chunk
            chunk, chunk_chars = [], 0
    if chunk:
        yield chunk


def make_text_udf(
    batch_func: TextBatchFunction, return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one ``return_type`` (DDL) value per text."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts):
        values = [
            value for chunk in iter_text_chunks(texts) for value in batch_func(chunk)
        ]
        return pa.array(values, arrow_type)

    return arrow_udf(process_batch, spark_type)


def annotate(
    docs: DataFrame, text_column: str, batch_func: TextBatchFunction, schema: str
) -> DataFrame:
    """Add the columns in the DDL ``schema``, replacing existing columns with the same names.

    ``batch_func`` must return one tuple of column values per text.
    """
    prepare_python_tasks(docs.sparkSession)
    results = make_text_udf(batch_func, schema)(named(text_column))
    return docs.withColumns(
        {name: results[name] for name in StructType.fromDDL(schema).names}
    )


def aggregate_counters(
    texts: DataFrame,
    index_func: Callable[[list[str]], np.ndarray],
    num_counters: int,
    num_groups: int = 1,
) -> np.ndarray:
    """Count how often ``index_func`` returns each counter index over the ``text`` column.

    If ``num_groups`` exceeds 1, the ``group`` column holds the group index, and each group has
    ``num_counters`` counters. Each task accumulates into one array. These arrays are split into
    rows and summed across the cluster, so the driver collects only totals regardless of input size.
    """

    def to_batches(segments: Iterable[tuple[int, np.ndarray]]) -> Batches:
        if nonzero := [(start, counts) for start, counts in segments if counts.any()]:
            yield pa.record_batch(
                [pa.array(column) for column in zip(*nonzero)], ["start", "counts"]
            )

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(num_groups * num_counters, np.int64)
        for batch in batches:
            group_ids = (
                batch["group"].to_numpy()
                if num_groups > 1
                else np.zeros(len(batch), int)
            )
            for group_id in np.unique(group_ids):
                for chunk in iter_text_chunks(
                    batch["text"].filter(group_ids == group_id)
                ):
                    np.add.at(counts[group_id * num_counters :], index_func(chunk), 1)
        starts = range(0, len(counts), _COUNTERS_PER_ROW)
        yield from to_batches(
            (start, counts[start : start + _COUNTERS_PER_ROW]) for start in starts
        )

    def merge_counts(batches: Batches) -> Batches:
        segments = (
            row
            for batch in batches
            for row in zip(batch["start"].tolist(), batch["counts"])
        )
        yield from to_batches(
            (start, sum(counts.values.to_numpy() for _, counts in rows))
            for start, rows in groupby(segments, lambda row: row[0])
        )

    prepare_python_tasks(texts.sparkSession)
    schema = "start long, counts array<long>"
    partial_counts = (
        texts.mapInArrow(count_partition, schema)
        .repartition("start")
        .sortWithinPartitions("start")
    )
    totals = np.zeros(num_groups * num_counters, np.int64)
    for start, counts in partial_counts.mapInArrow(merge_counts, schema).collect():
        totals[start : start + len(counts)] = counts
    return totals


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
