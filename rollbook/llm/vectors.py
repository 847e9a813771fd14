"""Shared vector search helpers for partitioning work into tiles and merging per-tile results."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.functions.columns import named
from rollbook.llm.batches import prepare_python_tasks
from rollbook.session import shuffle_partitions

# Maps a query block and a candidate block to the top pairs' query ids, candidate ids and scores.
TileSearch = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]

BLOCK_VALUES = 1 << 21
_MIN_BLOCK_ROWS = 4_096


def select_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select ``id`` and ``vector`` where both are non-null and all components are finite."""
    vectors = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.where(col("id").isNotNull() & is_finite)


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate rows by id, keeping the lexicographically smallest vector."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def max_dimension(*columns: pa.ChunkedArray) -> int:
    """Return the largest vector dimension across the columns, with a minimum of 1."""
    return max(pc.max(pc.list_value_length(column)).as_py() or 1 for column in columns)


def as_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a 64-bit matrix, zero-padded to ``width``."""
    values = np.asarray(pc.list_flatten(column))
    matrix = np.zeros(
        (len(column), width), np.int64 if values.dtype.kind == "i" else np.float64
    )
    matrix[np.arange(width) < np.asarray(pc.list_value_length(column))[:, None]] = (
        values
    )
    return matrix


def _count_rows_and_values(vectors: DataFrame) -> tuple[int, int]:
    num_rows, width = vectors.agg(count("*"), F.max(size("vector"))).first()
    return num_rows, num_rows * (width or 1)


def search_in_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    search_fn: TileSearch,
    k: int,
    score_type: str,
    block_values: int,
) -> DataFrame:
    """Return each query's top ``k`` scores as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs are hash-partitioned by id into blocks of about ``block_values`` components, so
    duplicate vectors do not cause skew. ``search_fn`` is called once per tile (a pair of query and
    candidate blocks), with candidates sorted by id. Only each tile's top pairs are emitted. Nothing
    is broadcast, so the query set can be as large as the candidate set. Ties go to the smaller id.
    """
    prepare_python_tasks(queries.sparkSession)
    num_partitions = shuffle_partitions(queries.sparkSession)
    (_, query_values), (candidate_rows, candidate_values) = _count_rows_and_values(
        queries
    ), _count_rows_and_values(candidates)
    query_blocks = max(1, math.ceil(query_values / block_values))
    blocks_for_parallelism = min(
        num_partitions // query_blocks, candidate_rows // _MIN_BLOCK_ROWS
    )
    candidate_blocks = max(
        1, math.ceil(candidate_values / block_values), blocks_for_parallelism
    )
    block_counts = {"row": query_blocks, "column": candidate_blocks}

    def group_by_tile(
        vectors: DataFrame, hash_axis: str, replicate_axis: str
    ) -> GroupedData:
        block_id = pmod(xxhash64("id"), lit(block_counts[hash_axis])).cast("int")
        other_block_ids = explode(
            sequence(lit(0), lit(block_counts[replicate_axis] - 1))
        )
        replicated_df = vectors.withColumn(hash_axis, block_id).withColumn(
            replicate_axis, other_block_ids
        )
        return replicated_df.repartition(num_partitions, *block_counts).groupBy(
            *block_counts
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        results = (
            search_fn(query_table, candidate_table.sort_by("id"))
            if len(query_table) and len(candidate_table)
            else [[]] * 3
        )
        return pa.table(list(results), schema=arrow_schema)

    schema = StructType.fromDDL(f"query_id long, vec_id long, score {score_type}")
    arrow_schema = to_arrow_schema(schema)
    tiles = group_by_tile(queries, "row", "column").cogroup(
        group_by_tile(candidates, "column", "row")
    )
    pairs = tiles.applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return pairs.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
