"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Similar vectors rank a set of pivots in a similar order. Each vector is therefore stored with its
nearest pivots in order, and added to those pivots' posting lists. A query reads the posting lists
of its own nearest pivots, ranks the vectors by Spearman's footrule, and computes exact cosine
similarity only for the top candidates (Amato and Savino, "Approximate similarity search in metric
spaces using inverted files", 2008).

The inverted index is sharded by id, not by pivot. This avoids skew: a hot pivot that is near a
third of all vectors is spread across all tasks, and postings are never shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, exists, lit

from rollbook.llm.batches import prepare_python_tasks
from rollbook.llm.tokens import sizes_to_offsets
from rollbook.llm.training import sample_per_label
from rollbook.llm.vectors import (
    BLOCK_VALUES,
    as_matrix,
    select_finite_vectors,
    deduplicate_by_id,
    search_in_tiles,
    max_dimension,
)
from rollbook.sources.folders import scratch_space, stage, new_work_folder

_ROW_BATCH_SIZE = 512
# Rows with at least this fraction of the k-th best footrule similarity are reranked as near ties.
_NEAR_TIE = 0.75


def _select_nonzero_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = select_finite_vectors(df, id_column, vector_column)
    return vectors.where(exists("vector", lambda x: x != 0))


def _scale_vectors(
    column: pa.Array | pa.ChunkedArray, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled losslessly so squares do not overflow or underflow."""
    vectors = as_matrix(column, dim).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.sqrt((vectors * vectors).sum(axis=1))


def _with_permutations(
    vectors: DataFrame, pivots: np.ndarray, prefix: int
) -> DataFrame:
    """Deduplicate by id and add ``pivots``, the ``prefix`` nearest pivot indices, nearest first."""

    def find_nearest_pivots(column):
        permutations, dim = [], pivots.shape[1]
        for start in range(0, len(column), _ROW_BATCH_SIZE):
            batch = column.slice(start, _ROW_BATCH_SIZE)
            similarity = (
                _scale_vectors(batch, max(dim, max_dimension(batch)))[0][:, :dim]
                @ pivots.T
            )
            permutations.extend(
                np.argsort(-similarity, axis=1)[:, :prefix].astype(np.int16)
            )
        return pa.array(permutations, pa.list_(pa.int16()))

    prepare_python_tasks(vectors.sparkSession)
    permutation = arrow_udf(find_nearest_pivots, "array<short>")("vector")
    return deduplicate_by_id(vectors).withColumn("pivots", permutation)


class InvertedFiles:
    """Inverted index from each pivot to the rows whose prefix contains it, with its position."""

    def __init__(self, permutations: np.ndarray, pivots: int) -> None:
        self._count, self._prefix = permutations.shape
        order = np.argsort(permutations.astype(np.int16), axis=None, kind="stable")
        offsets = sizes_to_offsets(np.bincount(permutations.ravel(), minlength=pivots))[
            1:-1
        ]
        self._rows = np.split((order // self._prefix).astype(np.int32), offsets)
        self._positions = np.split((order % self._prefix).astype(np.int16), offsets)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance. A pivot not in a prefix ranks just past its end.

        Disjoint prefixes of length ``m`` have distance ``m * (m + 1)``. Each shared pivot, at
        positions ``i`` and ``j``, reduces the distance by ``2 * (m - max(i, j))``.
        """
        pivots = permutation.tolist()
        prefix = self._prefix
        postings = [self._rows[pivot] for pivot in pivots]
        row_ranks = np.concatenate([self._positions[pivot] for pivot in pivots])
        query_ranks = np.repeat(
            np.arange(prefix, dtype=np.int16), [len(rows) for rows in postings]
        )
        overlap = np.bincount(
            np.concatenate(postings),
            prefix - np.maximum(query_ranks, row_ranks),
            self._count,
        )
        return prefix * (prefix + 1) - 2 * overlap.astype(np.int64)


def _search_shard(
    queries: pa.Table, shard: pa.Table, pivots: int, k: int, rerank_share: float
) -> tuple[np.ndarray, ...]:
    dim = max_dimension(queries["vector"], shard["vector"])
    prefix = max_dimension(shard["pivots"])
    ids, (vectors, norms) = shard["id"].to_numpy(), _scale_vectors(shard["vector"], dim)
    index = InvertedFiles(as_matrix(shard["pivots"], prefix), pivots)
    num_rows = len(shard)

    def find_top_k(
        query_id: int, permutation: np.ndarray, vector: np.ndarray, norm: float
    ) -> tuple:
        footrule = index.footrule(permutation)
        ranking = np.sort(footrule * num_rows + np.arange(num_rows)) % num_rows
        similarity = prefix * (prefix + 1) - footrule[ranking]
        num_candidates = np.count_nonzero(
            similarity >= _NEAR_TIE * similarity[: k + 1][-1]
        )
        ranking = ranking[ids[ranking] != query_id]
        cosines = np.empty(0)
        depth = max(32 * k, math.ceil(rerank_share * num_rows), num_candidates)
        while True:
            rows = ranking[len(cosines) : depth]
            new_cosines = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm)
            cosines = np.append(cosines, new_cosines)
            top_k = np.lexsort((ranking[:depth], -cosines))[:k]
            if depth >= len(ranking) or top_k.max() < depth // 3:
                return (
                    np.full(len(top_k), query_id),
                    ids[ranking[top_k]],
                    cosines[top_k],
                )
            depth *= 2

    query_ids = queries["id"].to_numpy()
    permutations = as_matrix(queries["pivots"], prefix)
    results = map(
        find_top_k, query_ids, permutations, *_scale_vectors(queries["vector"], dim)
    )
    return tuple(map(np.concatenate, zip(*results)))


def _normalise_rows(vectors: pa.Table) -> np.ndarray:
    column = vectors.sort_by("id")["vector"]
    rows, norms = _scale_vectors(column, max_dimension(column))
    return rows / norms[:, None]


def _select_farthest_first(sample: pa.Table, count: int) -> pa.Table:
    """Select up to ``count`` vectors by farthest-first traversal, so a dense cluster yields one."""
    unit_vectors = _normalise_rows(sample)
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    while len(selected) < min(count, len(unit_vectors)):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j", unit_vectors, unit_vectors[selected[-1]])
        )
        max_similarity[selected[-1]] = np.inf
    return sample.sort_by("id").take(np.array(selected, int))


@dataclass(frozen=True)
class PermutationIndex:
    """Reusable nearest neighbour index. Create with ``build`` or ``load``, then call ``search``.

    Indexing and search both skip rows whose id is null, or whose vector is null, empty, zero or
    has a null or non-finite component. Rows are deduplicated by id, keeping the smallest vector.
    Shorter vectors are zero-padded. Other columns are not read.
    """

    entries: DataFrame
    pivots: np.ndarray
    prefix: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        path: str | None = None,
        pivots: int = 1_024,
        prefix: int = 128,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PermutationIndex:
        """Index every row by its ``prefix`` nearest pivots, writing to ``path`` or a new folder.

        Pivots are selected from a sample of at most ``4 * pivots`` distinct vectors, taking those
        with the smallest hashes.
        """
        if not 1 <= prefix <= pivots < 1 << 15:
            raise ValueError(
                "prefix must lie between 1 and pivots, and pivots under 32,768"
            )
        path = path or new_work_folder(df.sparkSession, "permutation-index")
        vectors = _select_nonzero_vectors(df, id_column, vector_column)
        sample = sample_per_label(
            vectors.selectExpr("vector", "0 AS label"), 4 * pivots, "vector"
        )
        pivot_vectors = _select_farthest_first(
            sample.selectExpr("xxhash64(vector) AS id", "vector").toArrow(), pivots
        )
        pivots_df = df.sparkSession.createDataFrame(pivot_vectors).coalesce(1)
        stage(pivots_df.withColumn("prefix", lit(prefix)), f"{path}/pivots")
        unit_pivots = _normalise_rows(pivot_vectors)
        entries = stage(
            _with_permutations(vectors, unit_pivots, prefix), f"{path}/entries"
        )
        return cls(entries, unit_pivots, prefix)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PermutationIndex:
        """Load a previously built index from ``path``."""
        pivot_vectors = spark.read.parquet(f"{path}/pivots").toArrow()
        prefix = max(pivot_vectors["prefix"].to_pylist(), default=1)
        return cls(
            spark.read.parquet(f"{path}/entries"),
            _normalise_rows(pivot_vectors),
            prefix,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.03,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_values: int = BLOCK_VALUES,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query.

        The output columns are ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``.

        Each shard reranks the top ``rerank_share`` of its rows by footrule distance, plus any that
        nearly tie with the ``k``-th, such as a cluster of near-duplicates. The rerank depth doubles
        until the top ``k`` all come from the first third. Ties are broken by the smaller id. A
        query never matches its own id, and returns all candidates if there are fewer than ``k``.
        The result is empty if the index or ``queries`` is empty.
        """
        if k < 1:
            raise ValueError("k must be positive")
        vectors = _select_nonzero_vectors(queries, id_column, vector_column)
        search = partial(
            _search_shard, pivots=len(self.pivots), k=k, rerank_share=rerank_share
        )
        with scratch_space(queries.sparkSession) as persist_result:
            staged_queries = stage(
                _with_permutations(vectors, self.pivots, self.prefix)
            )
            return persist_result(
                search_in_tiles(
                    staged_queries, self.entries, search, k, "double", block_values
                )
            )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact pairs found by the approximate search; 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    hits = exact_df.select(join_keys).join(
        approximate_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    matched, expected = hits.agg(F.count("hit"), F.count("*")).first()
    return matched / expected if expected else 1.0
