"""Exact top-k search with coarse-to-fine candidate pruning based on segment statistics.

Split two vectors into the same segments. Over a segment of ``n`` components, their squared distance
is at least ``n * ((mean - mean')**2 + (std - std')**2)``, and finer segments give a
tighter bound (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear
embedding", 2012). Since ``2 q.x = |q|**2 + |x|**2 - distance**2``, the same statistics give an
upper bound on the inner product. Only pairs that pass every level are scored exactly.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from rollbook.llm.vectors import (
    BLOCK_VALUES,
    as_matrix,
    select_finite_vectors,
    deduplicate_by_id,
    search_in_tiles,
    max_dimension,
)
from rollbook.sources.folders import scratch_space, stage

MEASURES = ("inner_product", "squared_distance")

_QUERIES_AT_ONCE = 128
_CANDIDATES_AT_ONCE = 2_048
_VALUES_AT_ONCE = 1 << 17
# Above this fraction of unpruned pairs, a dense matrix product is cheaper than gathering each pair.
_DENSE_SHARE = 0.03
# Relaxes each bound by a margin well above floating-point rounding error.
_TOLERANCE = 1e-9


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Compute per-segment means and standard deviations for 1, 4, 16, ... segments.

    Each statistic is scaled by the square root of the segment length, so a summary has the same
    norm as its vector. The distance between two summaries is a lower bound on that of the vectors,
    and their inner product is an upper bound.
    """
    width = vectors.shape[1]
    levels = []
    num_segments = 1
    while num_segments == 1 or 4 * num_segments <= width:
        starts = np.arange(num_segments) * width // num_segments
        lengths = np.diff(starts, append=width)
        means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / lengths
        sum_sq_dev = np.add.reduceat(
            (vectors - np.repeat(means, lengths, axis=1)) ** 2, starts, axis=1
        )
        levels.append(np.hstack([means * np.sqrt(lengths), np.sqrt(sum_sq_dev)]))
        num_segments *= 4
    return levels


def _survivors(
    queries: list[np.ndarray], candidates: list[np.ndarray], needed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of pairs whose inner product is at least ``needed`` at every level."""
    mask = np.ones(needed.shape, bool)
    for left, right in zip(queries, candidates):
        if np.count_nonzero(mask) > _DENSE_SHARE * mask.size:
            mask &= left @ right.T >= needed
        else:
            rows, columns = np.nonzero(mask)
            products = np.einsum("ij,ij->i", left[rows], right[columns])
            mask[rows, columns] = products >= needed[rows, columns]
    return np.nonzero(mask)


def _exact_scores(left: np.ndarray, right: np.ndarray, by_distance: bool) -> np.ndarray:
    """Compute row-wise inner products or negated squared distances. Integer results are exact."""
    magnitude_bound = sum(
        np.abs(matrix, dtype=np.float64).max(initial=0) for matrix in (left, right)
    )
    score_type = np.result_type(left, right)
    if score_type == np.int64 and magnitude_bound**2 * left.shape[1] >= 2.0**62:
        left, right = left.astype(object), right.astype(object)
    terms = -((left - right) ** 2) if by_distance else left * right
    return terms.sum(axis=1).astype(score_type)


class _VectorBlock:
    """A block of vectors and their segment summaries, from coarsest to full resolution."""

    def __init__(self, table: pa.Table, width: int) -> None:
        self.ids = table["id"].to_numpy()
        self.vectors = as_matrix(table["vector"], width)
        self.levels = [
            *segment_statistics(self.vectors),
            self.vectors.astype(np.float64),
        ]
        self.energy = (self.levels[0] ** 2).sum(axis=1)


def _scan_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, k: int, by_distance: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Scan candidates in growing batches, pruning against the current ``k``-th best score."""
    rows = columns = np.empty(0, np.intp)
    scores = np.empty(0, np.result_type(queries.vectors, candidates.vectors))
    kth_scores = np.full(len(queries.ids), -np.inf)
    tolerance = _TOLERANCE * (queries.energy + candidates.energy.max())
    chunk_size, batch = max(1, _VALUES_AT_ONCE // candidates.vectors.shape[1]), slice(
        0, 0
    )
    while batch.stop < len(candidates.ids):
        batch = slice(
            batch.stop, batch.stop + min(max(k + 1, batch.stop), _CANDIDATES_AT_ONCE)
        )
        thresholds = (kth_scores - tolerance)[:, None]
        if by_distance:
            thresholds = (
                thresholds + queries.energy[:, None] + candidates.energy[batch]
            ) / 2
        thresholds = np.broadcast_to(
            thresholds, (len(queries.ids), len(candidates.ids[batch]))
        )
        query_idx, candidate_idx = _survivors(
            queries.levels, [level[batch] for level in candidates.levels], thresholds
        )
        is_not_self = queries.ids[query_idx] != candidates.ids[batch][candidate_idx]
        query_idx, candidate_idx = (
            query_idx[is_not_self],
            candidate_idx[is_not_self] + batch.start,
        )
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(query_idx), chunk_size)
        )
        chunk_scores = (
            _exact_scores(
                queries.vectors[query_idx[chunk]],
                candidates.vectors[candidate_idx[chunk]],
                by_distance,
            )
            for chunk in chunks
        )
        rows = np.append(rows, query_idx)
        columns = np.append(columns, candidate_idx)
        scores = np.concatenate([scores, *chunk_scores])
        order = np.lexsort((columns, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k_idx = order[ranks < k]
        kth_idx = order[ranks == k - 1]
        kth_scores[rows[kth_idx]] = scores[kth_idx]
        rows = rows[top_k_idx]
        columns = columns[top_k_idx]
        scores = scores[top_k_idx]
    return queries.ids[rows], candidates.ids[columns], scores


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, by_distance: bool
) -> tuple[np.ndarray, ...]:
    width = max_dimension(queries["vector"], candidates["vector"])
    candidate_block = _VectorBlock(candidates, width)
    results = [
        _scan_candidates(
            _VectorBlock(queries.slice(start, _QUERIES_AT_ONCE), width),
            candidate_block,
            k,
            by_distance,
        )
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    measure: str = "inner_product",
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Candidates are ranked by descending ``inner_product`` or ascending ``squared_distance``, with
    ties broken by the smaller id. Self-matches by id are excluded, and all candidates are returned
    if there are fewer than ``k``. Integer vectors give exact long scores and raise on overflow.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the smallest vector. Shorter vectors, including empty ones, are
    zero-padded. Other columns are not read, and the result is empty if either input is empty.
    """
    if measure not in MEASURES or k < 1:
        raise ValueError(
            f"k must be positive, and measure one of {', '.join(MEASURES)}"
        )
    by_distance = measure == "squared_distance"
    vector_dfs = [
        select_finite_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    ]
    element_types = [df.schema["vector"].dataType.elementType for df in vector_dfs]
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    search_fn = partial(_search_tile, k=k, by_distance=by_distance)
    with scratch_space(queries.sparkSession) as materialize:
        queries_df, candidates_df = (stage(deduplicate_by_id(df)) for df in vector_dfs)
        top_k_df = materialize(
            search_in_tiles(
                queries_df, candidates_df, search_fn, k, score_type, block_values
            )
        )
    return top_k_df.withColumn("score", F.abs("score")) if by_distance else top_k_df
