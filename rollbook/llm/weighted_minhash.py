"""TF-IDF shingle vectors, weighted MinHash signatures and exact weighted Jaccard clustering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from rollbook.llm.batches import aggregate_counters
from rollbook.llm.tokens import (
    SparseVectors,
    Words,
    all_but_space,
    sizes_to_offsets,
    odd_multipliers,
    splitmix64,
)

_COUNTER_BITS = 20
_KEYS_AT_ONCE = 1 << 15
# Smoothing prior added to every document frequency: a constant plus this fraction of the corpus.
_PRIOR_DOCUMENTS, _PRIOR_SHARE = 20, 0.03
# Lets a similarity equal to the threshold pass despite floating-point rounding.
ROUNDING_FACTOR = 1 - 1e-9


def _count_shingles(texts: Sequence[str], width: int) -> SparseVectors:
    return SparseVectors.counted(*Words.of(texts, all_but_space).shingles(width))


def _counter_indices(shingles: SparseVectors) -> np.ndarray:
    return (shingles.keys >> (64 - _COUNTER_BITS)).astype(np.intp)


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF shingle weighting: ``(1 + ln tf) * (1 + ln((N + prior) / (df + prior)))``.

    Document frequencies are counted over all ``N`` documents, in a fixed table of hashed counters.
    Hash collisions add about ``shingles per document / 2**20`` of ``N`` to a counter, which is
    far below the prior at any ``N``. The prior also prevents text shared by a cluster of
    near-duplicates from being down-weighted as boilerplate.
    """

    width: int
    idf: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, width: int) -> ShingleWeights:
        """Fit shingle IDF weights on a single-column DataFrame of texts."""
        doc_frequencies = aggregate_counters(
            texts,
            lambda chunk: _counter_indices(_count_shingles(chunk, width)),
            1 << _COUNTER_BITS,
        )
        num_docs = texts.count()
        prior = _PRIOR_DOCUMENTS + _PRIOR_SHARE * num_docs
        idf = 1 + np.log(
            (num_docs + prior) / (np.minimum(doc_frequencies, num_docs) + prior)
        )
        return cls(width, idf.astype(np.float32))

    def vectors(self, texts: Sequence[str]) -> SparseVectors:
        shingles = _count_shingles(texts, self.width)
        return shingles.with_values(
            (1 + np.log(shingles.values)) * self.idf[_counter_indices(shingles)]
        )


def _iter_minhash_samples(
    vectors: SparseVectors, num_samples: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each sample, yield the minimum ``log a`` and its hash for every non-empty vector.

    Notation follows Ioffe, "Improved consistent sampling, weighted minhash and L1
    sketching" (2010).
    """
    non_empty = np.flatnonzero(vectors.sizes())
    starts = vectors.bounds[non_empty]
    sizes = vectors.sizes()[non_empty]
    log_weights = np.log(vectors.values).astype(np.float32)
    seeds = splitmix64(vectors.keys * odd_multipliers(5)[:, None]).astype(
        np.uint32
    ) | np.uint32(1)
    for multiplier in odd_multipliers(num_samples).astype(np.uint32):
        uniform = (seeds * multiplier).astype(np.float32)
        uniform *= np.float32((1 - 2.0**-22) / 2**32)
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(log_weights / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_log_a = np.minimum.reduceat(log_a, starts)
        min_positions = np.flatnonzero(log_a == np.repeat(min_log_a, sizes))
        argmin = min_positions[np.searchsorted(min_positions, starts)]
        yield min_log_a, vectors.keys[argmin] + t[argmin].astype(np.int64).view(
            np.uint64
        )


def compute_minhash_signatures(vectors: SparseVectors, num_samples: int) -> np.ndarray:
    """Return a signature of ``num_samples`` hashes per vector, or zeros for an empty vector.

    Two vectors match on a sample with probability equal to their weighted Jaccard similarity. The
    random draws are hashes of the key, so no lookup table grows with the vocabulary. Each sample
    is a minimum, so long vectors can be processed in chunks.
    """
    signatures = np.zeros((len(vectors), num_samples), np.uint64)
    min_log_a = np.full(signatures.shape, np.inf, np.float32)
    for start in range(0, len(vectors.keys), _KEYS_AT_ONCE):
        chunk = vectors.part(start, start + _KEYS_AT_ONCE)
        non_empty = np.flatnonzero(chunk.sizes())
        log_a, hashes = map(
            np.column_stack, zip(*_iter_minhash_samples(chunk, num_samples))
        )
        signatures[non_empty] = np.where(
            log_a < min_log_a[non_empty], hashes, signatures[non_empty]
        )
        min_log_a[non_empty] = np.minimum(log_a, min_log_a[non_empty])
    return signatures


def merge_similar(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    groups: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Merge the groups of any two vectors whose weighted Jaccard similarity reaches the threshold.

    Returns each vector's new group id, the smallest of those merged. A pair is skipped if it is
    already in one group, or if either vector shares too little weight with all the others combined.
    Vectors with the least unshared weight go first, so near-duplicates take about one check each.
    """
    keys, weights = map(np.concatenate, zip(*vectors))
    _, key_indices, key_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    matrix = SparseVectors(
        key_indices,
        weights,
        sizes_to_offsets([len(row_keys) for row_keys, _ in vectors]),
    )
    total_weight = matrix.totals(weights)
    shared_weight = matrix.totals(weights * (key_counts[key_indices] > 1))
    rows, groups = list(matrix), groups.copy()
    is_pending = np.ones(len(rows), bool)
    dense_row = np.zeros(len(key_counts))
    for i in np.argsort(total_weight - shared_weight)[:-1]:
        is_pending[i] = False
        min_overlap = (total_weight[i] + total_weight) * (
            ROUNDING_FACTOR * threshold / (1 + threshold)
        )
        is_candidate = (groups != groups[i]) & (
            np.minimum(shared_weight[i], shared_weight) >= min_overlap
        )
        dense_row[rows[i][0]] = rows[i][1]
        for j in np.flatnonzero(is_pending & is_candidate):
            low, high = sorted((groups[i], groups[j]))
            indices, values = rows[j]
            if (
                low != high
                and np.minimum(dense_row[indices], values).sum() >= min_overlap[j]
            ):
                groups[groups == high] = low
        dense_row[rows[i][0]] = 0
    return groups
