"""Nearest-centroid language identification, with several centroids per language.

Each text is represented as a normalised TF-IDF vector of letter n-grams. Each language is
clustered, so that different scripts or registers get their own centroids. A text far from all
centroids is rejected: it is either in an unknown language or not natural language at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    least,
    stddev,
    when,
    xxhash64,
)

from rollbook.functions.columns import named, string_array_literal
from rollbook.llm.batches import (
    Batches,
    annotate,
    aggregate_counters,
    make_text_udf,
    prepare_python_tasks,
    iter_text_chunks,
)
from rollbook.llm.tokens import SparseVectors, Characters, letters, map_code_points
from rollbook.llm.training import (
    label_counts,
    sample_per_label,
    select_labelled_examples,
)

UNDETERMINED = "und"

_FEATURE_BITS = 15
_FEATURES = 1 << _FEATURE_BITS
_CLUSTERING_STEPS = 10
_REJECTED_DEVIATIONS = 5


def _extract_chunk_ngrams(
    characters: Characters, start: int, end: int
) -> SparseVectors:
    """Count the letter n-grams in one chunk, reading adjacent characters at its boundaries."""
    padded_points = characters.points.take(np.arange(start - 1, end + 1), mode="wrap")
    codes = map_code_points(padded_points, letters, np.uint32)
    positions = np.flatnonzero(codes[1:-1])
    ngrams = np.empty((len(positions), 3), np.uint32)
    hashes = np.uint32(0)
    for order, letter in enumerate(
        (codes[1:][positions], codes[positions], codes[2:][positions])
    ):
        hashes = ((hashes ^ (hashes >> 15)) + letter) * np.uint32(0x9E3779B1)
        ngrams[:, order] = hashes >> (32 - _FEATURE_BITS)
    return SparseVectors.counted(
        ngrams.ravel(), 3 * np.searchsorted(positions, characters.bounds - start)
    )


def _merge_counts(*parts: SparseVectors) -> SparseVectors:
    row_offsets = np.arange(len(parts[0]) + 1) * _FEATURES
    flat_indices = [
        np.repeat(row_offsets[:-1], part.sizes()) + part.keys for part in parts
    ]
    unique_indices, inverse = np.unique(
        np.concatenate(flat_indices), return_inverse=True
    )
    counts = np.bincount(inverse, np.concatenate([part.values for part in parts]))
    keys = (unique_indices % _FEATURES).astype(np.uint32)
    return SparseVectors(
        keys, counts.astype(np.int64), np.searchsorted(unique_indices, row_offsets)
    )


def _count_ngrams(texts: Sequence[str]) -> SparseVectors:
    """Count hashed n-grams of one to three letters, treating a word boundary as a letter."""
    characters = Characters.of(texts)
    return reduce(
        _merge_counts,
        (_extract_chunk_ngrams(characters, *chunk) for chunk in characters.pieces()),
    )


def _compute_idf(examples: DataFrame) -> np.ndarray:
    """Compute IDF from each n-gram's relative document frequency, averaged over the languages.

    Pooling all texts instead would down-weight the most common language in mixed-language texts.
    """
    doc_counts = label_counts(examples)
    if not doc_counts:
        return np.ones(_FEATURES, np.float32)
    label_index = array_position(string_array_literal(doc_counts), col("label")) - 1
    indexed_df = examples.select("text", label_index.alias("group"))
    counts = aggregate_counters(
        indexed_df, lambda chunk: _count_ngrams(chunk).keys, _FEATURES, len(doc_counts)
    )
    doc_freqs = (
        counts.reshape(len(doc_counts), -1).T / list(doc_counts.values())
    ).mean(axis=1)
    smoothing = 1 / sum(doc_counts.values())
    return (1 + np.log((1 + smoothing) / (doc_freqs + smoothing))).astype(np.float32)


def _compute_tfidf_vectors(texts: Sequence[str], idf: np.ndarray) -> SparseVectors:
    ngrams = _count_ngrams(texts)
    frequencies = np.sqrt(ngrams.values.astype(np.float32))
    return ngrams.with_values(frequencies * idf[ngrams.keys]).normalised()


def _cosine_similarities(vectors: SparseVectors, centroids: np.ndarray) -> np.ndarray:
    """Return a similarity matrix with a row per vector and a column per column of ``centroids``."""
    return np.array([values @ centroids.take(keys, axis=0) for keys, values in vectors])


def _compute_unit_centroids(
    vectors: SparseVectors, assignments: np.ndarray
) -> np.ndarray:
    cluster_ids, assignments = np.unique(assignments, return_inverse=True)
    flat_indices = vectors.keys * np.int64(len(cluster_ids)) + np.repeat(
        assignments, vectors.sizes()
    )
    sums = np.bincount(
        flat_indices, vectors.values, _FEATURES * len(cluster_ids)
    ).reshape(_FEATURES, -1)
    return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


def _spherical_kmeans(vectors: SparseVectors, num_clusters: int) -> np.ndarray:
    """Return up to ``num_clusters`` centroids as columns. Assumes pseudorandom input order."""
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_CLUSTERING_STEPS):
        assignments = _cosine_similarities(
            vectors, _compute_unit_centroids(vectors, assignments)
        ).argmax(axis=1)
    return _compute_unit_centroids(vectors, assignments)


@dataclass(frozen=True)
class _Centroids:
    idf: np.ndarray
    languages: tuple[str, ...]
    directions: np.ndarray

    def nearest(self, texts: list[str]) -> list[tuple[str, float, int]]:
        """Return each text's nearest language, cosine similarity and length bucket.

        The length bucket is the bit length of the text's distinct n-gram count.
        """
        if not self.languages:
            return [(UNDETERMINED, 0.0, 0)] * len(texts)
        vectors = _compute_tfidf_vectors(texts, self.idf)
        scores = np.minimum(_cosine_similarities(vectors, self.directions), 1)
        best_matches = zip(
            texts, scores.argmax(axis=1), scores.max(axis=1), vectors.sizes().tolist()
        )
        return [
            (
                (self.languages[centroid_index], float(score), num_ngrams.bit_length())
                if any(map(str.isalpha, text))
                else (UNDETERMINED, 0.0, 0)
            )
            for text, centroid_index, score, num_ngrams in best_matches
        ]


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, num_clusters: int
) -> _Centroids:
    def cluster_language(batches: Batches) -> Batches:
        """Cluster one language, buffering only vectors, whose size is bounded for any text."""
        vectors_by_hash = {}
        for batch in batches:
            vectors = (
                row
                for chunk in iter_text_chunks(batch["text"])
                for row in _compute_tfidf_vectors(chunk, idf)
            )
            vectors_by_hash.update(zip(batch["draw"].tolist(), vectors))
            label = batch["label"][:1]
        sorted_vectors = SparseVectors.of(
            [vectors_by_hash.pop(key) for key in sorted(vectors_by_hash)]
        )
        directions = pa.array([list(_spherical_kmeans(sorted_vectors, num_clusters).T)])
        yield pa.record_batch([label, directions], ["label", "directions"])

    by_language = sample_df.withColumn("draw", xxhash64("text")).groupBy("label")
    centroids_df = by_language.applyInArrow(
        cluster_language, "label string, directions array<array<float>>"
    )
    centroids_table = centroids_df.toArrow().sort_by("label")
    directions = centroids_table["directions"].combine_chunks()
    languages = (
        centroids_table["label"].take(directions.value_parent_indices()).to_pylist()
    )
    centroid_matrix = directions.flatten().flatten().to_numpy().reshape(-1, _FEATURES)
    return _Centroids(idf, tuple(languages), np.ascontiguousarray(centroid_matrix.T))


def _fit_rejection_thresholds(
    examples: DataFrame, centroids: _Centroids, min_score_ratio: float
) -> dict[str, np.ndarray]:
    """Fit score thresholds per language and length bucket on all correctly classified examples."""
    scored_df = annotate(
        examples, "text", centroids.nearest, "found string, cosine double, order int"
    )
    correct_score = when(col("found") == col("label"), col("cosine"))
    outlier_cutoff = avg(correct_score) - _REJECTED_DEVIATIONS * stddev(correct_score)
    thresholds_df = scored_df.groupBy("label", "order").agg(
        least(min_score_ratio * avg(correct_score), outlier_cutoff)
    )
    points_by_language = {language: [(0, 0.0)] for language in centroids.languages}
    for language, length_bucket, threshold in sorted(thresholds_df.collect()):
        if threshold is not None:
            points_by_language[language].append(
                (length_bucket, max(round(threshold, 6), 0))
            )
    length_buckets = np.arange(_FEATURE_BITS + 2)
    return {
        language: np.interp(length_buckets, *zip(*points))
        for language, points in points_by_language.items()
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """Language classifier. Fit it on labelled texts, then call ``identify`` or ``keep_recognised``.

    Short texts are far from every centroid, so the rejection threshold depends on length. A text is
    rejected if its cosine similarity is below ``min_score_ratio`` times the mean for its language
    and length, and also five standard deviations below that mean.
    """

    centroids: _Centroids
    limits: dict[str, np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_column: str = "lang",
        text_column: str = "text",
        centroids_per_language: int = 4,
        texts_per_language: int = 2_000,
        min_score_ratio: float = 0.5,
    ) -> LanguageIdentifier:
        """Fit the model on the labelled rows whose text contains at least one letter.

        Document frequencies and rejection thresholds use all such rows. The centroids are fitted
        on a sample of at most ``texts_per_language`` distinct texts per language.
        """
        labelled_df = select_labelled_examples(examples, text_column, label_column)
        labelled_df = labelled_df.where(col("text").rlike(r"\p{L}"))
        sample_df = sample_per_label(labelled_df, texts_per_language)
        centroids = _fit_centroids(
            sample_df, _compute_idf(labelled_df), centroids_per_language
        )
        return cls(
            centroids,
            _fit_rejection_thresholds(labelled_df, centroids, min_score_ratio),
        )

    def _verdicts(self, texts: list[str]) -> list[tuple[str, float, bool]]:
        def is_rejected(
            text: str, language: str, score: float, length_bucket: int
        ) -> bool:
            if not length_bucket:
                return not any(map(str.isalpha, text))
            return bool(score <= self.limits[language][length_bucket])

        predictions = zip(texts, self.centroids.nearest(texts))
        return [
            (*prediction[:2], is_rejected(text, *prediction))
            for text, prediction in predictions
        ]

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (cosine similarity) and ``rejected``.

        Each row is classified independently on its full text, so duplicate rows get the same result
        and empty input gives empty output. Ties are broken by language name. A text that is null or
        has no letters is labelled ``und``, scores 0 and is rejected. If the training set was empty,
        every text is labelled ``und``, and only those without letters are rejected.
        """
        output_schema = "lang_pred string, score double, rejected boolean"
        return annotate(docs, text_column, self._verdicts, output_schema)

    def keep_recognised(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the rows that :meth:`identify` does not reject, unchanged."""
        prepare_python_tasks(docs.sparkSession)
        is_rejected = make_text_udf(
            lambda chunk: [row[2] for row in self._verdicts(chunk)], "boolean"
        )
        return docs.where(~is_rejected(named(text_column)))
