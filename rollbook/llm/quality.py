"""A quality classifier for graded ratings, using ordinal regression on hashed text features.

All grades share one weight vector, and ordered thresholds divide the latent score into grades. One
model therefore gives both the expected grade and the probability of reaching any grade, so the two
are always consistent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rollbook.llm.batches import annotate
from rollbook.llm.ordinal import fit_cumulative_link, sigmoid
from rollbook.llm.tokens import (
    SparseVectors,
    Words,
    all_but_space,
    sizes_to_offsets,
    odd_multipliers,
    splitmix64,
)
from rollbook.llm.training import (
    label_counts,
    sample_per_label,
    select_labelled_examples,
)

_FEATURE_BITS = 16
_FEATURES = 1 << _FEATURE_BITS


def _shape_code(character: str) -> int:
    """Tokenisation rule for word shapes: ``Total:`` matches ``Given:``, but not ``TOTAL!``."""
    if character.isalpha():
        return ord("A" if character.isupper() else "a") + 1
    return all_but_space("0" if character.isdigit() else character)


def extract_text_features(texts: Sequence[str]) -> SparseVectors:
    """Return unit vectors of hashed words, word shapes, and repeated word and trigram flags.

    Each value is the square root of the feature's relative frequency, so text length alone has no
    effect.
    """
    words = Words.of(texts, all_but_space)
    word_counts = np.diff(words.bounds)
    positions = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], word_counts)

    def build_repeat_flags(width: int) -> np.ndarray:
        shingles, bounds = words.shingles(width)
        repeat_counts = (
            np.diff(bounds) - SparseVectors.counted(shingles, bounds).sizes()
        )
        return (positions < np.repeat(repeat_counts, word_counts)).astype(np.uint64)

    shapes = Words.of(texts, _shape_code).hashes
    raw_features = np.column_stack(
        [words.hashes, shapes, build_repeat_flags(1), build_repeat_flags(3)]
    )
    keys = splitmix64(raw_features + odd_multipliers(raw_features.shape[1])) >> (
        64 - _FEATURE_BITS
    )
    counts = SparseVectors.counted(
        keys.astype(np.int32).ravel(), raw_features.shape[1] * words.bounds
    )
    return counts.with_values(np.sqrt(counts.values.astype(np.float32))).normalised()


@dataclass(frozen=True)
class QualityModel:
    """Ordinal text quality model. Call ``fit`` on labelled texts, then ``score`` on documents."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_column: str = "label",
        text_column: str = "text",
        texts_per_grade: int = 3_000,
        ridge: float = 2e-5,
    ) -> QualityModel:
        """Fit the model on numeric grades, where higher is better. Unlabelled rows are skipped.

        Training samples at most ``texts_per_grade`` distinct texts per grade. Samples are weighted
        to match each grade's count in the full table, so probabilities stay calibrated to it.
        """
        labelled_df = select_labelled_examples(examples, text_column, label_column)
        sample = annotate(
            sample_per_label(labelled_df, texts_per_grade),
            "text",
            lambda batch: list(extract_text_features(batch)),
            "keys array<int>, shares array<float>",
        )
        table = sample.selectExpr(
            "label", "xxhash64(text) AS draw", "keys", "shares"
        ).toArrow()
        if not len(table):
            return cls(np.empty(0), np.zeros(_FEATURES), np.empty(0))
        table = table.sort_by([("label", "ascending"), ("draw", "ascending")])
        grades, levels, sample_counts = np.unique(
            table["label"], return_inverse=True, return_counts=True
        )
        total_counts = np.array(list(label_counts(labelled_df).values()))
        features = SparseVectors(
            *(pc.list_flatten(table[name]).to_numpy() for name in ("keys", "shares")),
            sizes_to_offsets(pc.list_value_length(table["keys"]).to_numpy()),
        )
        sample_weights = (total_counts / sample_counts)[levels]
        return cls(
            grades,
            *fit_cumulative_link(features, levels, sample_weights, _FEATURES, ridge),
        )

    def score(
        self,
        docs: DataFrame,
        at_least: float,
        confidence: float = 0.5,
        text_column: str = "text",
    ) -> DataFrame:
        """Add or replace the ``expected_grade``, ``tail_probability`` and ``selected`` columns.

        The tail probability is ``P(grade >= at_least)``. A document is selected if this is at least
        ``confidence``. Each row is scored independently on its full text, so duplicate rows get the
        same result and empty input gives empty output. A text that is null or has no words gets
        the lowest grade. If the model had no training data, both numeric columns are null and
        nothing is selected.
        """
        min_grade_index = np.searchsorted(self.grades, at_least)

        def score_batch(texts: list[str]) -> list[tuple]:
            if not len(self.grades):
                return [(None, None, False)] * len(texts)
            features = extract_text_features(texts)
            latent_scores = features.totals(
                features.values * self.weights[features.keys]
            )
            latent_scores[features.sizes() == 0] = -np.inf
            exceedance_probs = sigmoid(latent_scores[:, None] - self.thresholds)
            expected = self.grades[0] + (exceedance_probs * np.diff(self.grades)).sum(
                axis=1
            )
            tail_probs = np.pad(
                exceedance_probs, [(0, 0), (1, 1)], constant_values=(1, 0)
            )[:, min_grade_index]
            return list(
                zip(
                    expected.tolist(),
                    tail_probs.tolist(),
                    (tail_probs >= confidence).tolist(),
                )
            )

        output_schema = (
            "expected_grade double, tail_probability double, selected boolean"
        )
        return annotate(docs, text_column, score_batch, output_schema)
