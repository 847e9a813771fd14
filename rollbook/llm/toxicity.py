"""Detect toxic passages as maximal-scoring word segments and compute calibrated document scores.

1. Each word is scored by its log-odds between toxic and clean texts, under a Dirichlet prior
   (Monroe, Colaresi and Quinn, "Fightin' words", 2008), minus a small per-word penalty. Rare
   word forms fall back to their stem.
2. One linear scan finds every maximal segment (Ruzzo and Tompa, "A linear time algorithm for
   finding all maximal scoring subsequences", 1999), so a long text does not dilute a passage.
3. The top segment score of a clean text follows an extreme-value distribution (Karlin and Altschul,
   1990). Fitted to the clean examples, it gives each segment a p-value adjusted for text length.
4. A document's p-values are combined, and isotonic calibration maps the result to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
    percentile,
)

from rollbook.llm.batches import (
    Batches,
    annotate,
    prepare_python_tasks,
    iter_text_chunks,
)
from rollbook.llm.tokens import (
    SparseVectors,
    Words,
    letters_and_digits,
    map_code_points,
    odd_multipliers,
    lookup_indices,
    splitmix64,
)
from rollbook.llm.training import select_labelled_examples
from rollbook.sources.folders import scratch_space, stage

# Word scores are fixed-point integers at this scale, so that sums and ties are exact.
_UNITS_PER_NAT = 1_000
_WORD_COST = 0.05
# A word's prior count: a constant plus this fraction of its total count across both classes.
_FLAT_PRIOR, _POOLED_PRIOR = 1.0, 0.001
# Minimum likelihood-ratio statistic for a word to be significant: about 4.2 standard deviations.
_STRONG_EVIDENCE_THRESHOLD = 18.0
# A word too rare to be significant uses its stem's (prefix's) log-odds, if they meet this minimum.
_STEM_LETTERS, _TOXIC_STEM = 5, 2.0
_STEM_MASK = np.uint64(0xFFFFFFFF << 32)


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (first index, last index, sum) of each maximal segment of integers, in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    positive_steps = np.column_stack(
        [positive_idx, np.cumsum(scores)[positive_idx], scores[positive_idx]]
    )
    # Each entry: first and last index, prefix sums before and after, previous entry starting lower.
    stack: list[tuple[int, int, int, int, int]] = []
    for last, end_sum, score in positive_steps.tolist():
        first, start_sum, prev_idx = last, end_sum - score, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= start_sum:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= end_sum:
                break
            merge_idx = prev_idx
            first, _, start_sum, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((first, last, start_sum, end_sum, prev_idx))
    return [
        (first, last, end_sum - start_sum)
        for first, last, start_sum, end_sum, _ in stack
    ]


def _word_keys(words: Words) -> np.ndarray:
    """Return word hashes whose ``_STEM_MASK`` bits depend only on the prefix for longer words."""
    is_long = words.ends - words.starts > _STEM_LETTERS
    code_points = words.characters.points
    starts = words.starts[is_long]
    stems = words.hashes.copy()
    letter_hashes = (
        map_code_points(code_points[starts + offset], letters_and_digits, np.uint64)
        * multiplier
        for offset, multiplier in enumerate(odd_multipliers(_STEM_LETTERS))
    )
    stems[is_long] = splitmix64(sum(letter_hashes))
    return stems & _STEM_MASK | words.hashes & ~_STEM_MASK


def _count_words_sharing_stem(
    keys: np.ndarray, bounds: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """For each word at ``indices``, count the distinct words in its text with the same stem."""
    word_counts = SparseVectors.counted(keys, bounds)
    text_prefixes = np.arange(len(word_counts), dtype=np.uint64) << 32
    sorted_keys = np.repeat(text_prefixes, word_counts.sizes()) | word_counts.keys >> 32
    lookup_keys = (
        np.repeat(text_prefixes, np.diff(bounds))[indices] | keys[indices] >> 32
    )
    return np.searchsorted(sorted_keys, lookup_keys, "right") - np.searchsorted(
        sorted_keys, lookup_keys
    )


@dataclass(frozen=True)
class _Lexicon:
    """Sorted word and stem keys, their toxic and clean counts, and the overall toxic fraction."""

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    share: float

    def _log_odds(
        self, indices: np.ndarray, held_out: np.ndarray | int, is_toxic: bool
    ) -> np.ndarray:
        """Return each term's log-odds excluding ``held_out`` counts, or 0 if not significant."""
        toxic = self.toxic[indices] - held_out * is_toxic
        clean = self.clean[indices] - held_out * (not is_toxic)
        total = np.maximum(toxic + clean, 1)
        prior = _FLAT_PRIOR + _POOLED_PRIOR * total
        log_odds = np.log(
            (toxic / self.share + prior) / (clean / (1 - self.share) + prior)
        )
        g_statistic = 2 * sum(
            count * np.log(np.maximum(count, 1) / (total * share))
            for count, share in ((toxic, self.share), (clean, 1 - self.share))
        )
        return log_odds * (g_statistic >= _STRONG_EVIDENCE_THRESHOLD)

    def _scores(self, words: Words, counted_as: bool | None) -> np.ndarray:
        keys = _word_keys(words)
        log_odds = np.zeros((2, len(words.hashes)))
        for is_stem, terms in enumerate((keys, keys & _STEM_MASK)):
            term_idx = lookup_indices(self.terms, terms.view(np.int64))
            known_idx = np.flatnonzero(term_idx < len(self.terms))
            held_out = 0
            if counted_as is not None:
                held_out = (
                    _count_words_sharing_stem(keys, words.bounds, known_idx)
                    if is_stem
                    else 1
                )
            log_odds[is_stem, known_idx] = self._log_odds(
                term_idx[known_idx], held_out, bool(counted_as)
            )
        word_scores, stem_scores = log_odds
        scores = np.where(
            word_scores != 0, word_scores, stem_scores * (stem_scores >= _TOXIC_STEM)
        )
        return np.rint((scores - _WORD_COST) * _UNITS_PER_NAT).astype(np.int64)

    def segments(
        self, words: Words, counted_as: bool | None = None
    ) -> Iterator[tuple[int, list]]:
        """Yield each text's word count and maximal segments, with scores in nats.

        For training examples, pass their label as ``counted_as`` to get leave-one-out scores.
        """
        word_scores = self._scores(words, counted_as)
        for start, end in pairwise(words.bounds.tolist()):
            segments = find_maximal_segments(word_scores[start:end])
            yield end - start, [
                (*span, score / _UNITS_PER_NAT) for *span, score in segments
            ]


def _iter_words_by_class(batch: pa.RecordBatch) -> Iterator[tuple[bool, Words]]:
    labels = batch["toxic"].to_numpy(zero_copy_only=False)
    for is_toxic in (True, False):
        for chunk in iter_text_chunks(batch["text"].filter(labels == is_toxic)):
            yield is_toxic, Words.of(chunk, letters_and_digits)


def _count_words_by_class(examples: DataFrame) -> DataFrame:
    """Count each ``word`` or stem by class (toxic or clean), over each text's distinct words."""

    def count_terms(batches: Batches) -> Batches:
        for batch in batches:
            keys_by_class = {True: [], False: []}
            for is_toxic, words in _iter_words_by_class(batch):
                keys = SparseVectors.counted(_word_keys(words), words.bounds).keys
                keys_by_class[is_toxic].append(
                    np.append(keys, keys & _STEM_MASK).view(np.int64)
                )
            for is_toxic in compress(keys_by_class, keys_by_class.values()):
                hashes, counts = np.unique(
                    np.concatenate(keys_by_class[is_toxic]), return_counts=True
                )
                columns = [hashes, counts * is_toxic, counts * (not is_toxic)]
                yield pa.record_batch(columns, ["word", "toxic", "clean"])

    partial_counts = examples.mapInArrow(
        count_terms, "word long, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )


def _fit_lexicon(counts: DataFrame, max_words: int) -> _Lexicon:
    toxic_total, clean_total = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_share = ((toxic_total or 0) + 1) / (
        (toxic_total or 0) + (clean_total or 0) + 2
    )

    def g_statistic(toxic: Column, clean: Column) -> Column:
        toxic, clean = greatest(toxic, lit(0)), greatest(clean, lit(0))
        total = greatest(toxic + clean, lit(1))
        return 2 * sum(
            count * log(greatest(count, lit(1)) / (total * share))
            for count, share in ((toxic, toxic_share), (clean, 1 - toxic_share))
        )

    # Leave-one-out calibration also needs terms that are only significant with one text held out.
    toxic, clean = col("toxic"), col("clean")
    max_g = greatest(
        g_statistic(toxic, clean),
        g_statistic(toxic - 1, clean),
        g_statistic(toxic, clean - 1),
    )
    significant_terms = (
        counts.where(max_g >= _STRONG_EVIDENCE_THRESHOLD)
        .orderBy(max_g.desc(), "word")
        .limit(max_words)
    )
    columns = significant_terms.toArrow().sort_by("word").columns
    return _Lexicon(*(column.to_numpy() for column in columns), toxic_share)


def _score_leave_one_out(examples: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """Score each example's segments with its own counts excluded from the lexicon."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            for is_toxic, words in _iter_words_by_class(batch):
                word_counts, segments_by_text = zip(
                    *lexicon.segments(words, counted_as=is_toxic)
                )
                peaks = pa.array(
                    [[s[2] for s in segments] for segments in segments_by_text],
                    pa.list_(pa.float64()),
                )
                columns = [[is_toxic] * len(word_counts), list(word_counts), peaks]
                yield pa.record_batch(columns, ["toxic", "words", "peaks"])

    return examples.mapInArrow(
        score_batches, "toxic boolean, words long, peaks array<double>"
    )


@dataclass(frozen=True)
class ExtremeValueDistribution:
    """Null model: clean text has ``exp(log_rate - decay * s)`` segments per word scoring >= s."""

    log_rate: float
    decay: float

    @classmethod
    def fit(cls, clean_df: DataFrame) -> ExtremeValueDistribution:
        """Fit the distribution to the median and upper quartile of all the texts' ``peaks``.

        Unlike moments, quantiles are robust to a few toxic texts mislabelled as clean. The decay
        is capped at 1, the theoretical value for log-odds of independent words.
        """
        peaks_df = clean_df.select(explode("peaks").alias("peak"))
        quantiles_expr = percentile(F.round("peak", 1), [0.5, 0.75])
        num_peaks, quantiles = peaks_df.agg(F.count("*"), quantiles_expr).first()
        (median, upper_quartile), (num_words,) = (
            quantiles or (0, 0),
            clean_df.agg(F.sum("words")).first(),
        )
        decay = np.log(2) / max(upper_quartile - median, np.log(2))
        return cls(
            np.log((num_peaks / 2 + 1) / ((num_words or 0) + 1)) + decay * median, decay
        )

    def log_p_values(self, num_words: int, peaks: Sequence[float]) -> np.ndarray:
        """Return the log-probability that a clean text of the same length reaches each peak."""
        log_expected = (
            self.log_rate + np.log(max(num_words, 1)) - self.decay * np.array(peaks)
        )
        # In the far tail the p-value equals the expected count, whose log does not underflow.
        p_values = -np.expm1(-np.exp(log_expected.clip(-30, 30)))
        return np.minimum(np.log(p_values), log_expected)

    def evidence(self, num_words: int, peaks: Sequence[float]) -> float:
        """Combine the peaks' p-values by Fisher's method, on a log scale. Return 0 if no peaks."""
        return (
            float(np.log1p(-self.log_p_values(num_words, peaks).sum()))
            if peaks
            else 0.0
        )


def _fit_calibration_curve(
    peaks_df: DataFrame, distribution: ExtremeValueDistribution
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic evidence-to-probability curve by pooling adjacent histogram bins (PAVA)."""

    def compute_evidence(word_counts, peaks):
        return pa.array(
            map(distribution.evidence, word_counts.to_pylist(), peaks.to_pylist()),
            pa.float64(),
        )

    evidence_bin = F.round(
        arrow_udf(compute_evidence, "double")("words", "peaks"), 2
    ).alias("evidence")
    bins = sorted(
        peaks_df.groupBy(evidence_bin).agg(count_if("toxic"), F.count("*")).collect()
    )
    if (
        not 0
        < sum(num_toxic for _, num_toxic, _ in bins)
        < sum(num_texts for _, _, num_texts in bins)
    ):
        return np.zeros(1), np.zeros(1)
    pools: list[tuple[float, float, int, int]] = []
    for high, num_toxic, num_texts in bins:
        low = high
        while pools and pools[-1][2] * num_texts >= num_toxic * pools[-1][3]:
            low, _, prev_toxic, prev_texts = pools.pop()
            num_toxic, num_texts = num_toxic + prev_toxic, num_texts + prev_texts
        pools.append((low, high, num_toxic, num_texts))
    pool_stats = np.array(pools)
    probabilities = np.maximum.accumulate(
        (pool_stats[:, 2] + 0.5) / (pool_stats[:, 3] + 1)
    )
    return pool_stats[:, :2].ravel(), probabilities.repeat(2)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier: ``fit`` it on document-level labels, then ``score`` documents."""

    lexicon: _Lexicon
    law: ExtremeValueDistribution
    curve: tuple[np.ndarray, np.ndarray]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_column: str = "label",
        text_column: str = "text",
        max_words: int = 500_000,
    ) -> ToxicityModel:
        """Train on all rows labelled true/false or 1/0. Duplicate rows count once.

        The lexicon is limited to the ``max_words`` most significant terms, which bounds model size.
        """
        spark = examples.sparkSession
        prepare_python_tasks(spark)
        labelled_df = select_labelled_examples(examples, text_column, label_column)
        with scratch_space(spark):
            texts_df = stage(
                labelled_df.selectExpr("text", "boolean(label) AS toxic").distinct()
            )
            lexicon = _fit_lexicon(stage(_count_words_by_class(texts_df)), max_words)
            peaks_df = stage(_score_leave_one_out(texts_df, lexicon))
            distribution = ExtremeValueDistribution.fit(peaks_df.where(~col("toxic")))
            return cls(
                lexicon, distribution, _fit_calibration_curve(peaks_df, distribution)
            )

    def score(
        self, docs: DataFrame, significance: float = 0.01, text_column: str = "text"
    ) -> DataFrame:
        """Add or replace the ``score`` (toxicity probability) and ``passages`` columns.

        Passages are all segments whose ``p_value`` is at most ``significance``, in order, with
        their ``start`` and ``end`` in code points and their ``log_odds``. Ties go to the shorter
        segment. Each row is scored independently on its full text, so duplicate rows get the same
        result and empty input gives empty output. A null or empty text scores like any text with
        no significant words. Every score is 0 unless the training data contained both classes.
        """

        def score_texts(texts: list[str]) -> list[tuple]:
            words = Words.of(texts, letters_and_digits)
            results = []
            for text_idx, (num_words, segments) in enumerate(
                self.lexicon.segments(words)
            ):
                peaks = [peak for _, _, peak in segments]
                p_values = np.exp(self.law.log_p_values(num_words, peaks)).tolist()
                passages = [
                    (*words.span(text_idx, first, last), peak, p_value)
                    for (first, last, peak), p_value in zip(segments, p_values)
                    if p_value <= significance
                ]
                probability = np.interp(
                    self.law.evidence(num_words, peaks), *self.curve
                )
                results.append((float(probability), passages))
            return results

        passage_schema = (
            "struct<start: int, end: int, log_odds: double, p_value: double>"
        )
        return annotate(
            docs,
            text_column,
            score_texts,
            f"score double, passages array<{passage_schema}>",
        )
