"""License scanning with MinHash LSH over sliding windows, followed by exact verification.

A passage matches a template if it is at most 1.5 times as long and contains enough of the
template's word shingles. Templates are indexed by length. Each index uses windows whose overlap
covers the longest possible match, so every passage fits entirely in one window. This gives a lower
bound on the window's Jaccard similarity with the template, which determines the number of bands.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from rollbook.llm.batches import annotate
from rollbook.llm.license_templates import (
    LICENSE_CATEGORIES,
    LicenseTemplate,
    standard_templates,
)
from rollbook.llm.tokens import (
    Words,
    band_keys,
    bands_needed,
    letters_and_digits,
    odd_multipliers,
    lookup_indices,
)

# Cap the index size, because the whole index is sent to every task.
MAX_TEMPLATES = 5_000
MAX_TEMPLATE_CHARACTERS = 20_000_000

_SHINGLE_WORDS = 3
_ROWS_PER_BAND = 2
_STRETCH = 1.5
_SHINGLE_BATCH_SIZE = 256


class _ShingledTemplate:
    """A template's distinct shingles, with the minimum hit count and maximum span of a match."""

    def __init__(self, template: LicenseTemplate, containment: float) -> None:
        words = Words.of([template.text], letters_and_digits)
        if (
            len(words.hashes) < _SHINGLE_WORDS
            or template.terms not in LICENSE_CATEGORIES
        ):
            raise ValueError(
                f"{template.license} needs {_SHINGLE_WORDS} words and one of {LICENSE_CATEGORIES}"
            )
        shingles, _ = words.shingles(_SHINGLE_WORDS)
        self.template = template
        self.shingles = np.unique(shingles)
        self.needed = math.ceil(round(containment * len(self.shingles), 9))
        self.reach = math.floor(_STRETCH * len(shingles))

    def passages(
        self, shingles: np.ndarray, positions: np.ndarray, start_before: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each match's number of distinct shingle hits and its first and last positions."""
        shingle_ids = lookup_indices(self.shingles, shingles)
        is_hit = shingle_ids < len(self.shingles)
        shingle_ids = shingle_ids[is_hit]
        positions = positions[is_hit]
        ends = np.searchsorted(positions, positions + self.reach)
        is_candidate = (ends - np.arange(len(ends)) >= self.needed) & (
            positions < start_before
        )
        for start in np.flatnonzero(is_candidate):
            _, first_indices = np.unique(
                shingle_ids[start : ends[start]], return_index=True
            )
            if len(first_indices) >= self.needed:
                yield len(first_indices), int(positions[start]), int(
                    positions[start + first_indices.max()]
                )


class _BandIndex:
    """LSH index of the templates matched against windows of ``2 * stride`` shingles."""

    def __init__(
        self, templates: list[_ShingledTemplate], stride: int, miss_rate: float
    ) -> None:
        self.wordings, self.stride = templates, stride
        self.fewest = min(template.needed for template in templates)
        min_similarity = min(
            t.needed / (2 * stride + len(t.shingles) - t.needed) for t in templates
        )
        num_bands = bands_needed(min_similarity, _ROWS_PER_BAND, miss_rate)
        self._multipliers = odd_multipliers(num_bands * _ROWS_PER_BAND)
        keys = np.concatenate(
            [self._bands(template.shingles) for template in templates]
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._owners = (order // num_bands).astype(np.int16)

    def _bands(self, shingles: np.ndarray) -> np.ndarray:
        starts = range(0, len(shingles), _SHINGLE_BATCH_SIZE)
        batches = (
            shingles[start : start + _SHINGLE_BATCH_SIZE, None] for start in starts
        )
        signature = np.min(
            [(batch * self._multipliers).min(axis=0) for batch in batches], axis=0
        )
        return band_keys(signature, _ROWS_PER_BAND)

    def _colliding(self, shingles: np.ndarray) -> list[_ShingledTemplate]:
        keys = self._bands(shingles)
        starts, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        sizes = ends - starts
        postings = np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return [
            self.wordings[template_id]
            for template_id in np.unique(self._owners[postings])
        ]

    def matches(self, shingles: np.ndarray, positions: np.ndarray) -> Iterator[tuple]:
        """Yield each matching template and passage, only from the last window it starts in."""
        window_offsets = np.unique(positions // self.stride) * self.stride
        starts, ends = np.searchsorted(
            positions, [window_offsets, window_offsets + 2 * self.stride]
        )
        for i in np.flatnonzero(ends - starts >= self.fewest):
            window = slice(starts[i], ends[i])
            start_before = window_offsets[i] + self.stride
            for candidate in self._colliding(shingles[window]):
                for passage in candidate.passages(
                    shingles[window], positions[window], start_before
                ):
                    yield candidate, *passage


class LicenseScanner:
    """Finds license templates in texts, ignoring case, punctuation and line breaks.

    ``containment`` is the minimum fraction of a template's three-word shingles that a passage must
    contain. A qualifying passage is missed with probability at most ``miss_rate``.
    """

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] | None = None,
        containment: float = 0.8,
        miss_rate: float = 1e-6,
    ) -> None:
        templates = standard_templates() if templates is None else templates
        if not (0 < containment <= 1 and 0 < miss_rate < 1):
            raise ValueError("containment and miss_rate must lie between 0 and 1")
        total_chars = sum(len(template.text) for template in templates)
        if (
            not 0 < len(templates) <= MAX_TEMPLATES
            or total_chars > MAX_TEMPLATE_CHARACTERS
        ):
            raise ValueError(
                "There are no templates, or too many to send to every task"
            )
        shingled_templates = [
            _ShingledTemplate(template, containment) for template in templates
        ]
        by_stride = defaultdict(list)
        for shingled in shingled_templates:
            by_stride[1 << (shingled.reach - 1).bit_length()].append(shingled)
        self._indexes = [
            _BandIndex(group, stride, miss_rate) for stride, group in by_stride.items()
        ]
        self._vocabulary = np.unique(
            np.concatenate([shingled.shingles for shingled in shingled_templates])
        )

    def _best_matches(self, shingles: np.ndarray, positions: np.ndarray) -> list[tuple]:
        """Return the best non-overlapping matches: first word, last word, template, containment."""
        candidates = [
            (
                -num_hits,
                -num_hits / len(shingled.shingles),
                last - first,
                first,
                shingled.template,
            )
            for index in self._indexes
            for shingled, num_hits, first, last in index.matches(shingles, positions)
        ]
        is_covered = np.zeros(positions[-1] + 1, bool)
        selected = []
        for _, neg_containment, length, first, template in sorted(candidates):
            if not is_covered[first : first + length + 1].any():
                is_covered[first : first + length + 1] = True
                selected.append(
                    (
                        first,
                        first + length + _SHINGLE_WORDS - 1,
                        template,
                        -neg_containment,
                    )
                )
        return sorted(selected)

    def scan_texts(self, texts: list[str]) -> list[tuple[list[tuple], str | None]]:
        """Return each text's matches and strictest license category. See :meth:`scan`."""
        words = Words.of(texts, letters_and_digits)
        shingles, bounds = words.shingles(_SHINGLE_WORDS)
        # Dropping out-of-vocabulary shingles can only raise a window's similarity to any template.
        known_indices = np.flatnonzero(
            lookup_indices(self._vocabulary, shingles) < len(self._vocabulary)
        )
        results = []
        for text_index, (start, end) in enumerate(
            pairwise(np.searchsorted(known_indices, bounds))
        ):
            indices = known_indices[start:end]
            best_matches = (
                self._best_matches(shingles[indices], indices - bounds[text_index])
                if len(indices)
                else []
            )
            matches = [
                (
                    template.license,
                    template.terms,
                    *words.span(text_index, first, last),
                    containment,
                )
                for first, last, template, containment in best_matches
            ]
            results.append(
                (
                    matches,
                    max(
                        (m[1] for m in matches),
                        key=LICENSE_CATEGORIES.index,
                        default=None,
                    ),
                )
            )
        return results

    def scan(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add or replace the columns ``licenses`` and ``strictest_terms``.

        ``licenses`` lists the matches by position: ``license``, ``terms``, ``start`` and ``end`` in
        code points, and ``containment``. Overlaps are resolved by most matched shingles, then
        highest containment, shortest span, earliest position and license name. A null or empty text
        has no matches, and ``strictest_terms`` is null if nothing matches. Each row is scanned
        independently and in full, so duplicate rows get the same result and empty input gives empty
        output.
        """
        match_type = "struct<license: string, terms: string, start: int, end: int, containment: double>"
        output_schema = f"licenses array<{match_type}>, strictest_terms string"
        return annotate(docs, text_column, self.scan_texts, output_schema)
