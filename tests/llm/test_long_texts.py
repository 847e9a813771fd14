"""Tests that processing long texts in chunks bounds memory use without changing results."""

from __future__ import annotations

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import language, tokens, weighted_minhash
from rollbook.llm.tokens import Words, all_but_space
from rollbook.llm.weighted_minhash import ShingleWeights, compute_minhash_signatures
from tests.llm.corpus import generate_text

TEXTS = st.lists(st.text("abAé\U0001f600 \n", max_size=40), min_size=1, max_size=4)
WEIGHTS = ShingleWeights(2, np.ones(1 << 20, np.float32))


def words(texts):
    tokenized = Words.of(texts, all_but_space)
    return tokenized.hashes, tokenized.starts, tokenized.ends, tokenized.bounds


def ngrams(texts):
    counts = language._count_ngrams(texts)
    return counts.keys, counts.values, counts.bounds


def sketches(texts):
    return compute_minhash_signatures(WEIGHTS.vectors(texts), 8)


@pytest.mark.parametrize("read", [words, ngrams, sketches])
@settings(deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_results_are_independent_of_chunk_size(read, texts, chunk_size):
    expected = read(texts)
    with patch.object(tokens, "_PIECE_CHARACTERS", chunk_size):
        with patch.object(weighted_minhash, "_KEYS_AT_ONCE", chunk_size):
            np.testing.assert_equal(read(texts), expected)


@pytest.mark.parametrize(
    "read, bytes_per_character", [(words, 20), (ngrams, 12), (sketches, 24)]
)
def test_peak_memory_is_bounded_for_long_text(read, bytes_per_character):
    text = generate_text(10_000, 0) * 70
    tracemalloc.start()
    try:
        read([text])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < bytes_per_character * len(text)
