from __future__ import annotations

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.batches import aggregate_counters
from rollbook.llm.tokens import SparseVectors, Words, all_but_space
from rollbook.llm.training import sample_per_label
from tests.llm.corpus import make_documents
from tests.support import create_df, collect_rows

TEXTS = st.lists(st.text("aAbé\U0001f600\x00 \n", max_size=30), min_size=1, max_size=5)


@given(TEXTS)
def test_word_spans_match_regex(texts):
    words = Words.of(texts, all_but_space)
    for text_index, text in enumerate(texts):
        word_count = words.bounds[text_index + 1] - words.bounds[text_index]
        spans = [
            words.span(text_index, word_index, word_index)
            for word_index in range(word_count)
        ]
        assert spans == [match.span() for match in re.finditer(r"\S+", text)]


@given(TEXTS, st.integers(1, 4))
def test_shingle_counts_match_word_tuple_counts(texts, width):
    vectors = SparseVectors.counted(*Words.of(texts, all_but_space).shingles(width))
    for text, (keys, counts) in zip(texts, vectors, strict=True):
        words = text.lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        expected = Counter(tuple(words[start : start + width]) for start in starts)
        assert sorted(counts) == sorted(expected.values())
        assert set(keys) == set(
            Words.of([text.upper()], all_but_space).shingles(width)[0]
        )


def test_counters_are_summed_over_all_partitions(spark):
    docs = make_documents(spark, ["x" * (n % 3 * 1500) for n in range(30)]).repartition(
        4
    )
    totals = aggregate_counters(
        docs.select("text"), lambda batch: list(map(len, batch)), 3001
    )
    assert totals[[0, 1500, 3000]].tolist() == [10, 10, 10] and totals.sum() == 30


def test_sample_is_bounded_deduplicated_and_independent_of_partitioning(spark):
    rows = [(f"text {n}", "many") for n in range(50)] + [("same", "copies")] * 50
    train_df = create_df(spark, rows, "text string, label string")
    first, second = (
        sorted(collect_rows(sample_per_label(train_df.repartition(n), 5)))
        for n in (1, 7)
    )
    assert first == second and Counter(label for _, label in first) == {
        "many": 5,
        "copies": 1,
    }
