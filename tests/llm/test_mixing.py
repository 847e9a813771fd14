from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from rollbook.llm.mixing import Mixture, mix_sources, plan_mix
from tests.llm.corpus import make_edge_case_documents, in_order
from tests.support import create_df, collect_rows

SCHEMA = "doc_id bigint, source string, text string"
MIXTURE = Mixture((5, 2, 1), volume=1.5, max_repeats=2)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 60, "é": 430, None: 100}
    rows = [
        (n, source, "w\x0b" * size) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = in_order(plan_mix(create_df(spark, rows, SCHEMA), MIXTURE))
    assert [(row.source_size, row.target) for row in plan] == [
        *((10, 20), (60, 120), (430, 560), (100, 200))
    ]


def test_named_weights_exclude_unlisted_sources(spark):
    rows = [
        (n, ["web", "books", "spam", None][n % 4], "one\xa0word") for n in range(400)
    ]
    mixed_df = mix_sources(
        create_df(spark, rows, SCHEMA), Mixture({"web": 1, "books": 6, None: 1})
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "web": 50,
        "books": 300,
        None: 50,
    }


def test_sources_meet_targets_regardless_of_partitioning(spark, spark_at_scale):
    rng = random.Random(0)
    rows = [
        (n, rng.choice("aaaabcd"), "w " * int(rng.paretovariate(1.5)))
        for n in range(2_000)
    ]
    plan = in_order(plan_mix(create_df(spark, rows, SCHEMA), MIXTURE))
    for source in "abcd":
        source_rows = [row for row in plan if row.source == source]
        rate = source_rows[0].target / source_rows[0].source_size
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        deviation = (
            sum(row.copies * row.size for row in source_rows) - source_rows[0].target
        )
        assert abs(deviation) < max(row.size for row in source_rows)
    assert (
        in_order(plan_mix(create_df(spark_at_scale, rows[::-1], SCHEMA), MIXTURE))
        == plan
    )


def test_random_offset_makes_sampling_unbiased(spark):
    rows = [(n, f"source {n}", "word") for n in range(2_000)]
    mixed_df = mix_sources(create_df(spark, rows, SCHEMA), Mixture([1], volume=0.3))
    assert mixed_df.count() == pytest.approx(600, abs=70)


def test_edge_case_rows_are_emitted_unchanged(spark):
    docs = make_edge_case_documents(spark)
    non_blank_rows = [row for row in collect_rows(docs) if (row[1] or "").split()]
    mixed_df = mix_sources(docs, Mixture([1], volume=3, max_repeats=2))
    assert mixed_df.columns == docs.columns and Counter(
        collect_rows(mixed_df)
    ) == Counter(non_blank_rows * 2)
