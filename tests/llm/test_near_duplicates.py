from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from rollbook.llm import near_duplicates
from rollbook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from rollbook.llm.tokens import SparseVectors, odd_multipliers
from rollbook.llm.weighted_minhash import ShingleWeights, compute_minhash_signatures
from tests.llm.corpus import (
    make_edge_case_documents,
    replace_words,
    in_order,
    make_documents,
    generate_text,
)
from tests.support import collect_rows


def brute_force_classes(docs, texts):
    vectors = ShingleWeights.fit(docs.select("text"), 5).vectors(texts)
    weights, cluster_ids = [dict(zip(*vector)) for vector in vectors], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(weights), 2):
        overlap = sum(min(a[key], b[key]) for key in a.keys() & b.keys())
        if overlap >= 0.8 * (sum(a.values()) + sum(b.values()) - overlap):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return cluster_ids


def test_minhash_collision_rate_matches_weighted_jaccard_similarity():
    weights = np.random.default_rng(0).uniform(0.2, 6, (2, 60))
    vectors = SparseVectors(
        np.tile(odd_multipliers(60), 2), weights.ravel(), np.array([0, 60, 60, 120])
    )
    first, empty, second = compute_minhash_signatures(vectors, 4_000)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(
        similarity, abs=0.025
    ) and not empty.any()


def test_boilerplate_has_lower_weight_than_rare_text(spark):
    footer = generate_text(200, 0)
    texts = [f"{generate_text(18, seed)} {footer}" for seed in range(1, 300)]
    texts += [
        f"{generate_text(18, seed)} {generate_text(200, 999)}" for seed in (1000, 1001)
    ]
    actual = in_order(cluster_near_duplicates(make_documents(spark, texts)))
    assert [row.class_id for row in actual] == [*range(300), 299]


@pytest.mark.parametrize("tile_characters", [2_000_000, 12_000])
def test_clusters_match_brute_force_regardless_of_tile_size(spark, tile_characters):
    base = generate_text(200, 0)
    texts = [replace_words(base, seed % 9, seed) for seed in range(60)]
    texts += [
        replace_words(text, 1, 100 + seed) for seed, text in enumerate(texts[:18])
    ]
    texts += [generate_text(150, seed) for seed in range(1, 30)]
    for step in range(12):
        texts.append(replace_words(texts[-1], 2, 200 + step))
    docs = make_documents(spark, texts).repartition(3)
    expected = brute_force_classes(docs, texts)
    actual = in_order(
        cluster_near_duplicates(docs, SimilarityConfig(tile_characters=tile_characters))
    )
    assert [row.class_id for row in actual] == expected
    assert [row.class_size for row in actual] == list(map(expected.count, expected))
    assert actual[-1].class_size == 13 and actual[0].class_size > 20


def test_prefix_filter_alone_recovers_clusters_in_oversized_buckets(spark, monkeypatch):
    verify = near_duplicates._verified_links
    tiles_per_call = []

    def skip_first_pass(tiles, *args):
        tiles_per_call.append(tiles.select("tile", "text").collect())
        return verify(tiles.where(lit(len(tiles_per_call) > 1)), *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", skip_first_pass)
    texts = [
        replace_words(generate_text(200, seed % 2), 1 + seed % 7, seed)
        for seed in range(100)
    ]
    below_threshold = [
        f"{generate_text(200, 0)} {generate_text(60, seed)}" for seed in range(2, 12)
    ]
    docs = make_documents(spark, texts + below_threshold)
    actual = in_order(
        cluster_near_duplicates(docs, SimilarityConfig(tile_characters=12_000))
    )
    assert [row.class_id for row in actual] == brute_force_classes(
        docs, texts + below_threshold
    )
    assert actual[0].class_size > 10 and not {
        row.text for row in tiles_per_call[1]
    } & set(below_threshold)
    assert (
        max(Counter(row.tile for tiles in tiles_per_call for row in tiles).values())
        < 30
    )


def test_texts_longer_than_a_tile_are_still_compared(spark):
    texts = [
        generate_text(20_000, 0),
        replace_words(generate_text(20_000, 0), 50, 1),
        generate_text(20_000, 1),
    ]
    actual = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(tile_characters=12_000)
    )
    assert [row.class_id for row in in_order(actual)] == [0, 0, 2]


def test_ignores_case_and_whitespace_in_short_texts(spark):
    texts = ["Two words", "two\n WORDS ", "words two", "two words more", "!!!", "???"]
    actual = in_order(cluster_near_duplicates(make_documents(spark, texts)))
    assert [row.class_id for row in actual] == [0, 0, 2, 3, 4, 5]


def test_clusters_edge_case_rows_and_keeps_one_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    assert sorted(collect_rows(cluster_near_duplicates(docs)), key=str) == [
        *((0, 0, 3), (1, 0, 3), (2, 2, 1), (3, 3, 1), (4, 4, 1)),
        *((5, 5, 3), (6, 5, 3), (6, 5, 3), (None, 0, 3), (None, None, 1)),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and set(collect_rows(deduped_df)) <= set(
        collect_rows(docs)
    )
    assert sorted((row.doc_id for row in deduped_df.collect()), key=str) == [
        0,
        2,
        3,
        4,
        5,
        None,
    ]
    assert cluster_near_duplicates(docs.limit(0)).collect() == []
