from __future__ import annotations

import math

import numpy as np
import pytest

from rollbook.llm import top_k
from rollbook.llm.permutation_index import InvertedFiles, PermutationIndex, recall
from rollbook.llm.top_k import exact_top_k, segment_statistics
from tests.support import create_df, collect_rows

REAL, WHOLE = (
    f"vec_id bigint, embedding array<{dtype}>" for dtype in ("double", "bigint")
)
INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1]),
    (93, [math.inf, 1]),
    (None, [1, 1]),
]


def brute_force(rows, query_ids, k, score_fn):
    vectors, results = dict(rows), []
    for query_id in query_ids:
        candidates = sorted(
            (-score_fn(vectors[query_id], v), i)
            for i, v in vectors.items()
            if i != query_id
        )
        results += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(candidates[:k], 1)
        ]
    return results


def dot(a, b):
    return sum(x * y for x, y in zip(a, b))


def cosine(a, b):
    return dot(a, b) / (math.hypot(*a) * math.hypot(*b))


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_distance_lower_bound_tightens_at_each_level(width):
    vectors = np.random.default_rng(0).normal(size=(40, width)).cumsum(axis=1)
    levels = [*segment_statistics(vectors), vectors]
    distances = np.array([np.linalg.norm(level - level[0], axis=1) for level in levels])
    assert (np.diff(distances, axis=0) >= -1e-9).all()


@pytest.mark.parametrize("block_values", [2_000, 10**6])
def test_integer_scores_with_many_ties_match_brute_force(spark, block_values):
    vectors = np.random.default_rng(1).integers(-2, 3, (400, 20)).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 200))
    df = create_df(spark, rows, WHOLE)
    actual = exact_top_k(df.where("vec_id % 4 = 0"), df, 7, block_values=block_values)
    assert sorted(collect_rows(actual)) == brute_force(rows, range(0, 600, 4), 7, dot)


def test_search_prunes_most_smooth_vectors_and_stays_exact(spark, monkeypatch):
    random_walks = np.random.default_rng(2).integers(-9, 10, (3_000, 64)).cumsum(axis=1)
    rows = list(enumerate(random_walks.tolist()))
    df = create_df(spark, rows, WHOLE)
    actual = exact_top_k(df.where("vec_id < 10"), df, 5, "squared_distance")
    expected = brute_force(
        rows, range(10), 5, lambda a, b: -round(math.dist(a, b) ** 2)
    )
    assert sorted(collect_rows(actual)) == [(*row[:3], -row[3]) for row in expected]

    unpruned_counts, prune = [], top_k._survivors

    def count_unpruned(queries, candidates, k):
        unpruned_counts.append(len(prune(queries[:-1], candidates[:-1], k)[0]))
        return prune(queries, candidates, k)

    monkeypatch.setattr(top_k, "_survivors", count_unpruned)
    block = df.toDF("id", "vector").toArrow()
    top_k._search_tile(block[:10], block, 5, by_distance=True)
    assert sum(unpruned_counts) < 0.05 * 10 * len(rows)


def test_large_integers_are_not_rounded(spark):
    rows = [(0, [2**31, 1]), (1, [2**31, 1]), (2, [2**31, 2])]
    df = create_df(spark, rows, WHOLE)
    assert sorted(collect_rows(exact_top_k(df, df, 1))) == brute_force(
        rows, range(3), 1, dot
    )


def test_exact_search_handles_edge_case_rows(spark):
    valid_rows = [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (3, [0.0, 0.0, 5.0])]
    df = create_df(
        spark, [*valid_rows, *valid_rows, (1, [4.0]), *INVALID_VECTORS], REAL
    )
    df = df.selectExpr("*", "'x' AS id", "'x' AS vector", "'x' AS score", "'x' AS row")
    assert sorted(collect_rows(exact_top_k(df, df, 9))) == brute_force(
        valid_rows, range(4), 9, dot
    )
    assert exact_top_k(df, df.limit(0), 3).collect() == []
    assert exact_top_k(df.limit(0), df, 3).collect() == []


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(3)
    permutations = np.array([rng.permutation(12) for _ in range(30)])
    positions = np.minimum(np.argsort(permutations, axis=1), 5)
    actual = InvertedFiles(permutations[:, :5], 12).footrule(permutations[0, :5])
    assert actual.tolist() == np.abs(positions - positions[0]).sum(axis=1).tolist()


@pytest.mark.parametrize("crowd", [0, 4_000])
def test_saved_index_meets_recall_target(spark, out_dir, crowd):
    vectors = np.random.default_rng(4).normal(size=(12_000, 64))
    vectors[:crowd] = vectors[0] + vectors[:crowd] / 20
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = create_df(spark, enumerate(vectors.tolist()), REAL)
    queries_df = df.where("vec_id % 60 = 0")
    assert PermutationIndex.build(df, f"{out_dir}/index").entries.count() == len(
        vectors
    )
    actual = PermutationIndex.load(spark, f"{out_dir}/index").search(queries_df, 5)
    nearest = np.argsort(-vectors[::60] @ vectors.T, axis=1)[:, 1:6].tolist()
    expected_pairs = [
        (60 * i, vec_id)
        for i, neighbour_ids in enumerate(nearest)
        for vec_id in neighbour_ids
    ]
    assert (
        recall(
            actual, create_df(spark, expected_pairs, "query_id bigint, vec_id bigint")
        )
        >= 0.95
    )
    for query_id, _, vec_id, score in actual.collect():
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], abs=1e-12)


def test_index_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, [2.0, 4.0]),
        (3, [1.0, 2.0]),
        (4, [0, 1e200, 5e199]),
    ]
    df = create_df(
        spark,
        [*valid_rows, *valid_rows, (5, []), (6, [0.0, 0.0]), *INVALID_VECTORS],
        REAL,
    )
    df = df.selectExpr("*", "'x' AS id", "'x' AS pivots")
    actual = sorted(collect_rows(PermutationIndex.build(df).search(df, 9)))
    expected = brute_force(valid_rows, range(5), 9, cosine)
    assert actual == [(*row[:3], pytest.approx(row[3])) for row in expected]
    assert PermutationIndex.build(df.limit(0)).search(df, 3).collect() == []
    single_vector_df = df.where("vec_id = 0")
    assert (
        PermutationIndex.build(single_vector_df).search(single_vector_df, 3).collect()
        == []
    )
