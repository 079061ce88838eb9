import math

import numpy as np
import pytest

from hangarworks.llm.exact_search import LengthSortedIndex, top_inner_products
from hangarworks.llm.vantage_search import (
    LengthBandIndex,
    VantagePointTree,
    nearest_neighbours,
    recall,
)
from hangarworks.llm.vector_grid import TopKMatches

EDGE_CASE_VECTORS = [
    (0, [1.0, 2.0]),
    (1, [1.0, 2.0]),
    (2, [1.0, 2.0]),
    (2, [1.0, 2.0]),
    (3, None),
    (4, [None, 1.0]),
    (5, [math.nan, 1.0]),
    (6, [-math.inf, 1.0]),
    (7, [0.0, 0.0]),
    (8, []),
    (9, [-3.0]),
    (10, [1.0, 1.0, 9.0]),
    (None, [9.0, 9.0]),
]


def make_vectors_df(spark, rows, element_type="double"):
    df = spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    return df.selectExpr("*", "'x' AS id", "'x' AS vector", "1 AS shard", "2 AS score")


def brute_force_top_k(matrix, query_stride, k):
    expected = []
    for query in range(0, len(matrix), query_stride):
        scores = np.cumsum(matrix * matrix[query], axis=1)[:, -1].tolist()
        ranked = sorted(
            (-score, row) for row, score in enumerate(scores) if row != query
        )
        expected += [
            (query, rank, row, -score)
            for rank, (score, row) in enumerate(ranked[:k], 1)
        ]
    return expected


def search_index(index, shard, queries, k):
    """Return the top-k row indices for each query and the number of pairs scored exactly."""
    top_k = TopKMatches(
        np.full(len(queries), -1), queries, np.arange(len(shard)), shard, k
    )
    scored_counts = []
    original_consider = top_k.consider
    top_k.consider = lambda query_indices, rows: (
        scored_counts.append(len(rows)),
        original_consider(query_indices, rows),
    )
    index.search(queries, top_k)
    return top_k.rows, sum(scored_counts)


def test_exact_search_matches_brute_force_across_shards_and_ties(spark):
    rng = np.random.default_rng(1)
    matrix = rng.integers(-3, 4, (900, 6)) * rng.integers(1, 4, (900, 1))
    matrix[600:] = matrix[0]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())), "long")
    matches = top_inner_products(
        vectors_df, vectors_df.filter("vec_id % 3 = 0"), 5, shard_values=1500
    )
    assert sorted(map(tuple, matches.collect())) == brute_force_top_k(matrix, 3, 5)


def test_integer_scores_are_exact_beyond_double_precision_and_clamped_to_long_range(
    spark,
):
    large_value = 2**30 + 1
    vectors_df = make_vectors_df(
        spark,
        [
            (0, [large_value, 1]),
            (1, [large_value, 1]),
            (2, [large_value, 2]),
            (3, [2**60, 0]),
            (4, [-(2**60), 0]),
        ],
        "long",
    )
    matches = (
        top_inner_products(vectors_df, vectors_df.filter("vec_id = 0"), 9)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in matches] == [
        (3, 2**63 - 1),
        (2, large_value**2 + 2),
        (1, large_value**2 + 1),
        (4, -(2**63)),
    ]


def test_bounds_prune_most_exact_inner_products():
    rng = np.random.default_rng(2)
    shard = (
        rng.normal(size=(8000, 32)) * rng.lognormal(size=(8000, 1)) / np.arange(1, 33)
    )
    queries = shard[:40]
    rows, n_scored = search_index(LengthSortedIndex(shard, 0.9), shard, queries, 5)
    assert (rows == np.argsort(-queries @ shard.T)[:, :5]).all()
    assert n_scored < 0.03 * len(queries) * len(shard)


@pytest.mark.parametrize(
    ("search", "expected"),
    [
        (
            top_inner_products,
            [(1, 5), (2, 5), (2, 5), (10, 3), (7, 0), (8, 0), (9, -3)],
        ),
        (nearest_neighbours, [(1, 5), (2, 5), (2, 5), (10, 3), (9, -3)]),
    ],
)
def test_handles_edge_case_vectors(spark, search, expected):
    vectors_df = make_vectors_df(spark, EDGE_CASE_VECTORS)
    matches = (
        search(vectors_df, vectors_df.filter("vec_id IN (0, 2, 3, 4, 5, 6)"), 20)
        .orderBy("rank")
        .collect()
    )
    assert [(row.vec_id, row.score) for row in matches if row.query_id == 0] == expected
    assert [row.vec_id for row in matches if row.query_id == 2][:3] == [0, 1, 10]
    assert {row.query_id for row in matches} == {0, 2}


@pytest.mark.parametrize("search", [top_inner_products, nearest_neighbours])
def test_empty_corpus_or_query_set_returns_no_rows(spark, search):
    vectors_df = make_vectors_df(spark, EDGE_CASE_VECTORS)
    empty_df = make_vectors_df(spark, [])
    assert (
        search(empty_df, vectors_df, 3).count()
        == search(vectors_df, empty_df, 3).count()
        == 0
    )


def test_relaxation_one_is_exact_and_default_recall_is_at_least_90_percent(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 8))
    matrix = centres[rng.integers(30, size=3000)] + 0.3 * rng.normal(size=(3000, 8))
    matrix[2000:] = matrix[20]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = nearest_neighbours(
        vectors_df, queries_df, 20, relaxation=1, leaf_size=16, shard_values=9000
    )
    assert sorted(map(tuple, exact_df.collect())) == brute_force_top_k(matrix, 20, 20)
    assert recall(nearest_neighbours(vectors_df, queries_df, 20), exact_df) >= 0.9


def test_higher_relaxation_prunes_more_but_still_returns_k_neighbours():
    shard = np.random.default_rng(4).normal(size=(6000, 6))
    shard /= np.linalg.norm(shard, axis=1, keepdims=True)
    exact, n_scored_exact = search_index(
        VantagePointTree(shard, 1, 8), shard, shard[:100], 20
    )
    relaxed, n_scored_relaxed = search_index(
        VantagePointTree(shard, 10, 8), shard, shard[:100], 20
    )
    assert (
        n_scored_relaxed < n_scored_exact
        and (relaxed != exact).any()
        and (relaxed < len(shard)).all()
    )


@pytest.mark.parametrize("long_rows", [[1.9], [20], [1000], [20, 1000]], ids=str)
def test_recall_is_robust_to_large_norm_outliers(spark, long_rows):
    matrix = np.random.default_rng(5).normal(size=(2000, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    matrix[1 : 1 + len(long_rows)] *= np.array(long_rows)[:, None]
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    matches = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, relaxation=1.1
    ).collect()
    exact = {(query, row) for query, _, row, _ in brute_force_top_k(matrix, 20, 20)}
    recall_at_k = len(exact & {(row.query_id, row.vec_id) for row in matches}) / len(
        exact
    )
    assert recall_at_k >= 0.9


def test_relaxation_preserves_recall_with_mixed_norms_in_one_tree():
    shard = np.random.default_rng(6).normal(size=(6000, 3))
    shard /= np.linalg.norm(shard, axis=1, keepdims=True)
    shard[-1] *= 1.9
    matches, _ = search_index(VantagePointTree(shard, 1.1, 8), shard, shard[:100], 20)
    exact = np.argsort(-shard[:100] @ shard.T)[:, :20]
    recall_at_k = np.mean(
        [np.isin(*query_results) for query_results in zip(exact, matches)]
    )
    assert recall_at_k >= 0.9


def test_relaxation_one_is_exact_across_norm_bands():
    rng = np.random.default_rng(7)
    shard = np.abs(rng.normal(size=(3000, 6))) * rng.lognormal(sigma=3, size=(3000, 1))
    queries = np.vstack([shard[:30], -shard[:30], rng.normal(size=(30, 6))])
    matches, _ = search_index(LengthBandIndex(shard, 1, 8), shard, queries, 20)
    assert (matches == np.argsort(-queries @ shard.T)[:, :20]).all()
