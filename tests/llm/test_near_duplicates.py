import random

import numpy as np
import pyarrow as pa
import pytest

from hangarworks.llm import near_duplicates
from hangarworks.llm.chosen_path import ChosenPathForest, shingle_sets
from hangarworks.llm.components import EDGE_SCHEMA, connected_components
from hangarworks.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    brute_force_duplicate_clusters,
    replace_random_words,
    make_random_text,
    split_words,
)


def assert_matches_brute_force(spark, rows, **options):
    clusters_df = near_duplicate_classes(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), **options
    )
    assert to_multiset(clusters_df.collect()) == to_multiset(
        brute_force_duplicate_clusters(rows)
    )


def assign_random_ids(texts):
    return list(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))


def test_clusters_transitive_chains_duplicates_and_threshold_boundary_pairs(
    spark, small_batches
):
    chain = [make_random_text("chain", 100)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 2))
    at_threshold = split_words(make_random_text("at", 104, 10**9))
    below_threshold = split_words(make_random_text("below", 104, 10**9))
    boundary_texts = [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:79],
            below_threshold,
            below_threshold[:78],
        )
    ]
    similar_texts = [
        replace_random_words(make_random_text("near", 80), seed, seed % 5)
        for seed in range(40)
    ]
    assert_matches_brute_force(
        spark,
        assign_random_ids(
            [
                *chain,
                *boundary_texts,
                *similar_texts,
                *(make_random_text(n, 50) for n in range(40)),
            ]
        ),
    )


def test_handles_nodes_and_groups_exceeding_task_limits(spark):
    passage = make_random_text("passage", 25)
    with_passage = [f"{make_random_text(n, 30)} {passage}" for n in range(150)]
    variants = [replace_random_words(text, 0, 1) for text in with_passage[:30]]
    large_cluster = [
        replace_random_words(make_random_text("crowd", 60), seed, 1 + seed % 3)
        for seed in range(120)
    ]
    rows = assign_random_ids(
        [*with_passage, *variants, *large_cluster, make_random_text("crowd", 60)]
    )
    assert_matches_brute_force(spark, rows, task_rows=80, task_shingles=400)


def test_prunes_templated_candidates_without_losing_matches(spark, monkeypatch):
    """Any two texts have a similarity of 0.7; a text and its variant are exactly at the threshold."""
    template = make_random_text("template", 102, 10**9)
    suffixes = [split_words(make_random_text(n, 21, 10**9)) for n in range(240)]
    variants = [
        [*suffixes[n][:4], *split_words(make_random_text(1000 + n, 17, 10**9))]
        for n in range(10)
    ]
    rows = assign_random_ids(
        [" ".join([template, *suffix]) for suffix in suffixes + variants]
    )
    captured_members = []
    make_tiles = near_duplicates._outsider_tiles
    monkeypatch.setattr(
        near_duplicates,
        "_outsider_tiles",
        lambda members, size: captured_members.append(members)
        or make_tiles(members, size),
    )
    assert sum(
        not is_kept for *_, is_kept in brute_force_duplicate_clusters(rows)
    ) == len(variants)
    assert_matches_brute_force(spark, rows, task_rows=80, task_shingles=1000)
    outsider_ids_df = (
        captured_members[0]
        .filter("n_parts > 4 AND side != main.side")
        .select("id")
        .distinct()
    )
    assert 0 < outsider_ids_df.count() <= 2 * len(variants)


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_n_spare_equals_max_shingles_missing_from_equal_or_larger_match(threshold):
    forest = ChosenPathForest(threshold, recall=0.9, shingle_words=1, seed=0)
    for size in range(1, 40):
        missing_counts = [
            size - overlap
            for other_size in range(size, 80)
            for overlap in range(size + 1)
            if overlap >= threshold * (size + other_size - overlap)
        ]
        assert forest.n_spare(np.array([size])) == max(missing_counts)


def test_handles_edge_case_rows(spark):
    text = make_random_text(1, 40)
    other_text = make_random_text(2, 40)
    long_text = make_random_text(3, 300_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "Two Words"),
        (6, "two\twords"),
        (7, "two"),
        (8, "É"),
        (9, "é"),
    ]
    rows += [
        (None, text),
        (10, text),
        (10, text),
        (11, other_text),
        (12, text),
        (12, other_text),
        (13, long_text),
        (14, long_text + " more"),
    ]
    rows += [(15, "la " * 50), (16, "la " * 5), (17, "la " * 4), (14, None)]
    assert_matches_brute_force(spark, rows)
    assert_matches_brute_force(spark, [])


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_random_text(1, 80)
    rows = [
        (3, replace_random_words(text, 1, 1)),
        (2, text),
        (2, text),
        (4, None),
        (5, None),
        (None, "a"),
        (None, "b"),
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "1 AS kept", "2 AS _key", "3 AS id"
    )
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    assert to_multiset(result.collect()) == to_multiset(
        (*row, 1, 2, 3) for row in rows[2:]
    )


def test_deep_trees_meet_target_recall_at_threshold():
    """A shared passage creates oversized nodes, forcing them to branch several times."""
    forest = ChosenPathForest(0.75, recall=0.99, shingle_words=1, seed=0)
    shared_words = [f"common{n}" for n in range(30)]
    word_sets = [
        [*shared_words, *(f"{pair}.{n}" for n in range(size))]
        for pair in range(600)
        for size in (30, 50)
    ]
    signatures, nodes = forest.sketch(
        *shingle_sets(pa.array([" ".join(words) for words in word_sets]), 1)
    )
    matched_pairs = set()
    for node in np.unique(nodes):
        rows = np.flatnonzero((nodes == node).any(axis=1))
        for group in forest.candidate_groups(node, signatures[rows]):
            members = set(rows[group].tolist())
            matched_pairs |= {row // 2 for row in members if row ^ 1 in members}
            assert len(members) < 10
    assert len(matched_pairs) >= 0.98 * 600


def test_higher_recall_requires_more_trees():
    n_trees = [
        ChosenPathForest(0.75, recall, 5, 0).n_trees for recall in (0.5, 0.99, 0.99999)
    ]
    assert n_trees == sorted(set(n_trees))


def test_connected_components_handles_long_chain_and_star_centred_on_max_id(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, n) for n in range(100, 200)] + [(500, 500)]
    components = dict(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    )
    assert components == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 200), 999], 100
    )
