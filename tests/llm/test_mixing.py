from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from hangarworks.llm.mixing import (
    DrawPlan,
    compute_capped_targets,
    mix_sources,
    permute,
)
from tests.llm.corpora import to_multiset, split_words

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"large": 1, "middle": 2, "tiny": 5, None: 1}
SETTINGS = {"block_length": 16, "shard_blocks": 20}


def make_numbered_text(prefix, n_words):
    return " ".join(f"{prefix}.{position}" for position in range(n_words))


ROWS = [
    *((n, make_numbered_text(n, 10 + n % 50), "large") for n in range(100)),
    *((n, make_numbered_text(n, 40), "middle") for n in range(100, 140)),
    (140, make_numbered_text(140, 2000), "large"),
    (141, make_numbered_text(141, 7), "tiny"),
    (142, make_numbered_text(142, 900), None),
    (143, None, "tiny"),
    (144, " \n", "tiny"),
    (145, make_numbered_text(145, 30), "unweighted"),
    (None, make_numbered_text("anonymous", 5), "tiny"),
    (146, "same\trow", "tiny"),
    (146, "same\trow", "tiny"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).selectExpr(
        "*", "'k' AS key", "'p' AS _part", "-1 AS size", "map('a', 1) AS `odd.name`"
    )


@pytest.fixture(scope="module")
def mix(documents):
    return mix_sources(documents, WEIGHTS, **SETTINGS)


def test_redistributes_excess_until_no_source_exceeds_cap():
    assert compute_capped_targets(
        [10, 100, 890, 0], [3, 2, 1, 1], Fraction(1000), 3
    ) == [30, 300, 670, 0]
    assert compute_capped_targets([500, 500], [1, 3], Fraction(1000), 3) == [250, 750]
    assert compute_capped_targets([5, 5], [1, 0], Fraction(1000), 3) == [15, 0]


def test_sources_meet_targets_with_at_most_three_epochs_per_row(mix):
    usage = mix.usage().collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in ROWS
    )
    sampled_by_source = Counter()
    for row in usage:
        sampled_by_source[row.source] += row.taken
        epochs = row.target / row.source_size
        assert int(epochs) * row.size <= row.taken <= min(3, int(epochs) + 1) * row.size
    targets = {row.source: row.target for row in usage}
    assert sampled_by_source == {
        source: round(target) for source, target in targets.items()
    }
    assert (targets["tiny"], targets["unweighted"]) == (3 * 16, 0)
    assert targets["middle"] == 2 * targets["large"] == 2 * targets[None]
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in usage))


def test_documents_and_blocks_contain_same_sampled_words(mix, documents):
    mixed_df = mix.documents()
    blocks = mix.blocks().collect()
    assert mixed_df.dtypes == documents.dtypes
    rows = mixed_df.collect()
    assert {(row.key, row["_part"], row["size"]) for row in rows} == {("k", "p", -1)}
    assert [row.text for row in rows if row.doc_id == 146] == ["same\trow"] * 6
    word_counts = Counter(row.doc_id for row in rows for _ in split_words(row.text))
    assert word_counts == Counter(
        row.doc_id for row in mix.usage().collect() for _ in range(row.taken)
    )
    assert Counter(word for row in rows for word in split_words(row.text)) == Counter(
        token for block in blocks for token in block.tokens
    )
    assert sorted(20 * block.shard + block.slot for block in blocks) == list(
        range(len(blocks))
    )
    assert (
        max(
            Counter(
                block.source for block in blocks if len(block.tokens) != 16
            ).values()
        )
        <= 3
    )


def test_mix_depends_on_seed_not_partitioning(mix, documents):
    repartitioned_mix = mix_sources(documents.repartition(5), WEIGHTS, **SETTINGS)
    reseeded_mix = mix_sources(documents, WEIGHTS, seed=1, **SETTINGS)
    assert (
        to_multiset(mix.usage().collect())
        == to_multiset(repartitioned_mix.usage().collect())
        != to_multiset(reseeded_mix.usage().collect())
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    mix = mix_sources(
        spark.createDataFrame(rows, SCHEMA), lambda sources: [1] * len(sources)
    )
    assert [(row.target, row.taken) for row in mix.usage().collect()] == [(0, 0)] * len(
        rows
    )
    assert mix.documents().count() == mix.blocks().count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 64, 65, 1000])
def test_block_permutation_is_bijective(n):
    permuted = permute(
        np.arange(n + 1), np.full(n + 1, n), np.full(n + 1, 7, np.uint64)
    ).tolist()
    assert sorted(permuted) == list(range(n + 1)) and permuted[-1] == n
    assert n < 64 or permuted != sorted(permuted)


def test_shard_sample_counts_vary_and_sum_to_quotas():
    plan = DrawPlan([30_000, 10_000], [30_000, 10_000], 10, 100, seed=0)
    shards = [plan.draw(shard) for shard in range(plan.n_shards)]
    counts = [shard["stream"].to_pylist().count(1) for shard in shards]
    assert {len(shard) for shard in shards} == {100} and sum(counts) == 1000
    assert 2 < np.std(counts) < 9
    samples = pa.Table.from_batches(shards).select(["stream", "block"]).to_pylist()
    assert len({tuple(sample.values()) for sample in samples}) == 4000
