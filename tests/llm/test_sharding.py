import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement, pairwise

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from hangarworks.llm import sharding
from hangarworks.llm.sharding import GroupIntervals, assign_shards, write_shards
from tests.llm.corpora import to_multiset


def shard(spark, rows, n_shards):
    df = spark.createDataFrame(rows, "doc_id long, text string, size long")
    conflicting_columns_df = df.selectExpr(
        "*", "'old' AS shard", "'c' AS _cell", "'f' AS first_row"
    )
    return assign_shards(
        conflicting_columns_df,
        n_shards,
        size=F.col("size"),
        group=F.col("text"),
        order=F.col("doc_id"),
    )


def loads(rows):
    """Return each shard's size, asserting that slots are contiguous and no group is split."""
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row.text].add(row.shard)
        sizes[row.shard] += max(row["size"] or 1, 1)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sizes


@pytest.mark.parametrize("seed", range(40))
def test_capacity_is_minimal_over_all_contiguous_partitions(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 2, 5, 9, 40]) for _ in range(rng.randint(1, 9))]
    boundaries = [0, *accumulate(sizes)]
    n_shards = rng.randint(1, 5)

    def max_shard_size(split_points):
        return max(
            end - start for start, end in pairwise([0, *split_points, boundaries[-1]])
        )

    intervals = GroupIntervals(boundaries[-1], n_shards)
    intervals.learn([Row(start=start, end=end) for start, end in pairwise(boundaries)])
    split_points, estimated = intervals.cuts(intervals.least_capacity())
    assert (
        not estimated
        and split_points == sorted(split_points)
        and set(split_points) <= set(boundaries)
    )
    min_capacity = min(
        map(max_shard_size, combinations_with_replacement(boundaries, n_shards - 1))
    )
    assert max_shard_size(split_points) == intervals.least_capacity() == min_capacity


def test_shard_assignment_is_independent_of_page_size(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (n, f"text {rng.randrange(2500)}", int(rng.lognormvariate(5, 1)))
        for n in range(3000)
    ]
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 10**6)
    single_page_result = shard(spark, rows, 8).collect()
    monkeypatch.setattr(sharding, "_GROUPS_PER_PAGE", 2)
    assert to_multiset(shard(spark, rows[::-1], 8).collect()) == to_multiset(
        single_page_result
    )
    sizes = loads(single_page_result)
    assert len(sizes) == 8 and max(sizes.values()) < 1.05 * min(sizes.values())


def test_skewed_group_leaves_other_shards_balanced(spark):
    rows = [(n, "copy" if n % 3 == 0 else f"text {n}", 10) for n in range(1500)]
    sizes = sorted(loads(shard(spark, rows, 12).collect()).values())
    assert len(sizes) == 12 and sizes[-1] == 5000 and sizes[-2] <= 2 * 10_000 / 11


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None),
        (2, None, 0),
        (None, "", -5),
        (3, "twice", 4),
        (3, "twice", 4),
        (4, "x" * 10**6, 10**6),
    ]
    sharded_df = shard(spark, rows, 24)
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "size",
        "shard",
        "_cell",
        "first_row",
        "slot",
    ]
    result = sharded_df.collect()
    assert to_multiset(row[:3] for row in result) == to_multiset(rows)
    assert sorted(loads(result).values()) == [1, 2, 8, 10**6]
    assert shard(spark, [], 24).count() == 0


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    write_shards(
        shard(spark, [(n, f"text {n}", 1) for n in range(60)], 3), str(tmp_path / "out")
    )
    for shard_id in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard_id}").glob("*.parquet"))
        slots = [
            row.slot
            for file in files
            for row in spark.read.parquet(str(file)).collect()
        ]
        assert slots == list(range(20))
