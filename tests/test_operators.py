"""Operator tests against brute force on skewed data, where one key has at least 1/3 of the rows."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from hangarworks.operators.dedupe import deduplicate_by_key
from hangarworks.operators.frames import with_sql_columns, create_literal_df
from hangarworks.operators.lineage import materialize, get_checkpoint_dir
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.ordered import (
    compute_percentile_ranks,
    with_row_numbers,
    with_running_totals,
    with_previous_value,
)
from hangarworks.operators.quantiles import exact_quantiles
from hangarworks.operators.sampling import weighted_sample
from hangarworks.operators.weibull import fit_weibull
from hangarworks.session import temporary_settings
from tests.support import assert_same_rows, get_executed_plan, collect_sorted_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def frame(spark, rows, **schema):
    return materialize(
        create_literal_df(
            spark, schema, (dict(zip(schema, r)) for r in rows)
        ).repartition(5)
    )


def get_max_task_share(df):
    """Return the fraction of rows in the largest output partition."""
    partition_sizes = Counter(
        row.task for row in with_sql_columns(df, task="spark_partition_id()").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_size(request):
    if request.param == "sliced groups":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def skewed(spark):
    """A DataFrame where half the rows are exact duplicates with key 0 and 10% have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 301 END"
    return spark.range(0, 20_000, 1, 32).selectExpr(
        f"{key_expr} AS key", "IF(id % 2 = 0, 0, id) AS n"
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_running_totals_match_sequential_sum(spark, either_size):
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", None, "it's \\ ${odd}", *"abcdef"]
    rows = [
        (rng.choice(groups), rng.choice([0.0, 0.1, rng.random()]), f"🔧{n}", n % 7)
        for n in range(900)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1], r[2])), lambda r: r[0]
    ):
        group = list(group)
        running_totals = list(accumulate(row[3] for row in group))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group, running_totals)
        ]
    input_df = frame(spark, rows, team="string", score="double", id="string", x="int")
    assert_same_rows(
        with_running_totals(input_df, ["-score", "id"], {"x": "x"}, ["team"]).collect(),
        expected,
    )


def test_row_numbering_spreads_hot_key_across_partitions(spark, as_if_large):
    df = spark.range(20_000).selectExpr(
        "IF(id % 10 < 7, 0, id) AS key", "0 AS tie", "id"
    )
    with temporary_settings(spark, NO_COALESCE_CONF):
        assert get_max_task_share(with_row_numbers(df, ["tie", "id"], ["key"])) < 0.3


def test_row_numbering_handles_empty_input(spark, either_size):
    assert with_row_numbers(spark.range(0), ["id"]).collect() == []


def test_percentile_ranks_average_ties(spark, either_size):
    values = pd.Series([0.5] * 200 + [n % 150 / 149 for n in range(400)])
    ranks = compute_percentile_ranks(frame(spark, zip(values), x="double"), "x")
    assert_same_rows(ranks.collect(), set(zip(values, values.rank(pct=True))))


def test_exact_quantiles_match_numpy_interpolation(spark, either_size):
    rng = random.Random(2)
    groups = {
        "one": [4.0],
        "two": [1.0, 2.0],
        "hot": [rng.choice([3.0, rng.random() * 9]) for _ in range(600)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {"least": 0.0, "median": 0.5, "p90": 0.9, "most": 1.0}
    quantiles_df = exact_quantiles(
        frame(spark, rows, team="string", x="double"), "x", probabilities, ["team"]
    )
    expected = [
        (k, len(v), *np.quantile(v, list(probabilities.values())).tolist())
        for k, v in groups.items()
    ]
    assert_same_rows(quantiles_df.collect(), expected)


def test_previous_value_carries_across_day_boundaries(spark):
    rng = random.Random(3)
    sort_keys = sorted(
        {(rng.choice("aab"), rng.randrange(600), rng.randrange(2)) for _ in range(150)}
    )
    rows = [
        (key, datetime(2024, 3, 1) + timedelta(hours=h), tiebreaker, n)
        for n, (key, h, tiebreaker) in enumerate(sort_keys)
    ]
    input_df = frame(
        spark, rows, key="string", moment="timestamp_ntz", tie="int", n="int"
    )
    lagged_df = with_previous_value(
        input_df, "n", by="key", time="moment", then=["tie"]
    )
    expected = [
        (n, n - 1 if n and rows[n - 1][0] == key else None) for key, _, _, n in rows
    ]
    assert collect_sorted_tuples(lagged_df, "n", "previous_n") == expected


def test_deduplication_ranks_nulls_lowest_and_uses_partial_aggregation(spark):
    rows = [
        ("k", None, "z"),
        ("k", 1, None),
        ("k", 1, "a"),
        ("k", 1, "a"),
        ("j", None, None),
    ]
    deduplicated_df = deduplicate_by_key(
        frame(spark, rows, key="string", a="int", b="string"), "key"
    )
    assert collect_sorted_tuples(deduplicated_df) == [("j", None, None), ("k", 1, "a")]
    assert "partial_max" in get_executed_plan(deduplicated_df)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(200).selectExpr("id AS key", "string(id) AS name")
    joined_df = join_lookup(skewed, lookup_df, "key", how)
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_exact_duplicates_across_partitions(
    spark, skewed, as_if_large
):
    lookup_df = spark.range(200).selectExpr("id AS key", "string(id) AS name")
    with temporary_settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_task_share(join_lookup(skewed, lookup_df, "key", like=skewed)) < 0.3
        )


def test_small_lookup_is_broadcast_without_shuffle(spark, skewed):
    plan = get_executed_plan(
        join_lookup(skewed, spark.range(200).selectExpr("id AS key", "1 AS one"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def fit_reference_weibull(failure_times, censored_times=()):
    lifetimes = np.array([*failure_times, *censored_times])
    log_ratios = np.log(lifetimes) - np.log(lifetimes.max())
    low, high = 1e-4, 1e9
    for _ in range(200):
        shape = math.sqrt(low * high)
        weighted_mean = np.average(log_ratios, weights=np.exp(shape * log_ratios))
        gradient = 1 / shape + log_ratios[: len(failure_times)].mean() - weighted_mean
        low, high = (shape, high) if gradient > 0 else (low, shape)
    return shape, lifetimes.max() * (
        np.exp(shape * log_ratios).sum() / len(failure_times)
    ) ** (1 / shape)


def test_weibull_fit_matches_maximum_likelihood_reference(spark):
    rng = np.random.default_rng(4)
    samples = {
        "infant": (500 * rng.weibull(0.3, 400), []),
        "worn": (1e6 * rng.weibull(40, 400), []),
        "narrow": (1000 + rng.random(50) / 10, []),
        "one early": ([1e-6, *[700.0] * 300], []),
        "one late": ([1e12, *rng.uniform(1, 2, 300)], []),
        "two values": ([1.0, 2.0] * 5, []),
        "censored": (900 * rng.weibull(2, 30), rng.uniform(1, 5000, 500)),
    }
    unfittable_samples = {
        "few": (range(1, 10), [5.0] * 20),
        "equal": ([3.0] * 20, [9.0]),
        "none": ([], [1.0]),
    }
    rows = [
        (name, float(hours), failed)
        for name, sample in (samples | unfittable_samples).items()
        for failed, lifetimes in zip([True, False], sample)
        for hours in lifetimes
    ]
    lifetimes_df = frame(spark, rows, name="string", hours="double", ended="boolean")
    expected = [
        (name, *map(len, sample), *fit_reference_weibull(*sample))
        for name, sample in samples.items()
    ]
    expected += [
        (name, *map(len, sample), None, None)
        for name, sample in unfittable_samples.items()
    ]
    assert_same_rows(
        fit_weibull(lifetimes_df, ["name"], failed="ended").collect(), expected
    )


def test_weighted_sample_respects_weights_regardless_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id % 2 = 0, 3D, 1D) AS w")

    def draw_sample(source_df, size, seed=1):
        return collect_sorted_tuples(
            weighted_sample(
                source_df, size, key="id", weight="w", total_weight=40_000, seed=seed
            )
        )

    sample = draw_sample(df, 4_000)
    threshold = min(
        np.linspace(0, 1, 10_000),
        key=lambda t: abs(math.exp(-3 * t) + math.exp(-t) - 1.6),
    )
    n_high_weight = sum(weight == 3 for _, weight in sample)
    assert len(set(sample)) == 4_000
    assert n_high_weight == pytest.approx(10_000 * -math.expm1(-3 * threshold), abs=120)
    assert (
        sample
        == draw_sample(df.repartition(7), 4_000)
        != draw_sample(df, 4_000, seed=2)
    )
    assert set(draw_sample(df, 50)) < set(sample)


def test_weighted_sample_returns_requested_size_when_one_weight_dominates(spark):
    df = spark.range(100).selectExpr("id", "IF(id = 0, 1e9, 1D) AS w")
    assert (
        weighted_sample(df, 60, key="id", weight="w", total_weight=1e9, seed=1).count()
        == 60
    )
