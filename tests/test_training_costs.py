"""Tests for the cost of a pass over the training data. All rows are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler

from hangarworks.model import logistic, tree_blocks
from hangarworks.model.boosted import BoostedModel, fit_boosted
from hangarworks.model.encoding import repartition_evenly, learn_encoding
from hangarworks.operators.frames import with_sql_columns
from hangarworks.operators.lineage import materialize
from hangarworks.plans import training
from hangarworks.session import MIN_SLICE_ROWS_SETTING, temporary_settings
from tests.support import assert_same_rows, count_shuffled_rows, collect_sorted_tuples

N_TAILS = 499


@pytest.fixture
def train(spark):
    """Yield enough training rows for many partitions, skewed so one aircraft has a third of them."""
    cluster_settings = {
        MIN_SLICE_ROWS_SETTING: "10",
        "spark.sql.shuffle.partitions": "100",
    }
    with temporary_settings(spark, cluster_settings):
        yield spark.range(15_000).selectExpr(
            "concat('E', id) AS event_id",
            f"IF(id % 3 = 0, 'busy', concat('T', id % {N_TAILS})) AS aircraft_tail",
            "'actuator' AS component_class",
            "'NTH' AS base_code",
            "'AOG' AS priority_code",
            "3 AS month",
            "double(id % 17) AS component_age_hours",
            "double(id % 23) AS hours_since_overhaul",
            "id % 5 AS prior_event_count",
            "int(pmod(hash(id), 4) = 0) AS exceeds_48h",
        )


def test_logistic_pass_shuffles_each_aircraft_once_from_balanced_partitions(
    spark, train, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        logistic, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    model = logistic.fit_logistic(train, learn_encoding(train))
    design_df, first_pass_df, *_ = captured_dfs
    partition_sizes = collect_sorted_tuples(
        design_df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    assert count_shuffled_rows(first_pass_df, "aircraft_tail") <= N_TAILS + 2 * len(
        partition_sizes
    )
    assert max(size for _, size in partition_sizes) < 2 * 15_000 / len(partition_sizes)
    expected_counts = collect_sorted_tuples(train.groupBy("aircraft_tail").count())
    assert (
        collect_sorted_tuples(model.tail_terms, "aircraft_tail", "n_rows")
        == expected_counts
    )


def test_repartition_uses_one_partition_per_core_up_to_row_limit(
    spark, train, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    encoding = learn_encoding(train)
    assert repartition_evenly(train, encoding).rdd.getNumPartitions() == cores
    monkeypatch.setattr("hangarworks.model.encoding._MAX_PART_ROWS", 10_000 // cores)
    assert repartition_evenly(train, encoding).rdd.getNumPartitions() == 2 * cores


@pytest.mark.parametrize("where", ["true", "event_id LIKE '%00'"])
def test_block_boosting_on_large_input_matches_spark_ml(
    spark, train, tmp_path, monkeypatch, where
):
    features_df = with_sql_columns(
        train.filter(where),
        month="1 + pmod(hash(event_id, 1), 12)",
        base_code="concat('B', pmod(hash(event_id, 2), 5))",
        component_age_hours="nullif(pmod(hash(event_id, 3), 900), 7) / 3",
    )
    positive_pct_sql = "month % 5 * 6 + coalesce(component_age_hours, 0) / 9 + IF(base_code = 'B3', 20, 0)"
    labeled_df = materialize(
        with_sql_columns(
            features_df,
            exceeds_48h=f"int(pmod(hash(event_id), 100) < {positive_pct_sql})",
        )
    )
    encoding = learn_encoding(labeled_df)
    reference_model = fit_boosted(labeled_df, encoding, maxIter=7, subsamplingRate=1.0)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("passed over single rows")
    )
    with temporary_settings(spark, {MIN_SLICE_ROWS_SETTING: "1"}):
        fit_boosted(labeled_df, encoding, maxIter=7).save(str(tmp_path))
    model = BoostedModel.load(spark, str(tmp_path))
    assert model.trees.treeWeights == reference_model.trees.treeWeights
    assert model.global_drivers() == reference_model.global_drivers()
    assert_same_rows(
        *(
            collect_sorted_tuples(x.score(labeled_df), "event_id", "risk_score")
            for x in (model, reference_model)
        )
    )


def test_boosting_on_large_input_skips_per_row_vector_assembly(train, monkeypatch):
    monkeypatch.setattr(
        VectorAssembler, "transform", lambda *_: pytest.fail("built vectors")
    )
    labeled_df = with_sql_columns(train, exceeds_48h="int(hours_since_overhaul > 15)")
    model = fit_boosted(labeled_df, learn_encoding(labeled_df), maxIter=1, maxDepth=1)
    assert model.global_drivers()[0] == ("hours_since_overhaul", 1.0)


def test_histograms_below_root_aggregate_only_the_smaller_child(spark, monkeypatch):
    n_rows_summed = spark.sparkContext.accumulator(0)
    original_sums = tree_blocks._sums

    def sum_and_count_rows(*args):
        for histograms in original_sums(*args):
            n_rows_summed.add(int(histograms[0, :, 0].sum()))
            yield histograms

    monkeypatch.setattr(tree_blocks, "_sums", sum_and_count_rows)
    labeled_df = spark.range(1000).selectExpr(
        "id % 10 AS a", "id % 7 AS b", "int(id % 3 = 0) AS label"
    )
    blocks = tree_blocks.TreeBlocks(labeled_df, [np.arange(9), np.arange(6)])
    splits = {1: (0, np.arange(10) != 4)}
    blocks.sums({}, 0)
    histograms = blocks.sums(splits, 1)
    blocks.close()
    expected = np.zeros_like(histograms)
    for *bins, label in labeled_df.collect():
        for feature_index, bin_index in enumerate(bins):
            expected[:, int(bins[0] != 4), feature_index, bin_index, label] += (
                1,
                2 * label - 1,
            )
    assert np.array_equal(histograms, expected)
    assert n_rows_summed.value == 1000 + 100
