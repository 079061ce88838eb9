"""Histogram-based `GBTClassifier` training for large datasets.

Each level of each tree needs a full pass over the training data, for which Spark ML caches several
objects per row. Here each pass is one Spark aggregation over `TreeBlocks`, and only the histograms
are collected. Binning, splits and leaf values follow Spark ML's rules to produce the same model.
"""

import json
import sys
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from hangarworks.model.encoding import Encoding
from hangarworks.model.tree_blocks import NodeSplits, TreeBlocks
from hangarworks.operators.frames import create_literal_df
from hangarworks.sources import files

SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "stepSize",
    "seed",
}

# Sample size for computing bin edges, matching Spark ML. The trees are trained on all rows.
_EDGE_SAMPLE_ROWS = 10_000

_TREE_COLUMNS = {"treeID": "int", "metadata": "string", "weights": "double"}
_NODE_COLUMNS = {
    "treeID": "int",
    "nodeData": """struct<id int, prediction double, impurity double, impurityStats array<double>,
        rawCount bigint, gain double, leftChild int, rightChild int, split struct<featureIndex int,
        leftCategoriesOrThreshold array<double>, numCategories int>>""",
}


@dataclass(frozen=True)
class _FeatureBins:
    """The upper edges of all bins except the last. A categorical feature has one bin per level."""

    edges: np.ndarray
    is_coded: bool


@dataclass
class _Node:
    """A tree node's row count, total weight, weighted target sum and optional split."""

    n_rows: float
    weight: float
    total: float
    gain: float = 0.0
    fork: tuple[int, np.ndarray] | None = None


type _Tree = dict[int, _Node]


def fit_in_blocks(
    estimator: GBTClassifier,
    train_df: DataFrame,
    feature_columns: Sequence[str],
    encoding: Encoding,
) -> GBTClassificationModel:
    """Fit a model equivalent to `estimator.fit` on the assembled `feature_columns`.

    `train_df` should be materialized and weighted with the encoding's class weights. Only the
    estimator's `SUPPORTED_PARAMS` and column names are used; other params are ignored.
    """
    attributes = (
        train_df.schema[name].metadata.get("ml_attr", {}) for name in feature_columns
    )
    n_levels = {n: x["num_vals"] for n, x in enumerate(attributes) if "num_vals" in x}
    n_bins = min(estimator.getMaxBins(), encoding.n_rows)
    n_sampled = min(max(n_bins**2, _EDGE_SAMPLE_ROWS), encoding.n_rows)
    sample_df = _sample_like_spark_ml(
        train_df, n_sampled / encoding.n_rows, estimator.getSeed()
    )
    *sampled_features, weights = np.array(
        sample_df.select(*feature_columns, estimator.getWeightCol()).collect()
    ).T
    feature_bins = [
        (
            _FeatureBins(np.arange(n_levels[n] - 1), True)
            if n in n_levels
            else _FeatureBins(
                _compute_bin_edges(values, weights, n_sampled, n_bins), False
            )
        )
        for n, values in enumerate(sampled_features)
    ]

    trees = []
    tree_weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    labelled_df = train_df.select(*feature_columns, estimator.getLabelCol())
    with closing(TreeBlocks(labelled_df, [x.edges for x in feature_bins])) as blocks:
        for tree_weight in tree_weights:
            tree = _grow_tree(
                blocks, feature_bins, np.array(encoding.class_weights), estimator
            )
            values = np.zeros(max(tree) + 1)
            values[list(tree)] = [node.total / node.weight for node in tree.values()]
            blocks.add_tree(_get_node_splits(tree), tree_weight * values)
            trees.append(tree)
    return _to_spark_model(
        train_df.sparkSession, estimator, feature_bins, trees, tree_weights
    )


def _sample_like_spark_ml(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample the same rows as Spark ML for this seed; `DataFrame.sample` picks different rows."""
    spark = df.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, weights: np.ndarray, total_weight: float, n_bins: int
) -> np.ndarray:
    """Return midpoints that divide a sample into bins of roughly equal weight.

    Any shortfall from `total_weight` is assigned to the value 0.
    """
    values, weights = values[values != 0], weights[values != 0]
    if (missing_weight := total_weight - weights.sum()) > 100 * len(
        values
    ) * sys.float_info.epsilon:
        values = np.append(values, 0.0)
        weights = np.append(weights, missing_weight)
    unique_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse_indices, weights))
    edges, target_weight = [], total_weight / n_bins
    for midpoint, current_weight, next_weight in zip(
        midpoints, cumulative_weights, cumulative_weights[1:]
    ):
        if abs(current_weight - target_weight) < abs(next_weight - target_weight):
            edges.append(midpoint)
            target_weight += total_weight / n_bins
    return np.array(edges)


def _grow_tree(
    blocks: TreeBlocks,
    feature_bins: Sequence[_FeatureBins],
    class_weights: np.ndarray,
    estimator: GBTClassifier,
) -> _Tree:
    """Grow a tree with one pass per level and return its nodes keyed by node ID."""
    tree = {}
    for depth in range(max(1, estimator.getMaxDepth())):
        counts, target_sums = blocks.sums(_get_node_splits(tree), depth)
        level_stats = np.stack(
            [counts.sum(-1), counts @ class_weights, target_sums @ class_weights], -1
        )
        tree.setdefault(1, _Node(*level_stats[0, 0].sum(0)))
        for node_id, node_stats in enumerate(level_stats, 2**depth):
            if node_id not in tree or depth == estimator.getMaxDepth():
                continue
            for gain, split, left, right in _find_best_splits(
                node_stats, feature_bins, estimator.getMinInstancesPerNode()
            ):
                if gain > tree[node_id].gain:
                    tree[node_id].gain, tree[node_id].fork = gain, split
                    tree[2 * node_id], tree[2 * node_id + 1] = _Node(*left), _Node(
                        *right
                    )
        if max(tree) < 2 ** (depth + 1):
            break
    return tree


def _find_best_splits(
    node_stats: np.ndarray, feature_bins: Sequence[_FeatureBins], min_rows: int
) -> Iterator[tuple]:
    """Yield each feature's best split by variance reduction: (gain, split, left stats, right stats)."""
    for feature, bins in enumerate(feature_bins):
        histogram = node_stats[feature, : len(bins.edges) + 1]
        _, bin_weights, bin_sums = histogram.T
        means = np.divide(
            bin_sums,
            bin_weights,
            out=np.full(len(histogram), np.inf),
            where=bin_weights > 0,
        )
        bin_order = (
            np.argsort(means, kind="stable")
            if bins.is_coded
            else np.arange(len(histogram))
        )
        left = np.cumsum(histogram[bin_order], axis=0)
        right = left[-1] - left
        candidates = np.flatnonzero(np.minimum(left[:, 0], right[:, 0]) >= min_rows)
        if len(candidates):
            _, child_weights, child_sums = np.stack(
                [left[candidates], right[candidates]], 1
            ).T
            mean_diffs = (
                child_sums[0] / child_weights[0] - child_sums[1] / child_weights[1]
            )
            gains = child_weights.prod(0) * (mean_diffs / child_weights.sum(0)) ** 2
            best_index = candidates[gains.argmax()]
            yield gains.max(), (feature, np.argsort(bin_order) > best_index), left[
                best_index
            ], right[best_index]


def _get_node_splits(tree: _Tree) -> NodeSplits:
    return {node_id: node.fork for node_id, node in tree.items() if node.fork}


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    feature_bins: Sequence[_FeatureBins],
    trees: Sequence[_Tree],
    tree_weights: Sequence[float],
) -> GBTClassificationModel:
    """Write the trees in Spark ML's persistence format and load them as a native model.

    This lets Spark ML handle scoring, feature importances and storage.
    """
    param_names = {
        *SUPPORTED_PARAMS,
        "featuresCol",
        "labelCol",
        "weightCol",
        "impurity",
    }
    base_metadata = {
        "timestamp": 0,
        "sparkVersion": spark.version,
        "defaultParamMap": {},
    }
    model_metadata = base_metadata | {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel",
        "uid": estimator.uid,
        "paramMap": {name: estimator.getOrDefault(name) for name in param_names},
        "numFeatures": len(feature_bins),
        "numTrees": len(trees),
    }
    tree_metadata = base_metadata | {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "uid": f"{estimator.uid}_tree",
        "paramMap": {},
    }
    tree_rows = (
        {"treeID": n, "metadata": json.dumps(tree_metadata), "weights": x}
        for n, x in enumerate(tree_weights)
    )
    node_rows = (
        {"treeID": n, "nodeData": node}
        for n, tree in enumerate(trees)
        for node in _serialize_nodes(tree, feature_bins)
    )
    folder = files.create_scratch_folder(spark)
    metadata_df = create_literal_df(
        spark, {"value": "string"}, [{"value": json.dumps(model_metadata)}]
    )
    metadata_df.write.text(f"{folder}/metadata")
    create_literal_df(spark, _TREE_COLUMNS, tree_rows).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_literal_df(spark, _NODE_COLUMNS, node_rows).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)


def _serialize_nodes(
    tree: _Tree, feature_bins: Sequence[_FeatureBins]
) -> Iterator[dict]:
    """Yield Spark ML node records. Impurity is NaN because scores and importances do not use it."""
    serialized_ids = {node_id: n for n, node_id in enumerate(sorted(tree))}
    for node_id, node in tree.items():
        feature, split_values, n_levels = -1, [], -1
        if node.fork:
            feature, goes_right = node.fork
            split_values = np.flatnonzero(~goes_right).tolist()
            if feature_bins[feature].is_coded:
                n_levels = len(goes_right)
            else:
                split_values = [feature_bins[feature].edges[split_values[-1]]]
        yield {
            "id": serialized_ids[node_id],
            "prediction": node.total / node.weight,
            "impurity": np.nan,
            "impurityStats": [node.weight, node.total, np.nan],
            "rawCount": int(node.n_rows),
            "gain": node.gain,
            "leftChild": serialized_ids.get(2 * node_id, -1),
            "rightChild": serialized_ids.get(2 * node_id + 1, -1),
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": split_values,
                "numCategories": n_levels,
            },
        }
