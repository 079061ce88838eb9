"""Columnar blocks of training data and distributed histogram aggregation over them.

A block holds arrays for about ten thousand rows: each feature's bin index, the label, and the
current ensemble's margin. This takes 17 bytes per row and avoids per-row object overhead.
"""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from hangarworks.operators.lineage import materialize

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 5
_TREES_PER_UPDATE = 5

# Node IDs use binary heap indexing: the root is 1, and node n has children 2n and 2n + 1.
# A split is a feature index and a boolean mask of the bins that go to the right child.
NodeSplits = Mapping[int, tuple[int, np.ndarray]]
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


class TreeBlocks:
    """Binned training data cached on executors. Input columns are the features, then the label."""

    def __init__(self, rows: DataFrame, bin_edges: Sequence[np.ndarray]):
        self._sizes = [len(feature_edges) + 1 for feature_edges in bin_edges]
        dtype = np.min_scalar_type(max(self._sizes))
        packed_df = materialize(
            rows.mapInArrow(partial(_pack_blocks, bin_edges, dtype), "block binary")
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        blocks = packed_df.coalesce(parallelism).rdd.map(
            partial(_unpack_block, len(bin_edges), dtype)
        )
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._pending: list[tuple[NodeSplits, np.ndarray]] = []
        self._has_trees = False
        self._levels: list[np.ndarray] = []

    def sums(self, splits: NodeSplits, depth: int) -> np.ndarray:
        """Compute count and target-sum histograms at `depth`, by node, feature, bin and label.

        The first tree's target is the label as -1 or 1. Later trees use the negative gradient of
        the log loss.

        Depths must be requested in order for each tree. Only the smaller child of each split is
        aggregated; its sibling is derived by histogram subtraction from the parent. Root counts
        are the same for every tree, so they are computed once.
        """
        smaller_children = (
            _find_smaller_children(self._levels[depth - 1], splits) if depth else None
        )
        compute_counts = depth > 0 or not self._levels
        aggregate_partition = partial(
            _sums,
            self._sizes,
            self._pending,
            self._has_trees,
            splits,
            depth,
            smaller_children,
            compute_counts,
        )
        histograms = self._cached[-1].mapPartitions(aggregate_partition).reduce(np.add)
        while len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        if not compute_counts:
            histograms[0] = self._levels[0][0]
        for child in (node_id - 2**depth for node_id in smaller_children or ()):
            sibling_histogram = (
                self._levels[depth - 1][:, child // 2] - histograms[:, child]
            )
            # Zero out empty bins so floating-point error cannot break ties between equal splits.
            histograms[:, child ^ 1] = np.where(
                sibling_histogram[0] > 0, sibling_histogram, 0
            )
        self._levels[depth:] = [histograms]
        return histograms

    def add_tree(self, splits: NodeSplits, node_values: np.ndarray) -> None:
        """Add each row's leaf value to its margin. Cached blocks are updated every few trees."""
        self._has_trees = True
        self._pending.append((splits, node_values))
        if len(self._pending) == _TREES_PER_UPDATE:
            blocks = self._cached[-1].map(partial(_update_margins, self._pending))
            self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._pending = []

    def close(self) -> None:
        """Unpersist all cached blocks."""
        while self._cached:
            self._cached.pop().unpersist()


def _pack_blocks(
    bin_edges: Sequence[np.ndarray], kind: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for group in batched(batches, _BATCHES_PER_BLOCK):
        *features, labels = (
            column.to_numpy() for column in pa.Table.from_batches(group).columns
        )
        block = np.array([*map(np.searchsorted, bin_edges, features), labels], kind)
        yield pa.record_batch({"block": [block.tobytes()]})


def _unpack_block(n_features: int, kind: np.dtype, row: tuple[bytes]) -> Block:
    columns = np.frombuffer(row[0], kind).reshape(n_features + 1, -1)
    return columns[:-1], columns[-1], np.zeros(columns.shape[1])


def _find_smaller_children(histograms: np.ndarray, splits: NodeSplits) -> list[int]:
    """Return the ID of the child with fewer rows for each split at the histograms' depth."""
    child_ids = []
    for node_id, counts in enumerate(histograms[0].sum(-1), histograms.shape[1]):
        if node_id in splits:
            feature, goes_right = splits[node_id]
            bin_counts = counts[feature, : len(goes_right)]
            child_ids.append(
                2 * node_id + int(2 * bin_counts[goes_right].sum() < bin_counts.sum())
            )
    return child_ids


def _assign_rows_to_nodes(bins: np.ndarray, splits: NodeSplits) -> np.ndarray:
    """Return the ID of the leaf node that each row reaches.

    Comparing against the few bins where a split's mask flips is faster than indexing the mask.
    """
    node_ids = np.ones(
        bins.shape[1], np.min_scalar_type(2 * max(splits, default=0) + 1)
    )
    for node_id, (feature, goes_right) in sorted(splits.items()):
        is_right = np.full(len(node_ids), goes_right[0])
        for boundary in np.flatnonzero(goes_right[:-1] != goes_right[1:]).tolist():
            is_right ^= bins[feature] > boundary
        node_ids += (node_ids == node_id) * (node_ids + is_right)
    return node_ids


def _update_margins(
    trees: Iterable[tuple[NodeSplits, np.ndarray]], block: Block
) -> Block:
    bins, labels, margins = block
    for splits, node_values in trees:
        margins = margins + node_values.take(_assign_rows_to_nodes(bins, splits))
    return bins, labels, margins


def _sums(
    n_bins: Sequence[int],
    pending_trees: Sequence[tuple[NodeSplits, np.ndarray]],
    has_trees: bool,
    splits: NodeSplits,
    depth: int,
    selected_nodes: Sequence[int] | None,
    compute_counts: bool,
    blocks: Iterable[Block],
) -> Iterator[np.ndarray]:
    """Compute `TreeBlocks.sums` for one partition, pairing features to halve the work."""
    n_nodes = 2**depth
    feature_pairs = [
        (feature, len(n_bins) - 1 - feature)
        for feature in range((len(n_bins) + 1) // 2)
    ]
    joint_histograms = {
        (a, b): np.zeros((2, 2 * n_nodes, 2, n_bins[a], n_bins[b]))
        for a, b in feature_pairs
    }
    for block in blocks:
        node_ids = _assign_rows_to_nodes(block[0], splits)
        if selected_nodes is not None:
            row_indices = np.flatnonzero(
                np.any([node_ids == node_id for node_id in selected_nodes], axis=0)
            )
            node_ids, *block = (
                array.take(row_indices, axis=-1) for array in (node_ids, *block)
            )
        bins, labels, margins = _update_margins(pending_trees, block)
        signs = 2.0 * labels - 1
        targets = 4 * signs / (1 + np.exp(2 * signs * margins)) if has_trees else signs
        group_ids = 2 * node_ids.astype(np.int32) + labels
        for (a, b), joint_histogram in joint_histograms.items():
            flat_indices = (
                (group_ids * n_bins[a] + bins[a]) * n_bins[b] + bins[b]
            ).astype(np.intp)
            counts, target_sums = joint_histogram.reshape(2, -1)
            if compute_counts:
                counts += np.bincount(flat_indices, minlength=counts.size)
            target_sums += np.bincount(flat_indices, targets, target_sums.size)
    histograms = np.zeros((2, n_nodes, len(n_bins), max(n_bins), 2))
    for (a, b), joint_histogram in joint_histograms.items():
        histograms[:, :, a, : n_bins[a]] = np.einsum(
            "splab->spal", joint_histogram[:, n_nodes:]
        )
        histograms[:, :, b, : n_bins[b]] = np.einsum(
            "splab->spbl", joint_histogram[:, n_nodes:]
        )
    yield histograms
