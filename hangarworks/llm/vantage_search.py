"""Approximate nearest neighbour search using per-shard vantage-point trees (Yianilos, 1993)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.llm.vector_grid import (
    ROUNDING_TOLERANCE,
    SHARD_VALUES,
    TopKMatches,
    search_shards,
    select_valid_vectors,
)

# A distance is the square root of a rounded difference, so it is less precise than a score.
_DISTANCE_TOLERANCE = 1e-6

# Maximum ratio of the largest to the smallest vector norm in one tree.
_BAND_RATIO = 2


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = 1.1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    leaf_size: int = 256,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return the top `k` inner products found per query: `query_id`, `rank`, `vec_id` and `score`.

    Every row is indexed. A branch is pruned unless the triangle inequality allows it to contain a
    point `relaxation` times closer than the query's k-th best match. A factor of 1 gives an exact
    search, and larger factors trade recall for speed. The factor is not applied to the part of a
    distance caused only by other vectors having larger norms. Scores are always exact, in double
    precision.

    Ties go to the smaller id, and a query never matches a row with its own id. A row is excluded if
    its id is null, its vector is null, empty or zero, or any component is null or non-finite.
    Vectors with fewer dimensions are zero-padded. Duplicate vectors are matched separately; if
    queries share an id, the greatest vector is used. A query with fewer than `k` candidates returns
    them all, empty input gives no rows, and other columns are ignored.
    """
    if relaxation < 1 or leaf_size < 1:
        raise ValueError("relaxation and leaf_size must be at least 1.")
    is_nonzero = F.exists("vector", lambda x: x != 0)
    return search_shards(
        select_valid_vectors(vectors, id_column, vector_column, "double").filter(
            is_nonzero
        ),
        select_valid_vectors(queries, id_column, vector_column, "double").filter(
            is_nonzero
        ),
        k,
        lambda shard: LengthBandIndex(shard, relaxation, leaf_size),
        shard_values,
    )


def recall(approximate_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of matches in `exact_df` found in `approximate_df`; 1 if none exist."""
    join_keys = ["query_id", "vec_id"]
    hits_df = approximate_df.select(*join_keys).distinct().withColumn("hit", F.lit(1))
    joined_df = exact_df.select(*join_keys).join(hits_df, join_keys, "left")
    return joined_df.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


@dataclass
class _Node:
    """A node covering the tree's `order[start:stop]` rows, split by distance from `vantage`."""

    start: int
    stop: int
    vantage: np.ndarray | None = None
    shells: tuple[tuple[float, float, "_Node"], ...] = ()


class LengthBandIndex:
    """A shard index with one tree per band of similar vector norms.

    In a single tree, one vector with a much larger norm would lift all others to nearly the same
    point on the unit sphere.
    """

    def __init__(self, shard: np.ndarray, relaxation: float, leaf_size: int):
        norms = np.linalg.norm(shard, axis=1)
        remaining = np.arange(len(shard))
        self.trees = []
        while len(remaining):
            in_band = norms[remaining] >= norms[remaining].max() / _BAND_RATIO
            self.trees.append(
                VantagePointTree(shard, relaxation, leaf_size, remaining[in_band])
            )
            remaining = remaining[~in_band]

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> None:
        """Search bands in descending norm order, so early scores can prune entire later bands."""
        for tree in self.trees:
            tree.search(queries, top_k)


class VantagePointTree:
    """A vantage-point tree over a shard, or a subset of its `rows`, lifted onto the unit sphere.

    An extra dimension gives all vectors the same norm. A larger inner product then means a smaller
    Euclidean distance, which obeys the triangle inequality (Bachrach et al., 2014). It also leaves
    a smaller-norm vector up to `offset` away from a query in the same direction; relaxation is
    never applied to that part of the distance.
    """

    def __init__(
        self,
        shard: np.ndarray,
        relaxation: float,
        leaf_size: int,
        rows: np.ndarray | None = None,
    ):
        self.rows = np.arange(len(shard)) if rows is None else rows
        vectors = shard[self.rows]
        norms = np.linalg.norm(vectors, axis=1)
        # The norms of very small vectors underflow to zero.
        self.scale = norms.max() or 1.0
        extra_component = np.sqrt(1 - (norms / self.scale) ** 2)
        self.points = np.column_stack([vectors / self.scale, extra_component])
        self.offset = _cosine_to_euclidean(norms.min() / self.scale)
        self.order = np.arange(len(vectors))
        self.relaxation = relaxation
        self.leaf_size = leaf_size
        self.root = self._build(0, len(vectors))

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> None:
        """Scan each query's own leaf for an initial search radius, then all leaves within it."""
        norms = np.linalg.norm(queries, axis=1)
        query_points = np.column_stack(
            [queries / norms[:, None], np.zeros(len(queries))]
        )
        initial_leaf = np.empty(len(queries), int)

        def get_min_cosine(query_indices: np.ndarray) -> np.ndarray:
            return (
                top_k.floor[query_indices] / (norms[query_indices] * self.scale)
                - ROUNDING_TOLERANCE
            )

        def scan_leaf(leaf: _Node, query_indices: np.ndarray) -> None:
            rows = self.order[leaf.start : leaf.stop]
            cosines = query_points[query_indices] @ self.points[rows].T
            query_hits, row_hits = np.nonzero(
                cosines >= get_min_cosine(query_indices)[:, None]
            )
            top_k.consider(query_indices[query_hits], self.rows[rows[row_hits]])

        def descend(node: _Node, query_indices: np.ndarray) -> None:
            if not node.shells:
                initial_leaf[query_indices] = node.start
                scan_leaf(node, query_indices)
            elif len(query_indices):
                (_, radius, inner), (_, _, outer) = node.shells
                is_inside = (
                    _cosine_to_euclidean(query_points[query_indices] @ node.vantage)
                    <= radius
                )
                descend(inner, query_indices[is_inside])
                descend(outer, query_indices[~is_inside])

        def search_subtree(node: _Node, query_indices: np.ndarray) -> None:
            if not node.shells:
                scan_leaf(
                    node, query_indices[initial_leaf[query_indices] != node.start]
                )
            elif len(query_indices):
                distance = _cosine_to_euclidean(
                    query_points[query_indices] @ node.vantage
                )
                for min_radius, max_radius, child in node.shells:
                    lower_bound = (
                        np.maximum(min_radius - distance, distance - max_radius)
                        - _DISTANCE_TOLERANCE
                    )
                    in_radius = self._relaxed(lower_bound) <= _cosine_to_euclidean(
                        get_min_cosine(query_indices)
                    )
                    search_subtree(child, query_indices[in_radius])

        active_queries = np.flatnonzero(get_min_cosine(np.arange(len(queries))) <= 1)
        descend(self.root, active_queries)
        search_subtree(self.root, active_queries)

    def _relaxed(self, lower_bound: np.ndarray) -> np.ndarray:
        """Scale the part of a bound beyond `offset` by `relaxation`. The parts add in quadrature."""
        squared = np.maximum(lower_bound, 0) ** 2
        excess_squared = np.maximum(squared - self.offset**2, 0)
        return np.sqrt(squared + (self.relaxation**2 - 1) * excess_squared)

    def _build(self, start: int, stop: int) -> _Node:
        """Build a subtree, splitting at the median index so that duplicates cannot unbalance it."""
        if stop - start <= self.leaf_size:
            return _Node(start, stop)
        rows = self.order[start:stop]
        # The row farthest from the parent's vantage point lies on the boundary, so it splits well.
        vantage = self.points[rows[-1]]
        distances = _cosine_to_euclidean(self.points[rows] @ vantage)
        rows[:] = rows[np.argsort(distances, kind="stable")]
        distances.sort()
        mid = len(rows) // 2
        inner = distances[0], distances[mid - 1], self._build(start, start + mid)
        outer = distances[mid], distances[-1], self._build(start + mid, stop)
        return _Node(start, stop, vantage, (inner, outer))


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
