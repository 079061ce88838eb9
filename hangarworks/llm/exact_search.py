"""Exact top-k inner product search using norm sorting and SVD-based pruning (Li et al., 2017)."""

import numpy as np
from pyspark.sql import DataFrame

from hangarworks.llm.vector_grid import (
    ROUNDING_TOLERANCE,
    SHARD_VALUES,
    TopKMatches,
    has_integer_elements,
    search_shards,
    select_valid_vectors,
)

_MAX_STEP = 1024


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    head_energy: float = 0.9,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, `vec_id`, `score`.

    If both inputs have integer elements, scores are exact longs that saturate on overflow;
    otherwise they are doubles. `head_energy` is the fraction of a shard's squared norm covered by
    the partial inner products. Neither it nor `shard_values` affects the result.

    Ties are broken by ascending id, and a query never matches a row with its own id. Rows with a
    null id, a null vector, or a null or non-finite component are dropped. Shorter vectors,
    including empty ones, are zero-padded. Duplicate vectors match separately; queries that share an
    id are deduplicated to the greatest vector. A query with fewer than `k` candidates returns all
    of them, empty input returns no rows, and other columns are ignored.
    """
    is_integral = has_integer_elements(vectors, vector_column) and has_integer_elements(
        queries, vector_column
    )
    element_type = "long" if is_integral else "double"
    return search_shards(
        select_valid_vectors(vectors, id_column, vector_column, element_type),
        select_valid_vectors(queries, id_column, vector_column, element_type),
        k,
        lambda shard: LengthSortedIndex(shard, head_energy),
        shard_values,
    )


class LengthSortedIndex:
    """A shard sorted by descending norm and rotated to concentrate energy in leading components."""

    def __init__(self, shard: np.ndarray, head_energy: float):
        norms = np.linalg.norm(shard, axis=1)
        self.order = np.argsort(-norms, kind="stable")
        self.lengths = norms[self.order]
        # The Gram matrix has the shard's right singular vectors, and its squared singular values.
        self.rotation, energies, _ = np.linalg.svd(shard.T @ shard, hermitian=True)
        self.n_head = 1 + np.searchsorted(
            np.cumsum(energies), head_energy * energies.sum()
        )
        self.bounding = self._head_and_residual(shard[self.order])

    def search(self, queries: np.ndarray, top_k: TopKMatches) -> None:
        """Scan by descending norm in growing batches, pruning queries whose top k is final."""
        query_norms = np.linalg.norm(queries, axis=1)
        reduced_queries = self._head_and_residual(queries)
        active = np.arange(len(queries))
        start = 0
        while start < len(self.order) and len(active):
            stop = start + min(_MAX_STEP, max(start, top_k.k + 1))
            norm_bounds = query_norms * self.lengths[start]
            thresholds = top_k.floor - ROUNDING_TOLERANCE * norm_bounds
            active = active[norm_bounds[active] >= thresholds[active]]
            upper_bounds = reduced_queries[active] @ self.bounding[start:stop].T
            query_indices, row_indices = np.nonzero(
                upper_bounds >= thresholds[active, None]
            )
            top_k.consider(active[query_indices], self.order[start + row_indices])
            start = stop

    def _head_and_residual(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leading rotated components, followed by its residual norm.

        The dot product of two such rows is the partial inner product plus the Cauchy-Schwarz bound
        on the remaining components.
        """
        rotated = vectors @ self.rotation
        residual = np.linalg.norm(rotated[:, self.n_head :], axis=1)
        return np.column_stack([rotated[:, : self.n_head], residual])
