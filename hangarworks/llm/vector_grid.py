"""Distributed top-k vector search over the cross product of query blocks and vector shards.

Neither side is broadcast. Each task processes one shard and one block and emits `k` rows per query.
"""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from hangarworks.llm.batches import run_offsets
from hangarworks.operators.lineage import materialize_with_metrics

# Target number of vector components per shard or block (16 MiB as doubles).
SHARD_VALUES = 1 << 21

# Widen bounds by this fraction of the product of the norms, so rounding never prunes a match.
ROUNDING_TOLERANCE = 1e-9

_QUERY_BATCH_SIZE = 1024
_SCORING_BATCH_VALUES = 1 << 19
_LONG = np.iinfo(np.int64)


class TopKMatches:
    """Running top-k matches by inner product for a batch of queries against one shard.

    The shard is sorted by id, so ties are broken by the lower row index. `floor` is the minimum
    score a new candidate needs to enter each query's top k.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        ids: np.ndarray,
        shard: np.ndarray,
        k: int,
    ):
        self.query_ids, self.queries = query_ids, queries
        self.ids, self.shard, self.k = ids, shard, k
        self.is_integral = shard.dtype == np.int64
        self.rows = np.full((len(queries), k), len(ids))
        self.scores = np.full(
            (len(queries), k), _LONG.min if self.is_integral else -np.inf
        )
        self.floor = np.full(len(queries), -np.inf)

    def consider(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score candidate (query, row) pairs exactly and update the top k, skipping self-matches."""
        not_self = self.query_ids[query_idx] != self.ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        step = max(1, _SCORING_BATCH_VALUES // self.shard.shape[1])
        for start in range(0, len(row_idx), step):
            self._keep_best(
                query_idx[start : start + step], row_idx[start : start + step]
            )

    def table(self) -> pa.Table:
        query_idx, ranks = np.nonzero(self.rows < len(self.ids))
        columns = self.query_ids[query_idx], self.ids[self.rows[query_idx, ranks]]
        return pa.table(
            [*columns, self.scores[query_idx, ranks]], ["query_id", "vec_id", "score"]
        )

    def _keep_best(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        affected = np.flatnonzero(np.bincount(query_idx))
        scores = np.append(
            self.scores[affected],
            self._score(self.queries[query_idx], self.shard[row_idx]),
        )
        row_idx = np.append(self.rows[affected], row_idx)
        query_idx = np.append(np.repeat(affected, self.k), query_idx)
        order = np.lexsort((-row_idx, scores, -query_idx))[::-1]
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(self.k)]
        self.rows[affected], self.scores[affected] = row_idx[top_k], scores[top_k]
        kth = top_k[:, -1]
        is_full = row_idx[kth] < len(self.ids)
        if self.is_integral:
            is_full &= scores[kth] > _LONG.min
        self.floor[affected] = np.where(is_full, scores[kth], -np.inf)

    def _score(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute inner products in a fixed summation order, so equal vectors tie across shards."""
        scores = np.cumsum(left * right, axis=1)[:, -1]
        if self.is_integral:
            approx = np.einsum("ij,ij->i", left, right, dtype=float, casting="unsafe")
            scores[approx >= _LONG.max], scores[approx <= _LONG.min] = (
                _LONG.max,
                _LONG.min,
            )
        return scores


class ShardIndex(Protocol):
    def search(self, queries: np.ndarray, matches: TopKMatches) -> None:
        """Pass every candidate that the index cannot prune to `matches.consider`."""


def select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    """Select `id` and `vector` from rows with a non-null id and only finite components."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast(f"array<{element_type}>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return vectors.filter(F.col("id").isNotNull() & is_finite)


def has_integer_elements(df: DataFrame, vector_column: str) -> bool:
    return isinstance(
        df.select(vector_column).schema[0].dataType.elementType, IntegralType
    )


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    build_index: Callable[[np.ndarray], ShardIndex],
    shard_values: int,
) -> DataFrame:
    """Return each query's top `k` matches across shards: `query_id`, `rank`, `vec_id`, `score`."""
    if k < 1:
        raise ValueError("k must be at least 1.")
    element_type = vectors.schema["vector"].dataType.elementType.simpleString()
    deduped_queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    shards, n_shards = _partition_round_robin(vectors, "shard", shard_values)
    blocks, n_blocks = _partition_round_robin(deduped_queries, "block", shard_values)

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return _search_cell(shard.sort_by("id"), block, k, build_index)

    candidates = (
        shards.withColumn("block", _explode_range(n_blocks))
        .groupBy("shard", "block")
        .cogroup(
            blocks.withColumn("shard", _explode_range(n_shards)).groupBy(
                "shard", "block"
            )
        )
        .applyInArrow(search, f"query_id long, vec_id long, score {element_type}")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _partition_round_robin(
    vectors: DataFrame, column: str, n_values: int
) -> tuple[DataFrame, int]:
    """Assign rows, duplicates included, round-robin to partitions of ~`n_values` components."""
    row_id = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    numbered, metrics = materialize_with_metrics(
        vectors.withColumn(column, row_id), n_values="sum(size(vector) + 1L)"
    )
    n_partitions = math.ceil((metrics["n_values"] or 1) / n_values)
    return (
        numbered.withColumn(column, F.pmod(column, F.lit(n_partitions)).cast("int")),
        n_partitions,
    )


def _explode_range(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def _search_cell(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    build_index: Callable[[np.ndarray], ShardIndex],
) -> pa.Table:
    vectors, queries = _to_padded_matrices(
        shard["vector"].combine_chunks(), block["vector"].combine_chunks()
    )
    ids = shard["id"].to_numpy()
    query_ids = block["id"].to_numpy()
    if not len(ids) or not len(query_ids):
        return TopKMatches(query_ids, queries, ids, vectors, k).table()
    index = build_index(vectors.astype(float, copy=False))
    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        matches = TopKMatches(
            query_ids[batch_slice], queries[batch_slice], ids, vectors, k
        )
        index.search(queries[batch_slice].astype(float), matches)
        results.append(matches.table())
    return pa.concat_tables(results)


def _to_padded_matrices(*columns: pa.ListArray) -> list[np.ndarray]:
    """Convert list columns to matrices of equal width, right-padding shorter vectors with zeros."""
    lengths = [column.value_lengths().to_numpy() for column in columns]
    width = max(vector_lengths.max(initial=1) for vector_lengths in lengths)
    matrices = []
    for column, vector_lengths in zip(columns, lengths):
        values = column.flatten().to_numpy()
        matrix = np.zeros((len(column), width), values.dtype)
        matrix[np.arange(width) < vector_lengths[:, None]] = values
        matrices.append(matrix)
    return matrices
