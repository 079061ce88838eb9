"""Connected components, computed within a task for small graphs or on Spark for large ones."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.llm.tables import materialize, with_group_totals

# Each edge points from `id` to a smaller or equal id, `leader`.
EDGE_SCHEMA = "id long, leader long"


def find_clusters(
    n: int, is_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield the connected components of size two or more among `n` items.

    `is_adjacent(item, candidates)` must return a boolean mask. Every pair is compared unless it is
    already connected, so `n` near-duplicates take about `n` comparisons.
    """
    unvisited = np.arange(n)
    while len(unvisited) > 1:
        members = [int(unvisited[0])]
        unvisited = unvisited[1:]
        for member in members:
            if not len(unvisited):
                break
            is_neighbour = is_adjacent(member, unvisited)
            if is_neighbour.any():
                members.extend(unvisited[is_neighbour].tolist())
                unvisited = unvisited[~is_neighbour]
        if len(members) > 1:
            yield members


def build_star_edges(groups: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield batches of edges from each id to the minimum id in its group."""
    for batch in batched(groups, 256):
        leaders = np.repeat([ids.min() for ids in batch], [len(ids) for ids in batch])
        yield pa.record_batch({"id": np.concatenate(batch), "leader": leaders})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one edge from each id to the minimum id in its component, omitting self-loops.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so the number of iterations
    grows with the logarithm of the longest path.
    """
    edges = materialize(edges.filter("id > leader").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id that has a leader appears in exactly one edge."""
    vertex_stats = (
        _symmetrize_edges(edges)
        .groupBy("id")
        .agg(F.min("other").alias("least"), F.count("*").alias("n"))
    )
    return vertex_stats.filter("least < id AND n > 1").count() == 0


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, id, leader, leader, id) AS (id, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each id's larger neighbours to the minimum of that id and its neighbours."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), "id", ["other"], least=(F.min, "other")
    )
    return neighbours.filter("other > id").selectExpr(
        "other AS id", "least(id, least) AS leader"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each id and its other leaders to its minimum leader."""
    neighbours = with_group_totals(edges, "id", ["leader"], least=(F.min, "leader"))
    return neighbours.selectExpr(
        "IF(leader = least, id, leader) AS id", "least AS leader"
    ).distinct()
