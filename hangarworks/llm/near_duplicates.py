"""Cluster near-duplicate documents with a Chosen Path set similarity join over MinHash tokens.

1. Sketch every document and keep one representative per distinct shingle set.
2. Route the representatives through independent trees. Spark splits a node until it fits a task.
3. Compare the signatures in each leaf. Potentially similar rows form a candidate group.
4. Verify edges within each group on the full shingle sets, then compute connected components.

No step enumerates pairs: a group of `n` rows, however similar, is always `n` edges to its min id.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarworks.llm.batches import (
    binary_rows,
    iter_groups,
    matrix_to_list_array,
    lengths_to_offsets,
    run_offsets,
    mix64,
    iter_slices,
    text_bytes,
)
from hangarworks.llm.chosen_path import (
    LEAF_SIZE,
    N_TOKENS,
    ChosenPathForest,
    shingle_sets,
)
from hangarworks.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from hangarworks.llm.tables import materialize, unique_column_name, with_group_totals
from hangarworks.llm.words import WORD_PATTERN
from hangarworks.operators.lineage import materialize_with_metrics

_SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, signature binary, nodes array<long>"
)
_OCCURRENCE_SCHEMA = "key long, side long, holder long, excess long, is_own boolean"

# For groups with up to this many parts, comparing tiles is cheaper than counting shingles.
_SMALL_GROUP_MAX_PARTS = 4


def near_duplicate_classes(
    documents: DataFrame,
    *,
    threshold: float = 0.75,
    shingle_words: int = 5,
    recall: float = 0.99999,
    seed: int = 0,
    task_rows: int = 20_000,
    task_shingles: int = 1_000_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest reachable id) and `kept`.

    Two documents match if the Jaccard similarity of their word shingles is at least `threshold`.
    There are no false positives. A match exactly at the threshold is found with probability
    `recall`, and closer matches with higher probability. A task holds the signatures of up to
    `task_rows` documents at a time, or texts totalling about twice `task_shingles` shingles.

    A text that is null or has no words has no shingles and forms a singleton class. Long texts are
    not truncated. Rows sharing an id are one document, which can match through any of its texts.
    Rows with a null id are never compared: they get a null component and are kept. Empty input
    returns no rows, and other columns are ignored.
    """
    forest = ChosenPathForest(threshold, recall, shingle_words, seed)
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    sketches = materialize(
        texts.select("id", _compute_sketch(forest).alias("sketch")).select(
            "id", "sketch.*"
        )
    )
    comparable = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    by_fingerprint = materialize(
        with_group_totals(
            comparable, "fingerprint", ["id"], leader=(F.min, "id")
        ).distinct()
    )
    representatives = by_fingerprint.filter("id = leader").drop("leader")

    sizes = representatives.select("id", "n_shingles")
    candidates = _find_candidates(representatives, forest, task_rows).join(sizes, "id")
    exact_edges = by_fingerprint.select("id", "leader")
    nonempty_texts = texts.filter(F.col("text").rlike(WORD_PATTERN))
    components = _verify_candidates(
        candidates, exact_edges, nonempty_texts, forest, task_shingles
    )
    component_id = F.coalesce("leader", "id")
    return sketches.join(components, "id", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    **kwargs,
) -> DataFrame:
    """Keep one full row per near-duplicate class: the smallest id, with ties broken by text.

    Rows with a null id are only deduplicated by exact text. `kwargs` are passed to
    `near_duplicate_classes`.
    """
    classes = near_duplicate_classes(
        documents, id_column=id_column, text_column=text_column, **kwargs
    )
    key_column = unique_column_name(documents, "key")
    rank_column = unique_column_name(documents, "place")
    keyed = documents.withColumn(
        key_column, F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text_column))
    )
    retained = keyed.join(
        classes.filter("NOT kept").select(F.col(id_column).alias(key_column)),
        key_column,
        "anti",
    )
    window = Window.partitionBy(key_column).orderBy(F.asc_nulls_last(text_column))
    ranked = retained.withColumn(rank_column, F.row_number().over(window))
    return ranked.filter(F.col(rank_column) == 1).drop(key_column, rank_column)


def _compute_sketch(forest: ChosenPathForest) -> Column:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, forest.shingle_words)
        # Pad empty sets with a placeholder shingle. Their size of zero identifies them later.
        shingles = np.insert(shingles, lengths_to_offsets(sizes)[:-1][sizes == 0], 0)
        padded_sizes = np.maximum(sizes, 1)
        signatures, nodes = forest.sketch(shingles, padded_sizes)
        starts = lengths_to_offsets(padded_sizes)[:-1]
        hash_sums = [
            np.add.reduceat(hashes, starts) for hashes in (shingles, mix64(shingles))
        ]
        fields = {
            "n_shingles": sizes,
            "fingerprint": binary_rows(np.column_stack(hash_sums)),
            "signature": binary_rows(signatures),
            "nodes": matrix_to_list_array(nodes),
        }
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf(_SKETCH_SCHEMA)
    def sketch_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            sketch_batch(texts[row_slice])
            for texts in batches
            for row_slice in iter_slices(texts)
        )

    return sketch_udf("text")


def _find_candidates(
    sketches: DataFrame, forest: ChosenPathForest, task_rows: int
) -> DataFrame:
    """Return edges from each `id` to the `leader` of every candidate group it belongs to."""
    members = sketches.select("id", F.explode("nodes").alias("node"))
    edge_dfs = []
    while True:
        with_counts = with_group_totals(
            members, "node", ["id"], n_rows=(F.sum, F.lit(1)), leader=(F.min, "id")
        )
        non_singletons, metrics = materialize_with_metrics(
            with_counts.filter("n_rows > 1"), largest="max(n_rows)"
        )
        with_signatures = non_singletons.join(sketches.select("id", "signature"), "id")
        edge_dfs.append(
            _search_nodes(with_signatures.filter(F.col("n_rows") <= task_rows), forest)
        )
        if (metrics["largest"] or 0) <= task_rows:
            return reduce(DataFrame.union, edge_dfs).distinct()
        oversized = _with_density(
            with_signatures.filter(F.col("n_rows") > task_rows), forest
        )
        edge_dfs.append(oversized.filter("is_dense").select("id", "leader"))
        members = materialize(_expand_nodes(oversized.filter("NOT is_dense"), forest))


def _search_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    def iter_candidate_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[np.ndarray]:
        for node in iter_groups(batches, "node"):
            groups = forest.candidate_groups(
                node["node"][0].as_py(), _signature_matrix(node["signature"])
            )
            yield from map(node["id"].to_numpy().take, groups)

    projected = members.select("node", "id", "signature")
    by_node = projected.repartition("node").sortWithinPartitions("node", "id")
    return by_node.mapInArrow(
        lambda batches: build_star_edges(iter_candidate_groups(batches)), EDGE_SCHEMA
    )


def _with_density(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    """Add `is_dense`, estimated per node from a sample of about `LEAF_SIZE` rows."""

    @F.arrow_udf("boolean")
    def is_dense_udf(samples: pa.Array) -> pa.Array:
        return pa.array(
            [forest.is_dense(_signature_matrix(sample.values)) for sample in samples],
            pa.bool_(),
        )

    members = materialize(members)
    sampled = members.filter(
        f"id = leader OR pmod(xxhash64(node, id), n_rows) < {LEAF_SIZE}"
    )
    samples = sampled.groupBy("node").agg(
        F.sort_array(F.collect_list("signature")).alias("sample")
    )
    density_flags = materialize(
        samples.select("node", is_dense_udf("sample").alias("is_dense"))
    )
    # Both join inputs are materialized, so adaptive query execution can split a skewed node.
    return members.join(density_flags, "node")


def _expand_nodes(members: DataFrame, forest: ChosenPathForest) -> DataFrame:
    @F.arrow_udf("array<long>")
    def children_udf(nodes: pa.Array, signatures: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            forest.children(nodes.to_numpy(), _signature_matrix(signatures))
        )

    return members.select(
        "id", F.explode(children_udf("node", "signature")).alias("node")
    )


def _verify_candidates(
    candidates: DataFrame,
    known_edges: DataFrame,
    texts: DataFrame,
    forest: ChosenPathForest,
    task_shingles: int,
) -> DataFrame:
    """Return the connected components of `known_edges` plus all true edges in the candidate groups.

    A group too large for one task is hash-partitioned twice with different salts, which connects
    its mutual near duplicates at linear cost. Each component then becomes a `side`, and components
    that provably have no further edges are merged into a single side. Only rows outside the largest
    side need to be compared with all other rows.
    """
    with_totals = with_group_totals(
        materialize(candidates), "leader", ["id"], total=(F.sum, "n_shingles")
    )
    with_totals, metrics = materialize_with_metrics(
        with_totals.withColumn("n_parts", F.ceil(F.col("total") / task_shingles)),
        most="max(n_parts)",
    )
    initial_tiles = with_totals.selectExpr(
        "*", "explode(sequence(1, least(n_parts, 2))) AS deal"
    ).selectExpr(
        "id", "xxhash64(leader, deal, pmod(xxhash64(id, deal), n_parts)) AS tile"
    )
    components = connected_components(
        known_edges.union(_find_edges_in_tiles(initial_tiles, texts, forest))
    )
    if (metrics["most"] or 0) <= 1:
        return components
    labels = components.withColumnRenamed("leader", "label")
    labelled = with_totals.filter("n_parts > 1").join(labels, "id", "left")
    side_key = F.xxhash64("leader", F.coalesce("label", "id"))
    with_sides = _with_largest_component(
        labelled.withColumn("side", side_key).drop("label")
    )
    tiles = _outsider_tiles(
        _merge_unlinkable_components(with_sides, texts, forest), task_shingles
    )
    return connected_components(
        components.union(_find_edges_in_tiles(tiles, texts, forest))
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Add `main`: the shingle count (`weight`) and key (`side`) of each group's largest component."""
    with_weights = with_group_totals(
        materialize(members), "side", ["id"], weight=(F.sum, "n_shingles")
    )
    max_by_weight = (F.max, F.struct("weight", "side"))
    return materialize(
        with_group_totals(
            materialize(with_weights), "leader", ["id"], main=max_by_weight
        ).drop("weight")
    )


def _merge_unlinkable_components(
    members: DataFrame, texts: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Merge components with too many exclusive shingles into one `side`, if none dominates a group.

    Two such components cannot match: in a matching pair, the smaller set reaches the threshold
    despite the shingles that the other lacks. This avoids comparing pages from one template, which
    are all similar but below the threshold.
    """
    is_fragmented = F.expr(
        f"n_parts > {_SMALL_GROUP_MAX_PARTS} AND total > 2 * main.weight"
    )
    fragmented = members.filter(is_fragmented).drop("main")
    if fragmented.isEmpty():
        return members
    linkable = _find_linkable_components(fragmented, texts, forest).withColumn(
        "is_open", F.lit(True)
    )
    flagged = fragmented.join(linkable, "side", "left")
    merged = flagged.withColumn("side", F.expr("IF(is_open, side, xxhash64(leader))"))
    return members.filter(~is_fragmented).unionByName(
        _with_largest_component(merged.drop("is_open"))
    )


def _find_linkable_components(
    members: DataFrame, texts: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    """Return each `side` with a text that could match despite shingles exclusive to that side."""

    def iter_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _shingle_occurrences(part, forest) for part in iter_groups(batches, "part")
        )

    parts = members.selectExpr(
        "id", "leader", "side", "xxhash64(leader, pmod(xxhash64(id), n_parts)) AS part"
    )
    by_part = (
        parts.join(texts, "id")
        .repartition("part")
        .distinct()
        .sortWithinPartitions("part")
    )
    occurrences = materialize(by_part.mapInArrow(iter_occurrences, _OCCURRENCE_SCHEMA))
    shared_flags = occurrences.groupBy("key").agg(
        F.expr("min(side) < max(side) AS is_shared")
    )
    shared_keys = materialize(shared_flags.filter("is_shared").select("key"))
    shared_across_parts = occurrences.filter("is_own").join(shared_keys, "key", "semi")
    linkable_texts = (
        shared_across_parts.groupBy("side", "holder", "excess")
        .count()
        .filter("count >= excess")
    )
    return (
        linkable_texts.select("side")
        .union(occurrences.filter("excess <= 0").select("side"))
        .distinct()
    )


def _shingle_occurrences(
    part: pa.RecordBatch, forest: ChosenPathForest
) -> pa.RecordBatch:
    """Return the shingles exclusive to one side in this part, and the min and max side of the rest.

    `excess` is the number of exclusive shingles that a text (`holder`) has beyond what a match
    allows. Every text produces at least one row.
    """
    shingles, sizes = forest.sets_of(part["text"])
    text_indices = np.repeat(np.arange(len(sizes)), sizes)
    sides = part["side"].to_numpy()[text_indices]
    order = np.lexsort((sides, shingles))
    offsets = run_offsets(shingles[order])
    min_indices = order[offsets[:-1]]
    max_indices = order[offsets[1:] - 1]
    is_exclusive = np.empty(len(shingles), bool)
    is_exclusive[order] = np.repeat(
        sides[min_indices] == sides[max_indices], np.diff(offsets)
    )
    excess = np.bincount(
        text_indices[is_exclusive], minlength=len(sizes)
    ) - forest.n_spare(sizes)
    emit_mask = is_exclusive.copy()
    emit_mask[min_indices] = emit_mask[max_indices] = emit_mask[
        lengths_to_offsets(sizes)[:-1]
    ] = True
    columns = {
        "key": shingles.view(np.int64) ^ part["leader"][0].as_py(),
        "side": sides,
        "holder": text_indices ^ part["part"][0].as_py(),
        "excess": excess[text_indices],
        "is_own": is_exclusive,
    }
    return pa.record_batch(columns).filter(emit_mask)


def _outsider_tiles(members: DataFrame, task_shingles: int) -> DataFrame:
    """Build tiles pairing each part outside a group's largest side with the group's other parts."""
    n_outer = f"ceil((total - main.weight) / {task_shingles})"
    n_inner = f"ceil(main.weight / {task_shingles})"
    inner_part = f"{n_outer} + pmod(hash(id), {n_inner})"
    part_pairs = members.filter("total > main.weight").selectExpr(
        "id",
        "leader",
        f"IF(side = main.side, {inner_part}, pmod(hash(id), {n_outer})) AS part",
        f"explode(sequence(0, {n_outer} + IF(side = main.side, 0, {n_inner}) - 1)) AS other",
    )
    return part_pairs.filter("part != other").selectExpr(
        "id", "xxhash64(leader, least(part, other), greatest(part, other)) AS tile"
    )


def _find_edges_in_tiles(
    tiles: DataFrame, texts: DataFrame, forest: ChosenPathForest
) -> DataFrame:
    def iter_similar_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for tile in iter_groups(batches, "tile"):
            yield from map(
                tile["id"].to_numpy().take, forest.similar_groups(tile["text"])
            )

    members = tiles.join(texts, "id").repartition("tile").distinct()
    by_tile = members.sortWithinPartitions("tile", "id")
    return by_tile.mapInArrow(
        lambda batches: build_star_edges(iter_similar_groups(batches)), EDGE_SCHEMA
    )


def _signature_matrix(signatures: pa.Array) -> np.ndarray:
    return text_bytes(signatures)[0].reshape(-1, N_TOKENS)
