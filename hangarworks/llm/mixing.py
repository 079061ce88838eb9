"""Mix sources to target weights by sampling fixed-length blocks of tokens.

Tokens are words. Each source is concatenated into one stream and split into blocks. Every output
shard samples a block count per source, and a pseudorandom permutation maps a source's n-th draw to
a block. Planning uses only sizes; text is shuffled only when it is requested.
"""

import math
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarworks.llm.batches import concat_ranges, mix64
from hangarworks.llm.tables import unique_column_name, with_offsets
from hangarworks.llm.words import WORD_PATTERN, split_words
from hangarworks.operators.lineage import materialize
from hangarworks.session import estimate_task_count

# Limit the number of sources, because the list is collected to the driver and broadcast.
MAX_SOURCES = 1_000_000

_DRAW_SCHEMA = "shard long, slot long, stream long, epoch long, block long, length long"


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan, with results exposed through `usage`, `documents` and `blocks`.

    `layout` assigns each input row an `offset` in its source's `stream`. `placements` maps a row's
    word range from `start` to `end` to an output `shard` and `slot` for a given `epoch`.
    """

    rows: DataFrame
    id_column: str
    text_column: str
    layout: DataFrame
    placements: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's id, `source`, `size`, `source_size`, `target` and words `taken`."""
        sampled_counts = self.placements.groupBy("stream", "offset").agg(
            F.expr("sum(end - start) AS taken")
        )
        # Exclude empty rows from the join, because they share their offset with the next row.
        non_empty = self.layout.filter("size > 0").join(
            sampled_counts, ["stream", "offset"], "left"
        )
        return non_empty.unionByName(
            self.layout.filter("size = 0"), allowMissingColumns=True
        ).select(
            F.col("key.id").alias(self.id_column),
            *("source", "size", "source_size", "target"),
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it, keeping only the sampled words."""
        spans = self.placements.groupBy("key", "offset", "size", "epoch").agg(
            F.expr("sum(end - start) AS taken"),
            F.expr("flatten(sort_array(collect_list(array(start, end)))) AS bounds"),
        )
        joined, bounds_column = self._join_rows(
            spans, F.expr("IF(taken < size, bounds, NULL)")
        )
        return joined.withColumn(
            self.text_column, _extract_word_spans(self.text_column, bounds_column)
        ).drop(bounds_column)

    def blocks(self) -> DataFrame:
        """Return the mixed blocks as `shard`, `slot`, `source` and a `tokens` array."""
        spans = self.placements.groupBy("key").agg(
            F.expr(
                "collect_list(struct(shard, slot, source, offset, start, end)) AS parts"
            )
        )
        joined, spans_column = self._join_rows(spans, F.col("parts"))
        token_slices = (
            joined.select(
                split_words(F.col(self.text_column)).alias("words"), spans_column
            )
            .select("words", F.inline(spans_column))
            .withColumn(
                "tokens", F.expr("slice(words, int(start) + 1, int(end - start))")
            )
        )
        return token_slices.groupBy("shard", "slot", "source").agg(
            F.expr(
                "flatten(sort_array(collect_list(struct(offset, tokens))).tokens) AS tokens"
            )
        )

    def _join_rows(self, spans: DataFrame, value: Column) -> tuple[DataFrame, str]:
        """Join `spans` to their input rows; return the result and the column name for `value`."""
        join_key = unique_column_name(self.rows, "key")
        value_column = unique_column_name(self.rows, "part")
        keyed_rows = self.rows.withColumn(join_key, _row_key(self.rows, self.id_column))
        keyed_values = spans.select(
            F.col("key").alias(join_key), value.alias(value_column)
        )
        return (
            keyed_rows.dropDuplicates([join_key])
            .join(keyed_values, join_key)
            .drop(join_key),
            value_column,
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]],
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_length: int = 2048,
    shard_blocks: int = 8192,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix of `share` times the corpus word count, allocated across sources by weight.

    `weights` is either a mapping from source to weight (missing sources get 0) or a function that
    returns weights for the list of all sources, sorted by code point with null last. Each source is
    capped at `max_epochs` epochs, and any excess is redistributed to the others. A source's last
    draw is truncated to meet its target to the nearest word. All other blocks are full, except the
    last block of each stream.

    The result depends on the rows and the seed, not on row order or partitioning. Null sources and
    ids are treated as ordinary values. Null and empty texts have size 0 and are never sampled; long
    texts span multiple blocks. Duplicate rows count separately. Empty input produces an empty mix.
    Other columns pass through `MixPlan.documents` regardless of their names.
    """
    spark = documents.sparkSession
    doc_sizes = materialize(
        documents.select(
            _row_key(documents, id_column).alias("key"),
            F.make_valid_utf8(F.col(source_column).cast("string")).alias("source"),
            F.size(split_words(F.col(text_column))).cast("long").alias("size"),
        )
    )
    names, sizes = _collect_source_sizes(doc_sizes)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = compute_capped_targets(
        sizes, source_weights, Fraction(share) * sum(sizes), max_epochs
    )
    streams = pa.table(
        {
            "name": pa.array(names, pa.string()),
            "stream": np.arange(len(names)),
            "source_size": np.array(sizes, np.int64),
            "target": np.array(targets, float),
        }
    )
    with_streams = doc_sizes.join(
        F.broadcast(spark.createDataFrame(streams)), F.expr("source <=> name")
    )
    with_sort_key = with_streams.drop("name").withColumn(
        "place", F.xxhash64("key", F.lit(seed))
    )
    layout = materialize(
        with_offsets(with_sort_key, ["place", "key"], ["stream"], offset="size")
    )

    plan = DrawPlan(
        sizes, [round(target) for target in targets], block_length, shard_blocks, seed
    )
    n_tasks = max(1, min(plan.n_shards, estimate_task_count(spark)))
    draws = spark.range(0, plan.n_shards, 1, n_tasks).mapInArrow(
        plan.draw_shards, _DRAW_SCHEMA
    )
    return MixPlan(
        documents,
        id_column,
        text_column,
        layout,
        _join_draws_to_layout(layout, draws, block_length),
    )


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over `max_epochs` times source size."""
    if len(weights) != len(sizes) or any(weight < 0 for weight in weights):
        raise ValueError("Every source needs a weight that is not negative.")
    positive_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(positive_weights.values())
    targets = [Fraction(0)] * len(sizes)
    for i in sorted(positive_weights, key=lambda i: sizes[i] / positive_weights[i]):
        targets[i] = min(
            Fraction(max_epochs * sizes[i]),
            total * positive_weights[i] / remaining_weight,
        )
        total -= targets[i]
        remaining_weight -= positive_weights[i]
    return targets


class DrawPlan:
    """Assigns blocks to slots. Each shard can be computed independently and recomputed on retry."""

    def __init__(
        self,
        sizes: Sequence[int],
        targets: Sequence[int],
        length: int,
        shard_blocks: int,
        seed: int,
    ):
        self.sizes = np.maximum(np.array(sizes, np.int64), 1)
        self.wanted = np.array(targets, np.int64)
        self.length = length
        self.shard_blocks = shard_blocks
        self.seed = seed
        self.per_epoch = (self.sizes + length - 1) // length
        full_epochs, remainder = np.divmod(self.wanted, self.sizes)
        self.quotas = full_epochs * self.per_epoch + (remainder + length - 1) // length
        self.n_shards = math.ceil(self.quotas.sum() / shard_blocks)

    def draw_shards(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(self.draw, batch["id"].to_pylist())

    def draw(self, shard: int) -> pa.RecordBatch:
        prior_counts, counts = self._counts(shard)
        stream = np.repeat(np.arange(len(counts)), counts)
        epoch, draw_index = np.divmod(
            concat_ranges(prior_counts, counts), self.per_epoch[stream]
        )
        size = self.sizes[stream]
        remaining_words = (
            np.minimum(size, self.wanted[stream] - epoch * size)
            - draw_index * self.length
        )
        keys = mix64(
            mix64(mix64(stream) + np.uint64(self.seed)) + epoch.astype(np.uint64)
        )
        return pa.record_batch(
            {
                "shard": np.full(len(stream), shard),
                "slot": np.random.default_rng([self.seed, shard]).permutation(
                    len(stream)
                ),
                "stream": stream,
                "epoch": epoch,
                "block": permute(draw_index, size // self.length, keys),
                "length": np.minimum(remaining_words, self.length),
            }
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-source block counts for all preceding shards combined, and for this shard.

        Bisects the shard range down to this shard, with a multinomial draw for each left half.
        """
        low, high = 0, self.n_shards
        prior_counts = np.zeros_like(self.quotas)
        counts = self.quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_capped_multinomial(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                prior_counts = prior_counts + left_counts
                counts = counts - left_counts
        return prior_counts, counts


def permute(indices: np.ndarray, n: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Apply a keyed permutation of `[0, n)` to each index, leaving indices >= `n` unchanged.

    Uses a Feistel network with cycle walking: it is reapplied until the result is in range.
    """
    half_bits = ((np.frexp(n)[1] + 1) // 2).astype(np.uint64)
    result = indices.copy()
    pending = np.flatnonzero(indices < n)
    while len(pending):
        bits = half_bits[pending]
        value = result[pending].astype(np.uint64)
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = value >> bits
        right = value & mask
        key = keys[pending]
        for _ in range(6):
            key = mix64(key)
            left, right = right, left ^ (mix64(right + key) & mask)
        result[pending] = left << bits | right
        pending = pending[result[pending] >= n[pending]]
    return result


def _sample_capped_multinomial(
    rng: np.random.Generator, n: int, quotas: np.ndarray
) -> np.ndarray:
    """Draw `n` samples in proportion to `quotas`, resampling any that exceed a quota."""
    counts = np.zeros_like(quotas)
    while n_remaining := n - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts


def _row_key(df: DataFrame, id_column: str) -> Column:
    """Build a key from the id and a hash of all columns, so that only duplicate rows share it."""
    columns = (F.col(f"`{name.replace('`', '``')}`") for name in df.columns)
    hash_inputs = (
        expr for column in columns for expr in (column.isNull(), column.cast("string"))
    )
    return F.struct(
        F.col(id_column).alias("id"), F.xxhash64(*hash_inputs).alias("content")
    )


def _collect_source_sizes(doc_sizes: DataFrame) -> tuple[list[str | None], list[int]]:
    totals = dict(
        doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"There are over {MAX_SOURCES:,} sources; group them before mixing."
        )
    names = sorted(totals, key=lambda name: (name is None, name))
    return names, [totals[name] for name in names]


def _join_draws_to_layout(
    layout: DataFrame, draws: DataFrame, length: int
) -> DataFrame:
    """Join each draw to the rows that overlap its block, on stream and block index."""
    blocks_expr = f"explode(sequence(offset DIV {length}, (offset + size - 1) DIV {length})) AS block"
    row_blocks = layout.filter("size > 0").selectExpr(
        "key", "source", "stream", "offset", "size", blocks_expr
    )
    bounds = {
        "start": F.expr(f"greatest(block * {length} - offset, 0)"),
        "end": F.expr(f"least(block * {length} + length - offset, size)"),
    }
    # Force a sort-merge join: Spark would size `draws` by the shard count and broadcast it.
    joined = row_blocks.join(draws.hint("merge"), ["stream", "block"])
    return joined.withColumns(bounds).filter("end > start")


def _extract_word_spans(text_column: str, bounds_column: str) -> Column:
    """Extract words between alternating start and end bounds; null bounds keep the full text."""

    def slice_text(text: bytes, bounds: list[int]) -> bytes:
        spans = [word.span() for word in re.finditer(WORD_PATTERN.encode(), text)]
        starts, ends = set(bounds[::2]), set(bounds[1::2])
        merged_ranges = zip(sorted(starts - ends), sorted(ends - starts))
        return b"\n".join(
            text[spans[start][0] : spans[end - 1][1]] for start, end in merged_ranges
        )

    @F.arrow_udf("binary")
    def slice_texts(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        pairs = zip(texts, bounds.to_pylist())
        return pa.array(
            [
                row_bounds and slice_text(text.as_py(), row_bounds)
                for text, row_bounds in pairs
            ],
            pa.binary(),
        )

    text_to_slice = F.when(
        F.col(bounds_column).isNotNull(), F.col(text_column).cast("binary")
    )
    return F.coalesce(
        slice_texts(text_to_slice, bounds_column).cast("string"), text_column
    )
