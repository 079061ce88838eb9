"""Size-balanced sharding by minimax contiguous partitioning of ordered, indivisible groups."""

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from hangarworks.llm.tables import unique_column_name, with_offsets
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.session import estimate_task_count

# Approximate number of groups collected at a time around each shard boundary.
_GROUPS_PER_PAGE = 512


def assign_shards(
    rows: DataFrame, n_shards: int, *, size: Column, group: Column, order: Column
) -> DataFrame:
    """Add `shard` and a consecutive, zero-based `slot`, minimizing the largest shard's `size`.

    Rows with the same `group` (string or binary) go to the same shard. Groups are sorted by digest,
    which gives a pseudorandom order, and each shard takes a contiguous range. Within a group, rows
    are sorted by the hash of `order`, such as an id, which also spreads a huge group across tasks.

    Null group keys form one group, and a size that is null or below 1 counts as 1. Duplicate rows
    get adjacent slots. With too few groups the last shards are empty, and empty input gives empty
    output. Existing `shard` or `slot` columns are replaced, and all others pass through.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1.")
    cell_col = unique_column_name(rows, "cell")
    offset_col = unique_column_name(rows, "first")
    salt_bits = estimate_task_count(rows.sparkSession).bit_length()
    salt = F.shiftright(F.xxhash64(order), 64 - salt_bits)
    digest = F.unhex(F.sha2(group, 256))
    salted_df = rows.withColumn(
        cell_col, F.struct(digest.alias("digest"), salt.alias("salt"))
    )

    totals_df = salted_df.groupBy(F.col(cell_col).alias("cell")).agg(
        F.count("*").alias("n_rows"),
        F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size"),
    )
    hashed_df = totals_df.withColumn("place", F.xxhash64("cell.digest"))
    cells = materialize(
        with_offsets(hashed_df, ["place", "cell"], start="size", first_row="n_rows")
    )
    shard_offsets = F.lit(_compute_shard_offsets(cells, n_shards)).cast("array<long>")

    shard = (
        F.size(F.filter(shard_offsets, lambda offset: offset <= F.col("first_row"))) - 1
    )
    first_slot = F.struct(
        shard.alias("shard"), (F.col("first_row") - shard_offsets[shard]).alias("slot")
    )
    joined_df = salted_df.join(
        cells.select(F.col("cell").alias(cell_col), first_slot.alias(offset_col)),
        cell_col,
    )
    index_in_cell = (
        F.row_number().over(
            Window.partitionBy(cell_col).orderBy(F.xxhash64(order), order)
        )
        - 1
    )
    return joined_df.withColumns(
        {
            "shard": F.col(offset_col)["shard"],
            "slot": F.col(offset_col)["slot"] + index_in_cell,
        }
    ).drop(cell_col, offset_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard, sorted by slot across its files in name order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _compute_shard_offsets(cells: DataFrame, n_shards: int) -> list[int]:
    """Return the starting row offset of each shard, given one cell per (group, salt) pair.

    The search uses only the few groups collected to the driver and assumes that all others can be
    split anywhere, which gives a lower bound on the capacity. Groups around the proposed boundaries
    are then collected until every boundary falls between two groups, which proves that the capacity
    is feasible and therefore minimal.
    """
    groups_df, metrics = materialize_with_metrics(
        cells.groupBy("cell.digest")
        .agg(
            F.expr("min(start) AS start"),
            F.expr("max(start + size) AS end"),
            F.expr("min(first_row) AS first_row"),
            F.expr("max(first_row + n_rows) AS end_row"),
        )
        .drop("digest"),
        total="max(end)",
        typical_size="exp(avg(ln(end - start)))",
    )
    if metrics["total"] is None:
        return [0]
    intervals = GroupIntervals(metrics["total"], n_shards)
    intervals.learn(
        groups_df.filter(F.col("end") - F.col("start") > intervals.even_share).collect()
    )
    page_size = _GROUPS_PER_PAGE * round(metrics["typical_size"])
    while True:
        boundaries, unresolved = intervals.cuts(intervals.least_capacity())
        if not unresolved:
            return [0, *map(intervals.rows_before, boundaries)]
        pages = sorted({position // page_size for position in unresolved})
        intervals.learn(groups_df.filter(_overlaps_pages(pages, page_size)).collect())


def _overlaps_pages(pages: list[int], page_size: int) -> Column:
    first_page = F.expr(f"start DIV {page_size}")
    last_page = F.expr(f"end DIV {page_size}")
    overlaps_any = F.exists(
        F.lit(pages), lambda page: page.between(first_page, last_page)
    )
    return first_page.isin(pages) | ((last_page > first_page) & overlaps_any)


class GroupIntervals:
    """Contiguous group intervals from 0 to `total`, of which only some are known to the driver."""

    def __init__(self, total: int, n_shards: int):
        self.total, self.n_shards = total, n_shards
        self.even_share = total // n_shards
        self.known: list[Row] = []
        self.starts: list[int] = []

    def learn(self, groups: Sequence[Row]) -> None:
        self.known = sorted({*self.known, *groups})
        self.starts = [group.start for group in self.known]

    def least_capacity(self) -> int:
        """Binary search for the minimum shard capacity at which greedy packing fits all groups."""
        low, high = self.even_share, self.total
        while low < high:
            capacity, packed_size = (low + high) // 2, 0
            for _ in range(self.n_shards):
                packed_size = self._cuts_around(packed_size + capacity)[0]
            low, high = (
                (low, capacity) if packed_size >= self.total else (capacity + 1, high)
            )
        return low

    def cuts(self, capacity: int) -> tuple[list[int], list[int]]:
        """Return shard boundaries for a feasible capacity and the unresolved positions they use.

        Filling every shard to capacity would leave the last ones underfilled. Instead, each
        boundary is the one closest to an even split, bounded by greedy packing from both ends.
        """
        unresolved = []

        def find_boundaries(position: int) -> tuple[int, int]:
            position = min(max(position, 0), self.total)
            if self._group_at(position) is None:
                unresolved.append(position)
            return self._cuts_around(position)

        lower_bounds = [self.total]
        for _ in range(self.n_shards - 1):
            lower_bounds.append(find_boundaries(lower_bounds[-1] - capacity)[1])
        large_groups = [
            group for group in self.known if group.end - group.start > self.even_share
        ]
        boundaries, boundary = [], 0
        for n_remaining in range(self.n_shards, 1, -1):
            large_sizes = [
                group.end - group.start
                for group in large_groups
                if group.start >= boundary
            ]
            target = boundary + max(
                1,
                (self.total - boundary - sum(large_sizes))
                // max(1, n_remaining - len(large_sizes)),
            )
            below, above = find_boundaries(target)
            nearest = (
                below
                if below > boundary and target - below <= above - target
                else above
            )
            boundary = min(
                max(nearest, lower_bounds[n_remaining - 1]),
                find_boundaries(boundary + capacity)[0],
            )
            boundaries.append(boundary)
        return boundaries, unresolved

    def rows_before(self, boundary: int) -> int:
        group = self._group_at(boundary)
        return group.first_row if boundary == group.start else group.end_row

    def _group_at(self, position: int) -> Row | None:
        index = bisect_right(self.starts, position) - 1
        return (
            self.known[index]
            if index >= 0 and position <= self.known[index].end
            else None
        )

    def _cuts_around(self, position: int) -> tuple[int, int]:
        """Return the nearest position on each side that does not split a known group."""
        group = self._group_at(position)
        if group is not None and group.start < position < group.end:
            return group.start, group.end
        return position, position
