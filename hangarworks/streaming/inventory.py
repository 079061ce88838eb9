"""Streaming job that updates stock levels from incoming inventory files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarworks.domain import STREAMED_BATCH
from hangarworks.ingest.inventory import validate_inventory
from hangarworks.jobs.load import LoadRun
from hangarworks.reports.spares import latest_stock
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming.schedule import MicroBatch, Schedule

STOCK_LEVELS = Table(
    "stock_levels",
    {
        "base_code": "string",
        "part_category": "string",
        "snapshot_date": "date",
        "n_lines": "bigint",
        "qty_available": "bigint",
        "qty_backorder": "bigint",
    },
)
_RECENT_LEVELS = Table("recent_stock_levels", STOCK_LEVELS.columns)


def track_stock_levels(
    stream_df: DataFrame, warehouse: Warehouse, aliases: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Load each micro-batch and update `stock_levels` to the latest count per base and category.

    Lines with the same date are summed, so a retried batch must not read levels that include it.
    To stay idempotent, even and odd batches store their levels separately and read each other's.
    """

    def process_batch(batch: MicroBatch) -> None:
        current_part, previous_part = (
            f"{batch.stream_id} {n % 2}" for n in (batch.number, batch.number - 1)
        )
        with LoadRun(warehouse, part=batch.name) as load:
            inventory_df = load.store(
                "inventory", validate_inventory(batch.rows, aliases, STREAMED_BATCH)
            )
        previous_df = warehouse.stored_rows(_RECENT_LEVELS, previous_part).drop(
            "load_id"
        )
        warehouse.replace(
            _RECENT_LEVELS,
            latest_stock(previous_df.union(latest_stock(inventory_df))),
            current_part,
        )
        warehouse.replace(
            STOCK_LEVELS, warehouse.stored_rows(_RECENT_LEVELS, current_part)
        )

    return schedule.start(stream_df, process_batch)
