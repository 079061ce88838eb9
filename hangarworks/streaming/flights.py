"""Maintain running flight-hour totals per aircraft as flight exports arrive."""

from pyspark.sql import DataFrame

from hangarworks.domain import STREAMED_BATCH
from hangarworks.ingest.flights import validate_flights
from hangarworks.jobs.load import LoadRun
from hangarworks.operators.frames import summarize
from hangarworks.sources.flight_files import empty_flight_files
from hangarworks.sources.tables import Table
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming.inbox import Inbox
from hangarworks.streaming.schedule import MicroBatch, ChainedQueries, Schedule

# Record counts only increase, so an aircraft's row with the highest `n_records` is its latest.
FLIGHT_HOUR_TOTALS = Table(
    "flight_hour_totals",
    {
        "aircraft_tail": "string",
        "n_records": "bigint",
        "flown_hours": "double",
        "last_month_start": "date",
    },
    key="aircraft_tail",
    precedence=("n_records",),
)
_EMPTY_FILES = Table(
    "empty_flight_files", {"file_name": "string", "json_text": "string"}
)


def track_flight_hours(
    source: Inbox, warehouse: Warehouse, schedule: Schedule
) -> ChainedQueries:
    """Load each micro-batch and maintain `flight_hour_totals`, counting duplicate records once.

    Records are deduplicated in the state store, and only totals that changed are written.
    """

    def load_records(micro_batch: MicroBatch) -> DataFrame:
        files_df = (
            micro_batch.rows
            if source.landed
            else micro_batch.rows.union(
                _find_new_empty_files(source, warehouse, micro_batch)
            )
        )
        with LoadRun(warehouse, part=micro_batch.name) as load_run:
            records_df = load_run.store(
                "flights", validate_flights(files_df, warehouse, STREAMED_BATCH)
            )
        # The state store compares bytes, so use `abs` to normalize -0.0 to 0.0.
        return records_df.selectExpr(
            "aircraft_tail", "month_start", "abs(flight_hours) AS hours"
        )

    def upsert_totals(micro_batch: MicroBatch) -> None:
        warehouse.add(FLIGHT_HOUR_TOTALS, micro_batch.rows, micro_batch.name)
        warehouse.gather_if_due(FLIGHT_HOUR_TOTALS, micro_batch.name)

    queries = ChainedQueries(
        source.flight_files(),
        schedule,
        "aircraft_tail string, month_start date, hours double",
    )
    totals_df = summarize(
        queries.findings,
        ["aircraft_tail"],
        n_records="count(1)",
        flown_hours="sum(hours)",
        last_month_start="max(month_start)",
    )
    return queries.start(load_records, totals_df, upsert_totals, "update")


def _find_new_empty_files(
    source: Inbox, warehouse: Warehouse, micro_batch: MicroBatch
) -> DataFrame:
    """Record and return zero-byte files that no earlier micro-batch of this stream processed."""
    stream_load_ids = (
        load_id
        for load_id in warehouse.loads(_EMPTY_FILES)
        if micro_batch.stream_id in load_id
    )
    processed_df = warehouse.stored_rows(
        _EMPTY_FILES, set(stream_load_ids) - {micro_batch.name}
    )
    new_files_df = empty_flight_files(warehouse.spark, source.folder).join(
        processed_df, "file_name", "anti"
    )
    warehouse.replace(_EMPTY_FILES, new_files_df, micro_batch.name)
    return warehouse.stored_rows(_EMPTY_FILES, micro_batch.name).drop("load_id")
