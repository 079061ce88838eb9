"""Streaming jobs that upsert event extracts into the fact table and maintain derived tables.

Each job performs the merge itself, so run only one of them per source directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hangarworks.domain import IS_OPEN, LONG_REPAIR_HOURS, STREAMED_BATCH
from hangarworks.functions.dates import hours_between, time_literal
from hangarworks.ingest.events import validate_events
from hangarworks.jobs.load import LoadRun
from hangarworks.jobs.score import rescore_components, score_open_events
from hangarworks.model.store import ModelFolder
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import filter_by_keys
from hangarworks.sources.extracts import UPDATE_FIELDS, map_columns_by_header
from hangarworks.sources.tables import FACT_EVENTS, Table
from hangarworks.sources.warehouse import Warehouse
from hangarworks.streaming.schedule import MicroBatch, Schedule

OPEN_EVENTS = Table(
    "open_events",
    {
        name: FACT_EVENTS.columns[name]
        for name in (
            "event_id",
            "aircraft_tail",
            "base_code",
            "priority_code",
            "opened_at",
        )
    },
)
OVERDUE_EVENTS = Table(
    "overdue_events", {**OPEN_EVENTS.columns, "hours_open": "double"}
)
EXTRACT_CLOCK = Table("extract_clock", {"record_loaded_at": "timestamp_ntz"})


def merge_events(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    schedule: Schedule,
) -> StreamingQuery:
    """Validate each micro-batch, quarantine invalid rows and merge the rest."""
    return _start_merge_stream(
        stream_df, warehouse, aliases_df, schedule, lambda updates_df: None
    )


def rescore_incrementally(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    model_store: ModelFolder,
    schedule: Schedule,
) -> StreamingQuery:
    """Score all open events once, then merge each micro-batch and rescore affected components.

    An event reassigned to another component also affects its previous component, which is
    found from the superseded version.
    """
    stored_model = model_store.load()
    score_open_events(warehouse, model_store)

    def rescore(updates_df: DataFrame) -> None:
        versions_df = filter_by_keys(
            warehouse.stored_rows(FACT_EVENTS), _distinct_event_ids(updates_df)
        )
        rescore_components(
            warehouse,
            stored_model,
            materialize(versions_df.select("component_id").distinct()),
        )

    return _start_merge_stream(stream_df, warehouse, aliases_df, schedule, rescore)


def track_overdue_events(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    schedule: Schedule,
) -> StreamingQuery:
    """Merge each micro-batch and maintain `overdue_events`: events open for more than 48 hours.

    Age is measured as of the latest load timestamp seen, so a replay matches the live run.
    All open events are also stored, since they can become overdue without receiving an update.
    """
    columns = list(OPEN_EVENTS.columns)

    def write_tables(open_df: DataFrame, loaded_df: DataFrame) -> None:
        timestamps_df = loaded_df.select("record_loaded_at").union(
            warehouse.read(EXTRACT_CLOCK)
        )
        as_of_expr = time_literal(
            summarize(timestamps_df, latest="max(record_loaded_at)").first().latest
        )
        warehouse.replace(
            EXTRACT_CLOCK,
            warehouse.spark.sql(f"SELECT {as_of_expr} AS record_loaded_at"),
        )
        warehouse.replace(OPEN_EVENTS, open_df.hint("rebalance"))
        with_age_df = with_sql_columns(
            warehouse.read(OPEN_EVENTS),
            hours_open=hours_between("opened_at", as_of_expr),
        )
        warehouse.replace(
            OVERDUE_EVENTS, with_age_df.filter(f"hours_open > {LONG_REPAIR_HOURS}")
        )

    def apply_updates(updates_df: DataFrame) -> None:
        event_ids_df = _distinct_event_ids(updates_df)
        changed_df = filter_by_keys(
            warehouse.events().filter(IS_OPEN).selectExpr(*columns), event_ids_df
        )
        unchanged_df = warehouse.read(OPEN_EVENTS).join(
            event_ids_df, "event_id", "anti"
        )
        write_tables(unchanged_df.unionByName(changed_df), updates_df)

    events_df = warehouse.events()
    write_tables(events_df.filter(IS_OPEN).selectExpr(*columns), events_df)
    return _start_merge_stream(
        stream_df, warehouse, aliases_df, schedule, apply_updates
    )


def check_piece(
    piece: MicroBatch, warehouse: Warehouse, aliases_df: DataFrame
) -> DataFrame:
    """Validate a micro-batch against the current dimensions and return each row with its result."""
    return validate_events(
        map_columns_by_header(piece.rows, UPDATE_FIELDS),
        warehouse,
        aliases_df,
        STREAMED_BATCH,
    )


def _start_merge_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    aliases_df: DataFrame,
    schedule: Schedule,
    after_merge: Callable[[DataFrame], None],
) -> StreamingQuery:
    def merge_micro_batch(micro_batch: MicroBatch) -> None:
        with LoadRun(warehouse, part=micro_batch.name) as load_run:
            after_merge(
                load_run.store(
                    "events", check_piece(micro_batch, warehouse, aliases_df)
                )
            )

    return schedule.start(stream_df, merge_micro_batch)


def _distinct_event_ids(events_df: DataFrame) -> DataFrame:
    return events_df.select("event_id").distinct()
