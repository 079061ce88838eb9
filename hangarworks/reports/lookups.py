"""Lookups and transformations shared by several reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangarworks.domain import IS_FINISHED
from hangarworks.operators.dedupe import deduplicate_by_key
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.sources.fleet import FleetSource


def with_aircraft_model(df: DataFrame, fleet: FleetSource) -> DataFrame:
    """Add `model` with an inner join on `aircraft_tail`, replacing null models with 'Unknown'."""
    models_df = fleet.aircraft().selectExpr(
        "aircraft_tail", "coalesce(model, 'Unknown') AS model"
    )
    return join_lookup(df, models_df, "aircraft_tail", "inner", like=fleet.event_keys())


def with_class_metrics(df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Join metrics by `component_class`, broadcasting them as the load allows only five classes."""
    return df.join(F.broadcast(metrics_df), "component_class")


def get_completed_repairs(fleet: FleetSource, *columns: str) -> DataFrame:
    """Return `columns`, `duration_hours` and `exceeds_48h` for closed events with a duration."""
    events_df = fleet.events(*columns, "duration_hours", "exceeds_48h", "status")
    return events_df.filter(IS_FINISHED).drop("status")


def materialize_component_histories(fleet: FleetSource) -> DataFrame:
    """Return each component's event history, checkpointed for reuse."""
    lifecycle_columns = ("component_class", "event_type", "hours_since_overhaul")
    return materialize(
        fleet.events("component_id", "opened_at", "event_id", *lifecycle_columns)
    )


def get_latest_events(events_df: DataFrame, *columns: str) -> DataFrame:
    """Return `component_id` and `columns` for each component's most recently opened event."""
    selected_df = events_df.selectExpr(
        "component_id", "opened_at", "event_id", *columns
    )
    return deduplicate_by_key(selected_df, "component_id").selectExpr(
        "component_id", *columns
    )


def get_distinct_flight_hours(fleet: FleetSource) -> DataFrame:
    """Deduplicate resent flight records, ignoring `batch_id`."""
    return fleet.flight_hours().drop("batch_id").distinct()
