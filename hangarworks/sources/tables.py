"""Warehouse table definitions: the star schema, audit tables, and model features and scores."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name and fixed schema.

    `stamps` are audit columns that vary between runs: generated IDs and run timestamps. A table
    with a `key` exposes one row per key, the highest by `precedence`, with ties broken by its
    columns. Files are sorted by `sorted_by` so that filters on it skip most Parquet pages.
    """

    name: str
    columns: Mapping[str, str]
    stamps: Mapping[str, str] = field(default_factory=dict)
    key: str | None = None
    precedence: tuple[str, ...] = ()
    sorted_by: str | None = None

    @property
    def stored_columns(self) -> dict[str, str]:
        """The stored schema: data columns followed by audit columns."""
        return {**self.columns, **self.stamps}


# Master data rows have no load timestamp, so the batch whose ID sorts last takes precedence.
_BATCH_PRECEDENCE = ("batch_id",)

DIM_BASE = Table("dim_base", {"base_code": "string", "base_name": "string"})

DIM_AIRCRAFT = Table(
    "dim_aircraft",
    {
        "aircraft_tail": "string",
        "base_code": "string",
        "model": "string",
        "entered_service_date": "date",
        "monthly_flight_hours": "double",
        "batch_id": "string",
    },
    key="aircraft_tail",
    precedence=_BATCH_PRECEDENCE,
)

DIM_COMPONENT = Table(
    "dim_component",
    {
        "component_id": "string",
        "aircraft_tail": "string",
        "component_class": "string",
        "install_date": "date",
        "batch_id": "string",
    },
    key="component_id",
    precedence=_BATCH_PRECEDENCE,
)

DIM_DATE = Table(
    "dim_date",
    {
        "date_id": "int",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "day_of_week": "int",
        "month_name": "string",
        "quarter": "int",
        "is_weekend": "int",
    },
)

FACT_EVENTS = Table(
    "fact_maintenance_events",
    {
        "event_id": "string",
        "component_id": "string",
        "aircraft_tail": "string",
        "base_code": "string",
        "date_id": "int",
        "event_type": "string",
        "priority_code": "string",
        "status": "string",
        "opened_at": "timestamp_ntz",
        "closed_at": "timestamp_ntz",
        "hours_since_overhaul": "double",
        "component_age_hours": "double",
        "duration_hours": "double",
        "staffing_level": "double",
        "parts_backorder": "int",
        "technician_id": "string",
        "notes": "string",
        "record_loaded_at": "timestamp_ntz",
        "exceeds_48h": "int",
        "batch_id": "string",
    },
    key="event_id",
    # Keep the latest version; a null load timestamp sorts as the latest.
    precedence=("record_loaded_at IS NULL", "record_loaded_at"),
    sorted_by="opened_at",
)

FACT_FLIGHT_HOURS = Table(
    "fact_flight_hours",
    {
        "aircraft_tail": "string",
        "month_start": "date",
        "flight_hours": "double",
        "batch_id": "string",
    },
    stamps={"id": "string"},
)

FACT_INVENTORY = Table(
    "fact_inventory_snapshot",
    {
        "base_code": "string",
        "snapshot_date": "date",
        "part_category": "string",
        "qty_available": "int",
        "qty_backorder": "int",
        "batch_id": "string",
    },
    stamps={"id": "string"},
)

QUARANTINE = Table(
    "quarantine",
    {
        "source_table": "string",
        "record_key": "string",
        "rule_broken": "string",
        "detail": "string",
        "raw_row_json": "string",
        "batch_id": "string",
    },
    stamps={"quarantine_id": "string", "quarantined_at": "timestamp_ntz"},
)

QUALITY_METRICS = Table(
    "data_quality_metrics",
    {
        "table_name": "string",
        "stage": "string",
        "rows_in": "bigint",
        "rows_out": "bigint",
        "rows_quarantined": "bigint",
        "batch_id": "string",
    },
    stamps={"metric_id": "string", "created_at": "timestamp_ntz"},
)

# Digests of raw records that have already been merged, used to detect redeliveries.
MERGED_RECORDS = Table(
    "merged_records", {"record_digest": "binary", "batch_id": "string"}
)

FEATURES = Table(
    "event_features",
    {
        "event_id": "string",
        "component_id": "string",
        "opened_at": "timestamp_ntz",
        "status": "string",
        "exceeds_48h": "int",
        "event_type": "string",
        "component_class": "string",
        "base_code": "string",
        "aircraft_tail": "string",
        "priority_code": "string",
        "month": "int",
        "component_age_hours": "double",
        "hours_since_overhaul": "double",
        "prior_event_count": "bigint",
    },
    stamps={"revision": "int"},
    key="event_id",
    precedence=("revision",),
)

SCORED_EVENTS = Table(
    "scored_events",
    {
        "event_id": "string",
        "component_id": "string",
        "aircraft_tail": "string",
        "base_code": "string",
        "component_class": "string",
        "opened_at": "timestamp_ntz",
        "priority_code": "string",
        "risk_score": "double",
        "percentile_rank": "double",
        "top_drivers_json": "string",
        "model_version": "int",
        "prior_event_count": "bigint",
    },
    stamps={"scored_at": "timestamp_ntz"},
)

# Tables written by a full load.
LOADED_TABLES = (
    DIM_BASE,
    DIM_AIRCRAFT,
    DIM_COMPONENT,
    DIM_DATE,
    FACT_EVENTS,
    FACT_FLIGHT_HOURS,
    FACT_INVENTORY,
    QUARANTINE,
    QUALITY_METRICS,
)
