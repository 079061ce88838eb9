"""Data quality reports on quarantined rows and remaining issues in loaded rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from hangarworks.functions.numbers import safe_divide
from hangarworks.operators.frames import summarize
from hangarworks.operators.lookup import join_lookup
from hangarworks.sources.fleet import FleetSource
from hangarworks.sources.tables import QUALITY_METRICS, QUARANTINE
from hangarworks.sources.warehouse import Warehouse

OPTIONAL_EVENT_FIELDS = ("priority_code", "technician_id", "notes", "closed_at")

_INCONSISTENCY_CONDITIONS = {
    "closed_without_time": "status = 'Closed' AND closed_at IS NULL",
    "open_with_close_time": "status = 'Open' AND closed_at IS NOT NULL",
    "component_on_other_aircraft": "aircraft_tail != registered_tail",
}


class QualityReport(NamedTuple):
    """Data quality metrics and per-stage load row counts for a warehouse."""

    figures: DataFrame
    funnel: DataFrame


def build_quality_report(warehouse: Warehouse) -> QualityReport:
    """Report on the quarantine, quality metrics and event tables. Missing tables count as empty."""
    return QualityReport(quality_figures(warehouse), funnel(warehouse))


def quality_figures(warehouse: Warehouse) -> DataFrame:
    """Return totals, rejects per rule and field completeness, one row per `section` and `item`."""
    rule_counts_df = summarize(
        warehouse.read(QUARANTINE), ["rule_broken"], quarantined="count(1)"
    )
    non_null_counts = {name: f"count({name})" for name in OPTIONAL_EVENT_FIELDS}
    event_counts_df = summarize(
        warehouse.events(), loaded="count(1)", **non_null_counts
    )
    totals_df = summarize(
        event_counts_df.unionByName(rule_counts_df, allowMissingColumns=True),
        **{
            name: f"double(coalesce(sum({name}), 0))"
            for name in ("quarantined", *event_counts_df.columns)
        },
    )
    metric_exprs = [
        "'summary', 'quarantined_rows', quarantined",
        "'summary', 'loaded_events', loaded",
        f"'summary', 'reject_rate', {safe_divide('quarantined', 'quarantined + loaded')}",
        *(
            f"'completeness', '{name}', try_divide({name}, loaded)"
            for name in non_null_counts
        ),
    ]
    return totals_df.selectExpr(
        f"stack({len(metric_exprs)}, {', '.join(metric_exprs)}) AS (section, item, figure)"
    ).union(rule_counts_df.selectExpr("'rule'", "rule_broken", "double(quarantined)"))


def funnel(warehouse: Warehouse) -> DataFrame:
    """Return input and output row counts per load and stage, ordered by table and stage."""
    return warehouse.read(QUALITY_METRICS).orderBy("table_name", "stage", "batch_id")


def contradictions(fleet: FleetSource) -> DataFrame:
    """Return one row per inconsistency within a loaded event or with the component dimension."""
    components_df = fleet.components().selectExpr(
        "component_id", "aircraft_tail AS registered_tail"
    )
    events_df = fleet.events(
        "event_id", "component_id", "aircraft_tail", "base_code", "status", "closed_at"
    )
    findings_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)"
        for name, condition in _INCONSISTENCY_CONDITIONS.items()
    )
    return (
        join_lookup(events_df, components_df, "component_id", like=fleet.event_keys())
        .selectExpr(
            "event_id", f"explode(array({findings_sql})) AS finding", "base_code"
        )
        .filter("finding IS NOT NULL")
    )
