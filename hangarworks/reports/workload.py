"""Maintenance workload and backlog reports by location and period."""

from datetime import datetime

from pyspark.sql import DataFrame

from hangarworks.domain import (
    EVENT_TYPES,
    IS_FAILURE,
    IS_OPEN,
    LONG_REPAIR_HOURS,
    MONTH_WEIGHTS,
)
from hangarworks.functions.dates import (
    date_literal,
    date_range,
    hours_between,
    time_literal,
)
from hangarworks.functions.numbers import double_array
from hangarworks.operators.frames import with_sql_columns, create_literal_df, summarize
from hangarworks.operators.lineage import materialize, materialize_with_metrics
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.ordered import with_row_numbers
from hangarworks.operators.sampling import weighted_sample
from hangarworks.reports.lookups import with_aircraft_model
from hangarworks.sources.fleet import FleetSource

# Prefix and starting sequence number for surrogate keys.
SURROGATE_PREFIX = "EVT"
FIRST_SURROGATE_NUMBER = 100_000

_SHARE_OVER_48H = f"avg(IF({IS_OPEN}, NULL, exceeds_48h))"


def status_summary(fleet: FleetSource) -> DataFrame:
    """Return open and closed counts per event type, and the share of closed events over 48h."""
    return summarize(
        fleet.events("event_type", "status", "exceeds_48h"),
        ["event_type"],
        n_open=f"count_if({IS_OPEN})",
        n_closed=f"count_if(NOT {IS_OPEN})",
        share_over_48h=_SHARE_OVER_48H,
    )


def monthly_summary(fleet: FleetSource) -> DataFrame:
    """Aggregate events by month, servicing base, aircraft model and component class.

    Calendar attributes are derived from `opened_at` to avoid joining the date dimension.
    """
    dimension_cols = ("aircraft_tail", "base_code", "component_class", "opened_at")
    events = fleet.events(*dimension_cols, "event_type", "status", "exceeds_48h")
    events_with_month = with_sql_columns(
        events, year="year(opened_at)", month="month(opened_at)"
    )
    measures = {
        "n_events": "count(1)",
        "n_open": f"count_if({IS_OPEN})",
        "n_failures": f"count_if({IS_FAILURE})",
        "n_weekend": "count_if(weekday(opened_at) >= 5)",
        "share_over_48h": _SHARE_OVER_48H,
    }
    monthly_stats = summarize(
        with_aircraft_model(events_with_month, fleet),
        ["year", "month", "base_code", "model", "component_class"],
        **measures,
    )
    return join_lookup(monthly_stats, fleet.bases(), "base_code").selectExpr(
        "year", "month", "base_code", "base_name", "model", "component_class", *measures
    )


def get_events_with_home_base(fleet: FleetSource, bases: DataFrame) -> DataFrame:
    """Join events to their aircraft's home base, with name and planned staffing from `bases`."""
    home_bases = fleet.aircraft().selectExpr(
        "aircraft_tail", "base_code AS home_base_code"
    )
    base_attributes = bases.selectExpr(
        "base_code AS home_base_code", "base_name AS home_base_name", "planned_staffing"
    )
    home_bases = join_lookup(
        home_bases, base_attributes, "home_base_code", like=home_bases
    )
    events = fleet.events("event_id", "aircraft_tail", "base_code")
    return join_lookup(
        events, home_bases, "aircraft_tail", like=fleet.event_keys()
    ).selectExpr(
        "event_id",
        "aircraft_tail",
        "base_code",
        *base_attributes.columns,
        "base_code != home_base_code AS away_from_home",
    )


def censor_at_horizon(events: DataFrame, horizon: datetime) -> DataFrame:
    """Right-censor events at `horizon`: drop those opened later, mark those closed later Open."""
    horizon_literal = time_literal(horizon)
    is_closed = f"closed_at <= {horizon_literal}"
    return events.filter(f"opened_at <= {horizon_literal}").selectExpr(
        "event_id",
        "opened_at",
        f"IF({is_closed}, closed_at, NULL) AS closed_at",
        f"IF({is_closed}, 'Closed', 'Open') AS status",
        f"{hours_between('opened_at', f'least(closed_at, {horizon_literal})')} AS observed_hours",
        f"IF({is_closed}, exceeds_48h, NULL) AS exceeds_48h",
    )


def build_seasonal_profile(
    fleet: FleetSource, start: datetime, end: datetime
) -> DataFrame:
    """Count events opened in a period by type and month; a seasonal index of 1 is average."""
    events = fleet.events("event_type", "opened_at").filter(
        f"opened_at BETWEEN {time_literal(start)} AND {time_literal(end)}"
    )
    counts = summarize(
        events, ["event_type", "month(opened_at) AS month"], n_events="count(1)"
    )
    grid_rows = (
        {"event_type": event_type, "month": month}
        for event_type in EVENT_TYPES
        for month in range(1, 13)
    )
    grid = create_literal_df(
        fleet.spark, {"event_type": "string", "month": "int"}, grid_rows
    )
    return with_sql_columns(
        grid.join(counts, grid.columns, "left").fillna(0),
        seasonal_index="try_divide(12 * n_events, sum(n_events) OVER (PARTITION BY event_type))",
    )


def assign_sequence_numbers(fleet: FleetSource) -> DataFrame:
    """Assign gapless sequence numbers and surrogate keys to all events in `opened_at` order."""
    events = fleet.events("event_id", "opened_at")
    key_suffix_expr = f"string({FIRST_SURROGATE_NUMBER} + position - 1)"
    return with_row_numbers(
        events, ["opened_at", "event_id"], stored=fleet.scans_events
    ).selectExpr(
        *events.columns,
        "position - 1 AS sequence_number",
        f"concat('{SURROGATE_PREFIX}', {key_suffix_expr}) AS surrogate_key",
    )


def draw_seasonal_sample(
    fleet: FleetSource,
    downsample_factor: int = 5,
    max_rows: int = 50_000,
    seed: int = 42,
) -> DataFrame:
    """Draw a reproducible event sample, weighted toward peak months and numbered in time order."""
    weight_expr = f"element_at({double_array(MONTH_WEIGHTS)}, month(opened_at))"
    events = with_sql_columns(fleet.events("event_id", "opened_at"), weight=weight_expr)
    events, metrics = materialize_with_metrics(
        events, n="count(1)", total="sum(weight)"
    )
    sample_size = min(max_rows, -(-metrics["n"] // downsample_factor))
    sampled_events = weighted_sample(
        events,
        sample_size,
        key="event_id",
        weight="weight",
        total_weight=metrics["total"],
        seed=seed,
    )
    return with_row_numbers(sampled_events, ["opened_at", "event_id"]).selectExpr(
        "position AS sample_position", *events.columns
    )


def daily_backlog(fleet: FleetSource) -> DataFrame:
    """Count events opened, closed, and open or overdue at end of day, per base and day.

    Instead of exploding each event into one row per day, emit deltas on the days a count changes
    and take running sums over a date spine. Closed events without `closed_at` are excluded
    because their duration is unknown.
    """
    events = fleet.events("base_code", "status", "opened_at", "closed_at")
    interval_counts = summarize(
        events,
        [
            "base_code",
            "CAST(opened_at AS date) AS opened",
            "CAST(closed_at AS date) AS closed",
        ],
        n=f"count_if({IS_OPEN} OR closed_at IS NOT NULL)",
    )
    overdue_date_expr = f"date_add(opened, {LONG_REPAIR_HOURS // 24})"
    deltas = with_sql_columns(
        interval_counts, late=f"IF(closed <= {overdue_date_expr}, 0, n)"
    ).selectExpr(
        "base_code",
        "opened",
        f"""stack(3, opened, n, 0L, 0L, {overdue_date_expr}, 0L, 0L, late, closed, 0L, n, -late)
            AS (date, n_opened, n_closed, overdue_change)""",
    )
    daily_deltas = materialize(
        summarize(
            deltas,
            ["base_code", "date"],
            n_opened="sum(n_opened)",
            n_closed="sum(n_closed)",
            overdue_change="sum(overdue_change)",
            is_opening_day="any(date = opened)",
        )
    )
    first_date, last_date = summarize(
        daily_deltas.filter("is_opening_day"), lo="min(date)", hi="max(date)"
    ).first()
    date_range_expr = date_range(date_literal(first_date), date_literal(last_date))
    grid = fleet.bases().selectExpr("base_code", f"explode({date_range_expr}) AS date")
    running_window = "OVER (PARTITION BY base_code ORDER BY date)"
    return (
        grid.join(daily_deltas, grid.columns, "left")
        .fillna(0)
        .selectExpr(
            *grid.columns,
            "n_opened",
            "n_closed",
            f"sum(n_opened - n_closed) {running_window} AS n_open",
            f"sum(overdue_change) {running_window} AS n_overdue",
        )
    )
