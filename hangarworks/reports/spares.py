"""Spare parts reports: stock levels, repair delays from shortages and demand forecasts."""

from pyspark.sql import DataFrame

from hangarworks.domain import COMPONENT_CLASSES, IS_FAILURE
from hangarworks.functions.dates import date_literal, date_range, week_start
from hangarworks.functions.text import string_literals, is_in
from hangarworks.operators.as_of import join_as_of
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import join_lookup
from hangarworks.operators.quantiles import exact_quantiles
from hangarworks.operators.weibull import cumulative_hazard_expr
from hangarworks.reports.lookups import (
    get_completed_repairs,
    get_latest_events,
    materialize_component_histories,
    with_class_metrics,
)
from hangarworks.reports.reliability import fit_class_lifetimes
from hangarworks.sources.fleet import FleetSource

_STOCK_KEYS = ("base_code", "part_category")
_SUM_COLUMNS = ("n_lines", "qty_available", "qty_backorder")


def latest_stock(inventory: DataFrame) -> DataFrame:
    """Return stock totals at the latest snapshot date for each base and category.

    `inventory` holds either stock lines or this function's results for subsets of those lines.
    """
    daily_stock = _sum_stock_by_period(inventory, "snapshot_date")
    latest_stock = summarize(
        daily_stock,
        _STOCK_KEYS,
        day=f"max(struct(snapshot_date, {', '.join(_SUM_COLUMNS)}))",
    )
    return latest_stock.selectExpr(*_STOCK_KEYS, "day.*")


def weekly_stock_grid(fleet: FleetSource) -> DataFrame:
    """Return stock for every base, class and week. Without a snapshot, stock is null, not 0."""
    week_expr = f"{week_start('snapshot_date')} AS week_start"
    weekly_stock = materialize(_sum_stock_by_period(fleet.inventory(), week_expr))
    first_week, last_week = summarize(
        weekly_stock, lo="min(week_start)", hi="max(week_start)"
    ).first()
    week_range_expr = date_range(
        date_literal(first_week), date_literal(last_week), step_days=7
    )
    grid = (
        fleet.bases()
        .selectExpr(
            "base_code",
            f"explode(array({string_literals(COMPONENT_CLASSES)})) AS part_category",
        )
        .selectExpr("*", f"explode({week_range_expr}) AS week_start")
    )
    return grid.join(weekly_stock, grid.columns, "left").fillna(0, ["n_lines"])


def shortage_delays(fleet: FleetSource) -> DataFrame:
    """Summarize repair times by class and by the base's stock state when the event opened.

    A base is short if its latest snapshot as of that day had more parts on backorder than in stock.
    """
    events = get_completed_repairs(
        fleet, "base_code", "component_class", "opened_at", "parts_backorder"
    )
    completed_repairs = with_sql_columns(events, day="CAST(opened_at AS date)").drop(
        "opened_at"
    )
    stock = _sum_stock_by_period(
        _get_class_stock(fleet), "snapshot_date AS day"
    ).selectExpr(
        "base_code",
        "part_category AS component_class",
        "day",
        "IF(qty_backorder > qty_available, 'short', 'stocked') AS stock_state",
    )
    repairs_with_stock = join_as_of(
        materialize(completed_repairs), stock, ["base_code", "component_class"], "day"
    )
    group_cols = ("component_class", "stock_state")
    sum_exprs = {
        "n_long": "exceeds_48h",
        "n_waited": "parts_backorder",
        "n_known": "int(parts_backorder IS NOT NULL)",
    }
    return exact_quantiles(
        repairs_with_stock.fillna("unknown", ["stock_state"]),
        "duration_hours",
        {"median_hours": 0.5},
        group_cols,
        sum_exprs,
    ).selectExpr(
        *group_cols,
        "n_values AS n_closed",
        "n_long / n_values AS share_over_48h",
        "median_hours",
        "try_divide(n_waited, n_known) AS backorder_share",
    )


def demand_outlook(fleet: FleetSource) -> DataFrame:
    """Return stock and expected failures in a month of planned flying, per home base and class.

    Failure probability comes from the class's Weibull fit, conditional on the component's hours
    since overhaul. A component that has just failed, or has no events, starts from 0 hours.
    """
    events = materialize_component_histories(fleet)
    planned_hours = fleet.aircraft().selectExpr(
        "aircraft_tail",
        "base_code",
        "greatest(monthly_flight_hours, 0D) AS month_hours",
    )
    components = fleet.components()
    enriched_components = join_lookup(
        components, planned_hours, "aircraft_tail", "inner", like=components
    ).join(
        get_latest_events(events, "event_type", "hours_since_overhaul"),
        "component_id",
        "left",
    )
    components_with_fits = with_class_metrics(
        enriched_components, fit_class_lifetimes(events)
    )
    components_with_age = with_sql_columns(
        components_with_fits, run=f"IF(NOT {IS_FAILURE}, hours_since_overhaul, 0D)"
    )
    failure_prob_expr = f"-expm1({cumulative_hazard_expr('run')} - {cumulative_hazard_expr('run + month_hours')})"
    demand = summarize(
        components_with_age,
        ["base_code", "component_class"],
        n_components="count(1)",
        expected_failures=f"sum(IF(month_hours > 0, nanvl({failure_prob_expr}, 1D), 0D))",
    )
    stock = latest_stock(_get_class_stock(fleet)).selectExpr(
        "base_code", "part_category AS component_class", "qty_available"
    )
    return demand.join(stock, ["base_code", "component_class"], "left")


def _get_class_stock(fleet: FleetSource) -> DataFrame:
    return fleet.inventory().filter(is_in("part_category", COMPONENT_CLASSES))


def _sum_stock_by_period(inventory: DataFrame, period_expr: str) -> DataFrame:
    """Sum stock by base, category and period, since each storeroom reports its own line."""
    inventory_with_counts = (
        inventory
        if "n_lines" in inventory.columns
        else with_sql_columns(inventory, n_lines="1")
    )
    return summarize(
        inventory_with_counts,
        [*_STOCK_KEYS, period_expr],
        **{name: f"sum({name})" for name in _SUM_COLUMNS},
    )
