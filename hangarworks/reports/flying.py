"""Flight hour reports: reporting gaps, utilisation against plan and failure rates."""

from datetime import date

from pyspark.sql import DataFrame

from hangarworks.domain import IS_FAILURE
from hangarworks.functions.dates import date_literal, month_start
from hangarworks.operators.frames import with_sql_columns, summarize
from hangarworks.reports.lookups import get_distinct_flight_hours, with_aircraft_model
from hangarworks.sources.fleet import FleetSource


def find_unreported_months(
    fleet: FleetSource, first_month: date, n_months: int
) -> DataFrame:
    """Find months in the range with no flight record for an aircraft in service at month start."""
    start_date = date_literal(first_month.replace(day=1))
    months_expr = (
        f"transform(sequence(0, {n_months - 1}), n -> add_months({start_date}, n))"
    )
    expected_df = fleet.aircraft().selectExpr(
        "*", f"explode({months_expr}) AS month_start"
    )
    reported_df = fleet.flight_hours().selectExpr(
        "aircraft_tail", f"{month_start('month_start')} AS month_start"
    )
    return (
        expected_df.filter("month_start >= entered_service_date")
        .join(reported_df.distinct(), reported_df.columns, "anti")
        .selectExpr(*reported_df.columns, "base_code")
    )


def utilisation(fleet: FleetSource) -> DataFrame:
    """Compare flown and planned hours per aircraft and year, for reported months only."""
    yearly_hours_df = summarize(
        get_distinct_flight_hours(fleet),
        ["aircraft_tail", "year(month_start) AS year"],
        n_months="bigint(bit_count(bit_or(shiftleft(1, month(month_start)))))",
        flown_hours="sum(flight_hours)",
    )
    return yearly_hours_df.join(fleet.aircraft(), "aircraft_tail").selectExpr(
        "aircraft_tail",
        "year",
        "base_code",
        "n_months",
        "flown_hours",
        "n_months * monthly_flight_hours AS planned_hours",
        "IF(planned_hours > 0, try_divide(flown_hours, planned_hours), NULL) AS utilisation",
    )


def failures_per_flight_hour(fleet: FleetSource) -> DataFrame:
    """Compute failures per 1,000 flight hours by aircraft model and year."""
    failures_df = fleet.events("aircraft_tail", "event_type", "opened_at").filter(
        IS_FAILURE
    )
    failure_counts_df = with_sql_columns(
        failures_df, year="year(opened_at)", failures="1", hours="0D"
    )
    flight_hours_df = with_sql_columns(
        get_distinct_flight_hours(fleet),
        year="year(month_start)",
        failures="0",
        hours="flight_hours",
    )
    combined_df = failure_counts_df.unionByName(
        flight_hours_df, allowMissingColumns=True
    )
    aircraft_totals_df = summarize(
        combined_df,
        ["aircraft_tail", "year"],
        failures="sum(failures)",
        hours="sum(hours)",
    )
    return summarize(
        with_aircraft_model(aircraft_totals_df, fleet),
        ["model", "year"],
        n_failures="sum(failures)",
        flown_hours="sum(hours)",
        failures_per_1000_hours="try_divide(1000 * sum(failures), sum(hours))",
    )
