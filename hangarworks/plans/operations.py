"""Queries about maintenance workload, flight activity and spare parts.

Default date ranges assume extracts covering April 2022 to March 2025.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.load import refresh_calendar
from hangarworks.plans.scratch import create_seeded_warehouse
from hangarworks.reports import availability, flying, spares, workload


def event_status_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Summarize open and closed events and the long-repair share by type, as a sanity check."""
    return workload.status_summary(FleetPreview(spark, raw_folder))


def star_monthly_summary(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Aggregate maintenance events by month, base, aircraft model and component class."""
    return workload.monthly_summary(FleetPreview(spark, raw_folder))


def home_base_lookup(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Enrich events with the aircraft's home base and staffing, flagging work at other bases."""
    fleet = FleetPreview(spark, raw_folder)
    return workload.get_events_with_home_base(fleet, fleet.raw.bases())


def censor_at_horizon(
    spark: SparkSession, raw_folder: str, horizon: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Return a point-in-time view of the events as of `horizon`."""
    fleet = FleetPreview(spark, raw_folder)
    events_df = fleet.events("event_id", "opened_at", "closed_at", "exceeds_48h")
    return workload.censor_at_horizon(events_df, horizon)


def seasonal_event_profile(
    spark: SparkSession,
    raw_folder: str,
    start: datetime = datetime(2023, 1, 1),
    end: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Compute the distribution of each event type across calendar months."""
    return workload.build_seasonal_profile(FleetPreview(spark, raw_folder), start, end)


def event_sequence_numbers(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Assign gapless surrogate keys to all events, ordered by opening time."""
    return workload.assign_sequence_numbers(FleetPreview(spark, raw_folder))


def seasonal_weighted_sample(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Draw a deterministic 20% sample of events, capped at 50,000, weighted towards busy months."""
    return workload.draw_seasonal_sample(FleetPreview(spark, raw_folder))


def open_backlog_daily(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count opened, closed, open and overdue events per base and day."""
    return workload.daily_backlog(FleetPreview(spark, raw_folder))


def flight_month_gaps(
    spark: SparkSession,
    raw_folder: str,
    first_month: date = date(2022, 4, 1),
    n_months: int = 36,
) -> DataFrame:
    """Find the months with no reported flight hours for each in-service aircraft."""
    return flying.find_unreported_months(
        FleetPreview(spark, raw_folder), first_month, n_months
    )


def aircraft_utilisation(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare actual and planned flight hours per aircraft and year."""
    return flying.utilisation(FleetPreview(spark, raw_folder))


def aircraft_availability(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute maintenance downtime hours and availability per aircraft and month."""
    warehouse = create_seeded_warehouse(spark, raw_folder)
    refresh_calendar(warehouse)
    return availability.monthly_availability(warehouse)


def failures_per_flight_hour(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compute failures per 1,000 flight hours by aircraft model and year."""
    return flying.failures_per_flight_hour(FleetPreview(spark, raw_folder))


def inventory_week_grid(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return stock levels for every combination of base, class and week to expose missing counts."""
    return spares.weekly_stock_grid(FleetPreview(spark, raw_folder))


def stock_shortage_delays(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Compare repair times by whether the base had a spares shortage when the repair started."""
    return spares.shortage_delays(FleetPreview(spark, raw_folder))


def spares_demand_outlook(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Forecast failures for one month of flying per base and class, alongside the latest stock."""
    return spares.demand_outlook(FleetPreview(spark, raw_folder))
