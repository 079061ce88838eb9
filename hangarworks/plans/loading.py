"""Queries that run a full or partial warehouse load and return its output."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.calendar_days import build_date_dimension
from hangarworks.ingest.preview import FleetPreview
from hangarworks.jobs.load import get_row_counts
from hangarworks.plans.scratch import create_empty_warehouse, create_loaded_warehouse
from hangarworks.reports import quality
from hangarworks.sources import tables


def load_warehouse(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load all five sources and return the row count of each warehouse table."""
    return get_row_counts(create_loaded_warehouse(spark, raw_folder))


def ingest_aircraft(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load the aircraft register, keeping one valid row per tail number."""
    return create_loaded_warehouse(spark, raw_folder, "aircraft").aircraft()


def ingest_components(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load components that reference a loaded aircraft, keeping one valid row per ID."""
    return create_loaded_warehouse(
        spark, raw_folder, "aircraft", "components"
    ).components()


def ingest_events(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load the latest valid version of each maintenance event, with its duration and label."""
    return create_loaded_warehouse(
        spark, raw_folder, "aircraft", "components", "events"
    ).events()


def ingest_flight_hours(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load valid records from the flight exports, skipping corrupt files."""
    return create_loaded_warehouse(
        spark, raw_folder, "aircraft", "flights"
    ).flight_hours()


def ingest_inventory(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load valid lines from the inventory feed, with canonical base codes."""
    return create_loaded_warehouse(spark, raw_folder, "inventory").inventory()


def build_dim_date(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Build and store the date dimension, spanning the earliest to latest event opening date."""
    warehouse = create_empty_warehouse(spark)
    events_df = FleetPreview(spark, raw_folder).events("opened_at")
    warehouse.replace(tables.DIM_DATE, build_date_dimension(events_df))
    return warehouse.read(tables.DIM_DATE)


def quarantine_log(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load all sources and return each rejected record with its failed rule and raw content."""
    return create_loaded_warehouse(spark, raw_folder).read(tables.QUARANTINE)


def ingest_funnel(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load all sources and return the input and output row counts of each stage."""
    return quality.funnel(create_loaded_warehouse(spark, raw_folder))


def data_quality_report(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Load all sources and report rejection and event completeness metrics."""
    return quality.build_quality_report(
        create_loaded_warehouse(spark, raw_folder)
    ).figures
