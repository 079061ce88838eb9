"""Queries that write data in a source system's file format and read it back."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.preview import FleetPreview
from hangarworks.sources import extracts, flight_files, stock_lines
from hangarworks.sources.files import create_scratch_folder
from hangarworks.sources.raw import RawFolder


def events_csv_round_trip(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write the event extract to CSV and read it back, preserving all non-missing values."""
    export_dir = create_scratch_folder(spark)
    extracts.write_extract(
        RawFolder(spark, raw_folder).events(), export_dir, extracts.EVENT_FIELDS
    )
    events_df = extracts.read_extract(spark.read, export_dir, extracts.EVENT_FIELDS)
    return events_df.drop(extracts.CORRUPT_RECORD_COLUMN)


def flights_json_export(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write valid flight records to JSON in the source layout and read them back."""
    export_dir = create_scratch_folder(spark)
    flight_files.write_flight_files(
        FleetPreview(spark, raw_folder).flight_hours(), export_dir
    )
    flights_df = flight_files.parse_flight_records(
        flight_files.read_flight_files(spark.read, export_dir)
    )
    return flights_df.selectExpr(*flight_files.RECORD_FIELDS)


def inventory_fixed_width_export(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Write valid stock counts as fixed-width lines with canonical codes and read them back."""
    export_dir = create_scratch_folder(spark)
    stock_lines.write_stock_lines(
        FleetPreview(spark, raw_folder).inventory(), export_dir
    )
    return stock_lines.read_stock_lines(spark.read, export_dir)
