"""Queries that audit the raw sources and explain what a load would reject or drop."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.preview import FleetPreview
from hangarworks.operators.rules import filter_accepted, filter_rejected
from hangarworks.reports import extracts, quality, versions
from hangarworks.sources.extracts import EVENT_FIELDS
from hangarworks.sources.raw import RawFolder


def register_rejects(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return rejected aircraft and component register rows, each with its first failed rule."""
    fleet = FleetPreview(spark, raw_folder)
    output_cols = ("record_key", "rule_broken", "bad_value")
    aircraft_df = filter_rejected(fleet.checked_aircraft()).selectExpr(
        "'aircraft' AS source_table", *output_cols
    )
    return aircraft_df.union(
        filter_rejected(fleet.checked_components()).selectExpr(
            "'components'", *output_cols
        )
    )


def event_rejects(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return rejected event rows, each with its first failed rule and the invalid field."""
    validated_df = FleetPreview(spark, raw_folder).checked_events()
    return filter_rejected(validated_df).selectExpr(
        "record_key", "rule_broken", "bad_field", "bad_value"
    )


def flight_rejects(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return rejected flight records with their file position; corrupt files appear as record 0."""
    validated_df = FleetPreview(spark, raw_folder).checked_flights()
    return filter_rejected(validated_df).selectExpr(
        "file_name", "record_number", "record_key", "rule_broken"
    )


def inventory_rejects(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Return rejected inventory lines, each with its first failed rule."""
    validated_df = FleetPreview(spark, raw_folder).checked_inventory()
    return filter_rejected(validated_df).selectExpr(
        "record_key", "rule_broken", "bad_value"
    )


def orphan_references(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report referenced tail numbers and component IDs missing from the dimensions, and why."""
    return extracts.find_orphan_references(FleetPreview(spark, raw_folder))


def superseded_event_versions(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Report duplicate events in the extract and the version that deduplication keeps."""
    return versions.summarize_superseded_versions(
        filter_accepted(FleetPreview(spark, raw_folder).checked_events())
    )


def event_consistency_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Find valid events that are internally inconsistent or contradict the component register."""
    return quality.contradictions(FleetPreview(spark, raw_folder))


def time_format_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Summarize timestamp formats in the event extract and count unparseable values."""
    return extracts.summarize_time_formats(RawFolder(spark, raw_folder).events())


def base_spelling_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Count each base spelling in the event extract to identify gaps in the alias mapping."""
    reader = RawFolder(spark, raw_folder)
    return extracts.count_base_spellings(reader.events(), reader.base_aliases())


def raw_event_profile(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Profile the missing, distinct and longest values of each column in the event extract."""
    return extracts.profile_columns(
        RawFolder(spark, raw_folder).events().select(*EVENT_FIELDS)
    )


def approx_distinct_counts(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate distinct event, component, aircraft and technician counts, per base and overall."""
    reader = RawFolder(spark, raw_folder)
    return extracts.estimate_distinct_counts(reader.events(), reader.base_aliases())


def approx_frequent_components(spark: SparkSession, raw_folder: str) -> DataFrame:
    """Estimate the components with the most tickets, such as catch-all IDs or repeat failures."""
    return extracts.estimate_frequent_components(RawFolder(spark, raw_folder).events())
