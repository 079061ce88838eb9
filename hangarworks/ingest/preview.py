"""Cleaned tables computed directly from raw sources, for querying data before it is loaded."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hangarworks.ingest.events import validate_events, get_latest_versions
from hangarworks.ingest.flights import validate_flights
from hangarworks.ingest.inventory import validate_inventory
from hangarworks.ingest.registers import validate_aircraft, validate_components
from hangarworks.operators.dedupe import deduplicate_by_key, split_duplicate_candidates
from hangarworks.operators.lineage import materialize
from hangarworks.operators.lookup import is_broadcastable, join_lookup
from hangarworks.operators.rules import filter_accepted
from hangarworks.sources import tables
from hangarworks.sources.raw import RawFolder


class FleetPreview:
    """Preview of the tables that loading a raw folder would produce. Writes no warehouse tables."""

    scans_events = False

    def __init__(self, spark: SparkSession, raw_folder: str):
        self.spark = spark
        self.raw = RawFolder(spark, raw_folder)

    def bases(self) -> DataFrame:
        """Return the base dimension."""
        return self.raw.bases().select(*tables.DIM_BASE.columns)

    def aircraft(self) -> DataFrame:
        """Return the aircraft dimension."""
        return self._aircraft

    def components(self) -> DataFrame:
        """Return the component dimension."""
        return self._components

    def events(self, *columns: str) -> DataFrame:
        """Return the given event fact columns, joining in `component_class` if requested."""
        if "component_class" in columns:
            fact_cols = dict.fromkeys(
                "component_id" if x == "component_class" else x for x in columns
            )
            classes = self.components().select("component_id", "component_class")
            events = join_lookup(
                self.events(*fact_cols), classes, "component_id", like=self.event_keys()
            )
            return events.select(*columns)
        raw_df = self.raw.events()
        output_cols = columns or tuple(tables.FACT_EVENTS.columns)
        if is_broadcastable(raw_df):
            return get_latest_versions(
                filter_accepted(self.checked_events(raw_df)), output_cols
            )
        splits = split_duplicate_candidates(raw_df, tables.FACT_EVENTS.key)
        dup_candidates_df, unique_df = (
            filter_accepted(self.checked_events(df)) for df in splits
        )
        return unique_df.select(*output_cols).unionByName(
            get_latest_versions(dup_candidates_df, output_cols)
        )

    def event_keys(self) -> DataFrame:
        """Return the aircraft and component join keys of every raw event."""
        return self.raw.events().select("aircraft_tail", "component_id")

    def flight_hours(self) -> DataFrame:
        """Return the flight-hours fact table."""
        return filter_accepted(self.checked_flights()).select(
            *tables.FACT_FLIGHT_HOURS.columns
        )

    def inventory(self) -> DataFrame:
        """Return the inventory fact table."""
        return filter_accepted(self.checked_inventory())

    def checked_aircraft(self) -> DataFrame:
        """Return every aircraft register row with its validation result."""
        return validate_aircraft(self.raw.aircraft(), self.raw.bases())

    def checked_components(self) -> DataFrame:
        """Return every component register row with its validation result."""
        return validate_components(self.raw.components(), self.aircraft())

    def checked_events(self, raw_df: DataFrame | None = None) -> DataFrame:
        """Return every event in `raw_df` (default: the full extract) with its validation result."""
        raw_df = self.raw.events() if raw_df is None else raw_df
        return validate_events(raw_df, self, self.raw.base_aliases())

    def checked_flights(self) -> DataFrame:
        """Return every flight-hour record and malformed file with its validation result."""
        return validate_flights(self.raw.flight_files(), self)

    def checked_inventory(self) -> DataFrame:
        """Return every non-blank stock line with its validation result."""
        return validate_inventory(self.raw.stock_lines(), self.raw.base_aliases())

    @cached_property
    def _aircraft(self) -> DataFrame:
        return _build_dimension(tables.DIM_AIRCRAFT, self.checked_aircraft())

    @cached_property
    def _components(self) -> DataFrame:
        return _build_dimension(tables.DIM_COMPONENT, self.checked_components())


def _build_dimension(table: tables.Table, validated_df: DataFrame) -> DataFrame:
    """Deduplicate accepted rows, materializing large dimensions to avoid revalidating per join."""
    dim_df = deduplicate_by_key(filter_accepted(validated_df), table.key)
    return dim_df if is_broadcastable(dim_df) else materialize(dim_df)
