"""Source-independent interface to the cleaned tables used by reports and models."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession


class FleetSource(Protocol):
    """Implemented by `Warehouse` for stored tables and by `FleetPreview` for raw sources.

    `scans_events` is true if the events are stored and can therefore be scanned repeatedly.
    """

    spark: SparkSession
    scans_events: bool

    def bases(self) -> DataFrame:
        """Return the base dimension."""

    def aircraft(self) -> DataFrame:
        """Return the aircraft dimension, one row per tail number."""

    def components(self) -> DataFrame:
        """Return the component dimension, one row per component ID."""

    def events(self, *columns: str) -> DataFrame:
        """Return the latest version of each event, with the given columns (all by default).

        `component_class` can also be requested. It always comes from the component dimension,
        never from the event record.
        """

    def event_keys(self) -> DataFrame:
        """Return a cheap scan of the join keys `aircraft_tail` and `component_id`.

        Key frequencies approximate those in `events`. If the events are stored, the result also
        includes `opened_at` and `event_id`.
        """

    def flight_hours(self) -> DataFrame:
        """Return the accepted flight-hour records, including duplicates."""

    def inventory(self) -> DataFrame:
        """Return the accepted stock lines, including duplicates."""
