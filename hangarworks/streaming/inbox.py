"""Streaming readers for source landing directories, with explicit schemas.

Files are in the source's native format, or Parquet containing the same raw text if `landed`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from hangarworks.sources.extracts import EVENT_FIELDS, UPDATE_FIELDS, read_extract
from hangarworks.sources.flight_files import read_flight_files
from hangarworks.sources.stock_lines import read_stock_lines


@dataclass(frozen=True)
class Inbox:
    """A file stream over one source directory. `files_per_piece` caps files per micro-batch."""

    spark: SparkSession
    folder: str
    landed: bool = False
    files_per_piece: int = 1_000

    def events(self) -> DataFrame:
        """Stream event extracts."""
        return read_extract(
            self._reader(), self.folder, EVENT_FIELDS, landed=self.landed
        )

    def event_updates(self) -> DataFrame:
        """Stream event updates, whose rows include the `batch_id` they were delivered in."""
        return read_extract(
            self._reader(), self.folder, UPDATE_FIELDS, landed=self.landed
        )

    def flight_files(self) -> DataFrame:
        """Stream flight-hour exports."""
        return read_flight_files(self._reader(), self.folder, landed=self.landed)

    def stock_lines(self) -> DataFrame:
        """Stream inventory lines."""
        return read_stock_lines(self._reader(), self.folder, landed=self.landed)

    def _reader(self) -> DataStreamReader:
        return self.spark.readStream.option("maxFilesPerTrigger", self.files_per_piece)
