"""Read a directory of raw sources, either in their native formats or landed as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from hangarworks.domain import STANDARD_BASES
from hangarworks.operators.frames import to_ddl, create_literal_df
from hangarworks.sources import extracts, files
from hangarworks.sources.flight_files import read_flight_files, read_flight_lines
from hangarworks.sources.stock_lines import read_stock_lines

# Maps each landed table to the equivalent file or directory in the source's native format.
SOURCE_FILES = {
    "raw_aircraft": "aircraft.csv",
    "raw_components": "components.csv",
    "raw_events": "events.csv",
    "raw_event_updates": "event_updates.csv",
    "raw_flight_files": "flights.json",
    "raw_inventory": "inventory.dat",
}
FLIGHT_LINES = "flights.jsonl"
BASE_COLUMNS = {
    "base_code": "string",
    "base_name": "string",
    "planned_staffing": "double",
}
ALIAS_COLUMNS = {"spelling": "string", "base_code": "string"}

_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_REPARTITION_THRESHOLD_BYTES = 256 * 1024


class RawFolder:
    """Reads each source from `<table>.parquet` if it exists, otherwise from its native file.

    CSV files are parsed on first access and cached per instance.
    """

    def __init__(self, spark: SparkSession, raw_dir: str):
        self.spark = spark
        self.folder = str(raw_dir)
        self._parsed: dict[str, DataFrame] = {}

    def aircraft(self) -> DataFrame:
        """Read the aircraft master data."""
        return self._extract("raw_aircraft", extracts.AIRCRAFT_FIELDS)

    def components(self) -> DataFrame:
        """Read the component master data."""
        return self._extract("raw_components", extracts.COMPONENT_FIELDS)

    def events(self) -> DataFrame:
        """Read the full extract of maintenance events."""
        return self._extract("raw_events", extracts.EVENT_FIELDS)

    def event_updates(self) -> DataFrame:
        """Read the incremental event extracts, in which each row carries its `batch_id`."""
        return self._extract("raw_event_updates", extracts.UPDATE_FIELDS)

    def flight_files(self) -> DataFrame:
        """Read the flight-hour exports as one row per file, or one per line for JSON Lines."""
        jsonl_path = f"{self.folder}/{FLIGHT_LINES}"
        if files.exists(self.spark, jsonl_path):
            return self._spread(
                read_flight_lines(self.spark.read, jsonl_path),
                jsonl_path,
                splittable=True,
            )
        path, landed = self._find("raw_flight_files")
        return self._spread(
            read_flight_files(self.spark.read, path, landed=landed), path, landed
        )

    def stock_lines(self) -> DataFrame:
        """Read the inventory feed as one row per line."""
        path, landed = self._find("raw_inventory")
        lines_df = read_stock_lines(self.spark.read, path, landed=landed)
        return self._spread(lines_df, path, splittable=True)

    def bases(self) -> DataFrame:
        """Read the base lookup table, falling back to the standard bases."""
        default_rows = [dict(zip(BASE_COLUMNS, base)) for base in STANDARD_BASES]
        return self._lookup("bases", BASE_COLUMNS, default_rows)

    def base_aliases(self) -> DataFrame:
        """Read the mapping of lowercase aliases to base codes, falling back to the standard one."""
        default_rows = [
            {"spelling": alias, "base_code": code}
            for code, _, _, aliases in STANDARD_BASES
            for alias in (code.lower(), *aliases)
        ]
        return self._lookup("base_aliases", ALIAS_COLUMNS, default_rows)

    def _extract(self, table: str, fields: tuple[str, ...]) -> DataFrame:
        path, landed = self._find(table)
        if landed:
            df = extracts.read_extract(self.spark.read, path, fields, landed=True)
            return self._spread(df, path, splittable=True)
        if table not in self._parsed:
            self._parsed[table] = extracts.read_extract(self.spark.read, path, fields)
        return self._parsed[table]

    def _find(self, table: str) -> tuple[str, bool]:
        """Return a source's path and whether it is a landed Parquet table."""
        for name, landed in ((f"{table}.parquet", True), (SOURCE_FILES[table], False)):
            if files.exists(self.spark, f"{self.folder}/{name}"):
                return f"{self.folder}/{name}", landed
        raise FileNotFoundError(
            f"{self.folder} holds neither {table}.parquet nor {SOURCE_FILES[table]}."
        )

    def _spread(self, df: DataFrame, path: str, splittable: bool) -> DataFrame:
        """Repartition a scan that leaves most cores idle, as parsing costs more than a shuffle."""
        n_files, n_bytes = files.get_file_count_and_size(self.spark, path)
        n_splits = max(n_files, n_bytes // _MIN_SPLIT_BYTES if splittable else 0)
        parallelism = self.spark.sparkContext.defaultParallelism
        if n_bytes > _REPARTITION_THRESHOLD_BYTES and 2 * n_splits < parallelism:
            return df.repartition(parallelism)
        return df

    def _lookup(
        self, table: str, columns: dict[str, str], default_rows: list[dict]
    ) -> DataFrame:
        path = f"{self.folder}/{table}.parquet"
        if files.exists(self.spark, path):
            return self.spark.read.schema(to_ddl(columns)).parquet(path)
        return create_literal_df(self.spark, columns, default_rows)
